"""Score users as their snapshots arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.models.boosting import ConversionTrees
from leadlens.operators.cleaning import drop_missing
from leadlens.operators.snapshots import newest_snapshots
from leadlens.sources import schemas
from leadlens.sources.store import Store
from leadlens.streaming.feeds import Feed, upsert_stream


def stream_score_users(
    spark: SparkSession, feed: Feed, model_dir: str, output_dir: str
) -> DataFrame:
    """Maintain each user's latest score using a saved tree model. Late snapshots never overwrite newer ones.

    The model is loaded once at startup, so the job must be restarted to pick up a new version.
    """
    model = ConversionTrees.load(spark, model_dir)
    snapshots = drop_missing(feed.read(spark, schemas.SCORING_USERS), ["uid"])

    def build_changes(batch: DataFrame) -> dict[str, DataFrame]:
        return {"scores": model.score(batch, ["uid", "row_id", "snapshot_at"])}

    upsert_stream(_score_store(spark, output_dir), snapshots, feed, build_changes)
    return current_scores(spark, output_dir)


def current_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the scores maintained by ``stream_score_users``."""
    return _score_store(spark, output_dir).read("scores")


def _score_store(spark: SparkSession, output_dir: str) -> Store:
    return Store(spark, f"{output_dir}/current_scores", {"scores": newest_snapshots})
