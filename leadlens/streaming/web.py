"""Streaming jobs that maintain site class counts from model replies and an account directory from fetched pages."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, isnotnull, isnull, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from leadlens.operators import pages
from leadlens.operators.cleaning import drop_missing
from leadlens.operators.ranking import latest_per_key
from leadlens.operators.sites import current_replies
from leadlens.operators.taxonomy import Taxonomy
from leadlens.runtime import cut_lineage, map_batches
from leadlens.sources import schemas
from leadlens.sources.store import Store, keep_all
from leadlens.streaming.feeds import Feed, upsert_stream

_REPLY_ORDER = ["replied_at", "reply_id"]
_SITE_STATE = "replied_at timestamp_ntz, reply_id bigint, tags array<string>"


def stream_site_class_counts(
    spark: SparkSession, feed: Feed, taxonomy: Taxonomy, output_dir: str
) -> DataFrame:
    """Maintain the count and share of sites per class, using only each site's latest reply.

    Each site's current tags are kept in streaming state, so a batch does not need to look up the stored sites.
    """
    replies = drop_missing(feed.read(spark, schemas.DOMAIN_REPLIES), ["result"])
    tagged = map_batches(
        replies, _deduplicate_reply_batches, replies.schema
    ).withColumn("tags", taxonomy.tags(col("result")))
    output_schema = tagged.withColumn(
        "former_tags", lit(None).cast("array<string>")
    ).schema
    updates = tagged.groupBy("content").applyInPandasWithState(
        _update_reply_state,
        output_schema,
        _SITE_STATE,
        "update",
        GroupStateTimeout.NoTimeout,
    )

    def build_changes(batch: DataFrame) -> dict[str, DataFrame]:
        """Return the updated sites and count deltas that retract their previous tags and add their current ones."""
        updated = cut_lineage(batch)
        previous = drop_missing(
            updated.select(col("former_tags").alias("tags")), ["tags"]
        )
        return {
            "sites": updated.drop("former_tags"),
            "counts": _tag_count_deltas(updated, 1).unionByName(
                _tag_count_deltas(previous, -1)
            ),
        }

    upsert_stream(_site_store(spark, output_dir), updates, feed, build_changes)
    return current_site_class_counts(spark, output_dir)


def _deduplicate_reply_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest reply per site in each Arrow batch to reduce hot-key skew in the stateful operator."""
    for batch in batches:
        sorted_batch = batch.sort_by([(name, "descending") for name in _REPLY_ORDER])
        yield sorted_batch.take(
            pc.index_in(sorted_batch["content"].unique(), sorted_batch["content"])
        )


def _update_reply_state(
    key: tuple, replies: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a site's state and emit its latest reply with the previous tags. Stale replies emit nothing."""
    latest = pd.concat(replies, ignore_index=True).sort_values(_REPLY_ORDER).tail(1)
    reply = latest.iloc[0]
    sort_key = reply.replied_at.to_pydatetime(), int(reply.reply_id)
    if not state.exists or sort_key > state.get[:2]:
        former_tags = state.get[2] if state.exists else None
        state.update((*sort_key, list(reply.tags)))
        yield latest.assign(former_tags=[former_tags])


def current_site_class_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the counts maintained by ``stream_site_class_counts``."""
    counts = _site_store(spark, output_dir).read("counts")
    total_sites = counts.where(isnull("tag")).agg(F.sum("sites")).scalar()
    return counts.where(isnotnull("tag") & (col("sites") > 0)).withColumn(
        "share", col("sites") / total_sites
    )


def _site_store(spark: SparkSession, output_dir: str) -> Store:
    return Store(
        spark,
        f"{output_dir}/site_class_counts",
        {"sites": current_replies, "counts": _merge_site_counts},
    )


def _tag_count_deltas(sites: DataFrame, weight: int) -> DataFrame:
    """Emit a delta of ``weight`` for each of a site's tags, plus one for the null tag that tracks the site total."""
    tags = array_append("tags", lit(None).cast("string"))
    return sites.select(explode(tags).alias("tag"), lit(weight).alias("sites"))


def _merge_site_counts(votes: DataFrame) -> DataFrame:
    return votes.groupBy("tag").agg(F.sum("sites").alias("sites"))


def stream_live_accounts(spark: SparkSession, feed: Feed, output_dir: str) -> DataFrame:
    """Maintain a directory with each account's latest card, card count, and first and last seen timestamps."""

    def build_changes(batch: DataFrame) -> dict[str, DataFrame]:
        cards = cut_lineage(pages.extract_cards(batch, ["page_id", "fetched_at"]))
        initial_stats = {
            "sightings": lit(1),
            "first_seen": col("fetched_at"),
            "last_seen": col("fetched_at"),
        }
        sightings = (
            pages.filter_accepted_cards(cards)
            .withColumns(initial_stats)
            .drop("fetched_at")
        )
        return {"accounts": sightings, "rejected_cards": pages.rejected_cards(cards)}

    upsert_stream(
        _account_store(spark, output_dir),
        feed.read(spark, schemas.LIVE_PAGES),
        feed,
        build_changes,
    )
    return current_live_accounts(spark, output_dir)


def current_live_accounts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the account directory maintained by ``stream_live_accounts``."""
    accounts = _account_store(spark, output_dir).read("accounts")
    return accounts.select(
        "account_id",
        "account_name",
        "home_url",
        "viewers",
        "sightings",
        "first_seen",
        "last_seen",
    )


def current_rejected_cards(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the cards rejected by ``stream_live_accounts``, each with its source page and rejection reason."""
    return _account_store(spark, output_dir).read("rejected_cards")


def _account_store(spark: SparkSession, output_dir: str) -> Store:
    return Store(
        spark,
        f"{output_dir}/live_accounts",
        {"accounts": _merge_accounts, "rejected_cards": keep_all},
    )


def _merge_accounts(sightings: DataFrame) -> DataFrame:
    aggregates = {"sightings": F.sum("sightings"), "first_seen": F.min("first_seen")}
    return latest_per_key(
        sightings, ["account_id"], ["last_seen", "page_id", "card_no"], **aggregates
    )
