"""Persisted per-user tables, updated incrementally from daily batches."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit, when

from leadlens.columns import ALL_FEATURES
from leadlens.functions.dates import filter_trailing_days
from leadlens.operators.cleaning import drop_missing, select_features
from leadlens.operators.outreach import (
    count_daily_contacts,
    compact_daily_counts,
    compute_trailing_counts,
)
from leadlens.operators.ranking import top_n_per_group
from leadlens.runtime import cut_lineage
from leadlens.sources.store import Store, keep_all

SNAPSHOT_ORDER = ("snapshot_at", "row_id")


def newest_snapshots(rows: DataFrame) -> DataFrame:
    """Return each user's latest snapshot, breaking ties by highest row id. Null timestamps rank as oldest."""
    return top_n_per_group(
        rows, ["uid"], [desc(name) for name in SNAPSHOT_ORDER], 1
    ).drop("place")


class UserStore:
    """Stores the latest feature row per user. Batches may arrive out of order or be replayed."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = Store(
            spark, folder, {"users": newest_snapshots, "training_ids": keep_all}
        )

    def add_training_users(self, users: DataFrame) -> None:
        """Upsert the training table unless it was already loaded. Its rows rank as older than any snapshot."""
        if "training_ids" in self._store:
            return
        null_metadata = {
            "row_id": lit(None).cast("bigint"),
            "snapshot_at": lit(None).cast("timestamp_ntz"),
        }
        tables = {
            "users": _select_snapshot_features(users.withColumns(null_metadata)),
            "training_ids": users.select("uid"),
        }
        self._store.upsert(tables, is_merged=True)

    def merge(self, snapshots: DataFrame) -> None:
        """Upsert the snapshots that have a ``uid``. The latest snapshot overwrites all features, even with nulls."""
        self._store.upsert(
            {"users": _select_snapshot_features(drop_missing(snapshots, ["uid"]))}
        )

    def read(self) -> DataFrame:
        """Return the current rows, each with an ``origin`` of ``kept``, ``inserted`` or ``updated``."""
        users = self._store.read("users")
        train_ids = (
            self._store.read("training_ids")
            if "training_ids" in self._store
            else users.select("uid").limit(0)
        )
        flagged = users.join(
            train_ids.withColumn("in_training", lit(True)), "uid", "left"
        )
        origin = (
            when(isnull("row_id"), "kept")
            .when(col("in_training"), "updated")
            .otherwise("inserted")
        )
        return flagged.withColumn("origin", origin).drop("in_training")


def _select_snapshot_features(rows: DataFrame) -> DataFrame:
    return select_features(rows, ["uid", *SNAPSHOT_ORDER, *ALL_FEATURES.columns])


class OutreachFeatureStore:
    """Stores outreach count and recency features, updated incrementally one day at a time.

    The state holds event counts per user, action, product line and day. Each daily run appends only that day's
    batch; days outside the longest window are compacted monthly. Duplicate events share a ``received_at``, so they
    land in the same batch and can be deduplicated without storing event ids.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._state = Store(spark, f"{folder}/state", {"daily": keep_all})
        self._output = Store(spark, folder, {"features": keep_all})

    def as_of(self) -> date | None:
        """Return the last fully processed day, or None if there is none."""
        return (
            None
            if self._output.position is None
            else date.fromordinal(self._output.position)
        )

    def catch_up(self, events: DataFrame, end_date: date) -> None:
        """Backfill unprocessed days through ``end_date``. An empty store is loaded with all rows received by then."""
        if self._state.position is None:
            history = count_daily_contacts(
                filter_trailing_days(events, "received_at", end_date)
            )
            self._state.replace(
                {"daily": compact_daily_counts(history, end_date)}, end_date.toordinal()
            )
        self._publish()
        pending_days = (end_date - self.as_of()).days
        batch = (
            cut_lineage(
                filter_trailing_days(events, "received_at", end_date, pending_days)
            )
            if pending_days > 1
            else events
        )
        for days_back in reversed(range(pending_days)):
            self.add_day(batch, end_date - timedelta(days=days_back))

    def add_day(self, events: DataFrame, day: date) -> None:
        """Ingest the rows received on ``day``. Processed days are skipped, and a gap raises ``ValueError``."""
        if self._state.position is None or self._state.position < day.toordinal() - 1:
            raise ValueError(
                f"the stored features have not reached the day before {day}; catch up first"
            )
        self._take_in(
            count_daily_contacts(filter_trailing_days(events, "received_at", day, 1)),
            day,
        )
        self._publish()

    def read(self) -> DataFrame:
        """Return the count and recency features as of the last processed day."""
        return self._output.read("features")

    def _take_in(self, new_counts: DataFrame, day: date) -> None:
        if day.day == 1:
            all_counts = new_counts.unionByName(self._state.read("daily"))
            self._state.replace(
                {"daily": compact_daily_counts(all_counts, day)}, day.toordinal()
            )
        else:
            self._state.upsert({"daily": new_counts}, day.toordinal())

    def _publish(self) -> None:
        """Recompute the features as of the state's date. Every row depends on that date, so all are overwritten."""
        day = date.fromordinal(self._state.position)
        self._output.replace(
            {"features": compute_trailing_counts(self._state.read("daily"), lit(day))},
            day.toordinal(),
        )
