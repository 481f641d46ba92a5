"""Behaviour features from the outreach and visit logs, excluding duplicate rows and events after the as-of date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from leadlens.columns import LOG_NUMERICS
from leadlens.functions.dates import get_partition_column
from leadlens.operators import outreach, visits
from leadlens.operators.cleaning import select_features
from leadlens.operators.feature_table import user_feature_table, with_log_features
from leadlens.operators.reshape import melt, union_all
from leadlens.operators.snapshots import OutreachFeatureStore
from leadlens.runtime import run_concurrently, new_run_folder
from leadlens.sources.dated_logs import (
    OUTREACH,
    OUTREACH_ARRIVALS,
    VISITS,
    DatePartitionedLog,
)
from leadlens.sources.tables import (
    split_into_arrival_batches,
    read_table,
    overwrite_partitions,
    table_path,
    write_table,
)

# Training labels record user activity after this date, so features must stop here to avoid label leakage.
LABEL_CUTOFF = date(2025, 6, 30)
MONTH_ENDS = tuple(
    date(2025, month + 1, 1) - timedelta(days=1)
    for month in range(1, LABEL_CUTOFF.month + 1)
)

# The date-partitioned tables that each log is written to.
_DATED_COPIES = {
    "host_visits": (VISITS,),
    "outreach_log": (OUTREACH, OUTREACH_ARRIVALS),
}


def outreach_counts_and_recency(
    spark: SparkSession, data_dir: str, as_of: date = LABEL_CUTOFF
) -> DataFrame:
    """Count each user's messages, calls and responses per product line and window, with recency in days."""
    return outreach.compute_counts_and_recency(
        read_table(spark, data_dir, "outreach_log"), as_of
    )


def call_engagement(
    spark: SparkSession, data_dir: str, as_of: date = LABEL_CUTOFF
) -> DataFrame:
    """Sum each user's call duration, interactions, utterances and hang-ups in answered calls, per window."""
    return outreach.compute_call_totals(
        read_table(spark, data_dir, "outreach_log"), as_of
    )


def call_token_sequences(
    spark: SparkSession, data_dir: str, as_of: date = LABEL_CUTOFF
) -> DataFrame:
    """Build sequences of each user's latest key presses, dialogue rules and semantic labels, per window."""
    return outreach.compute_call_tokens(
        read_table(spark, data_dir, "outreach_log"), as_of
    )


def product_sequences(
    spark: SparkSession, data_dir: str, as_of: date = LABEL_CUTOFF
) -> DataFrame:
    """Build sequences of each user's recently offered products and call intent labels, with their ages in days."""
    return outreach.compute_item_sequences(
        read_table(spark, data_dir, "outreach_log"), as_of
    )


def host_category_shares(
    spark: SparkSession, data_dir: str, as_of: date = LABEL_CUTOFF
) -> DataFrame:
    """Count each user's visits per site category over 10, 20 and 30 days, with their share of all visits."""
    return visits.compute_category_shares(
        read_table(spark, data_dir, "host_visits"), as_of
    )


def host_activity_dispersion(
    spark: SparkSession, data_dir: str, as_of: date = LABEL_CUTOFF
) -> DataFrame:
    """Measure how steady each user's visits and category shares are across three ten-day spans."""
    return visits.compute_activity_dispersion(
        read_table(spark, data_dir, "host_visits"), as_of
    )


def host_sequences(
    spark: SparkSession, data_dir: str, as_of: date = LABEL_CUTOFF
) -> DataFrame:
    """Build sequences of each user's latest hosts per ten-day span, with their ages in days and visit counts."""
    return visits.build_span_sequences(
        read_table(spark, data_dir, "host_visits"), as_of
    )


def insurance_host_sets(
    spark: SparkSession, data_dir: str, as_of: date = LABEL_CUTOFF
) -> DataFrame:
    """List the insurance sites that each user visited within 180 and 360 days."""
    return visits.collect_host_sets(read_table(spark, data_dir, "host_visits"), as_of)


def approx_active_users(
    spark: SparkSession, data_dir: str, as_of: date = LABEL_CUTOFF
) -> DataFrame:
    """Estimate the active users per province and site category over 10, 20 and 30 days."""
    return visits.estimate_active_users(
        read_table(spark, data_dir, "host_visits"), as_of
    )


def approx_frequent_hosts(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the hosts that account for at least ``share`` of the raw log rows, with approximate counts."""
    return visits.estimate_frequent_hosts(
        read_table(spark, data_dir, "host_visits"), share
    )


def build_user_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = LABEL_CUTOFF,
) -> DataFrame:
    """Write one wide row of log features per user, overwriting only the ``as_of`` partition.

    Returns the written numeric features in long format as ``(uid, feature, value)``. Nulls are dropped, as are
    zeros that only indicate no activity.
    """
    output_dir = output_dir or new_run_folder(spark)
    logs = read_table(spark, data_dir, "outreach_log"), read_table(
        spark, data_dir, "host_visits"
    )
    wide_df = write_table(
        user_feature_table(*logs, as_of), f"{output_dir}/user_features/as_of={as_of}"
    )
    long_df = melt(wide_df, LOG_NUMERICS, "double", ["uid"]).dropna(subset="value")
    is_informative = (col("value") != 0) | col("column_name").startswith("days_since")
    return long_df.filter(is_informative).select(
        "uid", col("column_name").alias("feature"), "value"
    )


def assemble_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = LABEL_CUTOFF,
) -> DataFrame:
    """Join each training user's profile and labels with numeric and sequence features recomputed from the logs.

    The result is written as ``user_features``, so ``output_dir`` can be the ``data_dir`` of any training job.
    """
    users = read_table(spark, data_dir, "user_features")
    logs = read_table(spark, data_dir, "outreach_log"), read_table(
        spark, data_dir, "host_visits"
    )
    training_df = select_features(with_log_features(users, *logs, as_of), users.columns)
    return write_table(
        training_df, table_path(output_dir or new_run_folder(spark), "user_features")
    )


def backfill_outreach_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date] = MONTH_ENDS,
) -> DataFrame:
    """Backfill point-in-time outreach counts and recency for ``dates``, leaving other partitions unchanged."""
    output_dir = output_dir or new_run_folder(spark)
    features = outreach.compute_point_in_time_counts(
        read_table(spark, data_dir, "outreach_log"), dates
    )
    history = overwrite_partitions(
        features, f"{output_dir}/outreach_history", "as_of", dates
    )
    return history.filter(col("as_of").isin(*dates))


def refresh_outreach_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through: date | None = None,
    days: int = 3,
) -> DataFrame:
    """Incrementally update the stored outreach features up to ``through``, by default the latest arrival date.

    A new store processes the last ``days`` days one at a time; an existing one resumes after its last completed day.
    If the logs are partitioned by date, an existing store reads only the arrival partitions of the missing days.
    """
    last_arrival_date = OUTREACH_ARRIVALS.last_day(spark, data_dir)
    log_df = read_table(
        spark,
        data_dir,
        OUTREACH_ARRIVALS.table if last_arrival_date else "outreach_log",
    )
    store = OutreachFeatureStore(
        spark, f"{output_dir or new_run_folder(spark)}/outreach_features"
    )
    through = (
        through
        or last_arrival_date
        or log_df.agg(F.max("received_at").cast("date")).first()[0]
        or LABEL_CUTOFF
    )
    store.catch_up(log_df, through - timedelta(days=days))
    store.catch_up(log_df, through)
    return store.read()


def refresh_outreach_day(
    spark: SparkSession, arrivals: DataFrame, output_dir: str, day: date
) -> DataFrame:
    """Advance the features of :func:`refresh_outreach_features` by one day, using only the rows received that day."""
    store = OutreachFeatureStore(spark, f"{output_dir}/outreach_features")
    store.add_day(arrivals, day)
    return store.read()


def store_log_delivery(
    spark: SparkSession, delivery: DataFrame, log: str, output_dir: str
) -> DataFrame:
    """Ingest one batch of ``host_visits`` or ``outreach_log`` into the date-partitioned logs in ``output_dir``.

    Returns the stored log. ``output_dir`` can be the ``data_dir`` of any job that reads the logs.
    """
    for partitioned_log in _DATED_COPIES[log]:
        partitioned_log.take_in(delivery, output_dir)
    return read_table(spark, output_dir, log)


def partition_logs_by_date(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Partition both raw logs by date in batches, and report each partition's row count, user count and id range."""
    output_dir = output_dir or new_run_folder(spark)

    def ingest_log(log_name: str, target: DatePartitionedLog) -> DataFrame:
        for batch in split_into_arrival_batches(
            read_table(spark, data_dir, log_name), target.id_column, deliveries
        ):
            target.take_in(batch, output_dir)
        return _summarize_stored_days(
            read_table(spark, output_dir, target.table), target
        )

    steps = [
        partial(ingest_log, log_name, target)
        for log_name, targets in _DATED_COPIES.items()
        for target in targets
    ]
    return union_all(run_concurrently(spark, steps))


def _summarize_stored_days(
    df: DataFrame, partitioned_log: DatePartitionedLog
) -> DataFrame:
    day = coalesce(
        col(get_partition_column(partitioned_log.time_column)).cast("string"),
        lit("none"),
    )
    return df.groupBy(
        lit(partitioned_log.time_column).alias("time_column"), day.alias("day")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("uid").alias("users"),
        F.min(partitioned_log.id_column).alias("first_id"),
        F.max(partitioned_log.id_column).alias("last_id"),
    )
