"""Streaming aggregates and model features from the outreach and visit feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    transform,
    try_divide,
    when,
)

from leadlens.functions.arrays import join_with_spaces
from leadlens.operators.cleaning import drop_missing
from leadlens.operators.outreach import filter_valid_contacts
from leadlens.operators.ranking import collect_top_n
from leadlens.operators.visits import HOST_SEQUENCE_LENGTH, with_host_tokens
from leadlens.sources import schemas
from leadlens.sources.store import Store
from leadlens.streaming.feeds import (
    Feed,
    deduplicate_stream,
    upsert_stream,
    aggregate_with_new_flag,
)

_CONTACT_DAY = ("event_date", "event_type", "product_line")


def stream_outreach_daily_counts(
    spark: SparkSession, feed: Feed, output_dir: str
) -> DataFrame:
    """Maintain event and distinct user counts per day, event type and product line."""
    events = filter_valid_contacts(feed.read(spark, schemas.OUTREACH_LOG)).withColumn(
        "event_date", col("event_at").cast("date")
    )
    # Split each event into an event ID row and a user ID row, so one deduplication serves both counts.
    stacked_ids = stack(lit(2), "event_id", lit(None), lit(None), "uid").alias(
        "event_id", "uid"
    )
    increments = deduplicate_stream(events.select(*_CONTACT_DAY, stacked_ids)).select(
        *_CONTACT_DAY,
        isnotnull("event_id").cast("int").alias("event_count"),
        isnotnull("uid").cast("int").alias("users"),
    )
    upsert_stream(
        _count_store(spark, output_dir),
        increments,
        feed,
        lambda batch: {"counts": batch},
    )
    return current_outreach_daily_counts(spark, output_dir)


def current_outreach_daily_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the counts maintained by ``stream_outreach_daily_counts``."""
    return _count_store(spark, output_dir).read("counts")


def _count_store(spark: SparkSession, output_dir: str) -> Store:
    return Store(
        spark, f"{output_dir}/outreach_daily_counts", {"counts": _merge_daily_counts}
    )


def _merge_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_CONTACT_DAY).agg(
        F.sum("event_count").alias("event_count"), F.sum("users").alias("users")
    )


def stream_new_old_users(spark: SparkSession, feed: Feed, output_dir: str) -> DataFrame:
    """Maintain daily new and returning user counts. Late data can move a user's first visit date earlier.

    Each user's active days are kept in streaming state, so a batch does not need to rescan the visit history.
    """
    visits = drop_missing(feed.read(spark, schemas.HOST_VISITS), ["uid", "visited_at"])
    # Key each visit twice: by its date to detect new active days, and by null to collect all of the user's days.
    day = col("visited_at").cast("date")
    keyed = visits.select(
        "uid", day.alias("day"), explode(array(day, lit(None))).alias("visit_date")
    )
    all_days = collect_set(when(isnull("visit_date"), col("day")))
    updates = aggregate_with_new_flag(
        keyed, ["uid", "visit_date"], days=all_days
    ).filter("is_new OR visit_date IS NULL")

    def build_changes(batch: DataFrame) -> dict[str, DataFrame]:
        """Count users as returning on each new active day, then correct their previous and current first days."""
        users = batch.groupBy("uid").agg(
            collect_list("visit_date").alias("fresh"),
            flatten(collect_list("days")).alias("days"),
        )
        previous_first_day = array_min(array_except("days", "fresh"))
        first_day = array_min("days")
        deltas = concat(
            transform(
                "fresh", lambda new_day: _user_count_delta(new_day, new=0, old=1)
            ),
            array(
                _user_count_delta(previous_first_day, new=-1, old=1),
                _user_count_delta(first_day, new=1, old=-1),
            ),
        )
        return {
            "report": _merge_user_counts(
                drop_missing(users.select(inline(deltas)), ["visit_date"])
            )
        }

    upsert_stream(_report_store(spark, output_dir), updates, feed, build_changes)
    return current_new_old_users(spark, output_dir)


def current_new_old_users(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the report maintained by ``stream_new_old_users``."""
    return _report_store(spark, output_dir).read("report")


def _report_store(spark: SparkSession, output_dir: str) -> Store:
    return Store(spark, f"{output_dir}/new_old_users", {"report": _merge_user_counts})


def _user_count_delta(day: Column, new: int, old: int) -> Column:
    return struct(
        day.alias("visit_date"),
        lit(new).alias("new_users"),
        lit(old).alias("old_users"),
    )


def _merge_user_counts(counts: DataFrame) -> DataFrame:
    new, old = F.sum("new_users"), F.sum("old_users")
    return counts.groupBy("visit_date").agg(
        new.alias("new_users"),
        old.alias("old_users"),
        try_divide(100.0 * new, new + old).alias("new_pct"),
    )


def stream_recent_hosts(spark: SparkSession, feed: Feed, output_dir: str) -> DataFrame:
    """Maintain each user's ten most recently visited hosts. Only those ten are stored."""
    visits = with_host_tokens(
        drop_missing(feed.read(spark, schemas.HOST_VISITS), ["uid", "visited_at"])
    )
    hosts = visits.select("uid", array(struct("host", "visited_at")).alias("recent"))
    upsert_stream(
        _host_store(spark, output_dir), hosts, feed, lambda batch: {"users": batch}
    )
    return current_recent_hosts(spark, output_dir)


def current_recent_hosts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the hosts maintained by ``stream_recent_hosts``."""
    users = _host_store(spark, output_dir).read("users")
    return users.select(
        "uid",
        join_with_spaces(col("recent.host")).alias("hosts"),
        col("recent.visited_at")[0].alias("last_visited_at"),
    )


def _host_store(spark: SparkSession, output_dir: str) -> Store:
    return Store(spark, f"{output_dir}/recent_hosts", {"users": _merge_recent_hosts})


def _merge_recent_hosts(users: DataFrame) -> DataFrame:
    visits = users.select("uid", inline("recent"))
    latest_visits = visits.groupBy("uid", "host").agg(
        F.max("visited_at").alias("visited_at")
    )
    order = [desc("visited_at"), "host"]
    fields = ["host", "visited_at"]
    return collect_top_n(
        latest_visits, ["uid"], order, fields, HOST_SEQUENCE_LENGTH
    ).withColumnRenamed("items", "recent")
