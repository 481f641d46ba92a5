"""Per-user features and traffic summaries from the web visit log.

Deduplication shuffles on a key that includes the visit id, which also avoids skew from high-traffic users or hosts.
Per-user data is then partially aggregated or truncated within each task before the next shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    sort_array,
    sqrt,
    try_divide,
    xxhash64,
    zeroifnull,
)

from leadlens.columns import (
    ALL_SITES,
    INSURANCE_WINDOWS,
    SEQUENCE_LENGTHS,
    SITE_CATEGORIES,
    SPAN_DAYS,
    SPANS,
    VISIT_WINDOWS,
)
from leadlens.functions.arrays import literal_array, join_with_spaces
from leadlens.functions.dates import age_in_days, span_name, filter_trailing_days
from leadlens.functions.text import is_single_token
from leadlens.operators.cleaning import drop_missing
from leadlens.operators.ranking import collect_top_n
from leadlens.runtime import task_group_key

RECENT_DAYS = SPAN_DAYS * len(SPANS)
HOST_SEQUENCE_LENGTH = SEQUENCE_LENGTHS["host_0009"]
INSURANCE_CATEGORY = "ins"


def filter_user_visits(visits: DataFrame, as_of: date, days: int) -> DataFrame:
    """Filter to visits with a ``uid`` in the trailing ``days`` and add their ``age``. Does not deduplicate."""
    recent_visits = filter_trailing_days(
        drop_missing(visits, ["uid"]), "visited_at", as_of, days
    )
    return recent_visits.withColumn("age", age_in_days(col("visited_at"), as_of))


def get_recent_visits(
    visits: DataFrame, as_of: date, columns: Sequence[str]
) -> DataFrame:
    """Return deduplicated visits from the last ``RECENT_DAYS`` days, with ``uid``, ``age`` and the given columns."""
    recent_visits = filter_user_visits(visits, as_of, RECENT_DAYS).select(
        "visit_id", "uid", "age", *columns
    )
    return recent_visits.distinct().drop("visit_id")


def with_host_tokens(visits: DataFrame) -> DataFrame:
    """Filter to visits whose host is a valid sequence token, and lowercase the host."""
    return visits.filter(is_single_token(col("host"))).withColumn("host", lower("host"))


def count_visits_by_span(recent_visits: DataFrame) -> DataFrame:
    """Count ``visits`` and ``totals`` by span per user and category (plus ``all``) from :func:`get_recent_visits`."""
    events = recent_visits.select(
        "uid",
        array_position(literal_array(SITE_CATEGORIES), col("category"))
        .cast("int")
        .alias("category_no"),
        floor(col("age") / SPAN_DAYS).cast("int").alias("span_no"),
    )

    def count_per_span(condition: Column) -> Column:
        return array(
            *(
                count_if(condition & (col("span_no") == span))
                for span in range(len(SPANS))
            )
        )

    conditions = [
        lit(True),
        *(col("category_no") == index + 1 for index in range(len(SITE_CATEGORIES))),
    ]
    user_counts = events.groupBy("uid").agg(
        array(*map(count_per_span, conditions)).alias("visits")
    )
    categories = literal_array([ALL_SITES, *SITE_CATEGORIES]).alias("category")
    return user_counts.select(
        "uid",
        inline(arrays_zip(categories, "visits")),
        col("visits")[0].alias("totals"),
    )


def share_columns() -> dict[str, Column]:
    """Build visit count (``fre_<window>``) and share (``rate_<window>``) columns over :func:`count_visits_by_span`."""
    visits = list(accumulate(_span_columns("visits")))
    totals = list(accumulate(_span_columns("totals")))
    return {
        **{f"fre_{days}": count for days, count in zip(VISIT_WINDOWS, visits)},
        **{
            f"rate_{days}": try_divide(*pair)
            for days, *pair in zip(VISIT_WINDOWS, visits, totals)
        },
    }


def dispersion_columns() -> dict[str, Column]:
    """Build mean, sample stddev and coefficient of variation columns for per-span visit counts and shares.

    The expressions apply to the output of :func:`count_visits_by_span`.
    """
    visits = [count.cast("double") for count in _span_columns("visits")]
    shares = [
        zeroifnull(try_divide(*pair)) for pair in zip(visits, _span_columns("totals"))
    ]
    columns = {}
    for prefix, values in (("fre", visits), ("rate", shares)):
        mean = sum(values) / len(values)
        # Use pairwise differences so that equal values have a standard deviation of exactly 0.
        sum_squared_diffs = sum((x - y) * (x - y) for x, y in combinations(values, 2))
        stddev = sqrt(sum_squared_diffs / (len(values) * (len(values) - 1)))
        columns |= {
            f"{prefix}_avg": mean,
            f"{prefix}_sd": stddev,
            f"{prefix}_cv": try_divide(stddev, mean),
        }
    return columns


def compute_category_shares(visits: DataFrame, as_of: date) -> DataFrame:
    """Compute trailing-window visit counts per user and site category, and their share of the user's visits."""
    counts = count_visits_by_span(get_recent_visits(visits, as_of, ["category"]))
    return counts.withColumns(share_columns()).drop("visits", "totals")


def compute_activity_dispersion(visits: DataFrame, as_of: date) -> DataFrame:
    """Compute the dispersion of visit counts and shares across spans, per user and site category."""
    counts = count_visits_by_span(get_recent_visits(visits, as_of, ["category"]))
    return counts.withColumns(dispersion_columns()).drop("visits", "totals")


def build_span_sequences(
    visits: DataFrame, as_of: date, max_length: int = HOST_SEQUENCE_LENGTH
) -> DataFrame:
    """Build position-aligned sequences of the latest (host, age) pairs and their visit counts, per user and span."""
    return aggregate_host_sequences(
        get_recent_visits(visits, as_of, ["host"]), max_length
    )


def aggregate_host_sequences(
    recent_visits: DataFrame, max_length: int = HOST_SEQUENCE_LENGTH
) -> DataFrame:
    """Aggregate :func:`get_recent_visits` output into the sequences described in :func:`build_span_sequences`."""
    events = with_host_tokens(recent_visits)
    entries = (
        events.groupBy("uid", "host", "age")
        .count()
        .withColumn("span", span_name(col("age")))
    )
    # Both branches use the same filters and columns so that Spark reuses one scan and its shuffles.
    keys = ["uid", "span"]
    entries = drop_missing(entries, keys)
    latest_entries = collect_top_n(
        entries, keys, ["age", "host"], ["host", "age", "count"], max_length
    )
    entry_counts = entries.groupBy(*keys).agg(
        count_if(col("count") > 0).alias("entries")
    )
    # An outer join lets Spark eliminate the join entirely if the caller does not read the entry count.
    return latest_entries.join(entry_counts, keys, "left").select(
        *keys,
        join_with_spaces(col("items.host")).alias("hosts"),
        join_with_spaces(col("items.age")).alias("ages"),
        join_with_spaces(col("items.count")).alias("frequencies"),
        "entries",
    )


def collect_host_sets(
    visits: DataFrame,
    as_of: date,
    category: str = INSURANCE_CATEGORY,
    windows: Sequence[int] = INSURANCE_WINDOWS,
) -> DataFrame:
    """Collect the sorted distinct hosts in one site category, per user and trailing window.

    Visits are first reduced to one row per user and host, so each group is no larger than its output row.
    """
    events = with_host_tokens(
        filter_user_visits(
            visits.filter(col("category") == category), as_of, max(windows)
        )
    )
    last_seen = events.groupBy("uid", "host").agg(F.min("age").alias("age"))
    return (
        _explode_windows(last_seen, windows)
        .groupBy("uid", "window_days")
        .agg(
            join_with_spaces(sort_array(collect_list("host"))).alias("hosts"),
            F.count("*").alias("host_count"),
        )
    )


def estimate_active_users(
    visits: DataFrame, as_of: date, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct users per province, site category and trailing window, with about 1% error by default.

    Each visit is added only to its span's HyperLogLog sketch; those sketches are then unioned for each window.
    """
    keys = ["province_code", "category"]
    recent_visits = filter_user_visits(
        drop_missing(visits, keys), as_of, max(VISIT_WINDOWS)
    )
    # Hash the uid first because the sketch ignores empty strings.
    sketches = recent_visits.groupBy(*keys, span_name(col("age"))).agg(
        F.min("age").alias("age"),
        hll_sketch_agg(xxhash64("uid"), precision_bits).alias("sketch"),
    )
    user_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        _explode_windows(sketches, VISIT_WINDOWS)
        .groupBy(*keys, "window_days")
        .agg(user_count.alias("users"))
    )


def estimate_frequent_hosts(visits: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all hosts with at least ``min_share`` of the rows, and none below half that share, in a single pass.

    Each task keeps a fixed-size frequent-items sketch, so the long tail of hosts is never shuffled.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(20 / min_share)
    hosts = visits.filter(col("host") != "").select(lower("host").alias("host"))
    sketches = hosts.groupBy(task_group_key()).agg(
        expr(f"approx_top_k_accumulate(host, {max_tracked}) AS sketch"),
        F.count("*").alias("rows"),
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    top_hosts = sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k}) AS head"
        ),
        F.sum("rows").alias("total_visits"),
    )
    estimates = top_hosts.select(inline("head").alias("host", "visits"), "total_visits")
    return estimates.filter(col("visits") >= 0.75 * min_share * col("total_visits"))


def _span_columns(column: str) -> list[Column]:
    return [col(column)[span] for span in range(len(SPANS))]


def _explode_windows(df: DataFrame, windows: Sequence[int]) -> DataFrame:
    exploded = df.withColumn("window_days", explode(literal_array(windows, "int")))
    return exploded.filter(col("age") < col("window_days"))
