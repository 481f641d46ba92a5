"""Per-user features from the message and automated call log.

Deduplication shuffles on a key that includes the event ID, which also mitigates skew from high-volume users.
Per-user data is then partially aggregated or limited within each partition before the next shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from leadlens.columns import (
    ACTIONS,
    CALL_WINDOWS,
    OUTREACH_WINDOWS,
    PRODUCT_LINES,
    SEQUENCE_LENGTHS,
    SPAN_DAYS,
    SPANS,
)
from leadlens.functions.arrays import literal_map, join_with_spaces
from leadlens.functions.dates import age_in_days, span_name, filter_trailing_days
from leadlens.functions.text import is_single_token
from leadlens.operators.cleaning import drop_missing
from leadlens.operators.ranking import collect_top_n

CONTACT_KEYS = ("uid", "event_type", "product_line")
ANSWERED_CALL = "pick"
CALL_TOKEN_FIELDS = ("keypress", "rule_name", "semantic")

# Maps each item sequence's name prefix to its source event type and log column.
ITEM_SOURCES = {
    "clicked_products": ("click", "product"),
    "sms_sent_products": ("send", "product"),
    "called_products": ("call", "product"),
    "picked_products": ("pick", "product"),
    "outbound_sent_products": ("call_send", "product"),
    "label": ("pick", "intent_label"),
}
ITEM_SEQUENCES = tuple(
    f"{prefix}_{span}"
    for prefix in ITEM_SOURCES
    for span in SPANS
    if f"{prefix}_{span}" in SEQUENCE_LENGTHS
)
CALL_SEQUENCES = tuple(
    f"{field}_{days}" for field in CALL_TOKEN_FIELDS for days in CALL_WINDOWS
)

_CALL_AMOUNTS = ("duration", "interact", "say_count")
_ITEM_COLUMNS = ("event_type", "product", "intent_label")
_ITEM_EVENTS = sorted({event_type for event_type, _ in ITEM_SOURCES.values()})
_ITEM_DAYS = SPAN_DAYS * len({name.rpartition("_")[2] for name in ITEM_SEQUENCES})


def filter_valid_contacts(log_df: DataFrame) -> DataFrame:
    """Keep events that have a user ID, a timestamp, and a known action and product line."""
    is_known = col("event_type").isin(*ACTIONS) & col("product_line").isin(
        *PRODUCT_LINES
    )
    return drop_missing(log_df, ["uid", "event_at"]).filter(is_known)


def count_daily_contacts(log_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Count distinct ``events`` per user, action, product line and ``event_date``."""
    keys = [*CONTACT_KEYS, "event_date", *extra_keys]
    events_df = (
        filter_valid_contacts(log_df)
        .withColumn("event_date", col("event_at").cast("date"))
        .select("event_id", *keys)
    )
    return events_df.distinct().groupBy(*keys).agg(count("*").alias("events"))


def compute_trailing_counts(
    daily_df: DataFrame, as_of: Column, keys: Sequence[str] = CONTACT_KEYS
) -> DataFrame:
    """Aggregate daily event counts into trailing ``n_<window>`` counts and ``days_since`` the last event."""
    age = datediff(as_of, "event_date")
    window_counts = [
        F.sum(when(age < days, col("events")).otherwise(0)).alias(f"n_{days}")
        for days in OUTREACH_WINDOWS
    ]
    return (
        daily_df.filter(age >= 0)
        .groupBy(*keys)
        .agg(*window_counts, F.min(age).alias("days_since"))
    )


def compute_counts_and_recency(log_df: DataFrame, as_of: date) -> DataFrame:
    """Compute trailing counts and recency per user, action and product line."""
    history_df = filter_trailing_days(filter_valid_contacts(log_df), "event_at", as_of)
    events_df = history_df.select(
        "event_id", *CONTACT_KEYS, col("event_at").cast("date").alias("event_date")
    ).distinct()
    return compute_trailing_counts(events_df.withColumn("events", lit(1)), lit(as_of))


def compute_point_in_time_counts(
    log_df: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute counts and recency for several dates in one pass, using only the rows received by each date.

    See :func:`compute_counts_and_recency`.
    """
    max_date = max(as_of_dates)
    history_df = filter_trailing_days(
        filter_trailing_days(log_df, "event_at", max_date), "received_at", max_date
    )
    known_on = greatest("event_at", "received_at").cast("date")
    daily_df = count_daily_contacts(
        history_df.withColumn("known_on", known_on), "known_on"
    )
    exploded_df = daily_df.withColumn("as_of", explode(lit(sorted(set(as_of_dates)))))
    return compute_trailing_counts(
        exploded_df.filter(col("known_on") <= col("as_of")),
        col("as_of"),
        ["as_of", *CONTACT_KEYS],
    )


def compact_daily_counts(daily_df: DataFrame, as_of: date) -> DataFrame:
    """Sum daily counts per key, collapsing dates older than the longest window into the latest such date."""
    date_in_window = when(
        datediff(lit(as_of), "event_date") < max(OUTREACH_WINDOWS), col("event_date")
    )
    grouped = daily_df.groupBy(*CONTACT_KEYS, date_in_window.alias("day_in_reach"))
    return grouped.agg(
        F.max("event_date").alias("event_date"), F.sum("events").alias("events")
    ).drop("day_in_reach")


def get_recent_calls_and_items(log_df: DataFrame, as_of: date) -> DataFrame:
    """Return the deduplicated events used by call and item features, with ``age`` and all required columns."""
    is_recent_item = col("event_type").isin(_ITEM_EVENTS) & (
        age_in_days(col("event_at"), as_of) < _ITEM_DAYS
    )
    relevant_df = log_df.filter(is_recent_item | (col("event_type") == ANSWERED_CALL))
    columns = [*_CALL_AMOUNTS, "hangup", *CALL_TOKEN_FIELDS, *_ITEM_COLUMNS]
    return _get_recent_events(relevant_df, as_of, max(CALL_WINDOWS), columns)


def filter_answered_calls(events_df: DataFrame) -> DataFrame:
    """Keep only answered call events."""
    return events_df.filter(col("event_type") == ANSWERED_CALL)


def compute_call_totals(log_df: DataFrame, as_of: date) -> DataFrame:
    """Sum the duration, interactions, utterances and hang-ups of answered calls per user and trailing window."""
    return aggregate_call_totals(
        _get_recent_calls(log_df, as_of, [*_CALL_AMOUNTS, "hangup"])
    )


def aggregate_call_totals(calls_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated recent calls with an ``age`` column. See :func:`compute_call_totals`."""
    measures = {
        "calls": lit(1),
        **{name: greatest(name, lit(0)) for name in _CALL_AMOUNTS},
        **{
            f"hangup_{code}": col("hangup").eqNullSafe(code).cast("int")
            for code in (1, 2)
        },
    }
    per_user_df = calls_df.groupBy("uid").agg(_sum_by_window(measures))
    totals_df = per_user_df.select("uid", inline("windows")).filter(col("calls") > 0)
    return totals_df.withColumn("hangup_1_prob", col("hangup_1") / col("calls"))


def compute_call_tokens(log_df: DataFrame, as_of: date) -> DataFrame:
    """Collect the latest keypress, dialogue rule and semantic tokens of answered calls per user and trailing window."""
    return aggregate_call_tokens(_get_recent_calls(log_df, as_of, CALL_TOKEN_FIELDS))


def aggregate_call_tokens(calls_df: DataFrame) -> DataFrame:
    """Collect tokens from deduplicated recent calls. See :func:`compute_call_tokens`.

    The windows are nested, so each one is a slice of the same token list.
    """
    keys = ["uid", "field"]
    tokens_df = calls_df.unpivot(
        ["uid", "age", "event_at", "event_id"], CALL_TOKEN_FIELDS, "field", "token"
    )
    tokens_df = tokens_df.filter(is_single_token(col("token")))
    counts_df = tokens_df.groupBy(*keys).agg(_sum_by_window({"token_count": lit(1)}))
    windows_df = (
        _collect_latest_tokens(tokens_df, keys, CALL_SEQUENCES)
        .join(counts_df, keys)
        .select(*keys, "items", inline("windows"))
    )
    length = least(
        "token_count",
        _encoded_length(concat_ws("_", "field", "window_days"), CALL_SEQUENCES),
    )
    return windows_df.filter(col("token_count") > 0).select(
        *keys,
        "window_days",
        join_with_spaces(F.slice("items.token", 1, length.cast("int"))).alias("tokens"),
        "token_count",
    )


def compute_item_sequences(log_df: DataFrame, as_of: date) -> DataFrame:
    """Collect the latest products or intent labels per user and ``sequence_name``, with ages aligned by position."""
    item_events_df = log_df.filter(col("event_type").isin(_ITEM_EVENTS))
    return aggregate_item_sequences(
        _get_recent_events(item_events_df, as_of, _ITEM_DAYS, _ITEM_COLUMNS)
    )


def aggregate_item_sequences(events_df: DataFrame) -> DataFrame:
    """Build sequences from deduplicated recent events with an ``age`` column. See :func:`compute_item_sequences`."""
    token_structs = [
        struct(
            lit(prefix).alias("stem"),
            when(col("event_type") == event_type, col(source_col)).alias("token"),
        )
        for prefix, (event_type, source_col) in ITEM_SOURCES.items()
    ]
    tokens_df = (
        events_df.select(
            "uid", "event_at", "event_id", "age", inline(array(*token_structs))
        )
        .withColumn("sequence_name", concat_ws("_", "stem", span_name(col("age"))))
        .filter(
            is_single_token(col("token")) & col("sequence_name").isin(*ITEM_SEQUENCES)
        )
    )
    keys = ["uid", "sequence_name"]
    length = _encoded_length(col("sequence_name"), ITEM_SEQUENCES)
    return _collect_latest_tokens(tokens_df, keys, ITEM_SEQUENCES).select(
        *keys,
        join_with_spaces(F.slice("items.token", 1, length)).alias("tokens"),
        join_with_spaces(F.slice("items.age", 1, length)).alias("ages"),
    )


def _get_recent_events(
    log_df: DataFrame, as_of: date, lookback_days: int, columns: Sequence[str]
) -> DataFrame:
    recent_df = filter_trailing_days(
        drop_missing(log_df, ["uid"]), "event_at", as_of, lookback_days
    )
    events_df = recent_df.select("event_id", "uid", "event_at", *columns).distinct()
    return events_df.withColumn("age", age_in_days(col("event_at"), as_of))


def _get_recent_calls(
    log_df: DataFrame, as_of: date, columns: Sequence[str]
) -> DataFrame:
    return _get_recent_events(
        filter_answered_calls(log_df), as_of, max(CALL_WINDOWS), columns
    )


def _sum_by_window(measures: Mapping[str, Column]) -> Column:
    """Build the ``windows`` aggregate: one struct per call window with ``window_days`` and each measure's sum."""

    def build_window_struct(days: int) -> Column:
        sums = [
            F.sum(when(col("age") < days, measure)).alias(name)
            for name, measure in measures.items()
        ]
        return struct(lit(days).alias("window_days"), *sums)

    return array(*map(build_window_struct, CALL_WINDOWS)).alias("windows")


def _collect_latest_tokens(
    tokens_df: DataFrame, keys: Sequence[str], sequence_names: Sequence[str]
) -> DataFrame:
    """Collect the latest tokens and their ages per group, up to the length of the longest named sequence."""
    max_length = max(SEQUENCE_LENGTHS[name] for name in sequence_names)
    return collect_top_n(
        tokens_df,
        keys,
        [desc("event_at"), desc("event_id")],
        ["token", "age"],
        max_length,
    )


def _encoded_length(sequence_name: Column, sequence_names: Sequence[str]) -> Column:
    """Look up the model input length, in tokens, of the named sequence."""
    return literal_map(
        {name: SEQUENCE_LENGTHS[name] for name in sequence_names}, "int"
    )[sequence_name]
