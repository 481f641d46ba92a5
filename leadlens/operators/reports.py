"""Daily user counts and data for stacked bar charts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from leadlens.functions.arrays import quoted
from leadlens.functions.numbers import format_percent


def count_new_and_returning_users(
    activity_df: DataFrame, user_col: str, date_col: str
) -> DataFrame:
    """Count distinct first-time (``new``) and returning (``old``) users per day."""
    active_df = activity_df.select(user_col, date_col).distinct()
    # The count stops the optimizer from removing the distinct in this branch, so both branches share one scan.
    first_seen_df = active_df.groupBy(user_col).agg(
        F.min(date_col).alias(date_col), least(count("*"), lit(1)).alias("new")
    )
    deltas_df = active_df.select(
        date_col, lit(0).alias("new"), lit(1).alias("old")
    ).unionByName(first_seen_df.select(date_col, "new", (-col("new")).alias("old")))
    return deltas_df.groupBy(date_col).agg(
        F.sum("new").alias("new"), F.sum("old").alias("old")
    )


def pivot_daily_users(
    activity_df: DataFrame,
    user_col: str,
    date_col: str,
    pivot_col: str,
    values: Sequence[str],
) -> DataFrame:
    """Pivot daily distinct user counts into one column per ``pivot_col`` value, with null where there are no users."""
    active_df = (
        activity_df.filter(col(pivot_col).isin(*values))
        .select(user_col, date_col, pivot_col)
        .distinct()
    )
    return active_df.groupBy(date_col).agg(
        *(F.sum(when(col(pivot_col) == value, 1)).alias(value) for value in values)
    )


def _stack_bounds(segment_cols: Sequence[str]) -> list[tuple[Column, Column]]:
    """Return the (bottom, top) bounds of each segment in stacking order, treating nulls as zero."""
    heights = (zeroifnull(quoted(name)) for name in segment_cols)
    return list(pairwise(accumulate(heights, initial=lit(0).cast("bigint"))))


def build_stacked_series(
    df: DataFrame, key: str, series_names: Mapping[str, str], value_col: str
) -> DataFrame:
    """Return one row per key and series with its ``stack_bottom`` and ``stack_top``.

    ``series_names`` maps column names to display names.
    """
    segments = [
        struct(
            lit(name).alias("series"),
            col(quoted(column)).alias(value_col),
            bottom.alias("stack_bottom"),
            top.alias("stack_top"),
        )
        for (column, name), (bottom, top) in zip(
            series_names.items(), _stack_bounds(list(series_names))
        )
    ]
    return df.select(key, inline(array(*segments)))


def add_composition_columns(df: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    """Add the stack ``total`` and each segment's percentage, label and midpoint for positioning the label."""
    bounds = dict(zip(segment_cols, _stack_bounds(segment_cols)))
    total = bounds[segment_cols[-1]][1]
    return df.withColumns(
        {
            "total": total,
            **{
                f"{name}_pct": try_divide(100.0 * col(quoted(name)), total)
                for name in segment_cols
            },
            **{
                f"{name}_label": format_percent(col(quoted(name)), total)
                for name in segment_cols
            },
            **{
                f"{name}_mid": (bottom + top) / 2
                for name, (bottom, top) in bounds.items()
            },
        }
    )
