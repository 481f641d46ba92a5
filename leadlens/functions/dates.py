"""Date expressions. Features are always computed as of a given date, never from the system clock."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    dayofmonth,
    floor,
    lit,
    try_make_timestamp_ntz,
    when,
)

from leadlens.columns import SPAN_DAYS, SPANS
from leadlens.functions.arrays import item_at


def age_in_days(timestamp: Column, as_of: date) -> Column:
    """Return the number of days from the timestamp's date to ``as_of``; negative for later dates."""
    return datediff(lit(as_of), timestamp.cast("date"))


def in_trailing_days(timestamp: Column, as_of: date, days: int | None = None) -> Column:
    """Check whether the timestamp is 0 to ``days - 1`` days old, or on or before ``as_of`` if ``days`` is None."""
    end = as_of + timedelta(days=1)
    before_end = timestamp < lit(end).cast("timestamp_ntz")
    if days is None:
        return before_end
    return before_end & (
        timestamp >= lit(end - timedelta(days=days)).cast("timestamp_ntz")
    )


def get_partition_column(time_column: str) -> str:
    """Return the name of a stored log's date partition column, e.g. ``visited_on`` for ``visited_at``."""
    return time_column.removesuffix("_at") + "_on"


def filter_trailing_days(
    df: DataFrame, time_column: str, as_of: date, days: int | None = None
) -> DataFrame:
    """Filter to rows whose timestamp satisfies :func:`in_trailing_days`.

    Spark does not push ``timestamp_ntz`` predicates down to Parquet. If ``df`` has the date partition column (see
    :func:`get_partition_column`), the filter uses it instead, so partition pruning skips the files of other dates.
    """
    if get_partition_column(time_column) not in df.columns:
        return df.filter(in_trailing_days(col(time_column), as_of, days))
    day = col(get_partition_column(time_column)).cast("date")
    return df.filter(
        day <= as_of
        if days is None
        else day.between(as_of - timedelta(days=days - 1), as_of)
    )


def span_name(age: Column) -> Column:
    """Return the ten-day bucket, e.g. ``0009``, for a non-negative age in days."""
    return item_at(SPANS, floor(age / SPAN_DAYS).cast("int"))


def parse_compact_date(value: Column) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` number as a date, returning null if it is invalid."""
    number = value.try_cast("int")
    year = (number / 10000).cast("int")
    month = (number / 100).cast("int") % 100
    day = number % 100
    midnight = try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
    return when(number.between(10_000_000, 99_999_999), midnight.cast("date"))


def compact_date(day: Column) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer."""
    return F.year(day) * 10000 + F.month(day) * 100 + dayofmonth(day)
