"""Skew-resistant ranking and running totals. No operator requires a whole group to fit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from leadlens.functions.arrays import quoted
from leadlens.runtime import cut_lineage

_BLOCK_BITS = 16


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value`` per group. Requires non-null ``keys`` and a unique sort order.

    The sorted rows are split into blocks of at most 65,536 rows. Each block is summed independently, so the
    group-wide window processes only one subtotal per group and block.
    """
    block_id = shiftright(monotonically_increasing_id(), _BLOCK_BITS)
    # Range partitioning samples its boundaries, so both consumers must read the same materialized blocks.
    blocks_df = cut_lineage(
        df.orderBy(*keys, *order_by).withColumns({"_block": block_id, "_value": value})
    )
    subtotals_df = blocks_df.groupBy(*keys, "_block").agg(
        F.sum("_value").alias("_subtotal")
    )
    running_subtotal = F.sum("_subtotal").over(
        Window.partitionBy(*keys).orderBy("_block")
    )
    offsets_df = subtotals_df.select(
        *keys, "_block", (running_subtotal - col("_subtotal")).alias("_offset")
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks_df.join(offsets_df, [*keys, "_block"])
        .withColumn(output_col, col("_offset") + F.sum("_value").over(block_window))
        .drop("_block", "_value", "_offset")
    )


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group, like ``row_number`` but with each group distributed across tasks."""
    return add_running_total(df, keys, order_by, lit(1), output_col)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    The constant limit lets Spark apply the per-group limit in each partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def collect_top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    fields: Sequence[str],
    limit: int,
) -> DataFrame:
    """Collect the ``fields`` of each group's :func:`top_n_per_group` rows into an ordered ``items`` array."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    items = collect_list(struct(*fields)).over(window)
    collected_df = top_n_per_group(df, keys, order_by, limit).withColumn("items", items)
    return collected_df.filter(col("place") == 1).select(*keys, "items")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the last row per key by ``order_by`` (nulls sort first), using partial aggregation before the shuffle.

    Columns named in ``totals`` are instead aggregated over all rows for the key.
    """
    value_cols = [
        quoted(name) for name in df.columns if name not in keys and name not in totals
    ]
    latest_row = max_by(F.expr(f"struct({', '.join(value_cols)})"), struct(*order_by))
    latest_df = df.groupBy(*keys).agg(
        latest_row.alias("_latest"),
        *(expr.alias(name) for name, expr in totals.items()),
    )
    return latest_df.select(*keys, "_latest.*", *totals)
