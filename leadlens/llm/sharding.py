"""Hilbert curve sharding over multiple metadata columns.

Rows that are close on the curve are close in every column, so each shard, file and row group has a small bounding
box. A filter on any of the columns can then skip most of them using min/max statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    nanvl,
    sequence,
    shiftright,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType

from leadlens.functions.arrays import literal_array, quoted
from leadlens.llm.expressions import count_below, let
from leadlens.runtime import cut_lineage


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int = 16,
    ties: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the zero-based position within the shard, to every row.

    Each of the ``dimensions`` is split at its exact quantiles into ``2**bits`` bins. Numbers are ordered by value and
    other types as strings, with nulls in the lowest bin. Rows are sorted by curve index and then by the tiebreaker
    columns ``ties``, which also spread a skewed cell across tasks. They are then split into contiguous shards whose
    sizes differ by at most one.

    No rows are dropped: duplicates and rows with nulls get their own slots, and empty input gives empty output. All
    columns are preserved, except that the three output columns replace any with the same names.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) < 64 or bits > 16:
        raise ValueError(
            "there must be a shard, at most 16 bits per dimension, and 1 to 63 bits in all"
        )
    sort_cols = [_to_sortable_column(df, name) for name in dimensions]
    tiebreaker = struct(*map(quoted, ties)).alias("tie")
    coordinates = [
        count_below(literal_array(boundaries, dtype), len(boundaries), column)
        for (column, dtype), boundaries in zip(
            sort_cols, _compute_quantiles(df, sort_cols, tiebreaker, 1 << bits)
        )
    ]
    data_cols = [
        quoted(name)
        for name in df.columns
        if name.lower() not in ("curve_index", "shard", "slot")
    ]
    indexed = df.select(
        struct(*data_cols).alias("row"),
        hilbert_index(coordinates, bits).alias("curve_index"),
        tiebreaker,
    )
    ranked, n_rows = _with_position(indexed, ["curve_index", "tie"])
    shard = expr(f"position * {n_shards} DIV {max(n_rows, 1)}")
    slot = expr(f"position - (shard * {n_rows} + {n_shards - 1}) DIV {n_shards}")
    return ranked.withColumn("shard", shard).select(
        "row.*", "curve_index", col("shard").cast("int"), slot.alias("slot")
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of :func:`assign_hilbert_shards` to a new directory, in curve order under ``shard=N``.

    The rows are already range-partitioned along the curve, so many tasks can write one shard without a shuffle.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point with coordinates below ``2**bits`` (Skilling 2004)."""
    # One step per bit of each axis, most significant bit first.
    steps = literal_array(
        [
            {"bit": 1 << level, "axis": axis}
            for level in reversed(range(bits))
            for axis in range(len(coordinates))
        ],
        "struct<bit: int, axis: int>",
    )

    def is_bit_set(point: Column, step: Column) -> Column:
        return point[step["axis"]].bitwiseAND(step["bit"]) != 0

    def reorient(point: Column, step: Column) -> Column:
        """Invert the low bits of the first axis, or swap them with those of the step's axis."""
        low_mask = step["bit"] - 1
        swap_mask = point[0].bitwiseXOR(point[step["axis"]]).bitwiseAND(low_mask)

        def build_xor_mask(axis: Column) -> Column:
            invert_mask = when(
                is_bit_set(point, step), when(axis == 0, low_mask).otherwise(0)
            )
            return invert_mask.when(
                (axis == 0) | (axis == step["axis"]), swap_mask
            ).otherwise(0)

        return transform(
            point, lambda value, axis: value.bitwiseXOR(build_xor_mask(axis))
        )

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return index * 2 + index.bitwiseAND(1).bitwiseXOR(
                is_bit_set(point, step).cast("long")
            )

        return aggregate(steps, lit(0).cast("long"), append_bit)

    return let(
        aggregate(steps, array(*coordinates).cast("array<int>"), reorient),
        decode_gray_code,
    )


def _to_sortable_column(df: DataFrame, name: str) -> tuple[Column, str]:
    if isinstance(df.schema[name].dataType, NumericType):
        return nanvl(col(quoted(name)).cast("double"), lit(None)), "double"
    return col(quoted(name)).cast("string"), "string"


def _compute_quantiles(
    df: DataFrame,
    sort_cols: Sequence[tuple[Column, str]],
    tiebreaker: Column,
    n_bins: int,
) -> list[list]:
    """Return each dimension's upper bin boundaries (fewer than ``n_bins``), using one sort for all dimensions."""

    def build_entry(axis: int, column: Column, dtype: str) -> Column:
        fields = [
            (column if dtype == name else lit(None).cast(name)).alias(name)
            for name in ("double", "string")
        ]
        return struct(lit(axis).alias("axis"), *fields)

    entries = df.select(
        inline(
            array(
                *[
                    build_entry(axis, *sort_col)
                    for axis, sort_col in enumerate(sort_cols)
                ]
            )
        ),
        tiebreaker,
    )
    ranked, n_entries = _with_position(entries, ["axis", "double", "string", "tie"])
    n_rows = max(n_entries // len(sort_cols), 1)
    rank = f"position % {n_rows}"
    first_bin = expr(f"{rank} * {n_bins} DIV {n_rows} + 1")
    last_bin = expr(f"({rank} + 1) * {n_bins} DIV {n_rows}")
    boundaries = ranked.filter(first_bin <= last_bin).withColumn(
        "cell", explode(sequence(first_bin, last_bin))
    )
    boundary_rows = sorted(
        boundaries.filter(col("cell") < n_bins).drop("tie").collect(),
        key=lambda row: row.cell,
    )
    return [
        [
            row[dtype]
            for row in boundary_rows
            if row.axis == axis and row[dtype] is not None
        ]
        for axis, (_, dtype) in enumerate(sort_cols)
    ]


def _with_position(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a zero-based global ``position`` in the given sort order, and return the result with its row count.

    Each task numbers its own range partition. Only the partition sizes, one row per task, move to a single partition.
    """
    # monotonically_increasing_id stores the row number in the low 33 bits and the partition id in the bits above.
    numbered = df.orderBy(*order_by).withColumn("serial", monotonically_increasing_id())
    partitioned = cut_lineage(numbered).withColumn("range", shiftright("serial", 33))
    partition_sizes = cut_lineage(partitioned.groupBy("range").count())
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    partition_offsets = partition_sizes.select("range", offset.alias("range_start"))
    position = col("range_start") + col("serial").bitwiseAND((1 << 33) - 1)
    ranked = partitioned.join(broadcast(partition_offsets), "range").select(
        *df.columns, position.alias("position")
    )
    return ranked, partition_sizes.agg(F.sum("count")).first()[0] or 0
