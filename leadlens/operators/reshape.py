"""DataFrame reshaping helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, posexplode

from leadlens.functions.arrays import column_array, item_at, literal_array


def melt(
    df: DataFrame,
    value_cols: Sequence[str],
    value_type: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``value_cols`` to long format, returning ``id_cols``, ``column_no``, ``value`` and ``column_name``.

    Unlike ``unpivot``, this uses a single expression regardless of the number of columns.
    """
    melted_df = df.select(
        *id_cols,
        posexplode(column_array(value_cols, value_type)).alias("column_no", "value"),
    )
    return melted_df.withColumn("column_name", item_at(value_cols, "column_no"))


def create_names_df(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame with one row per name."""
    return spark.range(1, numPartitions=1).select(
        explode(literal_array(names)).alias(column)
    )


def pad_missing_groups(
    df: DataFrame, group_col: str, names: Iterable[str]
) -> DataFrame:
    """Append a null-filled placeholder row per name, so grouping by ``group_col`` also includes empty groups."""
    return df.unionByName(
        create_names_df(df.sparkSession, group_col, names), allowMissingColumns=True
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)
