"""Column-level profiling for wide DataFrames."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    expr,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from leadlens.columns import FeatureSpec, family_of
from leadlens.functions.arrays import item_at, literal_array, quoted
from leadlens.functions.text import sequence_tokens
from leadlens.operators.reshape import melt, pad_missing_groups
from leadlens.runtime import task_group_key


def _is_present_sql(field: StructField) -> str:
    name = quoted(field.name)
    not_nan = (
        f" AND NOT isnan({name})"
        if isinstance(field.dataType, (DoubleType, FloatType))
        else ""
    )
    return f"{name} IS NOT NULL{not_nan}"


def profile_completeness(df: DataFrame) -> DataFrame:
    """Count the ``present`` and ``missing`` (null or NaN) values in each column."""
    counts_sql = ", ".join(f"count_if({_is_present_sql(field)})" for field in df.schema)
    totals_df = df.selectExpr("count(*) AS rows", f"array({counts_sql}) AS counts")
    return totals_df.select(
        "rows", posexplode("counts").alias("column_no", "present")
    ).select(
        item_at(df.columns, "column_no").alias("column_name"),
        "present",
        (col("rows") - col("present")).alias("missing"),
    )


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute per-column control totals for reconciling a load with its source.

    ``abs_sum`` sums absolute values for numeric columns; ``characters`` sums string lengths for all others.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    non_numeric_cols = [name for name in df.columns if name not in numeric_cols]

    def count_values(columns: Sequence[str], value_type: str) -> DataFrame:
        return (
            melt(df, columns, value_type)
            .dropna(subset="value")
            .groupBy("column_name", "value")
            .count()
        )

    numeric_df = count_values(numeric_cols, "double").select(
        "column_name", "count", F.abs("value").alias("magnitude")
    )
    string_df = count_values(non_numeric_cols, "string").select(
        "column_name", "count", length("value").alias("length")
    )
    counts_df = pad_missing_groups(
        numeric_df.unionByName(string_df, allowMissingColumns=True),
        "column_name",
        df.columns,
    )
    is_numeric = array_contains(literal_array(numeric_cols), col("column_name"))
    return counts_df.groupBy("column_name").agg(
        lit(df.count()).cast("bigint").alias("row_count"),
        zeroifnull(F.sum("count")).alias("filled"),
        F.count("count").alias("distinct_values"),
        when(is_numeric, zeroifnull(F.sum(col("magnitude") * col("count")))).alias(
            "abs_sum"
        ),
        when(~is_numeric, zeroifnull(F.sum(col("length") * col("count")))).alias(
            "characters"
        ),
    )


def approx_medians(
    df: DataFrame,
    columns: Sequence[str],
    zero_as_missing_cols: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute each column's count of ``known`` values and its approximate median, accurate to ``rank_error`` in rank.

    Each task builds one fixed-size KLL sketch per column (Karnin et al. 2016), so raw values are not shuffled.
    """
    # The standard deviation of the rank error is below 1 / sketch_size.
    sketch_size = math.ceil(6 / rank_error)

    def build_sketch_sql(name: str) -> str:
        column = quoted(name)
        is_known = f"abs({column}) < double('inf')" + (
            f" AND {column} <> 0" if name in zero_as_missing_cols else ""
        )
        return f"kll_sketch_agg_double(if({is_known}, double({column}), NULL), {sketch_size})"

    sketches_df = df.groupBy(task_group_key()).agg(
        expr(f"array({', '.join(map(build_sketch_sql, columns))}) AS sketches")
    )
    merged_df = (
        sketches_df.select(posexplode("sketches").alias("column_no", "sketch"))
        .groupBy("column_no")
        .agg(kll_merge_agg_double("sketch", sketch_size).alias("sketch"))
    )
    count = kll_sketch_get_n_double("sketch")
    median = when(count > 0, kll_sketch_get_quantile_double("sketch", lit(0.5)))
    return merged_df.select(
        item_at(columns, "column_no").alias("column_name"),
        count.alias("known"),
        median.alias("median"),
    )


def _explode_vocabulary_items(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return one row per categorical value or sequence token, with its column name and vocabulary."""
    vocabularies = [
        *spec.categoricals,
        *(f"family {family_of(name)}" for name in spec.sequences),
    ]
    melted_df = melt(df, [*spec.categoricals, *spec.sequences], "string").dropna(
        subset="value"
    )
    is_categorical = col("column_no") < len(spec.categoricals)
    items = when(is_categorical, array("value")).otherwise(
        sequence_tokens(col("value"))
    )
    return melted_df.select(
        "column_name",
        item_at(vocabularies, "column_no").alias("vocabulary"),
        explode(items).alias("item"),
    )


def compute_unseen_rates(
    training_df: DataFrame, batch_df: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Compute the count and rate of batch items unseen in training, per categorical and sequence column.

    Both sides are reduced to distinct items before the join, so frequent items do not cause skew.
    """
    seen_df = (
        _explode_vocabulary_items(training_df, spec)
        .select("vocabulary", "item", lit(True).alias("seen"))
        .distinct()
    )
    counts_df = (
        _explode_vocabulary_items(batch_df, spec)
        .groupBy("vocabulary", "item", "column_name")
        .count()
    )
    joined_df = counts_df.join(seen_df, ["vocabulary", "item"], "left").select(
        "column_name", "count", when(col("seen").isNull(), col("count")).alias("unseen")
    )
    return (
        pad_missing_groups(
            joined_df, "column_name", [*spec.categoricals, *spec.sequences]
        )
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum("count")).alias("item_count"),
            zeroifnull(F.sum("unseen")).alias("unseen_count"),
            F.count("unseen").alias("distinct_unseen"),
        )
        .withColumn("unseen_rate", try_divide("unseen_count", "item_count"))
    )
