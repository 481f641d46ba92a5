"""Row-level cleaning of the wide user table. Each step is a single projection or filter."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    col,
    get,
    inline,
    lit,
    struct,
    transform,
)

from leadlens.columns import (
    ALIGNED_GROUPS,
    FAMILIES,
    FIRST_FUNNEL_STEP,
    LABELS,
    SEQUENCES,
    family_of,
)
from leadlens.functions.arrays import column_array, quoted
from leadlens.functions.numbers import binary_label, finite_or_zero
from leadlens.functions.text import split_on_spaces, text_or_empty


def select_features(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select the ``keep`` columns (all by default), exclude those in ``drop`` and apply ``rename``."""
    columns = [
        name for name in (df.columns if keep is None else keep) if name not in drop
    ]
    return df.selectExpr(*map(quoted, columns)).withColumnsRenamed(dict(rename or {}))


def fill_missing(df: DataFrame, columns: Sequence[str], value: float = 0) -> DataFrame:
    """Replace null and NaN in numeric columns."""
    return df.fillna(value, subset=list(columns))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the columns, using a filter that supports predicate pushdown."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def numeric_vector(columns: Sequence[str]) -> Column:
    """Combine the columns into one array, replacing null, NaN and infinite values with 0."""
    return transform(column_array(columns, "double"), finite_or_zero)


def label_vector(labels: Sequence[str] = LABELS) -> Column:
    """Combine the label columns into one array of binary labels."""
    return transform(column_array(labels, "int"), binary_label)


def label_columns(labels: Sequence[str] = LABELS) -> dict[str, Column]:
    """Map each label name to its element of the ``labels`` array."""
    return {name: col("labels")[index] for index, name in enumerate(labels)}


def with_label(users: DataFrame, target: str = FIRST_FUNNEL_STEP) -> DataFrame:
    """Add the binary ``label`` column for training a model on a single conversion step."""
    return users.withColumn("label", binary_label(col(target)))


def merge_families(
    df: DataFrame, sequences: Sequence[str] = SEQUENCES, keep: Sequence[str] = ()
) -> DataFrame:
    """Concatenate each token family's sequence columns with spaces, treating nulls as empty strings."""
    family_cols = []
    for family in FAMILIES:
        if members := [name for name in sequences if family_of(name) == family]:
            parts = transform(column_array(members, "string"), text_or_empty)
            family_cols.append(array_join(parts, " ").alias(family))
    return df.select(*keep, *family_cols)


def find_misaligned_sequences(
    df: DataFrame, key: str, groups: Mapping[str, Sequence[str]] = ALIGNED_GROUPS
) -> DataFrame:
    """Return one row per key and group whose item, date and frequency columns have different token counts."""
    group_structs = [
        struct(
            lit(item_col).alias("item_column"),
            column_array(columns, "string").alias("texts"),
        )
        for item_col, columns in groups.items()
    ]
    token_counts = transform("texts", lambda text: array_size(split_on_spaces(text)))
    counts_df = df.select(key, inline(array(*group_structs))).withColumn(
        "counts", token_counts
    )
    count_cols = [
        get("counts", index).alias(f"{role}_tokens")
        for index, role in enumerate(("item", "date", "fre"))
    ]
    return counts_df.filter(array_size(array_distinct("counts")) > 1).select(
        key, "item_column", *count_cols
    )
