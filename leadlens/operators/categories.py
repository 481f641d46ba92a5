"""Categorical features: cardinalities, frequency-ordered indexing, one-hot encoding and hashed feature crosses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    desc,
    pmod,
    posexplode,
    transform,
    xxhash64,
    zeroifnull,
)

from leadlens.functions.arrays import column_array, item_at, literal_array
from leadlens.functions.numbers import embedding_width
from leadlens.operators.lookups import CodeBook, CodeField
from leadlens.operators.ranking import add_row_number
from leadlens.operators.reshape import melt, pad_missing_groups
from leadlens.runtime import cut_lineage
from leadlens.sources import storage
from leadlens.sources.tables import write_table

CROSS_BINS = 128


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``users`` per column and non-null ``category``."""
    long_df = melt(df, columns, "string").dropna(subset="value")
    return long_df.groupBy("column_name", col("value").alias("category")).agg(
        count("*").alias("users")
    )


def compute_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct value count and the widths of its one-hot and embedding layers."""
    cardinality = count("category")
    return (
        pad_missing_groups(count_categories(df, columns), "column_name", columns)
        .groupBy("column_name")
        .agg(
            cardinality.alias("distinct_values"),
            (cardinality + 2).alias("one_hot_width"),
            embedding_width(cardinality, 1).alias("embedding_width"),
        )
    )


@dataclass(frozen=True)
class CategoryIndex:
    """Zero-based codes for each column's values, ordered by descending frequency and then by code point.

    In a column with ``k`` values, nulls and values unseen during training get the code ``k``.
    """

    entries: DataFrame
    sizes: dict[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> CategoryIndex:
        """Count and index the values of all columns in one pass, without collecting the entries to the driver."""
        ranked = add_row_number(
            count_categories(df, columns),
            ["column_name"],
            [desc("users"), "category"],
            "place",
        )
        code = (col("place") - 1).cast("int")
        entries = cut_lineage(
            ranked.select("column_name", "category", "users", code.alias("code"))
        )
        cardinalities = dict(entries.groupBy("column_name").count().collect())
        return cls(entries, {name: cardinalities.get(name, 0) for name in columns})

    def save(self, path: str) -> None:
        write_table(self.entries, f"{path}/entries")
        storage.write_json(self.entries.sparkSession, f"{path}/sizes.json", self.sizes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryIndex:
        sizes = storage.read_json(spark, f"{path}/sizes.json")
        return cls(spark.read.parquet(f"{path}/entries"), sizes)

    @property
    def widths(self) -> list[int]:
        """The one-hot vector width of each column."""
        return [size + 1 for size in self.sizes.values()]

    @property
    def first_slots(self) -> list[int]:
        """The offset of each column in the concatenated one-hot vector."""
        return list(accumulate(self.widths, initial=0))[:-1]

    def encode(self, df: DataFrame, output_col: str = "category_ids") -> DataFrame:
        """Add an array with the row's code for each column."""
        values = transform(
            column_array(self.sizes, "string"),
            lambda value: array_compact(array(value)),
        )
        fields = [
            CodeField(name, length=1, unknown=size, padding=size)
            for name, size in self.sizes.items()
        ]
        return self._book.encode(df, values, fields, output_col)

    def one_hot(self, df: DataFrame, key: str) -> DataFrame:
        """Return one row per key and column with its ``code``, one-hot ``width`` and active ``slot``."""
        codes = self.encode(df).select(
            key, posexplode("category_ids").alias("column_no", "code")
        )
        return codes.select(
            key,
            item_at(self.sizes, "column_no").alias("column_name"),
            "code",
            item_at(self.widths, "column_no", "int").alias("width"),
            (item_at(self.first_slots, "column_no", "int") + col("code")).alias("slot"),
        )

    @cached_property
    def _book(self) -> CodeBook:
        return CodeBook(self.entries.select("column_name", "category", "code"))


def code_vector(columns: Sequence[str]) -> Column:
    """Combine integer category codes into one array, replacing nulls with 0."""
    return transform(column_array(columns, "int"), zeroifnull)


def _concat_code_pairs(codes: Column, num_codes: int) -> Column:
    pairs = literal_array(combinations(range(num_codes), 2), "array<int>")
    return transform(pairs, lambda pair: concat_ws("_", codes[pair[0]], codes[pair[1]]))


def _cross_bin(crossed: Column, num_bins: int) -> Column:
    return pmod(xxhash64(crossed), num_bins).cast("int")


def cross_bins(codes: Column, num_codes: int, num_bins: int = CROSS_BINS) -> Column:
    """Hash each pair in an array of ``num_codes`` codes to a bin, with the earlier column first in each pair."""
    return transform(
        _concat_code_pairs(codes, num_codes),
        lambda crossed: _cross_bin(crossed, num_bins),
    )


def build_hashed_crosses(
    df: DataFrame, key: str, columns: Sequence[str], num_bins: int = CROSS_BINS
) -> DataFrame:
    """Return :func:`cross_bins` as one row per key and pair, with the hash input and the ``slot`` across all pairs."""
    codes = df.select(key, code_vector(columns).cast("array<string>").alias("codes"))
    crosses = codes.select(
        key,
        posexplode(_concat_code_pairs(col("codes"), len(columns))).alias(
            "pair_no", "crossed"
        ),
    )
    binned = crosses.withColumn("bin", _cross_bin(col("crossed"), num_bins))
    return binned.withColumn("slot", col("pair_no") * num_bins + col("bin"))
