"""Build per-family token vocabularies and encode sequences as fixed-length lists of ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    lower,
    split,
    struct,
    transform,
)

from leadlens.columns import family_of
from leadlens.functions.arrays import column_array, item_at, literal_map
from leadlens.functions.numbers import embedding_width
from leadlens.functions.text import sequence_tokens
from leadlens.operators.cleaning import merge_families
from leadlens.operators.lookups import CodeBook, CodeField
from leadlens.operators.ranking import add_row_number
from leadlens.operators.reshape import melt, pad_missing_groups
from leadlens.runtime import cut_lineage
from leadlens.sources import storage
from leadlens.sources.tables import write_table

PADDING_ID = 0
UNKNOWN_ID = 1
FIRST_TOKEN_ID = 2

# Tokens above this count are frequent. A family's vocabulary size is its number of frequent tokens plus SPARE_IDS.
RARE_TOKEN_THRESHOLD = 5
SPARE_IDS = 100


def count_raw_tokens(df: DataFrame, families: Sequence[str]) -> DataFrame:
    """Count raw tokens per family column, splitting on single spaces and preserving case and empty tokens."""
    melted = melt(df, families, "string")
    raw_tokens = melted.select(
        col("column_name").alias("family"), explode(split("value", " ")).alias("token")
    )
    return raw_tokens.groupBy("family", "token").agg(count("*").alias("occurrences"))


def get_frequent_tokens(counts: DataFrame) -> DataFrame:
    """Return the frequent tokens from :func:`count_raw_tokens`, with their rank within the family as ``place``."""
    ranked = _rank_by_frequency(
        counts.filter(col("occurrences") > RARE_TOKEN_THRESHOLD)
    )
    return ranked.withColumn("place", col("place").cast("int"))


def compute_vocabulary_sizes(counts: DataFrame, families: Sequence[str]) -> DataFrame:
    """Compute each family's vocabulary size (``capacity``) and embedding width from :func:`count_raw_tokens`."""
    num_frequent = count_if(col("occurrences") > RARE_TOKEN_THRESHOLD)
    return (
        pad_missing_groups(counts, "family", families)
        .groupBy("family")
        .agg(
            num_frequent.alias("frequent_tokens"),
            (num_frequent + SPARE_IDS).alias("capacity"),
            embedding_width(num_frequent + SPARE_IDS, 2).alias("embedding_width"),
        )
    )


def _rank_by_frequency(counts: DataFrame) -> DataFrame:
    return add_row_number(counts, ["family"], [desc("occurrences"), "token"], "place")


@dataclass(frozen=True)
class TokenIndex:
    """Maps each family's lowercased tokens to ids below its capacity, by descending count and then code point."""

    entries: DataFrame
    capacities: dict[str, int]

    @classmethod
    def fit(cls, df: DataFrame, families: Sequence[str]) -> TokenIndex:
        """Fit on a DataFrame with one text column per family."""
        raw_counts = cut_lineage(count_raw_tokens(df, families))
        vocab_sizes = dict(
            compute_vocabulary_sizes(raw_counts, families)
            .select("family", "capacity")
            .collect()
        )
        capacities = {family: vocab_sizes[family] for family in families}
        tokens = (
            raw_counts.filter(col("token") != "")
            .groupBy("family", lower("token").alias("token"))
            .agg(F.sum("occurrences").alias("occurrences"))
        )
        token_id = col("place") + (FIRST_TOKEN_ID - 1)
        entries = _rank_by_frequency(tokens).filter(
            token_id < literal_map(capacities, "bigint")[col("family")]
        )
        entries = entries.select(
            "family", "token", "occurrences", token_id.cast("int").alias("token_id")
        )
        return cls(cut_lineage(entries), capacities)

    @classmethod
    def fit_sequences(
        cls, df: DataFrame, sequence_columns: Sequence[str]
    ) -> TokenIndex:
        """Fit on sequence columns, merging columns that belong to the same family."""
        merged = merge_families(df, sequence_columns)
        return cls.fit(merged, merged.columns)

    def save(self, folder: str) -> None:
        write_table(self.entries, f"{folder}/entries")
        storage.write_json(
            self.entries.sparkSession, f"{folder}/capacities.json", self.capacities
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TokenIndex:
        capacities = storage.read_json(spark, f"{folder}/capacities.json")
        return cls(spark.read.parquet(f"{folder}/entries"), capacities)

    def encode(self, df: DataFrame, lengths: Mapping[str, int]) -> DataFrame:
        """Add ``token_ids``, the concatenation of the encoded sequences, each truncated or padded to its length.

        ``token_counts`` holds each sequence's token count before truncation.
        """
        tokenized = df.withColumn(
            "_tokens", transform(column_array(lengths, "string"), sequence_tokens)
        )
        fields = [
            CodeField(family_of(name), length, UNKNOWN_ID, PADDING_ID)
            for name, length in lengths.items()
        ]
        with_counts = tokenized.withColumn(
            "token_counts", transform("_tokens", array_size)
        )
        return self._book.encode(with_counts, col("_tokens"), fields, "token_ids").drop(
            "_tokens"
        )

    def id_lists(
        self, df: DataFrame, key: str, lengths: Mapping[str, int]
    ) -> DataFrame:
        """Return one row per key and sequence column, with ``token_ids`` and the truncated count (``dropped``)."""

        def build_sequence_struct(token_count: Column, column_no: Column) -> Column:
            start = item_at(accumulate(lengths.values(), initial=1), column_no, "int")
            length = item_at(lengths.values(), column_no, "int")
            return struct(
                item_at(lengths, column_no).alias("column_name"),
                F.slice("token_ids", start, length).alias("token_ids"),
                greatest(token_count - length, lit(0)).alias("dropped"),
            )

        return self.encode(df, lengths).select(
            key, inline(transform("token_counts", build_sequence_struct))
        )

    @cached_property
    def _book(self) -> CodeBook:
        return CodeBook(self.entries.select("family", "token", "token_id"))
