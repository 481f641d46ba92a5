"""Lookups against tables of unknown size, using a broadcast if the table fits and a salted join otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from leadlens.functions.arrays import item_at, literal_array, pad_array
from leadlens.functions.matrices import from_matrix
from leadlens.runtime import (
    make_arrow_udf,
    cut_lineage,
    fits_broadcast,
    get_shuffle_partitions,
)

# Keep each salt bucket to a fraction of the average partition size, because several may hash to the same task.
SALTS_PER_TASK = 8


class LookupTable:
    """A table with one row per key, materialized and sized once for reuse across joins."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.rows = cut_lineage(table)
        self._keys = list(keys)
        self.is_small = fits_broadcast(self.rows)

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join the table's columns onto ``df``, handling skewed keys. Unmatched rows get nulls."""
        if self.is_small:
            return df.join(broadcast(self.rows), self._keys, "left")
        return salted_join(df, self.rows, self._keys, "left")


def salted_join(
    left_df: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner or left shuffle join, detecting hot keys in ``left_df`` and salting them across tasks."""
    key_hash = xxhash64(*keys)
    key_counts = left_df.groupBy(key_hash.alias("_key")).count()
    rows_per_task = key_counts.agg(
        F.sum("count") / get_shuffle_partitions(left_df.sparkSession)
    ).scalar()
    salt_counts = key_counts.select(
        "_key", ceil(SALTS_PER_TASK * col("count") / rows_per_task).alias("_salts")
    )
    # Fewer than SALTS_PER_TASK keys per task can need more than one salt, which bounds the broadcast size.
    hot_keys = broadcast(cut_lineage(salt_counts.filter(col("_salts") > 1)))
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key", key_hash).join(hot_keys, "_key", "left")
        return joined.withColumn("_salt", salt).drop("_key", "_salts")

    # Derive the salt from the row's contents so partitioning is deterministic across task retries.
    salted_left = add_salt(left_df, pmod(xxhash64("*"), num_salts))
    replicated_right = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted_left.join(replicated_right, [*keys, "_salt"], how).drop("_salt")


class CodeField(NamedTuple):
    """A sequence of ``length`` codes from one scope, with its out-of-vocabulary and padding codes."""

    scope: str
    length: int
    unknown: int
    padding: int


class CodeBook:
    """Encodes strings as integer codes using a materialized ``(scope, value, code)`` table.

    A scope is one vocabulary, such as a categorical column or a token family.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries.toDF("scope", "value", "code")

    def encode(
        self,
        df: DataFrame,
        token_lists: Column,
        fields: Sequence[CodeField],
        output_col: str,
    ) -> DataFrame:
        """Encode one list of non-null tokens per field, each truncated or padded, into the array ``output_col``.

        A small codebook is broadcast to avoid a shuffle. A large one is joined.
        """
        if not fields:
            return df.withColumn(output_col, array().cast("array<int>"))
        lengths = literal_array((field.length for field in fields), "int")
        if self._shipped is None:
            padded = zip_with(
                token_lists,
                lengths,
                lambda tokens, length: pad_array(
                    tokens, length, lit(None).cast("string")
                ),
            )
            return self._encode_by_join(
                df.withColumn(output_col, flatten(padded)), fields, output_col
            )
        codebook_broadcast = self._shipped
        encode_udf = make_arrow_udf(
            lambda batch: _encode_batch(batch, codebook_broadcast.value, fields),
            "array<int>",
        )
        truncated = zip_with(
            token_lists, lengths, lambda tokens, length: F.slice(tokens, 1, length)
        )
        return df.withColumn(output_col, encode_udf(truncated))

    @cached_property
    def _shipped(self) -> Broadcast | None:
        if not fits_broadcast(self._entries):
            return None
        return self._entries.sparkSession.sparkContext.broadcast(
            self._entries.toArrow()
        )

    def _encode_by_join(
        self, df: DataFrame, fields: Sequence[CodeField], column: str
    ) -> DataFrame:
        scopes, _, unknown_codes, padding_codes = zip(
            *(field for field in fields for _ in range(field.length))
        )
        indexed = cut_lineage(df.withColumn("_row", monotonically_increasing_id()))
        tokens = indexed.select(
            "_row", posexplode(column).alias("place", "value")
        ).dropna()
        matches = (
            salted_join(
                tokens.withColumn("scope", item_at(scopes, "place")),
                self._entries,
                ["scope", "value"],
                "inner",
            )
            .groupBy("_row")
            .agg(
                map_from_entries(collect_list(struct("place", "code"))).alias("_found")
            )
        )

        def encode_token(token: Column, position: Column) -> Column:
            code = coalesce(
                col("_found")[position], item_at(unknown_codes, position, "int")
            )
            return when(
                token.isNull(), item_at(padding_codes, position, "int")
            ).otherwise(code)

        return (
            indexed.join(matches, "_row", "left")
            .withColumn(column, transform(column, encode_token))
            .drop("_row", "_found")
        )


def _encode_batch(
    batch: pa.Array, codebook: pa.Table, fields: Sequence[CodeField]
) -> pa.Array:
    """Encode a batch of token lists already truncated to their field lengths, looking up each distinct token once."""
    token_lists = batch.flatten()
    tokens = token_lists.flatten().dictionary_encode()
    sizes = token_lists.value_lengths().to_numpy().reshape(len(batch), len(fields))

    codes_by_scope = {}
    for scope in {field.scope for field in fields}:
        entries = codebook.filter(pc.equal(codebook["scope"], scope))
        codes_by_scope[scope] = entries["code"].take(
            pc.index_in(tokens.dictionary, entries["value"])
        )
    codes_by_field = np.stack(
        [
            codes_by_scope[field.scope].fill_null(field.unknown).to_numpy()
            for field in fields
        ]
    )
    field_indices = np.repeat(np.arange(len(token_lists)) % len(fields), sizes.ravel())

    codes = np.hstack(
        [
            np.full((len(batch), field.length), field.padding, np.int32)
            for field in fields
        ]
    )
    token_mask = np.hstack(
        [
            np.arange(field.length) < size[:, None]
            for field, size in zip(fields, sizes.T)
        ]
    )
    codes[token_mask] = codes_by_field[field_indices, tokens.indices.to_numpy()]
    return from_matrix(codes)
