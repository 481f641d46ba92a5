"""Dense features from a supplied embedding table ``(column_name, id, vector)`` of any size.

An id missing from the table fails the job, because skipping it would shift or bias the row's other values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    format_string,
    get,
    inline,
    isnotnull,
    lit,
    log2,
    map_from_entries,
    monotonically_increasing_id,
    nvl2,
    posexplode,
    raise_error,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from leadlens.functions.arrays import item_at, literal_array
from leadlens.operators.lookups import LookupTable
from leadlens.operators.reshape import melt
from leadlens.runtime import get_broadcast_limit, cut_lineage, get_shuffle_partitions

_JOIN_KEYS = ["_column_no", "_id"]


class _EmbeddingTable:
    """Embeddings for the given columns, keyed by column index and id, with each column's embedding width."""

    def __init__(self, embeddings: DataFrame, columns: Sequence[str]):
        self._columns = columns
        column_index = (
            array_position(literal_array(columns), col("column_name")) - 1
        ).cast("int")
        indexed = embeddings.select(
            column_index.alias("_column_no"), col("id").alias("_id"), "vector"
        )
        self._table = LookupTable(indexed.filter(col("_column_no") >= 0), _JOIN_KEYS)
        width_by_index = dict(
            self._table.rows.groupBy("_column_no")
            .agg(F.max(array_size("vector")))
            .collect()
        )
        self.widths = {
            name: width_by_index.get(index, 0) for index, name in enumerate(columns)
        }

    def attach(
        self, df: DataFrame, column_index: Column, token_id: Column, output_col: str
    ) -> DataFrame:
        """Add the embedding for ``token_id``, or null if the id is null."""
        joined = self._table.attach(
            df.withColumns({"_column_no": column_index, "_id": token_id})
        )
        return joined.select(
            *df.columns, self._required(col("vector")).alias(output_col)
        )

    def attach_at(
        self,
        df: DataFrame,
        frequent: DataFrame,
        column_index: Column,
        offset: Column,
        output_col: str,
    ) -> DataFrame:
        """Add the embedding for ``token_ids[offset]``, using the frequent or rare embeddings from :meth:`divide`."""
        keyed = df.withColumns(
            {"_column_no": column_index, "_id": get("token_ids", offset)}
        )
        vector = self._required(coalesce("vector", try_element_at("_rare", offset)))
        return keyed.join(broadcast(frequent), _JOIN_KEYS, "left").select(
            *df.columns, vector.alias(output_col)
        )

    def divide(
        self, encoded: DataFrame, column_by_offset: Sequence[int]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the most frequent embeddings that fit a broadcast, and the rows with the rest in ``_rare`` by offset.

        Only occurrences of rare ids are shuffled, so padding and other frequent ids add no shuffle cost or skew.
        """
        if self._table.is_small:
            return self._table.rows, encoded.withColumn(
                "_rare", lit(None).cast("map<int, void>")
            )
        indexed = cut_lineage(encoded.withColumn("_row", monotonically_increasing_id()))
        exploded = indexed.select("_row", posexplode("token_ids").alias("place", "_id"))
        occurrences = exploded.withColumn(
            "_column_no", item_at(column_by_offset, "place", "int")
        )
        id_counts = cut_lineage(
            occurrences.groupBy(_JOIN_KEYS).count().join(self._table.rows, _JOIN_KEYS)
        )
        is_frequent = _build_top_count_filter(
            id_counts,
            get_broadcast_limit(encoded.sparkSession)
            // (64 + 16 * max(self.widths.values())),
        )
        frequent = id_counts.filter(is_frequent).drop("count")
        rare = (
            occurrences.join(
                broadcast(frequent.select(_JOIN_KEYS)), _JOIN_KEYS, "left_anti"
            )
            .join(id_counts.filter(~is_frequent), _JOIN_KEYS)
            .groupBy("_row")
            .agg(
                map_from_entries(collect_list(struct("place", "vector"))).alias("_rare")
            )
        )
        return frequent, indexed.join(rare, "_row", "left").drop("_row")

    def _required(self, vector: Column) -> Column:
        message = format_string(
            "no vector for id %s of %s", "_id", item_at(self._columns, "_column_no")
        )
        return coalesce(vector, when(isnotnull("_id"), raise_error(message)))


def _build_top_count_filter(counts_df: DataFrame, row_budget: int) -> Column:
    """Build a filter for at most ``row_budget`` rows with the highest ``count``. Only a histogram is collected."""
    count_bucket = floor(4 * log2("count"))
    for bucket, num_rows in sorted(
        counts_df.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if (row_budget := row_budget - num_rows) < 0:
            return count_bucket > bucket
    return lit(True)


def category_vectors(
    df: DataFrame, key: str, columns: Sequence[str], embeddings: DataFrame
) -> DataFrame:
    """Concatenate the embeddings of each row's integer codes (null as 0), returning one row per key and ``pos``."""
    table = _EmbeddingTable(embeddings, columns)
    codes = table.attach(
        melt(df, columns, "int", [key]),
        col("column_no"),
        zeroifnull("value"),
        "components",
    )
    components = codes.select(
        key, "column_no", "column_name", posexplode("components").alias("dim", "value")
    )
    offset = item_at(accumulate(table.widths.values(), initial=0), "column_no", "int")
    return components.select(
        key, (offset + col("dim")).alias("pos"), "column_name", "value"
    )


def mean_pool_embeddings(
    encoded: DataFrame, key: str, lengths: Mapping[str, int], embeddings: DataFrame
) -> DataFrame:
    """Average the embeddings of ``token_ids`` per key, sequence and ``dim``, including padding positions."""
    means = pool_aligned_products(
        encoded, key, lengths, {name: [name] for name in lengths}, embeddings
    )
    return means.withColumnRenamed("item_column", "column_name")


def pool_aligned_products(
    encoded: DataFrame,
    key: str,
    lengths: Mapping[str, int],
    groups: Mapping[str, Sequence[str]],
    embeddings: DataFrame,
) -> DataFrame:
    """Multiply each group's embeddings element-wise at each position, then mean-pool per key, group and ``dim``.

    ``token_ids`` is the concatenation of the sequences in ``lengths``.
    """
    table = _EmbeddingTable(embeddings, list(lengths))
    column_by_offset = [
        index for index, length in enumerate(lengths.values()) for _ in range(length)
    ]
    factors = [
        f"factor_{member_index}"
        for member_index in range(max(map(len, groups.values())))
    ]
    frequent, tokens_df = table.divide(
        encoded.select(key, "token_ids"), column_by_offset
    )
    positions = _explode_group_positions(tokens_df, key, lengths, groups)
    for member_index, factor in enumerate(factors):
        offset = get("places", member_index)
        positions = table.attach_at(
            positions,
            frequent,
            item_at(column_by_offset, offset, "int"),
            offset,
            factor,
        )

    def multiply_factors(dim: int) -> Column:
        return math.prod(nvl2(factor, get(factor, dim), lit(1.0)) for factor in factors)

    means = array(
        *(avg(multiply_factors(dim)) for dim in range(max(1, *table.widths.values())))
    )
    components = (
        positions.groupBy(key, "group_no")
        .agg(means.alias("means"))
        .select(
            key,
            item_at(groups, "group_no").alias("item_column"),
            posexplode("means").alias("dim", "value"),
        )
    )
    return components.filter(isnotnull("value"))


def _explode_group_positions(
    encoded: DataFrame,
    key: str,
    lengths: Mapping[str, int],
    groups: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Explode to one row per key, ``group_no`` and position, with the group's ``token_ids`` offsets in ``places``."""
    start_offsets = dict(zip(lengths, accumulate(lengths.values(), initial=0)))
    positions = [
        {
            "group_no": group_index,
            "places": [start_offsets[name] + position for name in members],
        }
        for group_index, members in enumerate(groups.values())
        for position in range(lengths[members[0]])
    ]
    # Repartition the compact ids by key so the aggregation does not shuffle their embeddings. The partition count
    # is fixed because the data grows about 100x after AQE measures the shuffle size.
    partitioned = encoded.repartition(get_shuffle_partitions(encoded.sparkSession), key)
    return partitioned.select(
        "*",
        inline(literal_array(positions, "struct<group_no: int, places: array<int>>")),
    )
