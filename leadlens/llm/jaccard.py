"""Exact Jaccard similarity join of word shingle sets using a grouped prefix join (Bouros, Ge and Mamoulis 2012).

1. Identical sets are deduplicated, and sets with the same size and prefix form a *group*.
2. Groups are partitioned into *blocks* of bounded size, co-locating near-duplicates.
3. A join on prefix tokens, with length and positional filters, finds the candidate block pairs.
4. One task per block pair filters its group pairs, expands those that pass, and verifies their members.

A cluster of near-duplicates is thus spread over as many tasks as it needs. Instead of emitting every matching pair,
a task returns each set's link count and one edge for the connected components step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    md5,
    octet_length,
    pmod,
    posexplode,
    size,
    when,
    xxhash64,
)

from leadlens.llm.components import find_connected_components
from leadlens.llm.corpus import document_id, deduplicate_by_id, text_or_empty
from leadlens.llm.shingle_sets import build_ordered_sets
from leadlens.runtime import cut_lineage

BLOCK_TOKENS = 1 << 18

# Each set counts as at least this many tokens, which also bounds the number of sets per block.
_MIN_LOAD = 256
_MAX_MATRIX_CELLS = 1 << 22
_LINKS_SCHEMA = "set_id long, n_links long, smallest long"


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per document.

    Text is split on ASCII whitespace, with A to Z lower-cased. A document's set holds its distinct shingles of
    ``shingle_words`` words; a shorter document forms a single shingle. Two documents are linked if the Jaccard
    similarity of their sets is at least ``threshold``. ``n_links`` counts the linked documents, and ``component_id``
    is the smallest id in the connected component. ``block_tokens`` only bounds the work per task.

    Null, empty and blank texts have an empty set and no links. Rows with a null id are dropped and the rest are
    deduplicated by id, see :func:`deduplicate_by_id`. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    ordered_sets = build_ordered_sets(
        deduplicate_by_id(docs.select(document_id(), text_or_empty())),
        shingle_words,
        min_similarity,
    )
    num_shared = (octet_length("tokens") / 8).cast("long")
    may_have_duplicates = (num_shared > 0) & (num_shared == col("size"))
    set_key = when(may_have_duplicates, md5("tokens")).otherwise(
        col("doc_id").cast("string")
    )
    documents = cut_lineage(
        ordered_sets.withColumns({"shared": num_shared, "set_key": set_key})
    )
    sets = cut_lineage(
        documents.filter(col("shared") > 0)
        .groupBy("set_key", "size", "shared", "prefix", "anchor")
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
    )
    members = cut_lineage(_assign_blocks(sets, block_tokens))
    tokens = documents.filter(col("shared") > 0).select(
        col("doc_id").alias("set_id"), "tokens"
    )
    links = cut_lineage(
        _verify_block_pairs(
            members,
            _find_candidate_block_pairs(members, min_similarity),
            tokens,
            min_similarity,
        )
    )

    components = find_connected_components(
        links.select(col("set_id").alias("node"), col("smallest").alias("other"))
    )
    set_clusters = cut_lineage(
        sets.join(
            links.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
            "set_id",
            "left",
        )
        .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select(
            "set_key",
            coalesce("smallest", "set_id").alias("component_id"),
            (col("copies") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
        )
    )
    return documents.join(set_clusters, "set_key", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _assign_blocks(sets: DataFrame, block_tokens: int) -> DataFrame:
    """Assign each set a ``group_id`` and ``block``. Only groups that fill a large fraction of a block are split."""
    load = F.sum(greatest("shared", lit(_MIN_LOAD))) / block_tokens
    groups = cut_lineage(
        sets.groupBy("size", "prefix").agg(
            F.min("set_id").alias("group_id"),
            F.min("anchor").alias("anchor"),
            load.alias("load"),
        )
    )
    hot_anchors = (
        groups.groupBy("anchor")
        .agg(ceil(F.sum("load")).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    salt = pmod(xxhash64("set_id"), ceil(4 * col("load")))
    block = xxhash64(
        "anchor", pmod(xxhash64("group_id", salt), coalesce("blocks", lit(1)))
    )
    return (
        sets.drop("anchor")
        .join(
            groups.join(cut_lineage(hot_anchors), "anchor", "left"), ["size", "prefix"]
        )
        .select(
            "set_id",
            "copies",
            "size",
            "shared",
            "prefix",
            "group_id",
            block.alias("block"),
        )
    )


def _find_candidate_block_pairs(
    members: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the (``left``, ``right``) block pairs that may contain similar groups, including self-pairs."""
    groups = members.select("block", "size", "shared", "prefix").distinct()
    # Positional filter: two sets can overlap only in their first common token and the tokens after it.
    postings = (
        groups.select("*", posexplode("prefix").alias("position", "token"))
        .groupBy("token", "block")
        .agg(
            F.min("size").alias("least"),
            F.max("size").alias("most"),
            F.max(col("shared") - col("position")).alias("reach"),
        )
    )
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    join_condition = expr(
        f"""l.token = r.token AND l.block < r.block
        AND l.most * {denominator} >= r.least * {numerator} AND r.most * {denominator} >= l.least * {numerator}
        AND least(l.reach, r.reach) * {numerator + denominator} >= (l.least + r.least) * {numerator}"""
    )
    cross_pairs = (
        postings.alias("l")
        .join(postings.alias("r"), join_condition)
        .select("l.block", "r.block")
        .distinct()
    )
    self_pairs = (
        members.groupBy("block")
        .count()
        .filter(col("count") > 1)
        .select("block", "block")
    )
    return cross_pairs.union(self_pairs).toDF("left", "right")


def _verify_block_pairs(
    members: DataFrame, pairs: DataFrame, tokens: DataFrame, min_similarity: Fraction
) -> DataFrame:
    def verify(key: tuple[pa.Scalar, pa.Scalar], table: pa.Table) -> pa.Table:
        left = _Block.of(table, key[0])
        if key[0] == key[1]:
            adjacency = _find_links(left, left, min_similarity) | np.eye(
                len(left.ids), dtype=bool
            )
            columns = (
                left.ids,
                adjacency @ left.copies - left.copies,
                _find_min_reachable_ids(adjacency, left.ids, left.ids)[0],
            )
        else:
            right = _Block.of(table, key[1])
            adjacency = _find_links(left, right, min_similarity)
            link_counts = np.append(adjacency @ right.copies, left.copies @ adjacency)
            columns = (
                np.append(left.ids, right.ids),
                link_counts,
                np.append(*_find_min_reachable_ids(adjacency, left.ids, right.ids)),
            )
        return pa.table(
            [column[columns[1] > 0] for column in columns],
            ["set_id", "n_links", "smallest"],
        )

    pair_blocks = cut_lineage(
        pairs.withColumn("block", explode(array_distinct(array("left", "right"))))
    )
    members_with_tokens = (
        members.withColumn("in_prefix", size("prefix"))
        .drop("prefix", "shared")
        .join(tokens, "set_id")
    )
    return (
        members_with_tokens.join(pair_blocks, "block")
        .groupBy("left", "right")
        .applyInArrow(verify, _LINKS_SCHEMA)
    )


@dataclass(frozen=True)
class _Block:
    """The shingle sets in one block, with the size and prefix of each group."""

    ids: np.ndarray
    copies: np.ndarray
    tokens: list[np.ndarray]
    group: np.ndarray
    group_sizes: np.ndarray
    group_prefixes: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, block: pa.Scalar) -> _Block:
        block_rows = table.filter(pc.equal(table["block"], block))
        ids, copies, sizes, prefix_lengths, group_ids = (
            block_rows[name].to_numpy()
            for name in ("set_id", "copies", "size", "in_prefix", "group_id")
        )
        tokens = [
            np.frombuffer(packed, np.int64)
            for packed in block_rows["tokens"].to_pylist()
        ]
        _, first_indices, group = np.unique(
            group_ids, return_index=True, return_inverse=True
        )
        return cls(
            ids,
            copies,
            tokens,
            group,
            sizes[first_indices],
            [tokens[i][: prefix_lengths[i]] for i in first_indices],
        )


def _find_links(left: _Block, right: _Block, min_similarity: Fraction) -> np.ndarray:
    """Build the adjacency matrix of similar sets: filter groups by prefix and length, then verify exact overlaps."""
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    left_sizes = left.group_sizes[:, None]
    right_sizes = right.group_sizes
    is_candidate = (
        np.minimum(left_sizes, right_sizes) * denominator
        >= np.maximum(left_sizes, right_sizes) * numerator
    )
    is_candidate &= (
        _compute_intersection_sizes(left.group_prefixes, right.group_prefixes) > 0
    )
    adjacency = is_candidate[np.ix_(left.group, right.group)]
    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    if len(rows):
        overlap = _compute_intersection_sizes(
            [left.tokens[row] for row in rows],
            [right.tokens[column] for column in columns],
        )
        union = (
            left_sizes[left.group[rows]] + right_sizes[right.group[columns]] - overlap
        )
        adjacency[np.ix_(rows, columns)] &= overlap * denominator >= union * numerator
    return adjacency


def _compute_intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of every left and right set by multiplying incidence matrices of bounded size."""
    set_indices = np.repeat(
        np.arange(len(left) + len(right)), [len(tokens) for tokens in (*left, *right)]
    )
    unique_tokens, token_indices = np.unique(
        np.concatenate([*left, *right]), return_inverse=True
    )
    overlap = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(_MAX_MATRIX_CELLS // (len(left) + len(right)), 1)
    for start in range(0, len(unique_tokens), chunk_size):
        in_chunk = (token_indices >= start) & (token_indices < start + chunk_size)
        incidence = np.zeros(
            (len(left) + len(right), min(chunk_size, len(unique_tokens) - start)),
            np.float32,
        )
        incidence[set_indices[in_chunk], token_indices[in_chunk] - start] = 1
        overlap += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlap


def _find_min_reachable_ids(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the smallest id reachable from each left and right set by label propagation over ``adjacency``."""
    unreachable = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], unreachable).min(axis=0)
        )
        next_left = np.minimum(
            left, np.where(adjacency, right, unreachable).min(axis=1)
        )
        if np.array_equal(next_left, left):
            return left, right
        left = next_left
