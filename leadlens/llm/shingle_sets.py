"""Per-document shingle sets in a global order, rarest shingle first, as required by prefix filtering.

Shingles are bucketed by hash to compute their document frequency, then shuffled back to their document's bucket as
*tokens*: integers that sort by that frequency. Shingles unique to one document cannot contribute to any overlap and
are dropped. Entries are packed into binary blocks for both shuffles, at about a third of the size of one row each.

A token encodes its frequency class in the top byte, followed by its bucket and its rank within the bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leadlens.llm.corpus import collect_most_frequent
from leadlens.llm.words import (
    WHITESPACE_TABLE,
    CHUNK_BYTES,
    KeyedValues,
    Words,
    to_list_array,
    iter_chunks,
    concat_ranges,
    find_run_starts,
    mix64,
)
from leadlens.runtime import cut_lineage, map_batches

ENTRIES_PER_BUCKET = 1 << 20
MAX_HOT_SHINGLES = 1 << 21

# Sample one occurrence in 256 to detect hot shingles that would skew their bucket.
_DRAWN_ONE_IN = 256
_HOT_DRAWS = 16
_CLASS_SHIFT = 56
_HOT_CLASS = 127
_PACKETS = "bucket int, entries binary"
_SETS = "doc_id long, size long, tokens binary, prefix array<long>, anchor long"


def build_ordered_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the set ``size``, shared ``tokens`` and ``prefix`` for rows with a unique ``doc_id`` and a ``text``.

    Two sets whose similarity reaches ``threshold`` share a prefix token. A document whose prefix contains only unique
    shingles therefore cannot match any other, and gets no tokens. ``tokens`` are ascending 64-bit integers serialized
    as bytes. Near-duplicates usually have the same ``anchor``: the first token of their median frequency class.
    """
    hot_shingles, estimated_entries = _find_hot_shingles(texts, shingle_words)
    sc = texts.sparkSession.sparkContext
    n_buckets = max(
        math.ceil(estimated_entries / ENTRIES_PER_BUCKET), 4 * sc.defaultParallelism
    )
    hot_lookup = sc.broadcast(
        KeyedValues(
            hot_shingles, np.arange(len(hot_shingles)) + (_HOT_CLASS << _CLASS_SHIFT), 0
        )
    )

    def bucket_by_doc(doc_ids: np.ndarray) -> np.ndarray:
        return mix64(doc_ids.view(np.uint64)) % np.uint64(n_buckets)

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 2 * CHUNK_BYTES):
            doc_ids = chunk["doc_id"].to_numpy()
            row_indices, hashes = hash_distinct_shingles(chunk["text"], shingle_words)
            shingle_doc_ids = doc_ids[row_indices]
            buckets = hashes % np.uint64(n_buckets)
            values = (hashes >> np.uint64(16)).view(np.int64)
            # Hot shingles already have tokens, so bucket them by document. Set sizes are encoded as negative values.
            hot_tokens = hot_lookup.value[hashes]
            hot_indices = np.flatnonzero(hot_tokens)
            values[hot_indices], buckets[hot_indices] = hot_tokens[
                hot_indices
            ], bucket_by_doc(shingle_doc_ids[hot_indices])
            encoded_sizes = ~np.bincount(row_indices, minlength=len(doc_ids))
            yield _pack(
                np.append(buckets, bucket_by_doc(doc_ids)),
                np.append(shingle_doc_ids, doc_ids),
                np.append(values, encoded_sizes),
            )

    def assign_tokens(key: tuple[pa.Scalar], blocks: pa.Table) -> pa.Table:
        doc_ids, tokens = _extract_shared_tokens(key[0].as_py(), *_unpack(blocks))
        return pa.table(_pack(bucket_by_doc(doc_ids), doc_ids, tokens))

    def assemble_sets(blocks: pa.Table) -> pa.Table:
        return _build_set_table(*_unpack(blocks), threshold)

    token_blocks = (
        map_batches(texts, emit_shingles, _PACKETS)
        .groupBy("bucket")
        .applyInArrow(assign_tokens, _PACKETS)
    )
    return token_blocks.groupBy("bucket").applyInArrow(assemble_sets, _SETS)


def hash_distinct_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct shingles.

    A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
    """
    row_indices, hashes = _hash_shingles(texts, shingle_words)
    for start, end in pairwise([*find_run_starts(row_indices), len(row_indices)]):
        hashes[start:end].sort()
    run_starts = find_run_starts(row_indices, hashes)
    return row_indices[run_starts], hashes[run_starts]


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(texts, WHITESPACE_TABLE)
    hashes, is_valid = words.grams(range(shingle_words))
    is_short = (words.counts > 0) & (words.counts < shingle_words)
    starts = words.offsets[:-1][is_short]
    lengths = words.counts[is_short]
    hashes[starts], is_valid[starts] = lengths, True
    for offset in range(shingle_words - 1):
        active_starts = starts[lengths > offset]
        hashes[active_starts] = mix64(
            hashes[active_starts] + words.hashes[active_starts + offset]
        )
    return words.rows[is_valid], hashes[is_valid]


def _find_hot_shingles(texts: DataFrame, shingle_words: int) -> tuple[np.ndarray, int]:
    """Return shingles with thousands of occurrences, most frequent last, and the estimated total occurrence count.

    Both only affect how the work is partitioned, not which documents are matched.
    """

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            row_indices, hashes = _hash_shingles(chunk["text"], shingle_words)
            sample_keys = (
                hashes + mix64(chunk["doc_id"].to_numpy().view(np.uint64))[row_indices]
            )
            yield pa.record_batch(
                {
                    "shingle": hashes[sample_keys < (1 << 64) // _DRAWN_ONE_IN].view(
                        np.int64
                    )
                }
            )

    counts = cut_lineage(
        map_batches(texts, sample_shingles, "shingle long").groupBy("shingle").count()
    )
    hot_shingles = collect_most_frequent(
        counts.filter(col("count") >= _HOT_DRAWS), "shingle", 0, MAX_HOT_SHINGLES
    )
    sample_size = counts.agg(F.sum("count")).first()[0] or 0
    return hot_shingles["shingle"].to_numpy()[::-1].copy(), sample_size * _DRAWN_ONE_IN


def _extract_shared_tokens(
    bucket: int, doc_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a bucket's shingles to tokens, dropping singletons. Set sizes and hot tokens pass through unchanged."""
    order = np.argsort(values)
    values = values[order]
    run_starts = find_run_starts(values)
    distinct = values[run_starts]
    counts = np.diff(run_starts, append=len(values))
    is_passthrough = (distinct >> _CLASS_SHIFT) != 0
    keep_mask = is_passthrough | (counts > 1)
    frequency_class = np.minimum(3 * np.log2(counts[keep_mask]), _HOT_CLASS - 1).astype(
        np.int64
    )
    tokens = (
        frequency_class << _CLASS_SHIFT | bucket << 32 | np.arange(len(frequency_class))
    )
    tokens = np.where(is_passthrough[keep_mask], distinct[keep_mask], tokens)
    return doc_ids[order[np.repeat(keep_mask, counts)]], np.repeat(
        tokens, counts[keep_mask]
    )


def _build_set_table(
    doc_ids: np.ndarray, tokens: np.ndarray, threshold: Fraction
) -> pa.Table:
    order = np.lexsort((tokens, doc_ids))
    doc_ids, tokens = doc_ids[order], tokens[order]
    doc_starts = find_run_starts(doc_ids)
    sizes = ~tokens[doc_starts]
    shared_counts = np.diff(doc_starts, append=len(doc_ids)) - 1
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.clip(shared_counts - min_overlap + 1, 0, shared_counts)
    packed_tokens = [b""] * len(doc_starts)
    anchors = np.zeros(len(doc_starts), np.int64)
    for row in np.flatnonzero(prefix_lengths):
        doc_tokens = tokens[
            doc_starts[row] + 1 : doc_starts[row] + 1 + shared_counts[row]
        ]
        packed_tokens[row] = doc_tokens.tobytes()
        anchors[row] = doc_tokens[
            np.searchsorted(
                doc_tokens,
                doc_tokens[len(doc_tokens) // 2] >> _CLASS_SHIFT << _CLASS_SHIFT,
            )
        ]
    prefixes = to_list_array(
        tokens[concat_ranges(doc_starts + 1, prefix_lengths)], prefix_lengths
    )
    columns = [
        doc_ids[doc_starts],
        sizes,
        pa.array(packed_tokens, pa.binary()),
        prefixes,
        anchors,
    ]
    return pa.table(columns, ["doc_id", "size", "tokens", "prefix", "anchor"])


def _pack(
    buckets: np.ndarray, doc_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one binary block per bucket, transposed into byte planes for better shuffle compression."""
    downcast_buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(downcast_buckets, kind="stable")
    entries = np.column_stack([doc_ids[order], values[order]]).view(np.uint8)
    starts = find_run_starts(downcast_buckets[order])
    blocks = [
        entries[start:end].T.copy().tobytes()
        for start, end in pairwise([*starts, len(order)])
    ]
    block_buckets = downcast_buckets[order[starts]].astype(np.int32)
    return pa.record_batch(
        {"bucket": block_buckets, "entries": pa.array(blocks, pa.binary())}
    )


def _unpack(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    planes = [
        np.frombuffer(block.as_buffer(), np.uint8).reshape(16, -1).T
        for block in blocks["entries"]
    ]
    entries = np.concatenate(
        planes, out=np.empty((sum(map(len, planes)), 16), np.uint8)
    ).view(np.int64)
    return entries[:, 0].copy(), entries[:, 1].copy()
