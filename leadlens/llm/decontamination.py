"""Detect benchmark passages in training documents using spaced seeds, which tolerate word substitutions.

A *seed* is the hash of the words selected by a fixed mask, where ``#`` selects a word and ``-`` skips one (Ma, Tromp
and Li 2002). Documents and benchmark items are joined on their seeds, and each hit is verified against its context.
A Bloom filter of the benchmark's seeds removes nearly all non-matching corpus seeds before that join.

Items generated from the same template share seeds, which skews the join. A hit on such a *hot* seed is looked up under
every full-window mask instead of being compared with each item, so the cost per hit does not grow with the benchmark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
    zip_with,
)

from leadlens.functions.arrays import literal_array
from leadlens.llm.corpus import document_id, text_or_empty
from leadlens.llm.expressions import let
from leadlens.llm.words import PUNCTUATION_TABLE, Words, to_list_array, iter_chunks
from leadlens.runtime import cut_lineage, fits_broadcast, map_batches

# The Bloom filter grows with the benchmark up to 2**27 bits. Beyond that, false positives rise but no match is lost.
MAX_FILTER_POWER = 27

_FILTER_BITS_PER_SEED = 128
_PROBE_SHIFTS = (0, 18, 36)
_SEEDS = "id long, seed long, position long, n_words long, around array<long>"
_HIT = ["id", "seed", "position"]

SeedFilter = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed configuration. An overlap is ``window`` aligned words with at most ``substitutions`` mismatches.

    The ``masks`` must be lossless: for any placement of substitutions, some mask fits in the window and skips them all.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("######", "##--#-#--##")

    def __post_init__(self) -> None:
        if not all(
            set(mask) <= set("#-") and mask.startswith("#") and mask.endswith("#")
            for mask in self.masks
        ):
            raise ValueError("a mask is made of # and -, and begins and ends with #")
        alignments = [
            {shift + pos for pos in offsets}
            for offsets in self.places
            for shift in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(alignment.isdisjoint(substituted) for alignment in alignments):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {substituted}"
                )

    @property
    def places(self) -> list[list[int]]:
        """The word offsets selected by each mask."""
        return [
            [pos for pos, char in enumerate(mask) if char == "#"] for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a hit within its window."""
        return self.window - min(map(len, self.masks))

    @property
    def proofs(self) -> list[int]:
        """Bitmasks over a hit's context, each selecting words that confirm an overlap if they all match."""
        min_matches = self.window - self.substitutions
        window_masks = [
            sum(1 << pos for pos in offsets)
            for offsets in combinations(range(self.window), min_matches)
        ]
        short_item_masks = [
            (1 << length) - 1
            for length in range(min(map(len, self.masks)), min_matches)
        ]
        return sorted(
            {
                bits << shift
                for bits in window_masks + short_item_masks
                for shift in range(self.lead + 1)
            }
        )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item.

    The columns are ``doc_id``, ``item_id``, ``n_hits``, ``first_word`` and ``last_word``. The last two are the
    zero-based word positions of the first and last verified hit in the document. Words are runs of digits, letters
    and non-ASCII characters, with A to Z lower-cased. A window may extend past the end of a text, in which case each
    missing word counts as a substitution. Items too short for that must match in full, and items shorter than every
    mask are ignored as too common. Each hit is attributed to the smallest ``item_id`` it overlaps, so a passage shared
    by several items is reported once.

    Null and empty texts never match. Rows with the same id, including null, are aggregated together. Other columns
    are ignored.
    """
    min_matches = least("n_words", lit(seeds.window - seeds.substitutions)).alias(
        "needed"
    )
    items = benchmark.select(col("item_id").cast("long").alias("id"), text_or_empty())
    index = cut_lineage(
        _extract_seeds(items, seeds, lambda hashes: np.arange(len(hashes)))
        .groupBy("seed", col("around").alias("expected"), min_matches)
        .agg(F.min("id").alias("item_id"))
    )
    hits = _extract_seeds(
        docs.select(document_id().alias("id"), text_or_empty()),
        seeds,
        _build_bloom_filter(index),
    )
    return (
        _verified(hits, index, seeds)
        .groupBy(*_HIT)
        .agg(F.min("item_id").alias("item_id"))
        .groupBy(col("id").alias("doc_id"), "item_id")
        .agg(
            count("*").alias("n_hits"),
            F.min("position").alias("first_word"),
            F.max("position").alias("last_word"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return a ``contaminated`` flag, match count ``n_items`` and smallest matched ``item_id`` per ``doc_id``."""
    overlaps = find_benchmark_overlaps(docs, benchmark, seeds).select(
        "doc_id", "item_id", "n_hits"
    )
    return (
        overlaps.unionByName(docs.select(document_id()), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (count("n_hits") > 0).alias("contaminated"),
            count("n_hits").alias("n_items"),
            F.min("item_id").alias("item_id"),
        )
    )


def _verified(hits: DataFrame, index: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the hits within an overlap and their ``item_id``, using the cheaper of two exact strategies per seed."""
    hot_seeds = (
        index.groupBy("seed")
        .count()
        .filter(col("count") > len(seeds.proofs))
        .select("seed")
    )
    if hot_seeds.isEmpty():
        return _verify_hits_by_comparison(hits, index, seeds)
    hits, hot_seeds = cut_lineage(hits), _broadcast_if_small(cut_lineage(hot_seeds))
    rare_index, rare_hits = (
        df.join(hot_seeds, "seed", "left_anti") for df in (index, hits)
    )
    hot_index, hot_hits = (
        df.join(hot_seeds, "seed", "left_semi") for df in (index, hits)
    )
    return _verify_hits_by_comparison(rare_hits, cut_lineage(rare_index), seeds).union(
        _verify_hits_by_join(hot_hits, hot_index, seeds)
    )


def _verify_hits_by_comparison(
    hits: DataFrame, index: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Compare each hit's context with that of every occurrence of its seed in the benchmark."""
    matches = zip_with(
        "around",
        "expected",
        lambda actual, expected: coalesce(actual == expected, lit(False)),
    )
    match_bits = aggregate(
        matches,
        lit(0).cast("long"),
        lambda acc, is_match: acc * 2 + is_match.cast("long"),
    )
    window_masks = [
        ((1 << seeds.window) - 1) << shift for shift in range(seeds.lead + 1)
    ]
    max_matches = let(
        match_bits,
        lambda bits: array_max(
            array(*[bit_count(bits.bitwiseAND(mask)) for mask in window_masks])
        ),
    )
    return (
        hits.join(_broadcast_if_small(index), "seed")
        .filter(max_matches >= col("needed"))
        .select(*_HIT, "item_id")
    )


def _verify_hits_by_join(
    hits: DataFrame, index: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Join on the hash of the words selected by each proof mask. The benchmark side is deduplicated by join key."""
    proof_mask = col("proof")
    positions = range(seeds.lead + seeds.window)

    def add_join_keys(df: DataFrame, words: Column) -> DataFrame:
        null_bits = sum(
            words[pos].isNull().cast("long") * (1 << pos) for pos in positions
        )
        selected_words = [
            when(proof_mask.bitwiseAND(1 << pos) != 0, words[pos]) for pos in positions
        ]
        exploded = df.withColumn("proof", explode(literal_array(seeds.proofs, "long")))
        return exploded.filter(proof_mask.bitwiseAND(null_bits) == 0).withColumn(
            "key", xxhash64("seed", proof_mask, *selected_words)
        )

    index_keys = add_join_keys(index, col("expected")).filter(
        bit_count(proof_mask) == col("needed")
    )
    lookup = cut_lineage(
        index_keys.groupBy("key").agg(F.min("item_id").alias("item_id"))
    )
    return (
        add_join_keys(hits, col("around"))
        .join(_broadcast_if_small(lookup), "key")
        .select(*_HIT, "item_id")
    )


def _broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def _extract_seeds(
    texts: DataFrame, seeds: SpacedSeeds, seed_filter: SeedFilter
) -> DataFrame:
    """Extract the seeds that pass ``seed_filter``, with context word hashes in ``around`` (null outside the text)."""
    context_offsets = np.arange(-seeds.lead, seeds.window)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.split(chunk["text"], PUNCTUATION_TABLE)
            for mask_idx, mask_offsets in enumerate(seeds.places):
                hashes, in_bounds = words.grams(mask_offsets)
                hashes += np.uint64(mask_idx)
                indices = seed_filter(hashes)
                indices = indices[in_bounds[indices]]
                rows = np.searchsorted(words.offsets, indices, "right") - 1
                position = indices - words.offsets[rows]
                length = words.counts[rows]
                out_of_bounds = (position[:, None] + context_offsets < 0) | (
                    position[:, None] + context_offsets >= length[:, None]
                )
                context_hashes = words.hashes.view(np.int64).take(
                    indices[:, None] + context_offsets, mode="clip"
                )
                context = to_list_array(
                    pa.array(context_hashes.ravel(), mask=out_of_bounds.ravel()),
                    np.full(len(indices), len(context_offsets)),
                )
                columns = [
                    chunk["id"].take(rows),
                    hashes[indices].view(np.int64),
                    position,
                    length,
                    context,
                ]
                yield pa.record_batch(
                    columns, ["id", "seed", "position", "n_words", "around"]
                )

    return map_batches(texts, extract, _SEEDS)


def _build_bloom_filter(index: DataFrame) -> SeedFilter:
    """Build a Bloom filter function returning the indices of hashes that may be seeds in the materialized ``index``."""
    bit_mask = (
        1
        << min(
            (_FILTER_BITS_PER_SEED * (index.count() + 1)).bit_length(), MAX_FILTER_POWER
        )
    ) - 1
    probes = array(
        *[
            shiftrightunsigned("seed", shift).bitwiseAND(bit_mask)
            for shift in _PROBE_SHIFTS
        ]
    )
    nonzero_words = (
        index.select(explode(probes).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros((bit_mask + 1) // 64, "<i8")
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitmap = index.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))

    def is_set(hashes: np.ndarray, shift: int) -> np.ndarray:
        bit = (hashes.view(np.int64) >> shift) & bit_mask
        return (
            broadcast_bitmap.value.take(bit >> 3) >> (bit.astype(np.uint8) & 7) & 1
        ).view(bool)

    def find_candidates(hashes: np.ndarray) -> np.ndarray:
        indices = np.flatnonzero(is_set(hashes, _PROBE_SHIFTS[0]))
        for shift in _PROBE_SHIFTS[1:]:
            indices = indices[is_set(hashes[indices], shift)]
        return indices

    return find_candidates
