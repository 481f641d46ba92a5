"""Tokenization of texts into flat arrays of 64-bit word hashes, for operators vectorized with NumPy.

Words with equal hashes are treated as equal. The collision probability for a given pair of words is one in 2**64.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. This bounds array sizes and improves CPU cache locality.
CHUNK_BYTES = 1 << 20

_SPACE = ord(" ")
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _build_separator_table(separators: bytes) -> bytes:
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


# Byte translation tables that lowercase ASCII letters and map word separators to spaces.
WHITESPACE_TABLE = _build_separator_table(string.whitespace.encode())
PUNCTUATION_TABLE = _build_separator_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as flat arrays. Text ``i`` spans word indices ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Tokenize texts using ``WHITESPACE_TABLE`` or ``PUNCTUATION_TABLE``. Texts must not be null."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Pad with trailing spaces so that every word can be read in eight-byte blocks.
        data = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(translation_table), np.uint8
        )
        in_word = data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(
                starts, counts_to_offsets([len(text) + 1 for text in encoded])
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """An unsigned hash of all bytes of each word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.beginnings(8))
        long_indices = np.flatnonzero(lengths > 8)
        if len(long_indices):
            n_extra_blocks = (lengths[long_indices] - 1) // 8
            word_indices = np.repeat(long_indices, n_extra_blocks)
            byte_offsets = 8 * concat_ranges(
                np.ones_like(n_extra_blocks), n_extra_blocks
            )
            blocks = self._bytes_at(
                self.starts[word_indices] + byte_offsets,
                np.minimum(lengths[word_indices] - byte_offsets, 8),
            )
            block_hashes = mix64(mix64(blocks) + byte_offsets.view(np.uint64))
            hashes[long_indices] += np.add.reduceat(
                block_hashes, counts_to_offsets(n_extra_blocks)[:-1]
            )
        return hashes + lengths.view(np.uint64) * _GOLDEN_GAMMA

    def beginnings(self, length: int) -> np.ndarray:
        """Return the first ``length`` bytes (at most eight) of each word, packed into an integer."""
        return self._bytes_at(self.starts, np.minimum(self.ends - self.starts, length))

    def grams(self, word_offsets: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram at ``word_offsets`` from each word, and whether it fits in that word's text."""
        word_offsets = list(word_offsets)
        n_words = len(self.starts)
        padded = np.concatenate([self.hashes, np.zeros(max(word_offsets), np.uint64)])
        ngram_hashes = np.zeros(n_words, np.uint64)
        for offset in word_offsets:
            ngram_hashes *= _GOLDEN_GAMMA
            ngram_hashes += padded[offset : offset + n_words]
        in_bounds = np.ones(n_words, bool)
        n_incomplete = np.minimum(self.counts, max(word_offsets))
        in_bounds[concat_ranges(self.offsets[1:] - n_incomplete, n_incomplete)] = False
        return mix64(ngram_hashes), in_bounds

    def _bytes_at(self, byte_offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return blocks[byte_offsets] & _LOW_BYTE_MASKS[lengths]


class KeyedValues:
    """A vectorized lookup table from unique 64-bit keys to rows of values, with a ``default`` row for missing keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float) -> None:
        self.keys = pd.Index(keys.view(np.int64))
        self.values = np.concatenate(
            [values, np.full((1, *values.shape[1:]), default, values.dtype)]
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values.take(self.keys.get_indexer(keys.view(np.int64)), axis=0)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and their values, excluding the default row."""
        return self.keys.to_numpy(), self.values[:-1]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch whole rows into chunks with about ``size`` bytes of ``text``, regardless of input batch boundaries."""
    buffer, chunk_index, byte_offset = [], 0, 0
    for batch in batches:
        row_ends = byte_offset + np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise([*find_run_starts(row_ends // size), len(batch)]):
            if buffer and row_ends[start] // size != chunk_index:
                yield _concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
            chunk_index = row_ends[start] // size
            byte_offset = row_ends[end - 1]
    if buffer:
        yield _concat_batches(buffer)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: Iterable[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )
