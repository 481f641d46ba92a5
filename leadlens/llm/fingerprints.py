"""One-permutation MinHash document fingerprints, computed as column expressions without a shuffle.

Every shingle is hashed once. The high bits of its hash select a bin, and each bin keeps its minimum hash (Li, Owen
and Zhang 2012). Each empty bin is filled from a bin found by its own probe sequence (optimal densification,
Shrivastava 2017). Only the low bits of each bin are stored, and similarity estimates are corrected for the resulting
random collisions (b-bit MinHash, Li and König 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    bit_count,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from leadlens.llm.corpus import document_id, text_or_empty
from leadlens.llm.expressions import let, split_lowercase_words

_DIRECT_PROBES = 12


@dataclass(frozen=True)
class MinHash:
    """MinHash fingerprints of ``bins`` values with ``bits`` bits each, over shingles of ``shingle_words`` words.

    Case and whitespace differences are ignored. A text shorter than ``shingle_words`` forms a single shingle. Null,
    empty and blank texts all have the fingerprint of the empty shingle.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.bins < 2
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16, 32)
        ):
            raise ValueError("bins must be a power of two, and bits one up to 32")
        if self.bins * self.bits % 64:
            raise ValueError("a fingerprint must fill whole 64-bit words")

    def fingerprint(self, text: Column) -> Column:
        """Return the packed fingerprint of the full text as an array of longs."""
        hashes = sort_array(let(split_lowercase_words(text), self._shingle_hashes))
        return let(let(let(hashes, self._bin_minima), self._densified), self._packed)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints."""
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatched_bins(xor_word: Column) -> Column:
            folded = reduce(
                Column.bitwiseOR,
                [shiftrightunsigned(xor_word, bit) for bit in range(self.bits)],
            )
            return bit_count(folded.bitwiseAND(lit(low_bit_mask)))

        xor_words = zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        mismatches = aggregate(
            xor_words, lit(0), lambda acc, word: acc + count_mismatched_bins(word)
        )
        collision_prob = 0.5**self.bits
        return greatest(
            (1 - mismatches / self.bins - collision_prob) / (1 - collision_prob),
            lit(0.0),
        )

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return xxhash64(
                get(words, start),
                *[get(words, start + i) for i in range(1, self.shingle_words)],
            )

        return transform(
            sequence(lit(0), greatest(size(words) - self.shingle_words, lit(0))),
            hash_shingle,
        )

    def _bin(self, value: Column) -> Column:
        return (
            shiftright(value, 65 - self.bins.bit_length()).cast("int") + self.bins // 2
        )

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda x, i: (i == 0) | (self._bin(x) != self._bin(sorted_hashes[i - 1])),
        )

    def _densified(self, minima: Column) -> Column:
        """Return one value per bin, filling empty bins from the minima of the non-empty ones."""
        empty = lit(None).cast("long")

        def pad_with_nulls(value: Column, i: Column) -> Column:
            prev_bin = when(i == 0, -1).otherwise(self._bin(minima[i - 1]))
            return concat(
                array_repeat(empty, self._bin(value) - prev_bin - 1), array(value)
            )

        def fill_empty_bin(bin_values: Column, bin_idx: Column) -> Column:
            probes = [
                xxhash64(bin_idx, lit(attempt)).bitwiseAND(self.bins - 1)
                for attempt in range(_DIRECT_PROBES)
            ]
            # Further probes would visit the non-empty bins in random order, so generate that order directly.
            ranked = transform(
                minima,
                lambda value: struct(
                    xxhash64(bin_idx, -1 - self._bin(value)), value.alias("value")
                ),
            )
            source_hash = coalesce(
                *[get(bin_values, probe.cast("int")) for probe in probes],
                array_min(ranked)["value"],
            )
            # Rehash so that random collisions are independent across bins filled from the same source.
            return xxhash64(source_hash, bin_idx)

        all_bins = sequence(lit(0), lit(self.bins - 1))
        return let(
            flatten(transform(minima, pad_with_nulls)),
            lambda bin_values: transform(
                all_bins,
                lambda i: coalesce(get(bin_values, i), fill_empty_bin(bin_values, i)),
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits

        def append_bits(word: Column, value: Column) -> Column:
            return shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        return transform(
            sequence(lit(1), lit(self.bins), lit(bins_per_word)),
            lambda start: aggregate(
                F.slice(values, start, bins_per_word), lit(0).cast("long"), append_bits
            ),
        )


def as_hex(fingerprint: Column) -> Column:
    """Format a packed fingerprint as a lower-case hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def fingerprint_documents(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id`` and the packed ``fingerprint`` for every row, including rows with null or duplicate ids.

    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return docs.select(
        document_id(), minhash.fingerprint(text_or_empty()).alias("fingerprint")
    )
