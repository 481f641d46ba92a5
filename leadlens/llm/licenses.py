"""License detection using templates with optional and wildcard regions, compiled into token automata."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    size,
    sort_array,
    transform,
)

from leadlens.llm.corpus import document_id, text_or_empty
from leadlens.llm.license_templates import PHRASES, TEMPLATES
from leadlens.llm.words import PUNCTUATION_TABLE, Words, to_list_array, iter_chunks
from leadlens.runtime import map_batches

_MARKUP_PATTERN = re.compile(r"(\[\[|\]\]|<<[^<>]*:\d+>>)")
_MATCH_FIELDS = ["label", "is_phrase", "start", "end", "mandatory"]
_SCAN_SCHEMA = """doc_id long, n_words long,
    matches array<struct<label: string, is_phrase: boolean, start: long, end: long, mandatory: long>>"""
# Number of mandatory words at which a match scores 0.5.
_EVEN_ODDS_WORDS = 3


@dataclass(frozen=True)
class Automaton:
    """A linear nondeterministic finite automaton (NFA) over words, whose last state is the accepting state.

    State ``i`` transitions to the next state on the word with hash ``expected[i]``, or on any word if that is None.
    ``skips[i]`` lists its epsilon transitions: later states it can reach without consuming a word.
    """

    expected: tuple[int | None, ...]
    skips: dict[int, list[int]]
    mandatory: int

    @classmethod
    def compile(cls, template: str) -> Automaton:
        """Compile template markup. Regions before the first mandatory word cannot decide a match and are dropped."""
        expected = []
        skips = defaultdict(list)
        open_regions = []
        mandatory_states = []
        for part in _MARKUP_PATTERN.split(template):
            if part == "[[":
                open_regions.append(len(expected))
            elif part == "]]" and open_regions:
                skips[open_regions.pop()].append(len(expected))
            elif _MARKUP_PATTERN.fullmatch(part) and part != "]]":
                end = len(expected) + int(part.removesuffix(">>").rpartition(":")[2])
                while len(expected) < end:
                    skips[len(expected)].append(end)
                    expected.append(None)
            elif part == "]]" or "<<" in part:
                raise ValueError(f"malformed markup at {part!r}")
            else:
                hashes = Words.split(
                    pa.array([part]), PUNCTUATION_TABLE
                ).hashes.tolist()
                mandatory_states += (
                    []
                    if open_regions
                    else range(len(expected), len(expected) + len(hashes))
                )
                expected += hashes
        if open_regions or not mandatory_states:
            raise ValueError(
                f"a template must close its regions and have mandatory words: {template!r}"
            )
        offset = mandatory_states[0]
        shifted_skips = {
            state - offset: [end - offset for end in ends if end > state]
            for state, ends in skips.items()
        }
        return cls(tuple(expected[offset:]), shifted_skips, len(mandatory_states))

    def run(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Return a (start, end) row for the shortest match, if any, at each start. Vectorized over ``starts``."""
        doc_ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
        # Each candidate match is packed into one integer: index into starts * stride + words consumed.
        stride = len(self.expected) + 1
        pending = defaultdict(list, {0: [np.arange(len(starts)) * stride]})
        for state, word_hash in enumerate(self.expected):
            if state not in pending:
                continue
            candidates = np.unique(np.concatenate(pending.pop(state)))
            for target_state in self.skips.get(state, ()):
                pending[target_state].append(candidates)
            positions = starts[candidates // stride] + candidates % stride
            can_advance = positions < doc_ends[candidates // stride]
            if word_hash is not None:
                can_advance[can_advance] = words.hashes[
                    positions[can_advance]
                ] == np.uint64(word_hash)
            if can_advance.any():
                pending[state + 1].append(candidates[can_advance] + 1)
        accepted = np.sort(np.concatenate([starts[:0], *pending[len(self.expected)]]))
        start_idx, shortest_idx = np.unique(accepted // stride, return_index=True)
        return np.column_stack(
            [starts[start_idx], starts[start_idx] + accepted[shortest_idx] % stride]
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
) -> DataFrame:
    """Scan the full text of each document for licenses, in a single pass without a shuffle.

    ``templates`` and ``phrases`` are (label, pattern) pairs. A word is a sequence of digits, letters and non-ASCII
    characters, with A-Z lowercased. Returns one row per input row:

    - ``doc_id``, ``n_words``, and ``matches`` with each match's ``label`` and ``start`` and ``end`` word offsets;
    - ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the number of phrase matches, their minimum and
      maximum start offsets (null if none), and their distinct labels, sorted and comma-separated;
    - ``labels``: like ``base_labels``, but also including template matches;
    - ``score``: ``m / (m + 3)``, where ``m`` is the highest mandatory word count of any match, or 0 with no match.

    Null text is treated as empty. Null and duplicate ids pass through, and other columns are ignored.
    """
    patterns = [*phrases, *templates]
    automata = [Automaton.compile(pattern) for _, pattern in patterns]
    labels = pa.array([label for label, _ in patterns], pa.string())
    mandatory_counts = np.array(
        [automaton.mandatory for automaton in automata], np.int64
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.split(chunk["text"], PUNCTUATION_TABLE)
            start, end, pattern_idx = _find_all_matches(automata, words).T
            row_idx = np.searchsorted(words.offsets, start, "right") - 1
            doc_start = words.offsets[row_idx]
            fields = [
                labels.take(pattern_idx),
                pattern_idx < len(phrases),
                start - doc_start,
                end - doc_start,
                mandatory_counts[pattern_idx],
            ]
            matches = to_list_array(
                pa.StructArray.from_arrays(fields, _MATCH_FIELDS),
                np.bincount(row_idx, minlength=len(chunk)),
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_words": words.counts, "matches": matches}
            )

    matches = col("matches")
    phrase_matches = F.filter(matches, lambda match: match["is_phrase"])
    max_mandatory = coalesce(array_max(matches["mandatory"]), lit(0))
    return map_batches(
        docs.select(document_id(), text_or_empty()), scan_batches, _SCAN_SCHEMA
    ).select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches["start"]).alias("first_word"),
        array_max(phrase_matches["start"]).alias("last_word"),
        _join_labels(phrase_matches).alias("base_labels"),
        _join_labels(matches).alias("labels"),
        (max_mandatory / (max_mandatory + _EVEN_ODDS_WORDS)).alias("score"),
        transform(
            matches, lambda match: match.dropFields("is_phrase", "mandatory")
        ).alias("matches"),
    )


def _find_all_matches(automata: Sequence[Automaton], words: Words) -> np.ndarray:
    """Return a (start, end, automaton index) row for every match, sorted by start."""
    first_hashes = {automaton.expected[0] for automaton in automata}
    starts_by_hash = {
        word_hash: np.flatnonzero(words.hashes == np.uint64(word_hash))
        for word_hash in first_hashes
    }
    match_arrays = [np.empty((0, 3), np.int64)]
    for automaton_idx, automaton in enumerate(automata):
        if len(starts := starts_by_hash[automaton.expected[0]]):
            match_arrays.append(
                np.insert(automaton.run(words, starts), 2, automaton_idx, axis=1)
            )
    matches = np.concatenate(match_arrays)
    return matches[np.argsort(matches[:, 0], kind="stable")]


def _join_labels(matches: Column) -> Column:
    return array_join(sort_array(array_distinct(matches["label"])), ",")
