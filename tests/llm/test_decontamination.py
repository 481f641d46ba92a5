import random
from collections import defaultdict
from itertools import combinations

import pytest

from leadlens.llm import decontamination
from leadlens.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    flag_contaminated,
)
from leadlens.llm.queries import contamination_flags
from tests.llm.support import (
    BLANK_TEXTS,
    documents,
    plain_words,
    generate_words,
    replace_words,
)
from tests.support import physical_plan, read_records, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


def has_overlap(text, item):
    """Check every alignment of the text and item for a 13-word window with at least 11 matching words."""
    item_positions = defaultdict(list)
    diagonals = defaultdict(list)
    for item_pos, word in enumerate(plain_words(item)):
        item_positions[word].append(item_pos)
    for text_pos, word in enumerate(plain_words(text)):
        for item_pos in item_positions.get(word, ()):
            diagonals[text_pos - item_pos].append(item_pos)
    return any(
        last - first < 13
        for matches in diagonals.values()
        for first, last in zip(matches, matches[10:])
    )


def get_contamination_flags(spark, texts, items):
    flags_df = flag_contaminated(
        documents(spark, enumerate(texts)),
        documents(spark, enumerate(items), ITEMS_SCHEMA),
    )
    return [
        contaminated
        for _, contaminated in collect_sorted_tuples(flags_df, "doc_id", "contaminated")
    ]


def test_overlap_allows_two_substitutions_but_not_three(spark, lookup_path):
    item = [f"word{i}" for i in range(13)]
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join(["before", *replace_words(item, positions), "after"]).upper()
        for positions in edits
    ]
    assert get_contamination_flags(spark, texts, [", ".join(item)]) == [
        len(positions) == 2 for positions in edits
    ]


@pytest.mark.parametrize("filter_power", [6, 27])
def test_flags_match_brute_force(spark, monkeypatch, filter_power):
    monkeypatch.setattr(decontamination, "MAX_FILTER_POWER", filter_power)
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 80))) for _ in range(200)]
    items = [" ".join(rng.choices("abc", k=length)) for length in (11, 12, 13, 30, 60)]
    expected = [any(has_overlap(text, item) for item in items) for text in texts]
    assert (
        get_contamination_flags(spark, texts, items) == expected
        and 20 < sum(expected) < 180
    )


def test_lookup_matches_direct_comparison_for_templated_items(spark, monkeypatch):
    rng = random.Random(0)
    template = ["which", "of", "the", "following", "is", "true"]

    def pad_template(n_before, n_after):
        return [
            *rng.choices("abcdefghijkl", k=n_before),
            *template,
            *rng.choices("abcdefghijkl", k=n_after),
        ]

    items = [pad_template(7, 7) for _ in range(len(SpacedSeeds().proofs) + 1)] + [
        pad_template(2, 2),
        pad_template(0, 3),
        pad_template(5, 0),
    ]
    texts = [pad_template(rng.randint(0, 7), rng.randint(0, 7)) for _ in range(60)]
    texts += [replace_words(item, rng.sample(range(20), 5)) for item in items[:40]]
    texts += [*items[-3:], *(replace_words(item, [0, 8]) for item in items[-3:])]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = documents(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    overlaps_df = find_benchmark_overlaps(docs, benchmark_df)
    assert "proof" in physical_plan(overlaps_df)
    monkeypatch.setattr(
        decontamination, "_verified", decontamination._verify_hits_by_comparison
    )
    lookup_rows = collect_sorted_tuples(overlaps_df)
    assert lookup_rows == collect_sorted_tuples(
        find_benchmark_overlaps(docs, benchmark_df)
    )
    contaminated_ids = {doc_id for doc_id, *_ in lookup_rows}
    assert {100, 101, 102} < contaminated_ids and 20 < len(contaminated_ids) < 90


def test_short_items_require_full_match(spark):
    texts = ["x a b c d e f g", "a b c d e f x", "p q r", *BLANK_TEXTS]
    assert (
        get_contamination_flags(spark, texts, ["a b c d e f g", "p q r", *BLANK_TEXTS])
        == [True] + [False] * 5
    )


def test_overlaps_report_item_id_and_position_in_long_text(spark):
    item = " ".join(generate_words("item", 20, stem="q"))
    text = " ".join([*generate_words("long", 300_000), item])
    docs = documents(spark, [(1, text), (1, text), (None, item)])
    overlaps_df = find_benchmark_overlaps(
        docs,
        documents(spark, [(8, item), (7, item), (7, item), (None, item)], ITEMS_SCHEMA),
    )
    assert collect_sorted_tuples(overlaps_df.drop("n_hits")) == [
        (None, 7, 0, 14),
        (1, 7, 300_000, 300_014),
    ]


def test_empty_tables(spark):
    assert (
        get_contamination_flags(spark, ["a b c d e f"], []) == [False]
        and get_contamination_flags(spark, [], ["a b c d e f"]) == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("######",))


def test_query_matches_brute_force(spark, tiny_dir):
    items = [row["text"] for row in read_records(tiny_dir, "benchmark")]
    docs = read_records(tiny_dir, "documents")
    expected = sorted(
        (row["doc_id"], any(has_overlap(row["text"], item) for item in items))
        for row in docs
    )
    assert (
        collect_sorted_tuples(
            contamination_flags(spark, tiny_dir), "doc_id", "contaminated"
        )
        == expected
    )
