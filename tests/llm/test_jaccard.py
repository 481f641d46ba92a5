import random
from fractions import Fraction
from itertools import combinations

import pytest

from leadlens.llm import shingle_sets
from leadlens.llm.components import find_connected_components
from leadlens.llm.jaccard import cluster_by_jaccard
from leadlens.llm.queries import near_duplicate_classes
from tests.llm.support import (
    BLANK_TEXTS,
    documents,
    generate_words,
    shingles,
    replace_words,
)
from tests.support import create_df, read_records, collect_sorted_tuples


def brute_force_clusters(texts, length, threshold):
    doc_shingles = {doc_id: shingles(text, length) for doc_id, text in texts.items()}
    degrees, clusters = dict.fromkeys(doc_shingles, 0), {
        doc_id: {doc_id} for doc_id in doc_shingles
    }
    for (left_id, left), (right_id, right) in combinations(doc_shingles.items(), 2):
        overlap = len(left & right)
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(
            str(threshold)
        ):
            degrees[left_id] += 1
            degrees[right_id] += 1
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(doc_shingles[doc_id]), min(clusters[doc_id]), degrees[doc_id])
        for doc_id in doc_shingles
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    shared_prefix = generate_words("passage", 40)
    word_lists = [shared_prefix + generate_words(i, i) for i in range(25)]
    for group_id, group_size in enumerate([2, 3, 5, 60]):
        original = generate_words(f"family {group_id}", 150)
        word_lists += [
            replace_words(original, rng.sample(range(150), rng.randint(0, 4)))
            for _ in range(group_size)
        ]
    chain_words = generate_words("chain", 200)
    word_lists += [chain_words[start : start + 60] for start in range(0, 120, 2)]
    word_lists += [
        generate_words(i, rng.randint(1, 9), vocabulary=3) for i in range(60)
    ]
    word_lists += [generate_words("long", 60_000), generate_words("long", 59_000)]
    # This pair shares 9 of 10 three-word shingles, so its similarity is exactly the 0.9 threshold.
    word_lists += [list("abcdefghijkl"), list("ABCDEFGHIJK")]
    all_texts = [*map(" ".join, word_lists), *BLANK_TEXTS, "É", "é", "é\n"]
    return dict(zip(rng.sample(range(-(2**61), 2**61), len(all_texts)), all_texts))


@pytest.mark.parametrize(
    "length, threshold, block_tokens",
    [(3, 0.9, 1 << 18), (5, 0.8, 2000), (1, 0.5, 4000)],
)
def test_clusters_match_brute_force(
    spark, texts, monkeypatch, length, threshold, block_tokens
):
    # Lower the cutoff so that shingles from the larger near-duplicate groups are treated as hot keys.
    monkeypatch.setattr(shingle_sets, "_HOT_DRAWS", 1)
    clusters_df = cluster_by_jaccard(
        documents(spark, texts.items()), length, threshold, block_tokens
    )
    assert collect_sorted_tuples(clusters_df) == brute_force_clusters(
        texts, length, threshold
    )


def test_query_matches_brute_force(spark, tiny_dir):
    texts = {row["doc_id"]: row["text"] for row in read_records(tiny_dir, "documents")}
    assert collect_sorted_tuples(
        near_duplicate_classes(spark, tiny_dir)
    ) == brute_force_clusters(texts, 3, 0.9)


def test_deduplicates_ids_and_drops_null_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "a"), (2, "a b"), (None, "a b")]
    assert collect_sorted_tuples(cluster_by_jaccard(documents(spark, rows))) == [
        (1, 1, 1, 1),
        (2, 1, 1, 1),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted_tuples(cluster_by_jaccard(documents(spark, []))) == []


def test_long_path_with_random_node_order_forms_one_component(spark):
    nodes = random.Random(1).sample(range(40), 40)
    edges_df = create_df(
        spark,
        "node long, other long",
        [*zip(nodes, nodes[1:]), (70, 70), (81, 80), (80, 81)],
    )
    assert collect_sorted_tuples(find_connected_components(edges_df)) == [
        *((node, 0) for node in range(1, 40)),
        (81, 80),
    ]
