import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadlens.llm.corpus import (
    collect_most_frequent,
    sample_labelled_documents,
    deduplicate_by_id,
    exclude_documents,
)
from leadlens.llm.words import PUNCTUATION_TABLE, WHITESPACE_TABLE, Words, iter_chunks
from tests.llm.support import documents, plain_words, spaced_words
from tests.support import create_df, collect_sorted_tuples

TEXTS = st.lists(
    st.lists(st.sampled_from([*"aAbÉ😀\0 \n\v,\xa0", "a" * 8, "b" * 8])).map("".join),
    max_size=6,
)


@pytest.mark.parametrize(
    "translation, split",
    [(WHITESPACE_TABLE, spaced_words), (PUNCTUATION_TABLE, plain_words)],
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_word_hashes_are_consistent_and_collision_free(translation, split, texts):
    words = Words.split(pa.array(texts, pa.string()), translation)
    expected = list(map(split, texts))
    assert words.counts.tolist() == list(map(len, expected))
    flat_words = sum(expected, [])
    hashes = words.hashes.tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_chunking_preserves_all_rows_without_splitting_them():
    texts = ["a" * length for length in (0, 3, 50, 4, 4, 4, 0)]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], size=10)
    ]
    assert sum(chunks, []) == texts and len(chunks) == 3


def test_deduplication_keeps_one_row_per_id(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d")]
    assert collect_sorted_tuples(
        deduplicate_by_id(documents(spark, rows)), "doc_id", "text"
    ) == [(1, "b"), (2, "c")]


def test_labelled_sample_is_bounded_and_deterministic(spark):
    docs = documents(spark, [(doc_id, "t") for doc_id in range(400)])
    labels_df = spark.range(100, 900).selectExpr(
        "id AS doc_id", "nullif(id % 3, 2) AS label"
    )
    sample, repartitioned_sample = (
        collect_sorted_tuples(sample_labelled_documents(docs, df, 7))
        for df in (labels_df, labels_df.repartition(5))
    )
    assert (
        sample == repartitioned_sample
        and len(sample) == 7
        and all(label == doc_id % 3 for doc_id, _, label in sample)
    )


@pytest.mark.parametrize(
    "at_least, at_most, expected", [(0, 1, []), (0, 4, [0, 1]), (3, 4, [0, 1, 2])]
)
def test_collect_most_frequent_respects_row_limits(spark, at_least, at_most, expected):
    counts_df = create_df(spark, "word long, count long", enumerate([9, 9, 1, 1, 1]))
    assert (
        collect_most_frequent(counts_df, "word", at_least, at_most)["word"].to_pylist()
        == expected
    )


def test_exclude_documents_drops_rejected_ids_and_preserves_columns(spark, lookup_path):
    docs = documents(
        spark, [("a", 1), ("b", 2), ("c", None)], "text string, doc_id long"
    )
    filtered_df = exclude_documents(
        docs, create_df(spark, "doc_id long", [(2,), (2,), (None,)])
    )
    assert filtered_df.columns == docs.columns and collect_sorted_tuples(
        filtered_df, "text"
    ) == [("a",), ("c",)]
