import numpy as np
import pytest
from pyspark.sql.functions import col

from leadlens.llm.fingerprints import MinHash, as_hex, fingerprint_documents
from tests.llm.support import BLANK_TEXTS, documents, generate_words, shingles
from tests.support import create_df, physical_plan, collect_sorted_tuples


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("length", [8, 40, 1500])
def test_similarity_estimates_are_unbiased_regardless_of_bin_occupancy(
    spark, bits, length
):
    minhash, pairs = MinHash(bits=bits), []
    for i in range(60):
        words = generate_words(i, length)
        prefix_length = length * i // 59
        pairs.append(
            (
                " ".join(words),
                " ".join(
                    words[:prefix_length]
                    + generate_words(i, length - prefix_length, stem="x")
                ),
            )
        )
    shingle_pairs = [[shingles(text, 5) for text in pair] for pair in pairs]
    fingerprint_cols = [minhash.fingerprint(col(name)) for name in "ab"]
    estimates = (
        create_df(spark, "a string, b string", pairs)
        .select(minhash.similarity(*fingerprint_cols))
        .collect()
    )
    errors = np.ravel(estimates) - [
        len(left & right) / len(left | right) for left, right in shingle_pairs
    ]
    assert abs(errors.mean()) < 0.03 and np.abs(errors).max() < 0.25


def test_texts_equal_after_normalization_share_a_fingerprint(spark):
    long_text = " ".join(generate_words(0, 100_000))
    rows = [
        *((1, text) for text in BLANK_TEXTS),
        (None, "A b"),
        (None, " a\nB"),
        (2, "b a"),
        (3, long_text),
        (3, long_text),
    ]
    fingerprints_df = fingerprint_documents(documents(spark, rows))
    actual = collect_sorted_tuples(
        fingerprints_df.select("doc_id", as_hex(col("fingerprint")))
    )
    assert (
        len(actual) == len(rows)
        and len(set(actual)) == len({hex_digest for _, hex_digest in actual}) == 4
    )
    assert {len(hex_digest) for _, hex_digest in actual} == {
        256
    } and "Python" not in physical_plan(fingerprints_df)


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_rejects_fingerprint_size_not_multiple_of_64_bits():
    with pytest.raises(ValueError, match="whole 64-bit words"):
        MinHash(bins=8, bits=4)
