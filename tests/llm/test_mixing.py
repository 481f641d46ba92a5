from collections import Counter

import numpy as np
import pytest

from leadlens.llm.mixing import (
    Mixture,
    sample_mixture,
    fit_rates,
    compute_mixture_rates,
)
from leadlens.llm.queries import LANGUAGE_WEIGHTS, language_mixture
from tests.llm.support import BLANK_TEXTS, documents, generate_words
from tests.support import create_df, physical_plan, read_records, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, domain string"


def expected_tokens(rows):
    return sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in rows)


def test_rates_match_numpy_projected_gradient_descent(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([0.6, 0.3, 0.1], 80)
    token_counts = rng.integers(0, 500, 80)
    target_shares = np.array([0.1, 0.4, 0.5])
    domain_tokens = token_counts @ posteriors
    rates = np.ones(80)
    for _ in range(13):
        rates = np.clip(
            rates
            - posteriors
            @ (
                (rates * token_counts @ posteriors - target_shares * token_counts.sum())
                / domain_tokens
            ),
            0,
            2,
        )
    schema = "doc_id long, n_tokens long, posteriors array<double>"
    posteriors_df = create_df(
        spark, schema, zip(range(80), token_counts.tolist(), posteriors.tolist())
    )
    rates_df = fit_rates(
        posteriors_df,
        Mixture(dict(zip("abc", target_shares)), max_rate=2, tolerance=0, max_steps=13),
    )
    np.testing.assert_allclose(
        [rate for _, rate in collect_sorted_tuples(rates_df, "doc_id", "rate")],
        rates,
        atol=1e-12,
    )
    assert rates.min() == 0 and rates.max() == 2


def test_sampled_mixture_matches_target_weights(spark):
    stems = ["x" if doc_id % 5 else "y" for doc_id in range(1000)]
    texts = [
        " ".join(generate_words(doc_id, 40, 200, stem))
        for doc_id, stem in enumerate(stems)
    ]
    texts += [
        " ".join(generate_words(0, 12, 200, "x") + generate_words(0, 13, 200, "y")),
        *BLANK_TEXTS,
    ]
    docs = documents(spark, [*enumerate(texts), (None, "x1")])
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [*enumerate(stems[:500]), (1, None), (2, "unwanted"), (None, "x")],
    )
    rates_df = compute_mixture_rates(
        docs, labels_df, Mixture({"x": 1, "y": 1, "unlabelled": 5}, budget=0.8)
    )
    rows = sorted(rates_df.collect())
    assert [row.domain for row in rows[:1000]] == stems and 0.02 < rows[
        1000
    ].posteriors[1] < 0.98
    assert [(row.n_tokens, row.rate) for row in rows[1001:]] == [(0, 0.8)] * 3
    np.testing.assert_allclose(expected_tokens(rows), [16_010, 16_010, 0], rtol=0.005)
    sampled_df = sample_mixture(docs, rates_df)
    copies = Counter(
        doc_id for (doc_id,) in collect_sorted_tuples(sampled_df, "doc_id")
    )
    assert sampled_df.columns == docs.columns and all(
        copies[row.doc_id] == row.copies for row in rows
    )
    assert sum(
        copies[doc_id] for doc_id in range(0, 1000, 5)
    ) / copies.total() == pytest.approx(0.5, abs=0.04)
    assert "Python" not in physical_plan(sampled_df)


def test_rates_are_uniform_without_labels(spark):
    docs = documents(spark, [(1, "a " * 300_000), (1, "a " * 300_000), (2, "b")])
    rates_df = compute_mixture_rates(
        docs, create_df(spark, LABELS_SCHEMA, []), Mixture({"x": 1, "y": 3}, budget=0.5)
    )
    expected = [(1, 300_000, [0.5, 0.5], 0.5), (2, 1, [0.5, 0.5], 0.5)]
    assert (
        collect_sorted_tuples(rates_df, "doc_id", "n_tokens", "posteriors", "rate")
        == expected
    )


def test_empty_input_returns_no_rates(spark):
    assert (
        compute_mixture_rates(
            documents(spark, []), create_df(spark, LABELS_SCHEMA, []), Mixture({"x": 1})
        ).collect()
        == []
    )


def test_query_detects_languages_and_matches_target_weights(spark, data_dir):
    rows = language_mixture(spark, data_dir).collect()
    languages = {
        row["doc_id"]: row["lang"] for row in read_records(data_dir, "documents")
    }
    assert (
        len(rows) == len(languages)
        and np.mean([row.domain == languages[row.doc_id] for row in rows]) > 0.9
    )
    shares = expected_tokens(rows) / sum(row.n_tokens for row in rows)
    np.testing.assert_allclose(shares, list(LANGUAGE_WEIGHTS.values()), atol=1e-3)
