import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from leadlens.llm import gru
from leadlens.llm.lm_scoring import LanguageModel, LanguageModelSettings
from leadlens.llm.queries import language_model_scores
from tests.llm.support import BLANK_TEXTS, documents, generate_words, spaced_words
from tests.support import read_records, collect_sorted_tuples

NUM_SYMBOLS = 11
SMALL_MODEL_SETTINGS = LanguageModelSettings(
    vocabulary=12, spelling_bits=2, hidden=8, lanes=4, window=8, rate=0.03, slices=2
)


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    initial_weights = gru.initialize_weights(np.arange(NUM_SYMBOLS), hidden=4, seed=0)
    return {
        name: values + rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights.items()
    }


def reference_log_probability(weights, symbols):
    """Compute a sequence's log probability directly from the GRU equations, one symbol at a time."""
    state, log_prob = np.zeros(4), 0.0
    for previous, symbol in zip([gru.END_TOKEN, *symbols], symbols):
        input_proj = (
            weights["input"] @ weights["embedding"][previous] + weights["bias"]
        ).reshape(3, -1)
        hidden_proj = (weights["recurrent"] @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, weights["members"].shape[2])
        for matrix, target in (
            (weights["classes"], class_id),
            (weights["members"][class_id], member_id),
        ):
            logits = np.append(state, 1) @ matrix
            log_prob += logits[target] - np.log(np.exp(logits).sum())
    return log_prob


def unigram_scores(training_texts, texts):
    counts = Counter(
        token for text in training_texts for token in [*spaced_words(text), None]
    )
    total, rows = counts.total(), []
    for doc_id, text in sorted(texts.items()):
        token_counts = [counts[token] for token in [*spaced_words(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        rows.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                total,
                pytest.approx(score),
            )
        )
    return rows


@pytest.mark.parametrize("lanes, steps", [(1, 500), (3, 4), (64, 7)])
def test_batched_log_probabilities_match_reference(weights, lanes, steps):
    rng = random.Random(0)
    texts = [
        [*rng.choices(range(1, NUM_SYMBOLS), k=length), gru.END_TOKEN]
        for length in (0, 5, 90, 0, 1, 17)
    ]
    actual = gru.compute_document_log_probabilities(
        weights, np.concatenate(texts), lanes, steps
    )
    np.testing.assert_allclose(
        actual, [reference_log_probability(weights, text) for text in texts]
    )


def test_gradients_match_finite_differences(weights):
    texts = [[3, 9, 3, gru.END_TOKEN], [10, 1, gru.END_TOKEN]]
    rng = np.random.default_rng(1)
    (gradients,) = gru.iter_window_gradients(
        weights, np.concatenate(texts), lanes=1, steps=7
    )
    assert set(gradients) == set(weights)
    for name, gradient in gradients.items():
        direction = rng.normal(size=gradient.shape)
        perturbed_weights = [
            weights | {name: weights[name] + eps * direction} for eps in (1e-6, -1e-6)
        ]
        loss_plus, loss_minus = (
            -sum(reference_log_probability(params, text) for text in texts) / 7
            for params in perturbed_weights
        )
        assert (loss_plus - loss_minus) / 2e-6 == pytest.approx(
            (gradient * direction).sum(), rel=1e-5
        ), name


def test_model_learns_long_range_dependency(spark):
    # The last word repeats the first, so predicting it requires three words of context.
    rows = [(doc_id, "{0} x y {0}".format("ab"[doc_id % 2])) for doc_id in range(3000)]
    model = LanguageModel.fit(
        documents(spark, rows), replace(SMALL_MODEL_SETTINGS, epochs=2)
    )
    scores_df = model.score(
        documents(spark, enumerate(["a x y a", "b x y b", "a x y b"]))
    )
    (_, a_score), (_, b_score), (_, mismatch_score) = collect_sorted_tuples(
        scores_df, "doc_id", "score"
    )
    assert 0.9 < 10**a_score + 10**b_score <= 1 and mismatch_score < a_score - 2


def test_counts_are_exact_whether_words_are_broadcast_or_joined(spark):
    texts = dict(
        enumerate(
            [
                *BLANK_TEXTS,
                "W1 É é",
                *(
                    " ".join(generate_words(size, size))
                    for size in (30, 20_000, 300, 40)
                ),
            ]
        )
    )
    training_rows = [row for row in texts.items() if row[0] != 6]
    docs = documents(spark, [*texts.items(), (3, texts[3]), (None, "no id")])
    results = [
        collect_sorted_tuples(
            LanguageModel.fit(
                documents(spark, training_rows),
                replace(SMALL_MODEL_SETTINGS, listed_words=word_limit),
            ).score(docs)
        )
        for word_limit in (20, 100_000)
    ]
    assert [row[:5] for row in results[0]] == unigram_scores(
        dict(training_rows).values(), texts
    )
    np.testing.assert_allclose(*results)


def test_model_fitted_on_empty_corpus_can_score(spark):
    model = LanguageModel.fit(documents(spark, []), SMALL_MODEL_SETTINGS)
    ((*counts, score),) = collect_sorted_tuples(
        model.score(documents(spark, [(1, "a b")]))
    )
    assert counts == [1, 3, 0, 0, 0.0] and -10 < score < 0
    assert model.score(documents(spark, [])).collect() == []


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in read_records(data_dir, "documents")}
    training_texts = [
        text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    rows = sorted(language_model_scores(spark, data_dir).collect())
    assert [(row.doc_id, *row[2:6]) for row in rows] == unigram_scores(
        training_texts, texts
    )
    held_out = [row for row in rows if row.held_out]
    assert len(held_out) == len(texts) - len(training_texts)
    assert sum(row.score for row in held_out) > 0.9 * sum(
        row.base_score for row in held_out
    )
