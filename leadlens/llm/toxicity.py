"""Toxicity scoring by the likelihood ratio of two Kneser-Ney models, trained on toxic and on ordinary text.

Each is a bigram model that backs off to the unigram, then to the word's stem, and finally to counts pooled across
both classes. All counts are continuation counts (the number of distinct words preceding an n-gram), so duplicate
documents and repeated lines add no extra weight.

Only n-grams whose frequency differs significantly between the classes keep per-class counts. Rare and uninformative
ones use the pooled counts, so they cannot bias the comparison. Probabilities are stored relative to that shared
backoff distribution, which cancels out of the likelihood ratio and keeps the model small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from leadlens.functions.algebra import sigmoid
from leadlens.llm.corpus import document_id, sample_labelled_documents, text_or_empty
from leadlens.llm.words import PUNCTUATION_TABLE, KeyedValues, Words, iter_chunks, mix64
from leadlens.runtime import cut_lineage, map_batches
from leadlens.sources import storage

DISCOUNT = 0.75
STEM_BYTES = 6
PASSAGE_WORDS = 200

_CLASSES = ("ordinary", "toxic")
# Added to a text's length when normalising, so that a single word cannot dominate the score of a very short text.
_LENGTH_PRIOR = 20


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings: use at most ``max_labelled_rows`` documents and ``max_expressions`` n-grams per level.

    An n-gram keeps per-class counts if its frequency in one class is at least ``min_contrast`` times that in the
    other, and the difference is significant after correcting for multiple comparisons.
    """

    max_labelled_rows: int = 10_000
    max_expressions: int = 100_000
    min_contrast: float = 5.0


@dataclass(frozen=True)
class _NgramLevel:
    """One n-gram order of both models: probabilities of selected n-grams, and backoff weights by context."""

    kept: KeyedValues
    backoff: KeyedValues

    @classmethod
    def of(cls, counts: pa.Table, lower_probs: np.ndarray | float) -> _NgramLevel:
        """Build a level from :func:`_select_discriminative_ngrams` rows and their lower-order probabilities."""
        context, key, shared_probs = (
            counts[name].to_numpy() for name in ("context", "key", "shared")
        )
        class_counts, totals, n_types = (
            _stack_class_counts(counts, prefix) for prefix in ("", "total_", "kinds_")
        )
        discounted = (
            np.maximum(class_counts - DISCOUNT, 0) / shared_probs[:, None]
            + DISCOUNT * n_types * lower_probs
        )
        probs = np.where(totals > 0, discounted / np.maximum(totals, 1), lower_probs)
        contexts, context_indices = np.unique(context, return_inverse=True)
        residual_mass, lower_residual_mass = np.ones((2, len(contexts), len(_CLASSES)))
        np.subtract.at(residual_mass, context_indices, probs * shared_probs[:, None])
        np.subtract.at(
            lower_residual_mass, context_indices, lower_probs * shared_probs[:, None]
        )
        return cls(
            KeyedValues(_hash_pairs(context, key), probs, np.nan),
            KeyedValues(contexts, residual_mass / lower_residual_mass, 1),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        (keys, probs), (contexts, weights) = self.kept.entries(), self.backoff.entries()
        storage.write_arrays(
            spark,
            path,
            {"keys": keys, "own": probs, "contexts": contexts, "weights": weights},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> _NgramLevel:
        arrays = storage.read_arrays(spark, path)
        ngram_probs = KeyedValues(arrays["keys"], arrays["own"], np.nan)
        return cls(ngram_probs, KeyedValues(arrays["contexts"], arrays["weights"], 1))

    def apply(
        self, context: np.ndarray, key: np.ndarray, lower_probs: np.ndarray | float
    ) -> np.ndarray:
        probs = self.kept[_hash_pairs(context, key)]
        return np.where(np.isnan(probs), self.backoff[context] * lower_probs, probs)


@dataclass(frozen=True)
class ClassModels:
    """The language models for the ordinary and toxic classes."""

    stems: _NgramLevel
    words: _NgramLevel
    pairs: _NgramLevel

    @classmethod
    def fit(cls, examples: DataFrame, settings: ToxicitySettings) -> ClassModels:
        """Fit both models on rows with a ``text`` and a ``label`` of 0 or 1."""
        bigrams = cut_lineage(_count_pair_continuations(examples))
        continuation_counts = [count_if(col(name) > 0).alias(name) for name in _CLASSES]
        words = cut_lineage(bigrams.groupBy("word", "stem").agg(*continuation_counts))
        # Adding one to the denominator reserves probability mass for out-of-vocabulary words.
        pooled_count = col("ordinary") + col("toxic")
        words = words.withColumn(
            "shared",
            pooled_count / (1 + (words.agg(F.sum(pooled_count)).first()[0] or 0)),
        )
        stems = words.groupBy("stem").agg(
            *[F.sum(name).alias(name) for name in (*_CLASSES, "shared")]
        )

        stem_level = _NgramLevel.of(
            _select_discriminative_ngrams(stems, "stem", None, settings).toArrow(), 1.0
        )
        selected = _select_discriminative_ngrams(
            words, "word", None, settings
        ).toArrow()
        word_level = _NgramLevel.of(
            selected,
            _compute_unigram_probabilities([stem_level], [selected["stem"].to_numpy()]),
        )
        selected_bigrams = broadcast(
            _select_discriminative_ngrams(bigrams, "word", "previous", settings)
        )
        selected = (
            words.select("word", "shared").join(selected_bigrams, "word").toArrow()
        )
        lower_probs = _compute_unigram_probabilities(
            [stem_level, word_level],
            [selected["stem"].to_numpy(), selected["word"].to_numpy()],
        )
        return cls(stem_level, word_level, _NgramLevel.of(selected, lower_probs))

    def relative_probabilities(
        self, previous: np.ndarray, word: np.ndarray, stem: np.ndarray
    ) -> np.ndarray:
        """Return each word's probability under the ordinary and toxic models, divided by its shared backoff."""
        return self.pairs.apply(
            previous,
            word,
            _compute_unigram_probabilities([self.stems, self.words], [stem, word]),
        )

    def margins(self, texts: DataFrame, key_col: str) -> DataFrame:
        """Compute the per-word log-likelihood ratio, toxic to ordinary, of each text and its most toxic passage."""
        broadcast_models = texts.sparkSession.sparkContext.broadcast(self)

        def compute_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                words, keys = compute_word_keys(chunk["text"])
                ordinary_probs, toxic_probs = (
                    broadcast_models.value.relative_probabilities(**keys).T
                )
                text_margins, passage_margins = _aggregate_log_ratios(
                    np.log(toxic_probs / ordinary_probs), words
                )
                yield pa.record_batch(
                    {
                        key_col: chunk[key_col],
                        "n_words": words.counts,
                        "margin": text_margins,
                        "worst": passage_margins,
                    }
                )

        key_type = texts.schema[key_col].dataType.simpleString()
        return map_batches(
            texts,
            compute_margins,
            f"{key_col} {key_type}, n_words long, margin double, worst double",
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models, with logistic regression ``weights`` for the two margins and the intercept."""

    models: ClassModels
    weights: tuple[float, float, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1; other labels are ignored.

        An id with both labels is treated as toxic. Unless both classes are present nothing can be learned, and every
        text gets the smoothed toxic class prior, which is one third if there are no labels at all.
        """
        valid_labels = labels.filter(col("toxic").isin(0, 1)).select(
            "doc_id", col("toxic").cast("int").alias("label")
        )
        examples = cut_lineage(
            sample_labelled_documents(
                docs, valid_labels, settings.max_labelled_rows
            ).drop("doc_id")
        )
        models = ClassModels.fit(examples, settings)
        margins = models.margins(examples, "label").toArrow()
        return cls(
            models,
            _fit_platt_scaling(
                np.column_stack([margins["margin"], margins["worst"]]),
                margins["label"].to_numpy(),
            ),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save a new version under ``model_dir``. Concurrent readers get the complete previous version."""
        with storage.new_version(spark, model_dir) as version_dir:
            for name, level in vars(self.models).items():
                level.save(spark, f"{version_dir}/{name}.npz")
            storage.write_json(spark, f"{version_dir}/weights.json", self.weights)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ToxicityModel:
        """Load the latest version. Raises ``FileNotFoundError`` if ``model_dir`` has no saved model."""
        version_dir = storage.latest_version_path(spark, model_dir)
        models = ClassModels(
            *[
                _NgramLevel.load(spark, f"{version_dir}/{level.name}.npz")
                for level in fields(ClassModels)
            ]
        )
        return cls(
            models, tuple(storage.read_json(spark, f"{version_dir}/weights.json"))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` in [0, 1], ``predicted`` (1 if score >= 0.5) and ``margin``.

        The score combines the full text and its most toxic passage, so a long clean text cannot mask a toxic part.
        Only the text is used as a feature. Null or empty texts score 0. Null and duplicate ids pass through, and other
        columns are ignored. Scoring requires no shuffle.
        """
        margins = self.models.margins(
            docs.select(document_id(), text_or_empty()), "doc_id"
        )
        logit = (
            self.weights[0] * col("margin")
            + self.weights[1] * col("worst")
            + self.weights[2]
        )
        scored = margins.withColumn(
            "score", when(col("n_words") > 0, 1 / (1 + exp(-logit))).otherwise(0.0)
        )
        return scored.select(
            "doc_id",
            "score",
            (col("score") >= 0.5).cast("int").alias("predicted"),
            "margin",
        )


def compute_word_keys(texts: pa.Array) -> tuple[Words, dict[str, np.ndarray]]:
    """Return the lowercased words without punctuation, and their ``word``, ``stem`` and ``previous`` word keys."""
    words = Words.split(pc.utf8_lower(texts), PUNCTUATION_TABLE)
    word = words.hashes.view(np.int64)
    stem = words.beginnings(STEM_BYTES).view(np.int64)
    return words, {"previous": _lag_keys(word, words), "word": word, "stem": stem}


def _lag_keys(keys: np.ndarray, words: Words) -> np.ndarray:
    lagged = np.roll(keys, 1)
    lagged[words.offsets[:-1][words.counts > 0]] = 0
    return lagged


def _hash_pairs(context: np.ndarray, key: np.ndarray) -> np.ndarray:
    return mix64(context.view(np.uint64)) + key.view(np.uint64)


def _compute_unigram_probabilities(
    levels: list[_NgramLevel], keys: list[np.ndarray]
) -> np.ndarray:
    probs = 1.0
    for level, key in zip(levels, keys):
        probs = level.apply(np.zeros(1, np.int64), key, probs)
    return probs


def _aggregate_log_ratios(
    log_ratios: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's smoothed mean log ratio, and the maximum mean over its sliding-window passages."""
    # Sum in fixed point so that a text's result does not depend on the preceding texts.
    resolution = 2.0**-24
    prefix_sums = np.append(
        0, np.cumsum(np.rint(log_ratios / resolution).astype(np.int64))
    )
    window_ends = np.minimum(
        np.arange(len(log_ratios)) + PASSAGE_WORDS, words.offsets[1:][words.rows]
    )
    max_sums = np.zeros(len(words.counts))
    has_words = words.counts > 0
    max_sums[has_words] = np.maximum.reduceat(
        prefix_sums[window_ends] - prefix_sums[:-1], words.offsets[:-1][has_words]
    )
    return (
        np.diff(prefix_sums[words.offsets])
        * resolution
        / (words.counts + _LENGTH_PRIOR),
        max_sums * resolution / PASSAGE_WORDS,
    )


def _count_pair_continuations(examples: DataFrame) -> DataFrame:
    """Count the distinct words preceding each (``previous``, ``word``) bigram in ``ordinary`` and ``toxic`` texts."""

    def extract_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words, keys = compute_word_keys(chunk["text"])
            predecessors = _lag_keys(keys["previous"], words).astype(np.int32)
            yield pa.record_batch(
                keys
                | {"before": predecessors, "label": chunk["label"].take(words.rows)}
            )

    trigrams = map_batches(
        examples,
        extract_trigrams,
        "previous long, word long, stem long, before int, label int",
    )
    counts = [
        count_if(col("label") == label).alias(name)
        for label, name in enumerate(_CLASSES)
    ]
    return trigrams.distinct().groupBy("previous", "word", "stem").agg(*counts)


def _select_discriminative_ngrams(
    counts: DataFrame, key_col: str, context_col: str | None, settings: ToxicitySettings
) -> DataFrame:
    """Select the n-grams that differ most significantly by class, with per-context ``total_`` and ``kinds_`` counts."""
    agg_exprs = [
        *[F.sum(name).alias(f"total_{name}") for name in _CLASSES],
        *[count_if(col(name) > 0).alias(f"kinds_{name}") for name in _CLASSES],
    ]
    global_stats = counts.agg(*agg_exprs).first().asDict()
    totals = [global_stats[f"total_{name}"] or 1 for name in _CLASSES]
    rates = [col(name) / total for name, total in zip(_CLASSES, totals)]
    pooled_rate = (col("ordinary") + col("toxic")) / sum(totals)
    # To correct for multiple comparisons, the likelihood ratio of per-class rates to a pooled rate must reach the
    # total n-gram count.
    log_ratio = sum(
        zeroifnull(col(name) * log(rate / pooled_rate))
        for name, rate in zip(_CLASSES, rates)
    )
    is_discriminative = (log_ratio >= math.log(sum(totals))) & (
        greatest(*rates) >= settings.min_contrast * least(*rates)
    )
    keyed = counts.withColumns(
        {
            "key": col(key_col),
            "context": col(context_col) if context_col else lit(0).cast("long"),
        }
    )
    selected = (
        keyed.filter(is_discriminative)
        .orderBy(log_ratio.desc(), "context", "key")
        .limit(settings.max_expressions)
    )
    if not context_col:
        return selected.withColumns(
            {name: lit(count or 0) for name, count in global_stats.items()}
        )
    return (
        keyed.groupBy("context")
        .agg(*agg_exprs)
        .join(broadcast(cut_lineage(selected)), "context")
    )


def _stack_class_counts(counts: pa.Table, prefix: str) -> np.ndarray:
    return np.column_stack([counts[prefix + name].to_numpy() for name in _CLASSES])


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[float, float, float]:
    """Fit Platt scaling weights using Newton's method, with a step-halving line search to avoid overshooting."""
    n_toxic = int(labels.sum())
    n_ordinary = int(len(labels) - labels.sum())
    weights = np.array([0.0, 0.0, math.log((n_toxic + 1) / (n_ordinary + 2))])
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    features = np.column_stack([margins, np.ones(len(labels))])

    def compute_loss(candidate: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
        )

    for _ in range(50 if n_toxic and n_ordinary else 0):
        scores = sigmoid(features @ weights)
        hessian = features.T * (scores * (1 - scores)) @ features + 1e-9 * np.eye(3)
        step = np.linalg.solve(hessian, features.T @ (scores - targets))
        weights = min(
            (weights - step / 2**halvings for halvings in range(8)), key=compute_loss
        )
    return tuple(weights.tolist())
