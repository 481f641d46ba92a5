"""Corpus resampling to target domain weights, with probabilistic domain membership.

A naive Bayes classifier, trained on a table of labelled documents, gives every document a posterior over the domains.
A document with t tokens, posterior p and sampling rate r adds ``r * t * p`` to the expected per-domain token totals,
and projected gradient descent fits the rates to the targets. All row-level work uses built-in Spark functions.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    element_at,
    exp,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    sign,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from leadlens.functions.arrays import literal_array, quoted
from leadlens.llm.corpus import (
    document_id,
    sample_labelled_documents,
    deduplicate_by_id,
    text_or_empty,
)
from leadlens.llm.expressions import let, split_lowercase_words
from leadlens.runtime import cut_lineage

logger = logging.getLogger(__name__)

# Words are hashed into this many buckets, which bounds the size of the broadcast classifier.
WORD_BUCKETS = 1 << 16

_SMOOTHING = 0.1
_STEPS_PER_CHECKPOINT = 10


@dataclass(frozen=True)
class Mixture:
    """Target token share per domain, and constraints on the sampling rates.

    ``budget`` is the output size as a multiple of the corpus token count, and no document is sampled more than
    ``max_rate`` times. Fitting stops when no domain total changes by more than ``tolerance`` times the token budget
    in one step, or after ``max_steps``.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 100
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.weights.values(), default=0) < 0 or sum(self.weights.values()) <= 0:
            raise ValueError("weights must not be negative, and one must be positive")
        if self.budget <= 0 or self.max_rate <= 0:
            raise ValueError("budget and max_rate must be positive")


def compute_mixture_rates(
    docs: DataFrame,
    labels: DataFrame,
    mixture: Mixture,
    max_labelled_rows: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, predicted ``domain``, ``posteriors``, ``rate`` and ``copies`` per document.

    ``labels`` has columns ``doc_id`` and ``domain``. The classifier trains on at most ``max_labelled_rows`` of its
    rows, then scores the full text of every document. ``posteriors`` follow the order of ``mixture.weights``.
    ``copies`` is the rate stochastically rounded using a hash of the id, so its expected value equals the rate.

    A domain with no labelled documents has posterior 0, and its weight is redistributed to the others. With no labels
    at all, domains are equally likely. Infeasible targets are approximated as closely as the constraints allow. Null
    or empty text has no tokens and keeps the corpus mean rate. Rows with a null id are dropped and the rest are
    deduplicated by id, see :func:`deduplicate_by_id`. Other columns, and labels for other domains, are ignored.
    """
    domains = list(mixture.weights)
    texts = deduplicate_by_id(docs.select(document_id(), text_or_empty()))
    domain_labels = labels.select("doc_id", col("domain").alias("label")).filter(
        col("label").isin(domains)
    )
    posteriors_df = cut_lineage(
        compute_domain_posteriors(
            texts,
            sample_labelled_documents(texts, domain_labels, max_labelled_rows),
            domains,
        )
    )
    top_domain_pos = array_position("posteriors", array_max("posteriors")).cast("int")
    uniform_sample = pmod(xxhash64("doc_id", lit(mixture.seed)), lit(1 << 40)) / (
        1 << 40
    )
    return fit_rates(posteriors_df, mixture).select(
        "doc_id",
        "n_tokens",
        element_at(literal_array(domains), top_domain_pos).alias("domain"),
        "posteriors",
        "rate",
        floor(col("rate") + uniform_sample).cast("int").alias("copies"),
    )


def sample_mixture(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, with all columns, by its id's ``copies`` from :func:`compute_mixture_rates`."""
    rows = docs.select("doc_id", struct(*map(quoted, docs.columns)).alias("row"))
    sampled_df = rows.join(
        rates.filter(col("copies") > 0).select("doc_id", "copies"), "doc_id"
    )
    return sampled_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def compute_domain_posteriors(
    texts: DataFrame, labelled_df: DataFrame, domains: Sequence[str]
) -> DataFrame:
    """Fit multinomial naive Bayes on ``text`` and ``label``, and return ``doc_id``, ``n_tokens`` and ``posteriors``.

    Words within a document are far from independent, so the log-likelihood is divided by ``sqrt(n_tokens + 1)``.
    """
    domain_indices = range(len(domains))
    count_exprs = [
        count_if(col("label") == name).alias(f"count_{i}")
        for i, name in enumerate(domains)
    ]
    doc_counts = labelled_df.agg(*count_exprs).first()
    bucket_counts = cut_lineage(
        _explode_word_buckets(labelled_df, "label")
        .dropna()
        .groupBy("bucket")
        .agg(*count_exprs)
    )
    totals = [
        total or 1
        for total in bucket_counts.agg(
            *[F.sum(f"count_{i}") for i in domain_indices]
        ).first()
    ]
    # Smooth each domain's frequencies towards the cross-domain mean, and take likelihood ratios against that mean.
    frequencies = [col(f"count_{i}") / totals[i] for i in domain_indices]
    ratios = [
        (1 - _SMOOTHING) * len(domains) * freq / _sum_columns(frequencies) + _SMOOTHING
        for freq in frequencies
    ]
    model = bucket_counts.select(
        "bucket", *[log(ratio).alias(f"evidence_{i}") for i, ratio in enumerate(ratios)]
    )

    n_tokens = F.count("bucket")
    evidence = [
        coalesce(F.sum(f"evidence_{i}"), lit(0.0)) / sqrt(n_tokens + 1)
        for i in domain_indices
    ]
    log_priors = [log(lit(count if any(doc_counts) else 1)) for count in doc_counts]
    logits = array(
        *[
            coalesce(prior + score, lit(float("-inf")))
            for prior, score in zip(log_priors, evidence)
        ]
    )
    grouped_by_doc = (
        _explode_word_buckets(texts, "doc_id")
        .join(broadcast(model), "bucket", "left")
        .groupBy("doc_id")
    )
    logits_df = grouped_by_doc.agg(n_tokens.alias("n_tokens"), logits.alias("logits"))
    return logits_df.select(
        "doc_id", "n_tokens", _softmax(col("logits")).alias("posteriors")
    )


def fit_rates(posteriors_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``rate``, fitted by projected gradient descent, to materialized rows of ``n_tokens`` and ``posteriors``.

    The loss sums each domain's squared error against its target, divided by the domain's token count. A document's
    update is its gradient divided by its own token count; with this scaling, a step size of 1 never overshoots. Each
    step runs a single aggregation that returns one value per domain.
    """
    domain_indices = range(len(mixture.weights))

    def compute_domain_totals(df: DataFrame, rate: Column) -> list[float]:
        expected_tokens_df = df.select(
            (rate * col("n_tokens")).alias("drawn"), "posteriors"
        )
        sums = expected_tokens_df.agg(
            *[F.sum(col("drawn") * col("posteriors")[i]) for i in domain_indices]
        )
        return [total or 0.0 for total in sums.first()]

    def apply_gradient_step(rate: Column, residuals: Column) -> Column:
        gradient = _sum_columns(
            col("posteriors")[i] * residuals[i] for i in domain_indices
        )
        return least(
            greatest(rate - sign("n_tokens") * gradient, lit(0.0)),
            lit(float(mixture.max_rate)),
        )

    domain_sizes = compute_domain_totals(posteriors_df, lit(1.0))
    weights = [
        weight if size else 0.0
        for weight, size in zip(mixture.weights.values(), domain_sizes)
    ]
    token_budget = mixture.budget * sum(domain_sizes)
    targets = [token_budget * weight / (sum(weights) or 1.0) for weight in weights]
    initial_rate = float(min(mixture.budget, mixture.max_rate))
    df, rate, pending_residuals = (
        posteriors_df.withColumn("rate", lit(initial_rate)),
        col("rate"),
        [],
    )
    totals = [initial_rate * size for size in domain_sizes]
    for _ in range(mixture.max_steps):
        if len(pending_residuals) == _STEPS_PER_CHECKPOINT:
            df, pending_residuals = cut_lineage(df.withColumn("rate", rate)), []
        pending_residuals.append(
            [
                (total - target) / (size or 1.0)
                for total, target, size in zip(totals, targets, domain_sizes)
            ]
        )
        rate = aggregate(
            literal_array(pending_residuals, "array<double>"),
            col("rate"),
            apply_gradient_step,
        )
        previous_totals, totals = totals, compute_domain_totals(df, rate)
        if (
            max(abs(new - old) for new, old in zip(totals, previous_totals))
            <= mixture.tolerance * token_budget
        ):
            break
    logger.info(
        "expected tokens %s for targets %s",
        list(map(round, totals)),
        list(map(round, targets)),
    )
    return df.withColumn("rate", rate)


def _explode_word_buckets(texts: DataFrame, key_col: str) -> DataFrame:
    """Return one row per word with its hash ``bucket``. Text with no words yields one row with a null bucket."""
    words = texts.select(
        key_col, explode_outer(split_lowercase_words(col("text"))).alias("word")
    )
    bucket = when(col("word").isNotNull(), F.hash("word").bitwiseAND(WORD_BUCKETS - 1))
    return words.select(key_col, bucket.alias("bucket"))


def _softmax(logits: Column) -> Column:
    def normalize(exp_logits: Column) -> Column:
        return transform(
            exp_logits,
            lambda value: value
            / aggregate(exp_logits, lit(0.0), lambda acc, x: acc + x),
        )

    return let(
        logits,
        lambda values: let(
            transform(values, lambda x: exp(x - array_max(values))), normalize
        ),
    )


def _sum_columns(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)
