"""Jobs that run the corpus operators on arbitrary Parquet tables, with full output: fingerprints, spans, text, files."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadlens.llm.chat import format_conversations, format_reply_trees
from leadlens.llm.decontamination import find_benchmark_overlaps
from leadlens.llm.fingerprints import MinHash, fingerprint_documents
from leadlens.llm.jaccard import cluster_by_jaccard
from leadlens.llm.licenses import scan_licenses
from leadlens.llm.lm_scoring import LanguageModel, LanguageModelSettings
from leadlens.llm.mixing import Mixture, sample_mixture, compute_mixture_rates
from leadlens.llm.secret_scan import find_secrets
from leadlens.llm.sharding import assign_hilbert_shards, write_shards
from leadlens.llm.toxicity import ToxicityModel


def join_near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_by_jaccard(docs, shingle_words, threshold)


def fingerprint(
    spark: SparkSession, docs: DataFrame, bins: int = 256, bits: int = 4
) -> DataFrame:
    """Compute a packed MinHash fingerprint for each document."""
    return fingerprint_documents(docs, MinHash(bins=bins, bits=bits))


def score_fluency(
    spark: SparkSession,
    docs: DataFrame,
    *,
    training: DataFrame | None = None,
    model_dir: str | None = None,
    hidden: int = 24,
) -> DataFrame:
    """Score documents with the recurrent language model.

    If ``training`` is given, train a model and optionally save it to ``model_dir``. Otherwise, load the saved model.
    """
    if training is None:
        if model_dir is None:
            raise ValueError("give a training corpus or the folder of a saved model")
        return LanguageModel.load(spark, model_dir).score(docs)
    model = LanguageModel.fit(training, LanguageModelSettings(hidden=hidden))
    if model_dir is not None:
        model.save(spark, model_dir)
    return model.score(docs)


def list_secrets(
    spark: SparkSession,
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
) -> DataFrame:
    """List every candidate secret with its location, holders and verdict."""
    return find_secrets(docs, repository, owner)


def score_toxicity(
    spark: SparkSession,
    docs: DataFrame,
    *,
    training: DataFrame | None = None,
    labels: DataFrame | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score documents for toxicity.

    If ``training`` and ``labels`` are given, train a model and optionally save it to ``model_dir``. If both are
    omitted, load the saved model.
    """
    if training is None and labels is None and model_dir is not None:
        return ToxicityModel.load(spark, model_dir).score(docs)
    if training is None or labels is None:
        raise ValueError(
            "give a training corpus with its labels, or only the folder of a saved model"
        )
    model = ToxicityModel.fit(training, labels)
    if model_dir is not None:
        model.save(spark, model_dir)
    return model.score(docs)


def list_licenses(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Return each document's license labels and match positions."""
    return scan_licenses(docs)


def list_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame
) -> DataFrame:
    """List the overlaps between documents and benchmark items, with their positions."""
    return find_benchmark_overlaps(docs, benchmark)


def shard(
    spark: SparkSession,
    docs: DataFrame,
    dimensions: Sequence[str],
    output_dir: str,
    shards: int = 16,
) -> DataFrame:
    """Shard the documents along a Hilbert curve, write them to a new directory and return row counts per shard."""
    sharded = assign_hilbert_shards(docs, dimensions, shards)
    write_shards(sharded, output_dir)
    return sharded.groupBy("shard").count()


def format_chats(
    spark: SparkSession, messages: DataFrame, branches: int = 1
) -> DataFrame:
    """Format the top branches of each reply tree, or turn-ordered conversations if there is no ``parent_id`` column."""
    return (
        format_reply_trees(messages, branches)
        if "parent_id" in messages.columns
        else format_conversations(messages)
    )


def mix_domains(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    weights: str,
    budget: float = 1.0,
    max_rate: float = 4.0,
) -> DataFrame:
    """Resample documents to match ``weights``, a JSON object mapping the domains in ``labels`` to token shares."""
    return sample_mixture(
        docs,
        compute_mixture_rates(
            docs, labels, Mixture(json.loads(weights), budget, max_rate)
        ),
    )
