"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from leadlens.functions.arrays import literal_array
from leadlens.llm.corpus import (
    document_id,
    document_fold,
    read_documents,
    text_or_empty,
)
from leadlens.llm.decontamination import flag_contaminated
from leadlens.llm.jaccard import cluster_by_jaccard
from leadlens.llm.licenses import scan_licenses
from leadlens.llm.lm_scoring import LanguageModel
from leadlens.llm.mixing import Mixture, compute_mixture_rates
from leadlens.llm.secret_scan import BASE_DETECTORS, EXAMPLE, LIVE, find_secrets
from leadlens.llm.sharding import assign_hilbert_shards
from leadlens.llm.toxicity import ToxicityModel
from leadlens.runtime import cut_lineage
from leadlens.sources.tables import read_table

# Target token share per language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.225, "fr": 0.225, "es": 0.15}
SHARDS = 16
SHARD_DIMENSIONS = ("source", "lang", "size")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return cluster_by_jaccard(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the recurrent language model with one of seven folds held out, then score all documents."""
    is_held_out = document_fold(7) == 2
    # Do not repartition a small table for training, since each task would then take too few optimizer steps.
    model = LanguageModel.fit(
        read_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    scores = model.score(read_documents(spark, data_dir))
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, treating documents as repositories and sources as owners.

    ``spans`` contains every full match from the base detectors, plus a ``live`` span for each value from any detector
    that looks like a real credential with a single owner. ``base_sha256`` is the digest of the base matches only.
    """
    docs = read_documents(spark, data_dir)
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def collect_spans(kind: Column, start_col: str, condition: Column) -> Column:
        rank = array_position(literal_array([*base_kinds, LIVE]), kind)
        span = struct(
            col(start_col).alias("start"), rank.alias("rank"), "end", kind.alias("kind")
        )
        return collect_set(when(condition, span))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            sort_array(spans),
            lambda span: concat_ws(":", span.kind, span.start, span.end),
        )
        return array_join(formatted, ",")

    base_spans = collect_spans(col("kind"), "match_start", col("kind").isin(base_kinds))
    live_spans = collect_spans(lit(LIVE), "start", col("verdict") == LIVE)
    findings = find_secrets(docs).unionByName(
        docs.select(document_id()).dropna(), allowMissingColumns=True
    )
    return findings.groupBy("doc_id").agg(
        *[count_if(col("kind") == kind).alias(f"n_{kind}") for kind in base_kinds],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(concat(base_spans, live_spans)).alias("spans"),
        size(live_spans).cast("long").alias("n_live"),
        size(collect_set(when(col("verdict") == EXAMPLE, col("start"))))
        .cast("long")
        .alias("n_examples"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity model with the labels of one of five folds held out, then score all documents."""
    docs = read_documents(spark, data_dir)
    is_held_out = document_fold(5) == 0
    scores = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    ).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the license phrases and templates it matches."""
    return scan_licenses(read_documents(spark, data_dir)).drop("matches")


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-word sequence with a benchmark item, allowing up to two substitutions."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts, along a Hilbert curve over source, language and size."""
    text_bytes = text_or_empty().cast("binary")
    metadata_cols = (octet_length(text_bytes).cast("long") + 1).alias("size"), crc32(
        text_bytes
    ).alias("text_crc32")
    metadata_df = cut_lineage(
        read_table(spark, data_dir, "documents").select(
            document_id(), "source", "lang", *metadata_cols
        )
    )
    return assign_hilbert_shards(
        metadata_df, SHARD_DIMENSIONS, SHARDS, ties=("text_crc32", "doc_id")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-document sampling rates to match the target language weights while preserving the corpus size."""
    docs = read_documents(spark, data_dir)
    return compute_mixture_rates(
        docs,
        get_language_labels(docs, read_table(spark, data_dir, "labels")),
        Mixture(LANGUAGE_WEIGHTS),
    )


def get_language_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``lang`` as ``domain`` for documents labelled high quality, since their language tags can be trusted."""
    high_quality_ids = labels.filter(col("quality") == 1).select("doc_id")
    return docs.select("doc_id", col("lang").alias("domain")).join(
        high_quality_ids, "doc_id", "left_semi"
    )
