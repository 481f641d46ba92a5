"""Shared helpers for reading, normalizing, sampling and filtering the documents table."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    floor,
    lit,
    log2,
    max_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from leadlens.functions.arrays import quoted
from leadlens.runtime import cut_lineage, fits_broadcast, repartition_if_small
from leadlens.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it once if it is small and has too few files to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    repartitioned = repartition_if_small(docs, "doc_id")
    if (
        repartitioned is docs
        or len(docs.inputFiles()) >= spark.sparkContext.defaultParallelism
    ):
        return docs
    return cut_lineage(repartitioned)


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_fold(num_folds: int) -> Column:
    """Return a deterministic fold number: the CRC-32 of ``doc_id`` as a decimal string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate the rest by id, keeping the row with the greatest ``text``.

    This way every operator picks the same text, whichever columns it reads. Ties are broken by casting the other
    columns to string, so they may be of any type. Duplicate ids are found first: if they are few enough to
    broadcast, only their texts are shuffled.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs

    def keep_max_text(df: DataFrame) -> DataFrame:
        other_cols = [quoted(name) for name in docs.columns if name != "text"]
        sort_key = struct(
            text_or_empty(), struct(*other_cols).cast("string"), col("text").isNotNull()
        )
        max_row = max_by(struct(*map(quoted, docs.columns)), sort_key)
        return df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")

    duplicate_ids = cut_lineage(duplicate_ids)
    if not fits_broadcast(duplicate_ids):
        return keep_max_text(valid_docs)
    unique_docs, duplicate_docs = (
        valid_docs.join(broadcast(duplicate_ids), "doc_id", how)
        for how in ("left_anti", "left_semi")
    )
    return keep_max_text(duplicate_docs).unionByName(unique_docs)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    ``labels`` has columns ``doc_id`` and ``label``. Null labels are ignored; if an id has several, the maximum is used.
    """
    doc_labels = cut_lineage(
        labels.filter(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # Pre-filter with a generous margin, so the task that merges the top rows gets few of them at any input size.
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    candidates = doc_labels.filter(sample_key * doc_labels.count() < 2 * max_rows + 100)
    sampled = candidates.orderBy(sample_key, "doc_id").limit(max_rows)
    return docs.select(document_id(), text_or_empty()).join(
        broadcast(cut_lineage(sampled)), "doc_id"
    )


def collect_most_frequent(
    counts: DataFrame, key: str, min_rows: int, max_rows: int
) -> pa.Table:
    """Collect the top ``min_rows`` to ``max_rows`` rows (all, if fewer), by descending ``count`` and then ``key``.

    ``counts`` should be materialized. A histogram of the counts gives a cutoff that selects at most ``max_rows``
    rows. A plain limit would send that many rows from every partition to a single task.
    """
    count_bucket = floor(8 * log2("count"))
    total_rows = 0
    min_bucket = math.inf
    for bucket, bucket_rows in sorted(
        counts.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if total_rows + bucket_rows > max_rows:
            break
        total_rows = total_rows + bucket_rows
        min_bucket = bucket
    sort_keys = [("count", "descending"), (key, "ascending")]
    if total_rows < min_rows:
        return (
            counts.orderBy(desc("count"), key)
            .limit(min_rows)
            .toArrow()
            .sort_by(sort_keys)
        )
    return counts.filter(count_bucket >= min_bucket).toArrow().sort_by(sort_keys)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``, broadcasting the rejected ids if they are few enough."""
    ids = cut_lineage(rejected.select("doc_id"))
    filtered_docs = docs.join(
        broadcast(ids) if fits_broadcast(ids) else ids, "doc_id", "left_anti"
    )
    return filtered_docs.select(*map(quoted, docs.columns))
