"""Build training shards from raw documents: toxicity filtering, deduplication, decontamination, mixing and sharding.

Every stage takes a SparkSession, the previous stage's output, and the data directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadlens.llm.corpus import deduplicate_by_id, read_documents, exclude_documents
from leadlens.llm.decontamination import find_benchmark_overlaps
from leadlens.llm.jaccard import cluster_by_jaccard
from leadlens.llm.mixing import Mixture, sample_mixture, compute_mixture_rates
from leadlens.llm.queries import LANGUAGE_WEIGHTS, SHARDS, get_language_labels
from leadlens.llm.sharding import assign_hilbert_shards
from leadlens.llm.toxicity import ToxicityModel
from leadlens.runtime import new_run_folder
from leadlens.sources.tables import read_table

# Documents are not upsampled after deduplication, so the scarcest language limits the size of the mixture.
MIXTURE = Mixture(LANGUAGE_WEIGHTS, budget=0.6, max_rate=1.0)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop the documents it predicts as toxic.

    Rows with a null ``doc_id`` are also dropped, because no stage can identify them.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    scores = ToxicityModel.fit(docs_with_id, read_table(spark, sf_dir, "labels")).score(
        docs_with_id
    )
    return exclude_documents(docs_with_id, scores.filter(col("predicted") == 1))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts without words never match."""
    clusters = cluster_by_jaccard(docs, shingle_words=5, threshold=0.8)
    return exclude_documents(
        deduplicate_by_id(docs), clusters.filter(col("doc_id") != col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return exclude_documents(
        docs, find_benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target language weights."""
    labels = get_language_labels(docs, read_table(spark, sf_dir, "labels"))
    return sample_mixture(docs, compute_mixture_rates(docs, labels, MIXTURE))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` columns based on each document's source, language and length."""
    return assign_hilbert_shards(docs, ("source", "lang", "n_chars"), SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_languages),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the sharded documents.

    Each stage's output is written to a new Parquet directory under ``output_dir`` and read back by the next stage.
    ``output_dir`` defaults to a new run directory in the cluster's shared storage.
    """
    output_dir = output_dir or new_run_folder(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
