"""Preprocessing jobs for the neural models, using the packed export with string-encoded numerics and labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    isnotnull,
    lit,
    posexplode,
    sqrt,
    zeroifnull,
)

from leadlens.columns import (
    CATEGORICALS,
    LABELS,
    PACKED_FAMILIES,
    PACKED_SEQUENCE_LENGTHS,
)
from leadlens.functions.arrays import pad_array, join_with_spaces
from leadlens.functions.numbers import parse_decimal, parse_labels, split_vector_string
from leadlens.operators.categories import build_hashed_crosses
from leadlens.operators.cleaning import label_columns
from leadlens.operators.deep_dataset import DeepDataset
from leadlens.operators.embeddings import category_vectors, mean_pool_embeddings
from leadlens.operators.interactions import cross_features, compute_factorization_terms
from leadlens.operators.network_inputs import packed_numerics
from leadlens.operators.sampling import TEST, TRAIN
from leadlens.operators.tokens import (
    TokenIndex,
    compute_vocabulary_sizes,
    get_frequent_tokens,
    count_raw_tokens,
)
from leadlens.runtime import new_run_folder, repartition_if_small
from leadlens.sources.tables import read_table


def prepare_deep_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the encoded training set by split, then read both splits back and summarize each sample."""
    dataset = DeepDataset.write(
        _read_samples(spark, data_dir), output_dir or new_run_folder(spark)
    )
    encoded = dataset.split(TRAIN).unionByName(dataset.split(TEST))
    sum_of_squares = aggregate("numerics", lit(0.0), lambda acc, x: acc + x * x)
    return encoded.withColumns(label_columns()).select(
        "sample_id",
        "split",
        *LABELS,
        sqrt(sum_of_squares).alias("numeric_norm"),
        join_with_spaces(col("token_ids")).alias("token_ids"),
    )


def parse_label_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sample's label string into three label columns, which are null if the string is malformed."""
    parsed = _read_samples(spark, data_dir).withColumn(
        "labels", parse_labels(col("label"))
    )
    return parsed.withColumns(label_columns()).select(
        "sample_id", *LABELS, isnotnull("labels").alias("parsed")
    )


def parse_numeric_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse vector strings, padded to the longest. Invalid or missing elements become 0 with ``parsed`` false."""
    elements = split_vector_string(col("numerical_features"))
    samples = _read_repartitioned_samples(spark, data_dir)
    (width,) = samples.agg(zeroifnull(F.max(array_size(elements)))).first()
    exploded = samples.select(
        "sample_id",
        posexplode(pad_array(elements, width, lit(""))).alias("pos", "piece"),
    )
    return exploded.withColumn("number", parse_decimal(col("piece"))).select(
        "sample_id",
        "pos",
        zeroifnull("number").alias("value"),
        isnotnull("number").alias("parsed"),
    )


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token family's frequent tokens with their counts, ranked by descending frequency."""
    ranked = get_frequent_tokens(
        count_raw_tokens(_read_samples(spark, data_dir), PACKED_FAMILIES)
    )
    return ranked.select("family", "token", "occurrences", "place")


def vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token family's vocabulary size and embedding dimension from its frequent tokens."""
    return compute_vocabulary_sizes(
        count_raw_tokens(_read_samples(spark, data_dir), PACKED_FAMILIES),
        PACKED_FAMILIES,
    )


def token_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the per-family token-to-id mapping used by the neural models."""
    index = TokenIndex.fit(_read_samples(spark, data_dir), PACKED_FAMILIES)
    index.save(f"{output_dir or new_run_folder(spark)}/token_index")
    return index.entries


def hashed_category_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash all pairwise categorical feature crosses into a bounded number of buckets for a wide model."""
    return build_hashed_crosses(
        _read_repartitioned_samples(spark, data_dir), "sample_id", CATEGORICALS
    )


def embed_categories(
    spark: SparkSession, data_dir: str, vectors: DataFrame
) -> DataFrame:
    """Concatenate the supplied embeddings of each sample's category codes into one dense vector."""
    return category_vectors(
        _read_samples(spark, data_dir), "sample_id", CATEGORICALS, vectors
    )


def pool_sequence_embeddings(
    spark: SparkSession, data_dir: str, vectors: DataFrame, index: TokenIndex
) -> DataFrame:
    """Mean-pool the supplied token embeddings over each padded sequence, matching the networks' input layer."""
    encoded = index.encode(
        _read_repartitioned_samples(spark, data_dir), PACKED_SEQUENCE_LENGTHS
    )
    return mean_pool_embeddings(encoded, "sample_id", PACKED_SEQUENCE_LENGTHS, vectors)


def factorization_scores(
    spark: SparkSession,
    data_dir: str,
    bias: float,
    weights: np.ndarray,
    factors: np.ndarray,
) -> DataFrame:
    """Score each sample's numeric features with a factorization machine using the supplied weights."""
    return compute_factorization_terms(
        _read_repartitioned_samples(spark, data_dir),
        "sample_id",
        packed_numerics(),
        bias,
        weights,
        factors,
    )


def cross_network_features(
    spark: SparkSession, data_dir: str, kernels: np.ndarray, biases: np.ndarray
) -> DataFrame:
    """Apply cross network layers with the supplied weights to each sample's numeric features."""
    crossed = _read_repartitioned_samples(spark, data_dir).withColumn(
        "crossed", cross_features(packed_numerics(), kernels, biases)
    )
    return crossed.select("sample_id", posexplode("crossed").alias("pos", "value"))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "packed_samples")


def _read_repartitioned_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(_read_samples(spark, data_dir), "sample_id")
