"""Jobs that fit feature encoders on the training users and apply them to the scoring users without refitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadlens.columns import (
    ALIGNED_GROUPS,
    CATEGORICALS,
    LABELS,
    NUMERICS,
    SEQUENCE_LENGTHS,
    SEQUENCES,
    TREE_FEATURES,
    TREE_SEQUENCES,
    ZERO_AS_MISSING_COLUMNS,
)
from leadlens.functions.arrays import join_with_spaces
from leadlens.operators.categories import CategoryIndex
from leadlens.operators.cleaning import fill_missing
from leadlens.operators.embeddings import pool_aligned_products
from leadlens.operators.scaling import MedianImputer, Standardizer
from leadlens.operators.tfidf import HashedTfIdf
from leadlens.operators.tokens import TokenIndex
from leadlens.operators.user_vectors import UserEncoder, vector_entries
from leadlens.runtime import new_run_folder, repartition_if_small
from leadlens.sources.csv_files import write_csv
from leadlens.sources.tables import read_table, write_table

EXCERPT_ROWS = 10


def encode_training_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one feature vector per training user, the fitted encoder, and a CSV preview for inspection.

    Returns the written vectors as one row per non-zero entry.
    """
    output_dir = output_dir or new_run_folder(spark)
    users = repartition_if_small(read_table(spark, data_dir, "user_features"), "uid")
    encoder = UserEncoder.fit(users, TREE_FEATURES)
    encoder.save(f"{output_dir}/encoder")
    vectors = fill_missing(encoder.transform(users, ["uid", *LABELS]), LABELS)
    encoded_df = write_table(vectors, f"{output_dir}/encoded_users")
    write_csv(encoded_df.limit(EXCERPT_ROWS), f"{output_dir}/encoded_excerpt")
    return vector_entries(encoded_df, "uid")


def category_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index each categorical column's values by frequency, and save the index for scoring."""
    index = CategoryIndex.fit(
        read_table(spark, data_dir, "user_features"), CATEGORICALS
    )
    index.save(f"{output_dir or new_run_folder(spark)}/category_index")
    return index.entries


def one_hot_scoring_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the scoring users. Null and unseen values map to each column's last index."""
    index = CategoryIndex.fit(
        read_table(spark, data_dir, "user_features"), CATEGORICALS
    )
    return index.one_hot(read_table(spark, data_dir, "scoring_users"), "row_id")


def tf_idf_scoring_users(
    spark: SparkSession, data_dir: str, buckets: int = 16
) -> DataFrame:
    """Compute hashed TF-IDF for the scoring users' sequences, with IDF weights fitted on the training users."""
    tfidf = HashedTfIdf.fit(
        repartition_if_small(read_table(spark, data_dir, "user_features"), "uid"),
        TREE_SEQUENCES,
        buckets,
    )
    return tfidf.weighted_counts(read_table(spark, data_dir, "scoring_users"), "row_id")


def impute_profile_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing age, activity and price with exact training medians, and save the medians for later batches."""
    imputer = MedianImputer.fit(
        read_table(spark, data_dir, "user_features"), ZERO_AS_MISSING_COLUMNS
    )
    imputer.save(spark, f"{output_dir or new_run_folder(spark)}/medians.json")
    scoring_df = read_table(spark, data_dir, "scoring_users").select(
        "row_id", *ZERO_AS_MISSING_COLUMNS
    )
    return imputer.fill(scoring_df.withColumn("imputed", imputer.unknown_count()))


def standardize_numerics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the scoring users' numeric features to z-scores, and save the training means and standard deviations."""
    scaler = Standardizer.fit(read_table(spark, data_dir, "user_features"), NUMERICS)
    scaler.save(spark, f"{output_dir or new_run_folder(spark)}/scaler.json")
    return scaler.z_scores(read_table(spark, data_dir, "scoring_users"), "row_id")


def encode_scoring_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the scoring users' sequences as fixed-length token id lists, using the training vocabulary."""
    index = TokenIndex.fit_sequences(
        read_table(spark, data_dir, "user_features"), SEQUENCES
    )
    encoded_df = index.id_lists(
        repartition_if_small(read_table(spark, data_dir, "scoring_users"), "row_id"),
        "row_id",
        SEQUENCE_LENGTHS,
    )
    return encoded_df.withColumn("token_ids", join_with_spaces(col("token_ids")))


def sequence_interactions(
    spark: SparkSession, data_dir: str, vectors: DataFrame, index: TokenIndex
) -> DataFrame:
    """Multiply the given embeddings of each user's aligned items, dates and frequencies, and mean-pool the products."""
    aligned_lengths = {
        name: SEQUENCE_LENGTHS[name]
        for group in ALIGNED_GROUPS.values()
        for name in group
    }
    encoded_df = index.encode(
        repartition_if_small(read_table(spark, data_dir, "user_features"), "uid"),
        aligned_lengths,
    )
    return pool_aligned_products(
        encoded_df, "uid", aligned_lengths, ALIGNED_GROUPS, vectors
    )
