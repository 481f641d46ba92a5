"""Jobs that validate, clean, split and maintain the wide user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, isnull

from leadlens.columns import (
    ALL_FEATURES,
    CATEGORICALS,
    FAMILIES,
    LABELS,
    NUMERICS,
    ZERO_AS_MISSING_COLUMNS,
)
from leadlens.functions.numbers import format_labels
from leadlens.operators import profiling
from leadlens.operators.categories import compute_cardinalities
from leadlens.operators.cleaning import (
    fill_missing,
    merge_families,
    find_misaligned_sequences,
    select_features,
)
from leadlens.operators.sampling import SEED, limit_by_key, stratified_split
from leadlens.operators.snapshots import UserStore
from leadlens.runtime import new_run_folder
from leadlens.sources.tables import split_into_arrival_batches, read_table, write_table


def preview_users(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the categorical features of the first ``count`` users, ordered by ``uid``."""
    users = read_table(spark, data_dir, "user_features")
    return limit_by_key(select_features(users, ["uid", *CATEGORICALS]), "uid", count)


def column_completeness(
    spark: SparkSession, data_dir: str, table: str = "user_features"
) -> DataFrame:
    """Count the missing and non-missing values in each column."""
    return profiling.profile_completeness(read_table(spark, data_dir, table))


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorical feature's cardinality, which determines its one-hot and embedding dimensions."""
    return compute_cardinalities(
        read_table(spark, data_dir, "user_features"), CATEGORICALS
    )


def approx_numeric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of every numeric feature in one pass."""
    return profiling.approx_medians(
        read_table(spark, data_dir, "user_features"), NUMERICS, ZERO_AS_MISSING_COLUMNS
    )


def check_sequence_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose item, date and frequency sequences differ in length, which would misalign their products."""
    return find_misaligned_sequences(
        read_table(spark, data_dir, "user_features"), "uid"
    )


def unseen_value_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-column rate of values in the scoring data not seen in training, an early sign of data drift."""
    training = read_table(spark, data_dir, "user_features")
    scoring = read_table(spark, data_dir, "scoring_users")
    return profiling.compute_unseen_rates(training, scoring, ALL_FEATURES)


def merge_token_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each user's sequences by token family, and format the three labels as a single string."""
    users = fill_missing(read_table(spark, data_dir, "user_features"), LABELS)
    merged = merge_families(users, keep=["uid", *LABELS])
    return merged.select("uid", *FAMILIES, format_labels(array(*LABELS)).alias("label"))


def stratified_user_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Hold out exactly 20% of the users, stratified by label combination."""
    labels = fill_missing(
        read_table(spark, data_dir, "user_features").select("uid", *LABELS), LABELS
    )
    renames = {"stratum_rows": "stratum_users", "stratum_held_out": "stratum_test"}
    return select_features(
        stratified_split(labels, "uid", LABELS, seed=seed), rename=renames
    )


def merge_user_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the scoring user snapshots in batches into a store initialized from the training table.

    The store holds all features; only a subset is returned. Rows with a null ``uid`` are written to ``quarantine``.
    """
    output_dir = output_dir or new_run_folder(spark)
    snapshots = read_table(spark, data_dir, "scoring_users")
    write_table(
        snapshots.filter(isnull("uid")),
        f"{output_dir}/quarantine/snapshots_without_user",
    )
    store = UserStore(spark, f"{output_dir}/current_users")
    store.add_training_users(read_table(spark, data_dir, "user_features"))
    for batch in split_into_arrival_batches(snapshots, "row_id", batches):
        store.merge(batch)
    return store.read().select(
        "uid",
        "origin",
        "row_id",
        "snapshot_at",
        "phone_model",
        "host_0009",
        "model_value",
    )
