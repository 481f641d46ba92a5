"""Training jobs for two small networks: a dual-head model on profile features and a grayscale tile classifier."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit

from leadlens.columns import PARTNER_SCORES, ZERO_AS_MISSING_COLUMNS
from leadlens.models.schedule import Schedule
from leadlens.models.small_networks import (
    DUAL_HEAD_SCHEDULE,
    TILE_CLASSES,
    TILE_SCHEDULE,
    TILE_SIDE,
    build_dual_head_network,
    build_tile_classifier,
)
from leadlens.operators.cleaning import with_label
from leadlens.operators.metrics import predicted_class
from leadlens.operators.pictures import is_complete
from leadlens.operators.reshape import union_all
from leadlens.operators.sampling import TRAIN, VALID, stratified_split
from leadlens.operators.scaling import Standardizer
from leadlens.plans.workspace import Workspace
from leadlens.runtime import run_concurrently
from leadlens.sources.tables import read_table

WIDE_INPUTS = ("city_level", *ZERO_AS_MISSING_COLUMNS, "score_7")
DEEP_INPUTS = PARTNER_SCORES[:6]
TILE_VARIANTS = ("plain", "batch_norm")


def train_dual_head(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = DUAL_HEAD_SCHEDULE,
    hidden: Sequence[int] = (30, 3),
    leak: float = 0.0,
) -> DataFrame:
    """Train a small network with a main and an auxiliary output on standardized profile features.

    ``leak`` is the negative slope of the hidden layers' leaky ReLU activation.
    """
    workspace = Workspace.of(spark, output_dir)
    labelled = with_label(read_table(spark, data_dir, "user_features"))
    users = stratified_split(labelled, "uid", ["label"], held_out=VALID)
    scaler = Standardizer.fit(
        users.filter(col("split") == TRAIN),
        WIDE_INPUTS + DEEP_INPUTS,
        missing_as_zero=True,
    )
    scaler.save(spark, f"{workspace.model_dir('dual_head')}/scaler.json")

    keep_cols = ["uid", "split", "label"]
    n_wide = len(WIDE_INPUTS)
    n_deep = len(DEEP_INPUTS)
    inputs = users.withColumn("scores", scaler.vector()).select(
        *keep_cols,
        F.slice("scores", 1, n_wide).alias("wide"),
        F.slice("scores", n_wide + 1, n_deep).alias("deep"),
    )
    model = workspace.fit(
        "dual_head",
        inputs,
        "uid",
        build_dual_head_network(n_wide, n_deep, hidden, leak),
        schedule,
    )
    outputs = col("outputs")
    return model.predict(inputs).select(
        *keep_cols, outputs[0].alias("main_output"), outputs[1].alias("aux_output")
    )


def train_tile_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = TILE_SCHEDULE,
) -> DataFrame:
    """Train dense grayscale tile classifiers with and without batch normalization, and return their predictions."""
    workspace = Workspace.of(spark, output_dir)
    is_tile = (
        (col("height") == TILE_SIDE)
        & (col("width") == TILE_SIDE)
        & (col("channels") == 1)
    )
    is_usable = is_tile & is_complete() & col("label").between(0, TILE_CLASSES - 1)
    labelled = read_table(spark, data_dir, "pictures").filter(is_usable)
    tiles = stratified_split(labelled, "image_id", ["label"], held_out=VALID)

    def fit_predict(variant: str) -> DataFrame:
        network = build_tile_classifier(batch_norm=variant == "batch_norm")
        model = workspace.fit(f"tiles_{variant}", tiles, "image_id", network, schedule)
        return model.predict(tiles).select(
            lit(variant).alias("variant"),
            "image_id",
            "split",
            "label",
            predicted_class("outputs").alias("predicted"),
            array_max("outputs").alias("confidence"),
        )

    return union_all(
        run_concurrently(
            spark, [partial(fit_predict, variant) for variant in TILE_VARIANTS]
        )
    )
