import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from leadlens.models import small_networks, summation
from leadlens.plans import small_models
from leadlens.sources.tables import read_table
from tests.support import create_df, pairwise_auc

SMALL_NETWORK = small_networks.build_dual_head_network(1, 2, hidden=(16, 8), leak=0.2)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic rows labelled by the sign of a feature product, which no linear model can learn."""
    points = np.random.default_rng(0).normal(size=(1500, 3))
    rows = [
        (n, "train" if n % 5 else "test", [a], [b, c], int(b * c > 0))
        for n, (a, b, c) in enumerate(points)
    ]
    return create_df(
        spark,
        "id int, split string, wide array<double>, deep array<double>, label int",
        rows,
    )


def test_vectors_are_summed_on_executors(spark, monkeypatch):
    monkeypatch.setattr(summation, "MAX_COLLECTED_BYTES", 0)
    length = summation.BLOCK_LENGTH + 5

    def compute_partial_sums(partition_id, batches):
        row_count = sum(batch.num_rows for batch in batches)
        optional_sums = (
            {"long": np.arange(length, dtype=np.float32)}
            if partition_id % 20 == 0
            else {}
        )
        return {"rows": np.array([row_count]), **optional_sums}

    sums = summation.sum_over_partitions(
        spark.range(100, numPartitions=41), 41, compute_partial_sums, 4 * length
    )
    assert sums["rows"] == [100] and (sums["long"] == 3 * np.arange(length)).all()


def test_driver_collects_single_sum_from_few_partitions(spark, monkeypatch):
    df = spark.range(8, numPartitions=8)
    collected = []
    original_to_arrow = type(df).toArrow

    def to_arrow_spy(result_df):
        collected.append(original_to_arrow(result_df))
        return collected[-1]

    monkeypatch.setattr(type(df), "toArrow", to_arrow_spy)
    sums = summation.sum_over_partitions(
        df, 8, lambda *_: {"ones": np.ones(1 << 17)}, 1 << 20
    )
    assert (sums["ones"] == 8).all() and sum(
        arrow_table.nbytes for arrow_table in collected
    ) < 2 << 20


def test_both_tile_classifiers_beat_chance_on_validation_set(spark, data_dir):
    tiles = small_models.train_tile_classifier(spark, data_dir).toPandas()
    validation_pdf = tiles[tiles.split == "valid"]
    accuracies = (
        (validation_pdf.predicted == validation_pdf.label)
        .groupby(validation_pdf.variant)
        .mean()
    )
    assert (
        list(accuracies.index) == ["batch_norm", "plain"] and (accuracies > 0.3).all()
    )
    assert (
        tiles.confidence.between(0.1, 1).all()
        and (tiles.groupby("image_id").split.nunique() == 1).all()
    )


def test_dual_head_auc_beats_chance_on_validation_set(spark, data_dir):
    users = small_models.train_dual_head(spark, data_dir).toPandas()
    validation_pdf = users[users.split == "valid"]
    assert len(validation_pdf) == math.ceil(len(users) / 5)
    assert pairwise_auc(validation_pdf.label, validation_pdf.main_output) > 0.55
