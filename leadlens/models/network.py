"""Network definition and trained model, with persistence and batch inference on DataFrames."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from leadlens.functions.matrices import from_matrix, to_matrix
from leadlens.models.layers import Layer, Step, Weights
from leadlens.models.objectives import Objective
from leadlens.operators.sampling import SEED
from leadlens.runtime import make_arrow_udf
from leadlens.sources import storage
from leadlens.sources.tables import from_records

PREDICTION_BATCH_SIZE = 1024
MODEL_LIMIT_SETTING = "spark.leadlens.maxModelBytes"
DEFAULT_MODEL_LIMIT = 512 << 20


@dataclass(frozen=True)
class Network:
    """A network's layers, objective, input array columns and target column.

    Set ``by_row`` only if the loss is a mean over independent rows. It allows a large minibatch to be processed
    in chunks.
    """

    body: Layer
    objective: Objective
    inputs: tuple[str, ...]
    target: str
    by_row: bool = field(default=False, repr=False)

    def initial_weights(self, seed: int = SEED) -> Weights:
        """Return randomly initialized float32 weights."""
        weights = {}
        self.body.create(0, weights, np.random.default_rng(seed))
        return {name: values.astype(np.float32) for name, values in weights.items()}

    def logits(self, weights: Weights, batch: dict[str, np.ndarray]) -> np.ndarray:
        """Run a forward pass on a minibatch without dropout and return the last layer's outputs."""
        return self.body.apply(None, Step(weights, batch))[0]


@dataclass(frozen=True)
class TrainedNetwork:
    """A network with its trained weights and per-epoch metrics."""

    network: Network
    weights: Weights
    history: list[dict]

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_arrays(spark, f"{path}/weights.npz", self.weights)
        storage.write_json(spark, f"{path}/history.json", self.history)

    @classmethod
    def load(cls, spark: SparkSession, path: str, network: Network) -> TrainedNetwork:
        weights = storage.read_arrays(spark, f"{path}/weights.npz")
        return cls(network, weights, storage.read_json(spark, f"{path}/history.json"))

    def history_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per epoch with running ``train_`` metrics and end-of-epoch holdout ``test_`` metrics."""
        metrics = [
            f"{split}_{name} double"
            for split in ("train", "test")
            for name in self.network.objective.metrics
        ]
        schema = ", ".join(
            ["epoch int", "learning_rate double", *metrics, "improved boolean"]
        )
        return from_records(spark, self.history, schema)

    def predict(self, df: DataFrame, output_col: str = "outputs") -> DataFrame:
        """Add the network's predictions as an array column, without a shuffle."""
        network = self.network
        weights_broadcast = broadcast_weights(df.sparkSession, self.weights)

        def predict_batch(*columns: pa.Array) -> pa.Array:
            # Compute in float64 and round to float32 so results do not depend on a row's position in its batch.
            weights = {
                name: values.astype(np.float64)
                for name, values in weights_broadcast.value.items()
            }
            arrays = {
                name: to_matrix(column) for name, column in zip(network.inputs, columns)
            }
            batches = iter_minibatches(
                arrays, np.arange(len(columns[0])), PREDICTION_BATCH_SIZE
            )
            predictions = [
                network.objective.outputs(network.logits(weights, batch))
                for batch in batches
            ]
            return from_matrix(
                np.vstack(predictions).astype(np.float32).astype(np.float64)
            )

        return df.withColumn(
            output_col, make_arrow_udf(predict_batch, "array<double>")(*network.inputs)
        )


def broadcast_weights(spark: SparkSession, weights: Weights) -> Broadcast:
    """Broadcast the weights after checking the model size limit, since every task holds them in memory."""
    size_bytes = sum(values.nbytes for values in weights.values())
    if size_bytes > (
        limit := int(spark.conf.get(MODEL_LIMIT_SETTING, str(DEFAULT_MODEL_LIMIT)))
    ):
        raise ValueError(
            f"the model takes {size_bytes} bytes, above the {limit} of {MODEL_LIMIT_SETTING}"
        )
    return spark.sparkContext.broadcast(weights)


def iter_minibatches(
    arrays: dict[str, np.ndarray], indices: np.ndarray, size: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the rows at ``indices`` in minibatches of at most ``size`` rows."""
    for start in range(0, len(indices), size):
        yield {
            name: values[indices[start : start + size]]
            for name, values in arrays.items()
        }
