"""Logistic regression on standardized numeric features: the wide model's linear part, as an interpretable baseline.

Overlapping windows make the features nearly collinear, so L-BFGS needs hundreds of passes over the table.
With a few hundred columns the Hessian is small enough for Newton's method, which converges in about ten passes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col

from leadlens.functions.algebra import sigmoid
from leadlens.functions.matrices import to_matrix
from leadlens.models.summation import sum_over_partitions
from leadlens.operators.scaling import Standardizer
from leadlens.runtime import cut_lineage
from leadlens.sources.tables import from_records

GRADIENT_TOLERANCE = 1e-7
MAX_PASSES = 100


def fit_linear_weights(
    df: DataFrame, label_col: str, feature_cols: Sequence[str], l2: float = 1e-4
) -> DataFrame:
    """Minimise the mean cross-entropy plus ``l2`` times the sum of squared weights, to convergence.

    Returns each feature's ``mean``, ``deviation`` and ``weight``, and a row for the unpenalised intercept.
    Missing values are treated as 0.
    """
    scaler = Standardizer.fit(df, feature_cols, missing_as_zero=True)
    train_df = cut_lineage(
        df.select(
            array_append(scaler.vector(), 1.0).alias("x"), col(label_col).alias("y")
        )
    )
    *weights, intercept = _run_newton_method(
        train_df, penalties=np.append(np.full(len(feature_cols), l2), 0)
    ).tolist()
    features = [
        {"feature": name, "mean": mean, "deviation": deviation, "weight": weight}
        for name, mean, deviation, weight in zip(
            feature_cols, scaler.means, scaler.deviations, weights
        )
    ]
    schema = "feature string, mean double, deviation double, weight double"
    return from_records(
        df.sparkSession,
        [*features, {"feature": "intercept", "weight": intercept}],
        schema,
    )


def _run_newton_method(train_df: DataFrame, penalties: np.ndarray) -> np.ndarray:
    """Run Newton's method with one pass over the data per step. A step that raises the loss is halved and retried."""
    n_rows = train_df.count()
    n_partitions = train_df.rdd.getNumPartitions()
    if not n_rows:
        raise ValueError("there are no training rows")
    best_weights = np.zeros(len(penalties))
    step = 0.0
    best_loss = math.inf
    for _ in range(MAX_PASSES):
        weights = best_weights - step
        sums = sum_over_partitions(
            train_df,
            n_partitions,
            partial(_compute_derivatives, weights),
            weights.nbytes * len(weights),
        )
        gradient = sums["gradient"] / n_rows + 2 * penalties * weights
        if np.abs(gradient).max() <= GRADIENT_TOLERANCE:
            return weights
        loss = sums["loss"].item() / n_rows + penalties @ np.square(weights)
        if loss > best_loss and not math.isclose(loss, best_loss):
            step /= 2
        else:
            hessian = sums["hessian"].reshape(len(weights), -1) / n_rows + np.diag(
                2 * penalties
            )
            best_weights = weights
            step = np.linalg.solve(hessian, gradient)
            best_loss = loss
    raise ArithmeticError(f"the weights did not converge in {MAX_PASSES} passes")


def _compute_derivatives(
    weights: np.ndarray, partition: int, batches: Iterator[pa.RecordBatch]
) -> dict[str, np.ndarray]:
    """Sum the cross-entropy loss, gradient and Hessian over one partition."""
    sums = Counter()
    for batch in batches:
        x = to_matrix(batch["x"])
        y = batch["y"].to_numpy()
        logits = x @ weights
        probs = sigmoid(logits)
        sums["loss"] += (np.logaddexp(0, logits) - y * logits).sum(keepdims=True)
        sums["gradient"] += (probs - y) @ x
        sums["hessian"] += ((x.T * (probs * (1 - probs))) @ x).ravel()
    return sums
