"""Feature interactions computed from supplied weights on a column of fixed-length arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from leadlens.functions.algebra import compute_cross_states, pair_term
from leadlens.functions.matrices import from_matrix, to_matrix
from leadlens.functions.numbers import logistic
from leadlens.runtime import make_arrow_udf


def compute_factorization_terms(
    df: DataFrame,
    key: str,
    vector: Column,
    bias: float,
    weights: np.ndarray,
    factors: np.ndarray,
) -> DataFrame:
    """Compute a factorization machine's ``linear_term``, ``pair_term`` and ``probability``.

    ``factors`` has one row per input feature.
    """

    def compute_terms(vectors: pa.Array) -> pa.Array:
        x = to_matrix(vectors)
        has_pair = np.count_nonzero(x, axis=1) > 1
        return from_matrix(
            np.column_stack(
                [bias + x @ weights, np.where(has_pair, pair_term(x, factors), 0)]
            )
        )

    linear = col("terms")[0]
    pairwise = col("terms")[1]
    return df.select(
        key, make_arrow_udf(compute_terms, "array<double>")(vector).alias("terms")
    ).select(
        key,
        linear.alias("linear_term"),
        pairwise.alias("pair_term"),
        logistic(linear + pairwise).alias("probability"),
    )


def cross_features(vector: Column, kernels: np.ndarray, biases: np.ndarray) -> Column:
    """Apply one cross layer per row of ``kernels`` and ``biases`` to the feature vector."""

    def apply_cross_layers(vectors: pa.Array) -> pa.Array:
        return from_matrix(
            compute_cross_states(to_matrix(vectors), kernels, biases)[-1]
        )

    return make_arrow_udf(apply_cross_layers, "array<double>")(vector)
