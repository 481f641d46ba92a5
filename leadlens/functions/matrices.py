"""Conversions between Arrow columns and NumPy matrices, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array) -> np.ndarray:
    """One matrix row per value of a non-empty column of equally long lists or byte strings."""
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        flat = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    else:
        flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), flat.size // len(column))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """One list per matrix row."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def from_run_lengths(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """One list per consecutive run of ``values``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
