"""Shuffle-based tree aggregation for summing large vectors across partitions."""

from __future__ import annotations

import ctypes
import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from leadlens.runtime import map_batches

BLOCK_LENGTH = 1 << 17
FAN_IN = 32
# Training collects a sum every epoch, so all but the smallest sums are fully reduced on the executors.
MAX_COLLECTED_BYTES = 1 << 20

_PARTS = "source int, name string, block int, dtype string, length int, filled binary, data binary"
_COLUMNS = [column.split()[0] for column in _PARTS.split(", ")]

Sums = dict[str, np.ndarray]
PartitionSums = Callable[[int, Iterator[pa.RecordBatch]], Sums]


def sum_over_partitions(
    df: DataFrame, num_partitions: int, partition_fn: PartitionSums, result_bytes: int
) -> Sums:
    """Call ``partition_fn`` with each partition's id and batches, and sum the returned vectors by name.

    Vectors are shuffled in blocks, sparse-encoded when mostly zero. A task adds at most ``FAN_IN`` partial sums per
    block, in a deterministic order. Regardless of the partition count, the driver collects either one sum of about
    ``result_bytes`` or a few small partial sums.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        yield from _iter_encoded_blocks(
            partition_id, partition_fn(partition_id, batches)
        )
        _release_freed_memory()

    partials = map_batches(df, sum_partition, _PARTS)
    while num_partitions > 1 and (
        num_partitions > FAN_IN or num_partitions * result_bytes > MAX_COLLECTED_BYTES
    ):
        grouped = partials.withColumn("target", floor(col("source") / FAN_IN)).groupBy(
            "target", "name", "block"
        )
        partials = grouped.applyInArrow(_merge_partial_sums, _PARTS)
        num_partitions = math.ceil(num_partitions / FAN_IN)

    blocks = defaultdict(list)
    for (name, _), total in _sum_blocks(partials.toArrow()).items():
        blocks[name].append(total)
    return {name: np.concatenate(totals) for name, totals in blocks.items()}


def _release_freed_memory() -> None:
    """Return freed memory to the OS. Spark rotates idle Python workers, and each would retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    # NumPy arrays are allocated on the C heap, and only glibc provides malloc_trim.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def _iter_encoded_blocks(source_id: int, sums: Sums) -> Iterator[pa.RecordBatch]:
    for name, vector in sums.items():
        for block_id, start in enumerate(range(0, len(vector), BLOCK_LENGTH)):
            yield _encode_block(
                source_id, name, block_id, vector[start : start + BLOCK_LENGTH]
            )


def _encode_block(
    source_id: int, name: str, block_id: int, vector: np.ndarray
) -> pa.RecordBatch:
    is_sparse = 2 * np.count_nonzero(nonzero := vector != 0) < len(vector)
    payload = (
        (np.packbits(nonzero).tobytes(), vector[nonzero].tobytes())
        if is_sparse
        else (b"", vector.tobytes())
    )
    header = (
        np.int32([source_id]),
        [name],
        np.int32([block_id]),
        [vector.dtype.str],
        np.int32([len(vector)]),
    )
    columns = [*header, *([buffer] for buffer in payload)]
    return pa.record_batch(columns, _COLUMNS)


def _sum_blocks(parts: pa.Table) -> dict[tuple[str, int], np.ndarray]:
    """Add up each block's partial sums and return the totals in ascending (name, block) order."""
    totals = {}
    for row in pc.sort_indices(
        parts, [(column, "ascending") for column in ("name", "block", "source")]
    ).to_pylist():
        name, block_id, dtype, length, bitmap = (
            parts[column][row].as_py() for column in _COLUMNS[1:-1]
        )
        selector = (
            np.unpackbits(np.frombuffer(bitmap, np.uint8), count=length).view(bool)
            if bitmap
            else slice(None)
        )
        total = totals.setdefault((name, block_id), np.zeros(length, dtype))
        total[selector] += np.frombuffer(parts["data"][row].as_buffer(), dtype)
    return totals


def _merge_partial_sums(key: tuple[pa.Scalar, ...], copies: pa.Table) -> pa.Table:
    (total,) = _sum_blocks(copies).values()
    return pa.table(_encode_block(*(value.as_py() for value in key), total))
