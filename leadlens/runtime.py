"""Spark runtime utilities: shared scratch storage, code distribution to executors and size checks."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, spark_partition_id
from pyspark.sql.types import DataType, StructType

from leadlens.functions.arrays import quoted
from leadlens.sources import storage

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_SETTING = "spark.leadlens.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20
BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_LIMIT = 4 << 20
SMALL_INPUT_BYTES_PER_CORE = 32 << 20
NUM_TASK_GROUPS = 128

_contexts_with_package = weakref.WeakSet()
_ship_package_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Falls back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="leadlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared directory, for jobs run without an output directory."""
    return f"{get_shared_folder(spark)}/leadlens/{uuid.uuid4().hex}"


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(frame: DataFrame) -> bool:
    """Scan ``frame`` to estimate its size and return whether it is within the broadcast limit."""
    size_exprs = [
        f"16 + coalesce(octet_length(cast({quoted(name)} AS string)), 0)"
        for name in frame.columns
    ]
    (total_bytes,) = frame.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).first()
    return total_bytes <= get_broadcast_limit(frame.sparkSession)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_group_key() -> Column:
    """Return a key that buckets partitions into groups, so that no single task has to merge every sketch."""
    return spark_partition_id() % NUM_TASK_GROUPS


def repartition_if_small(frame: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled."""
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        frame.repartition(num_cores, key)
        if estimated_bytes < num_cores * SMALL_INPUT_BYTES_PER_CORE
        else frame
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _ship_package_lock:
        if sc in _contexts_with_package:
            return
        package_dir = Path(__file__).parent
        # A package imported from an archive was submitted with --py-files and is already on the executors.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
                for module in sorted(package_dir.rglob("*.py")):
                    zip_file.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            path = f"{new_run_folder(spark)}.zip"
            storage.write_bytes(spark, path, buffer.getvalue())
            sc.addPyFile(storage.qualify_path(spark, path))
        _contexts_with_package.add(sc)


def make_arrow_udf(
    function: Callable, return_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that operates on Arrow arrays."""
    _prepare_workers(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not copy it into a filter and evaluate it twice.
    return arrow_udf(function, return_type).asNondeterministic()


def map_batches(
    frame: DataFrame, function: Callable, schema: StructType | str
) -> DataFrame:
    """Apply a generator function to each partition's Arrow record batches."""
    _prepare_workers(frame.sparkSession)
    return frame.mapInArrow(function, schema)


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and limit the Arrow batch size, unless a limit is already configured.

    With wide rows, Spark's default 10,000-row batch is tens of MB, and each Python worker uses several times that.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_LIMIT_SETTING, None) is None:
        spark.conf.set(BATCH_LIMIT_SETTING, str(DEFAULT_BATCH_LIMIT))
