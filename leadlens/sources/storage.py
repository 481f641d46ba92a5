"""Small-file I/O and directory listing on any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

import io
import json
import posixpath
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

_VERSION_PREFIX = "version-"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. Raises ``FileExistsError`` if ``target`` already exists."""
    if exists(spark, target):
        raise FileExistsError(f"{target} was written by another run")
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def claim_output(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as job output that reruns may overwrite. Fails if the path is non-empty and not yet marked."""
    parent, name = posixpath.split(path.rstrip("/"))
    marker_path = posixpath.join(parent, f".{name}.output")
    if exists(spark, marker_path):
        return
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)):
        raise FileExistsError(
            f"{path} was not written by an earlier run and will not be replaced"
        )
    write_bytes(spark, marker_path, b"")


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path and publish it as the latest version in ``folder`` if the block succeeds."""
    staging_path = f"{folder}/pending-{uuid.uuid4().hex}"
    yield staging_path
    version = max(_list_versions(spark, folder), default=0) + 1
    rename(spark, staging_path, f"{folder}/{_VERSION_PREFIX}{version}")


def latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the latest path published by :func:`new_version`. Older versions are retained for active readers."""
    if versions := _list_versions(spark, folder):
        return f"{folder}/{_VERSION_PREFIX}{max(versions)}"
    raise FileNotFoundError(f"nothing was saved in {folder}")


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a file, creating parent directories if needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(data)
    finally:
        stream.close()


def write_bytes_atomic(spark: SparkSession, path: str, data: bytes) -> None:
    """Create a new file atomically, so readers never see a partial write."""
    staging_path = f"{posixpath.dirname(path)}/_pending-{uuid.uuid4().hex}"
    write_bytes(spark, staging_path, data)
    rename(spark, staging_path, path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a file's contents. Raises ``FileNotFoundError`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_bytes(spark, path, json.dumps(value, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def write_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, np.ndarray | str]
) -> None:
    """Write named arrays as a NumPy ``.npz`` archive, which unlike a pickle is safe to load."""
    archive = io.BytesIO()
    np.savez(archive, **arrays)
    write_bytes(spark, path, archive.getvalue())


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Read the named arrays saved by :func:`write_arrays`."""
    with np.load(io.BytesIO(read_bytes(spark, path)), allow_pickle=False) as archive:
        return dict(archive)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    names = list_names(spark, folder)
    return [
        int(name.removeprefix(_VERSION_PREFIX))
        for name in names
        if name.startswith(_VERSION_PREFIX)
    ]
