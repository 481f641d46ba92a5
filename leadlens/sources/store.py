"""Merge-on-read Parquet tables maintained through incremental batch upserts."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadlens.runtime import run_concurrently
from leadlens.sources import storage

logger = logging.getLogger(__name__)

MergeRule = Callable[[DataFrame], DataFrame]


def keep_all(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. This is the merge rule for append-only tables."""
    return rows


class Store:
    """A single-writer store of named tables in one directory, with atomic multi-table commits.

    Each table has a merge rule that reduces its rows to one per key and gives the same result when reapplied
    to already merged parts. An upsert therefore writes only the merged batch, as a new part (a Parquet
    directory), and reads apply the rule across parts. Whenever ``parts_per_merge`` parts contain the same number
    of batches they are compacted into one, which keeps write amplification low as the table grows.

    A batch becomes visible when its commit file is written, so a crash at any point leaves the previous
    snapshot readable. Nothing is deleted, but parts not listed in the latest commit may be expired. An instance
    sees the snapshot that was current when it was opened, plus its own later commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Mapping[str, MergeRule],
        parts_per_merge: int = 8,
    ):
        self.spark = spark
        self.folder = folder
        self._rules = rules
        self._parts_per_merge = parts_per_merge
        self._commit = {"number": 0, "position": None, "tables": {}}
        if commit_files := storage.list_names(spark, f"{folder}/commits"):
            self._commit = storage.read_json(
                spark, f"{folder}/commits/{commit_files[-1]}"
            )

    def __contains__(self, table: str) -> bool:
        return table in self._commit["tables"]

    @property
    def position(self) -> int | None:
        """The writer's position (such as a batch ID) recorded in the latest commit."""
        return self._commit["position"]

    def has_reached(self, position: int) -> bool:
        """Return whether the batch at ``position`` is already committed."""
        return self.position is not None and position <= self.position

    def read(self, table: str, keys: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtered by a semi join with ``keys``."""
        if table not in self:
            raise FileNotFoundError(
                f"nothing was committed to table {table} in {self.folder}"
            )
        parts = self._commit["tables"][table]["parts"]
        rows = self._read_parts(table, parts)
        if keys is not None:
            rows = rows.join(keys.distinct(), keys.columns, "left_semi")
        return self._rules[table](rows) if len(parts) > 1 else rows

    def upsert(
        self,
        changes: Mapping[str, DataFrame],
        position: int | None = None,
        is_merged: bool = False,
    ) -> None:
        """Atomically merge rows into their tables. Skips the batch if ``position`` is already committed.

        Set ``is_merged`` to avoid a shuffle when ``changes`` already has one row per key.
        """
        self._write(changes, position, self._commit["tables"], is_merged)

    def replace(
        self, contents: Mapping[str, DataFrame], position: int | None = None
    ) -> None:
        """Overwrite the given tables, with the same commit guarantees as :meth:`upsert`."""
        other_tables = {
            table: entry
            for table, entry in self._commit["tables"].items()
            if table not in contents
        }
        self._write(contents, position, other_tables, is_merged=False)

    def _write(
        self,
        changes: Mapping[str, DataFrame],
        position: int | None,
        base_tables: Mapping[str, dict],
        is_merged: bool,
    ) -> None:
        if position is not None and self.has_reached(position):
            return
        version = self._commit["number"] + 1
        tables = dict(base_tables)
        writes = []
        for table, rows in changes.items():
            entry = base_tables.get(table, {"parts": [], "batches": 0})
            parts = entry["parts"]
            num_batches = entry["batches"] + 1
            if num_compacted := self._parts_to_absorb(num_batches):
                rows = rows.unionByName(self._read_parts(table, parts[-num_compacted:]))
                parts = parts[:-num_compacted]
            merged = (
                rows if is_merged and not num_compacted else self._rules[table](rows)
            )
            part = f"{table}/{version:010d}-{uuid.uuid4().hex}"
            writes.append(partial(merged.write.parquet, f"{self.folder}/{part}"))
            tables[table] = {
                "schema": merged.schema.jsonValue(),
                "parts": [*parts, part],
                "batches": num_batches,
            }
        run_concurrently(self.spark, writes)
        commit = {
            "number": version,
            "position": self.position if position is None else position,
            "tables": tables,
        }
        storage.write_bytes_atomic(
            self.spark,
            f"{self.folder}/commits/{version:010d}.json",
            json.dumps(commit).encode(),
        )
        self._commit = commit
        logger.info(
            "commit %d in %s changed %s", version, self.folder, ", ".join(changes)
        )

    def _parts_to_absorb(self, num_batches: int) -> int:
        """Return how many of the latest parts to compact with the next batch.

        Compaction cascades through one tier per trailing zero of ``num_batches`` in base ``parts_per_merge``.
        """
        quotient, remainder = divmod(num_batches, self._parts_per_merge)
        return (
            0
            if remainder
            else self._parts_per_merge - 1 + self._parts_to_absorb(quotient)
        )

    def _read_parts(self, table: str, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._commit["tables"][table]["schema"])
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{part}" for part in parts)
        )
