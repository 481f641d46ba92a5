"""Shared streaming helpers for reading a feed and committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from leadlens.sources.store import Store

# Unbounded state would outgrow the heap, so use RocksDB. Changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A streaming file source and its trigger settings.

    With an ``interval`` such as ``"1 minute"``, a job runs until it is stopped. Without one, it processes the
    files that have arrived since its last run and returns.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read incoming Parquet files as a streaming DataFrame."""
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.folder)
        )


def aggregate_with_new_flag(
    stream: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute running ``aggregates`` for each key in a micro-batch, flagging first-seen keys with ``is_new``.

    ``dropDuplicates`` would send all rows of a hot key to one task, whereas partial aggregation combines them
    before the shuffle. A key is new if all its rows so far have the same batch timestamp.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    grouped = stream.withColumn("_batch_time", current_timestamp()).groupBy(*keys)
    return grouped.agg(
        is_new.alias("is_new"), *(expr.alias(name) for name, expr in aggregates.items())
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives."""
    return (
        aggregate_with_new_flag(stream, stream.columns).filter("is_new").drop("is_new")
    )


def upsert_stream(
    store: Store,
    stream: DataFrame,
    feed: Feed,
    build_changes: Callable[[DataFrame], Mapping[str, DataFrame]],
) -> None:
    """Upsert the result of ``build_changes`` for each micro-batch, checkpointing in the store's directory.

    A batch is recomputed on every use, so ``build_changes`` should truncate its lineage before reading it twice.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if store.has_reached(batch_id):
            # Spark requires a stateful batch to be fully consumed, even if a previous run already committed it.
            batch.write.format("noop").mode("append").save()
        else:
            store.upsert(build_changes(batch), batch_id)

    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with _default_settings(store.spark, _STATE_SETTINGS):
        query = writer.option(
            "checkpointLocation", f"{store.folder}/checkpoint"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query retains those it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
