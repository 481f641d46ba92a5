"""Batch LLM completions, checkpointed to minimize the cost of interruptions and failed requests."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, max_by, pmod, when, xxhash64

from leadlens.runtime import map_batches, new_run_folder
from leadlens.sources.store import Store
from leadlens.sources.tables import from_records, write_table

logger = logging.getLogger(__name__)

# A client returns the response to a prompt or raises. It is called concurrently, so it must be thread-safe.
Client = Callable[[str], str]
ClientFactory = Callable[[], Client]

MAX_CONCURRENT_REQUESTS = 5
REQUESTS_PER_TASK = 500
_OUTCOME_SCHEMA = "content string, result string, error string"


def request_completions(
    requests: DataFrame,
    client_factory: ClientFactory,
    concurrency: int = MAX_CONCURRENT_REQUESTS,
) -> DataFrame:
    """Map ``(content, prompt)`` to ``(content, result, error)``, with ``concurrency`` parallel requests per task.

    Every evaluation or task retry resends the requests, so write the result to storage before using it.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        client = client_factory()

        def send_request(prompt: str) -> tuple[str | None, str | None]:
            try:
                response = client(prompt)
            except Exception as error:
                return None, f"{type(error).__name__}: {error}"
            return (
                (response, None)
                if isinstance(response, str)
                else (None, "the client returned no text")
            )

        with ThreadPoolExecutor(concurrency) as pool:
            for batch in batches:
                results, errors = zip(
                    *pool.map(send_request, batch["prompt"].to_pylist())
                )
                columns = [
                    batch["content"],
                    pa.array(results, pa.string()),
                    pa.array(errors, pa.string()),
                ]
                yield pa.record_batch(columns, ["content", "result", "error"])

    return map_batches(
        requests.select("content", "prompt"), process_partition, _OUTCOME_SCHEMA
    )


class RequestLog:
    """A persistent log of request outcomes that lets a restarted run skip completed requests.

    Each batch is written as one upsert, so small files are compacted as the log grows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def outcomes(self) -> DataFrame:
        """Return one row per requested ``content`` with its ``result``, or its latest ``error`` if none succeeded."""
        if "outcomes" in (store := self._store()):
            return store.read("outcomes").drop("asked_at")
        return from_records(self.spark, [], _OUTCOME_SCHEMA)

    def work_off(
        self,
        requests: DataFrame,
        client_factory: ClientFactory,
        tasks: int | None = None,
        requests_per_task: int = REQUESTS_PER_TASK,
    ) -> DataFrame:
        """Send each of the distinct ``(content, prompt)`` requests that has no result yet, and return all outcomes.

        Each batch runs in at most ``tasks`` tasks to limit load on the service, and is stored before the next starts,
        so a restart repeats at most one batch. Larger batches wait for stragglers less often.
        """
        store = self._store()
        tasks = tasks or self.spark.sparkContext.defaultParallelism
        completed = self.outcomes().filter(col("result").isNotNull())
        pending = requests.select("content", "prompt").join(
            completed, "content", "left_anti"
        )
        num_batches = math.ceil(pending.count() / (tasks * requests_per_task))
        if num_batches:
            # Write one file per task, sorted by batch id ("wave"), so each batch can be read without a shuffle.
            batched = pending.withColumn(
                "wave", pmod(xxhash64("content"), num_batches)
            ).repartition(tasks, "content")
            queue = write_table(
                batched.sortWithinPartitions("wave"), new_run_folder(self.spark)
            )
            for batch_id in range(num_batches):
                outcomes = request_completions(
                    queue.filter(col("wave") == batch_id).coalesce(tasks),
                    client_factory,
                )
                store.upsert(
                    {"outcomes": outcomes.withColumn("asked_at", current_timestamp())},
                    is_merged=True,
                )
                logger.info(
                    "stored wave %d of %d in %s", batch_id + 1, num_batches, self.folder
                )
        return self.outcomes()

    def _store(self) -> Store:
        return Store(self.spark, self.folder, {"outcomes": _resolve_final_outcomes})


def _resolve_final_outcomes(log: DataFrame) -> DataFrame:
    result = F.max("result")
    error = when(result.isNull(), max_by("error", "asked_at"))
    return log.groupBy("content").agg(
        result.alias("result"),
        error.alias("error"),
        F.max("asked_at").alias("asked_at"),
    )
