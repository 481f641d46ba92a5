"""Date-partitioned logs, so that trailing windows and daily runs read only the partitions they need."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from leadlens.functions.dates import get_partition_column
from leadlens.sources import storage
from leadlens.sources.tables import table_path

# The partition value Spark writes for nulls.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DatePartitionedLog:
    """A log ``table`` in a data directory, partitioned by the date of ``time_column`` and unique on ``id_column``.

    Ingestion is append-only and idempotent, so interrupted or duplicate batches can be replayed. Duplicate rows share
    a date, so only the batch's own partitions are checked for existing ids. Concurrent writers are not supported.
    """

    table: str
    id_column: str
    time_column: str

    def take_in(self, batch: DataFrame, data_dir: str) -> None:
        """Deduplicate ``batch`` and append the rows that are not already stored, keeping all columns."""
        spark = batch.sparkSession
        date_col = get_partition_column(self.time_column)
        path = table_path(data_dir, self.table)
        dated_batch = batch.withColumn(date_col, col(self.time_column).cast("date"))
        new_rows = dated_batch.distinct()
        if existing_dates := self._days(spark, data_dir):
            date_str = coalesce(col(date_col).cast("string"), lit(_NULL_PARTITION))
            overlap = existing_dates.intersection(
                day for (day,) in dated_batch.select(date_str).distinct().collect()
            )
            if partition_paths := [f"{path}/{date_col}={day}" for day in overlap]:
                existing_ids = spark.read.schema(
                    dated_batch.select(self.id_column).schema
                ).parquet(*partition_paths)
                new_rows = new_rows.join(
                    existing_ids, self.id_column, "left_anti"
                ).select(dated_batch.columns)
        else:
            # Write a schema-only Parquet file so that an empty log is still readable.
            dated_batch.drop(date_col).limit(0).write.parquet(
                f"{path}/{date_col}={_NULL_PARTITION}"
            )
        # Rebalance to write one file per small date partition and split large partitions across tasks.
        new_rows.hint("rebalance", date_col).write.mode("append").partitionBy(
            date_col
        ).parquet(path)

    def last_day(self, spark: SparkSession, data_dir: str) -> date | None:
        """Return the latest partition date from the directory names, without reading any data."""
        return max(
            map(date.fromisoformat, self._days(spark, data_dir) - {_NULL_PARTITION}),
            default=None,
        )

    def _days(self, spark: SparkSession, data_dir: str) -> set[str]:
        return {
            name.partition("=")[2]
            for name in storage.list_names(spark, table_path(data_dir, self.table))
        }


VISITS = DatePartitionedLog("host_visits", "visit_id", "visited_at")
OUTREACH = DatePartitionedLog("outreach_log", "event_id", "event_at")
# A copy of the outreach log by arrival date. Partitioning by both dates would create a small file per late event.
OUTREACH_ARRIVALS = DatePartitionedLog("outreach_arrivals", "event_id", "received_at")
