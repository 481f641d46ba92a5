"""Jobs that ingest source files into typed Parquet tables. Reruns overwrite the table, so they add no duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_size,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from leadlens.columns import CATEGORICALS, NUMERICS, SEQUENCES
from leadlens.functions.arrays import column_array
from leadlens.operators.profiling import compute_control_totals
from leadlens.runtime import cut_lineage, new_run_folder
from leadlens.sources import schemas
from leadlens.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv
from leadlens.sources.tables import table_path, write_table
from leadlens.sources.workbooks import read_workbooks


def ingest_workbooks(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    table: str,
    output_dir: str,
    new_id: str | None = None,
) -> DataFrame:
    """Load the ``schema`` columns of a folder of Excel workbooks as ``table``, and report control totals per column.

    ``new_id`` names a surrogate key column to add, for sheets whose rows have no natural key.
    """
    df = read_workbooks(spark, input_dir, schema)
    if new_id:
        df = df.select(monotonically_increasing_id().alias(new_id), "*")
    return compute_control_totals(write_table(df, table_path(output_dir, table)))


def ingest_training_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of Excel training exports as ``user_features``, and report control totals per column."""
    output_dir = output_dir or new_run_folder(spark)
    return ingest_workbooks(
        spark, input_dir, schemas.USER_FEATURES, "user_features", output_dir
    )


def ingest_scoring_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Load CSV batches of users to score as ``scoring_users``, and report control totals per row.

    Rows that are malformed or have a null ``uid`` are written to ``quarantine`` with the rejection reason. Disable
    ``multi_line`` if no field contains a line break, so that large files can be split across tasks.
    """
    output_dir = output_dir or new_run_folder(spark)
    raw_df = cut_lineage(
        read_csv(
            spark,
            input_dir,
            schemas.SCORING_USERS,
            keep_unparsed=True,
            multi_line=multi_line,
        )
    )
    reason = when(isnotnull(CORRUPT_RECORD_COLUMN), "does not fit the schema").when(
        isnull("uid"), "no uid"
    )
    write_table(
        raw_df.withColumn("reason", reason).dropna(subset="reason"),
        f"{output_dir}/quarantine/scoring_rows",
    )
    valid_df = write_table(
        raw_df.filter(reason.isNull()).drop(CORRUPT_RECORD_COLUMN),
        table_path(output_dir, "scoring_users"),
    )

    def add_abs_value(acc: Column, value: Column) -> Column:
        return acc + F.abs(value)

    return valid_df.withColumn(
        "numbers", array_compact(column_array(NUMERICS, "double"))
    ).select(
        "row_id",
        "uid",
        "snapshot_at",
        "city_code",
        array_size("numbers").alias("numerics_filled"),
        aggregate("numbers", lit(0.0), add_abs_value).alias("abs_sum"),
        length(array_join(column_array(CATEGORICALS + SEQUENCES, "string"), ""))
        .cast("bigint")
        .alias("characters"),
    )
