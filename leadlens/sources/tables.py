"""Read and write Parquet tables, and create DataFrames from in-memory records."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadlens.functions.arrays import quoted
from leadlens.sources import storage


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a job's output, overwriting that of any previous run, and return the written table."""
    storage.claim_output(frame.sparkSession, path)
    _write(frame, path, partition_by, "static")
    return _read_with_matching_schema(frame, path)


def overwrite_partitions(
    frame: DataFrame, path: str, column: str, values: Sequence[str | date]
) -> DataFrame:
    """Overwrite only the partitions with the given values of ``column``, and return the whole table."""
    spark = frame.sparkSession
    storage.claim_output(spark, path)
    partition_dirs = [f"{path}/{column}={value}" for value in values]
    files_before = {
        partition_dir: storage.list_names(spark, partition_dir)
        for partition_dir in partition_dirs
    }
    _write(frame.where(col(column).isin(*values)), path, [column], "dynamic")
    for partition_dir, files in files_before.items():
        # Dynamic overwrite skips partitions with no new rows, so clear those explicitly.
        if files and storage.list_names(spark, partition_dir) == files:
            _write(frame.drop(column).limit(0), partition_dir, [], "static")
    return _read_with_matching_schema(frame, path)


def _write(
    frame: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> None:
    writer = frame.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)


def _read_with_matching_schema(frame: DataFrame, path: str) -> DataFrame:
    written = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return (
        written
        if written.columns == frame.columns
        else written.selectExpr(*map(quoted, frame.columns))
    )


def split_into_arrival_batches(
    frame: DataFrame, id_column: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split a table into at most ``num_batches`` consecutive ranges of the arrival-ordered ``id_column``."""
    min_id, max_id = frame.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is None:
        yield frame
        return
    step = (max_id - min_id) // num_batches + 1
    for start_id in range(min_id, max_id + 1, step):
        yield frame.where(
            col(id_column).between(start_id, min(start_id + step - 1, max_id))
        )


def from_records(
    spark: SparkSession,
    records: pd.DataFrame | Iterable[Mapping],
    schema: StructType | str,
) -> DataFrame:
    """Create a DataFrame with the given schema from a pandas DataFrame or dicts.

    NaN becomes null. Raises ``ValueError`` if a schema column is missing from the records.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = (
        records.to_dict("records")
        if isinstance(records, pd.DataFrame)
        else list(records)
    )
    input_columns = set().union(*rows)
    missing_columns = [name for name in schema.names if name not in input_columns]
    if rows and missing_columns:
        raise ValueError(f"records lack columns: {', '.join(missing_columns)}")
    columns = {
        field.name: pa.array(
            [row.get(field.name) for row in rows], from_pandas=True
        ).cast(field.type)
        for field in to_arrow_schema(schema)
    }
    return spark.createDataFrame(pa.table(columns), schema)
