"""Helpers for comparing results and building small tables."""

from __future__ import annotations

import os
import tracemalloc
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def local_session() -> SparkSession:
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from dicts. Missing columns become null, and NaN values are preserved."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(arrow_table(schema, records), schema)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_tables_equal(df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    actual = df.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(
                    f"{actual_row} != {expected_row}"
                    for actual_row, expected_row in pairs
                    if actual_row[name] != expected_row[name]
                )
            )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_tables_equal(df, run_sql(sql, data_dir))


def pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Call `func` and return the peak memory allocated by Python and NumPy, in bytes."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_sizes(df: DataFrame) -> list[list[int]]:
    """Execute the query and return the partition sizes, in bytes, of each shuffle."""
    stages = (
        node for node in _executed_nodes(df) if node.nodeName() == "ShuffleQueryStage"
    )
    return [list(stage.mapStats().get().bytesByPartitionId()) for stage in stages]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the number of rows read from Parquet files."""
    scans = (
        node
        for node in _executed_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def _executed_nodes(df: DataFrame) -> Iterator:
    df.toArrow()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
