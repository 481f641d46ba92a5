"""Read and write directories of Excel workbooks in parallel. Each workbook is handled by a single task."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
)

from leadlens.functions.arrays import quoted
from leadlens.functions.matrices import to_matrix
from leadlens.runtime import run_concurrently, map_batches
from leadlens.sources import storage, xlsx

MAX_SHEET_BYTES = 256 << 20
_ROWS_PER_BATCH = 1024
_MAX_CONCURRENT_RENAMES = 16


def read_workbooks(
    spark: SparkSession, path: str, schema: StructType, sheet: int = 0
) -> DataFrame:
    """Read all ``.xlsx`` files under ``path`` into one DataFrame. Blank cells are null and blank rows are skipped.

    Columns are matched by header name, in any order. The job fails if a workbook is missing a schema column or
    has a fractional value in an integer column.
    """
    column_names = schema.names

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, content in chain.from_iterable(
            zip(*batch.columns) for batch in batches
        ):
            rows = xlsx.iter_sheet_rows(content.as_py(), sheet)
            header = {name: index for index, name in next(rows, {}).items()}
            missing_columns = [name for name in column_names if name not in header]
            if missing_columns:
                raise ValueError(
                    f"the header of {file_path} lacks columns: {', '.join(missing_columns)}"
                )
            column_indices = [header[name] for name in column_names]
            while chunk := [
                list(map(row.get, column_indices))
                for row in islice(rows, _ROWS_PER_BATCH)
            ]:
                cells = pa.array(chunk, pa.list_(pa.string()))
                yield pa.record_batch(
                    {"file": pa.repeat(file_path, len(chunk)), "cells": cells}
                )

    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    )
    raw_rows = map_batches(
        files.select("path", "content"),
        parse_workbooks,
        "file string, cells array<string>",
    )
    return raw_rows.selectExpr(
        *(
            _cast_cell_sql(f"cells[{index}]", field)
            for index, field in enumerate(schema)
        )
    )


def write_workbooks(
    frame: DataFrame, folder: str, max_rows: int = xlsx.SHEET_ROW_LIMIT - 1
) -> str:
    """Export a DataFrame as workbooks with a header row, overwriting any previous export in ``folder``.

    Output goes through Spark's own file writer, so retried tasks leave no duplicate files. The returned
    subdirectory is published with a single rename once all workbooks are complete.
    """
    if not 0 < max_rows < xlsx.SHEET_ROW_LIMIT:
        raise ValueError(
            f"a sheet holds a header and 1 to {xlsx.SHEET_ROW_LIMIT - 1} rows"
        )
    spark, header = frame.sparkSession, frame.columns
    storage.claim_output(spark, folder)
    numeric_mask = [isinstance(field.dataType, NumericType) for field in frame.schema]

    def serialize_workbook(rows: Iterator[list]) -> pa.RecordBatch:
        # The text writer appends a newline to each record, which restores the byte stripped here.
        content = xlsx.build_workbook(
            header, rows, numeric_mask, MAX_SHEET_BYTES
        ).removesuffix(b"\n")
        return pa.record_batch({"content": [content]})

    def build_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            to_matrix(batch.column(0)).tolist() for batch in batches
        )
        for first_row in rows:
            yield serialize_workbook(chain([first_row], islice(rows, max_rows - 1)))

    cells = frame.selectExpr(f"array({', '.join(map(_cell_text_sql, frame.schema))})")
    files = map_batches(cells, build_workbooks, "content binary").select(
        col("content").cast("string")
    )
    writer = (
        files.withColumn("state", lit("pending"))
        .write.mode("overwrite")
        .partitionBy("state")
    )
    writer.options(maxRecordsPerFile=1, partitionOverwriteMode="static").text(
        folder, compression="none"
    )

    staging_dir = f"{folder}/state=pending"
    output_dir = f"{folder}/xlsx"
    staged_files = storage.list_names(spark, staging_dir)
    moves = [
        (f"{staging_dir}/{name}", f"{staging_dir}/part-{i:05d}.xlsx")
        for i, name in enumerate(staged_files)
    ]
    run_concurrently(
        spark,
        [partial(storage.rename, spark, *move) for move in moves],
        _MAX_CONCURRENT_RENAMES,
    )
    if not staged_files:
        header_only = xlsx.build_workbook(header, [], numeric_mask, MAX_SHEET_BYTES)
        storage.write_bytes(spark, f"{staging_dir}/part-00000.xlsx", header_only)
    storage.rename(spark, staging_dir, output_dir)
    return output_dir


def _cell_text_sql(field: StructField) -> str:
    value_sql = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        value_sql = f"if(abs({value_sql}) < double('inf'), {value_sql}, NULL)"
    return f"cast({value_sql} AS string)"


def _cast_cell_sql(cell: str, field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        # Integers may be stored in decimal or scientific notation, such as 3.0 or 1E3.
        escaped_name = field.name.replace("\\", "\\\\").replace("'", "\\'")
        error_sql = f"raise_error(concat(file, ' holds the fraction ', {cell}, ' in column {escaped_name}'))"
        cell = f"if(cast({cell} AS double) % 1 != 0, {error_sql}, cast({cell} AS decimal(38, 10)))"
    elif isinstance(field.dataType, (DateType, TimestampNTZType)):
        # Dates and timestamps are stored as text or as Excel serial dates (days since 1899-12-30).
        interval_sql = f"make_dt_interval(0, 0, 0, cast(try_cast({cell} AS double) * 86400 AS decimal(15, 3)))"
        cell = f"coalesce(TIMESTAMP_NTZ '1899-12-30 00:00:00' + {interval_sql}, cast({cell} AS timestamp_ntz))"
    return f"cast({cell} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
