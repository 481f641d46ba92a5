"""Read and write UTF-8 CSV files with a header, using a dialect that round-trips arbitrary text."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json, unwrap_udt
from pyspark.sql.types import (
    AtomicType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from leadlens.functions.arrays import quoted
from leadlens.sources import storage

CORRUPT_RECORD_COLUMN = "unparsed_line"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(frame: DataFrame, path: str, missing: str = "") -> None:
    """Write a job's output as CSV, overwriting previous output. Vectors and nested values are serialized as JSON."""
    storage.claim_output(frame.sparkSession, path)
    json_columns = {}
    for field in frame.schema:
        if not isinstance(field.dataType, AtomicType):
            column = col(quoted(field.name))
            json_columns[field.name] = to_json(
                unwrap_udt(column) if field.dataType == VectorUDT() else column
            )
    writer = (
        frame.withColumns(json_columns).write.mode("overwrite").options(**_CSV_OPTIONS)
    )
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        path, nullValue=missing
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    missing: str = "",
    keep_unparsed: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files whose header must match the column names and order of ``schema``.

    Empty fields, the ``missing`` marker and NaN values are read as null. A malformed record fails the job unless
    ``keep_unparsed`` is set, which keeps its raw text in an extra ``unparsed_line`` column. If no schema is given,
    it is inferred, which costs an extra pass over the files.

    Multi-line files are not splittable, so each is read by a single task. If no field contains a line break,
    disable ``multi_line`` to split each file across tasks.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line, nullValue=missing)
    schema = schema or reader.csv(path, inferSchema=True).schema
    if keep_unparsed:
        schema = StructType(
            [*schema.fields, StructField(CORRUPT_RECORD_COLUMN, StringType())]
        )
    mode = "PERMISSIVE" if keep_unparsed else "FAILFAST"
    df = reader.csv(
        path,
        schema,
        enforceSchema=False,
        mode=mode,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
    return df.selectExpr(*map(_blank_as_null, schema))


def _blank_as_null(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"if(isnan({name}), NULL, {name}) AS {name}"
    if isinstance(field.dataType, StringType):
        return f"if({name} = '', NULL, {name}) AS {name}"
    return name
