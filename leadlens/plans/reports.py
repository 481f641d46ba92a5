"""Chart-ready daily active user reports. Each can also be rebuilt from the aggregated CSV it exports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, raise_error
from pyspark.sql.types import IntegerType, LongType, StructType

from leadlens.functions.dates import compact_date, parse_compact_date
from leadlens.operators.cleaning import drop_missing
from leadlens.operators.reports import (
    add_composition_columns,
    pivot_daily_users,
    count_new_and_returning_users,
    build_stacked_series,
)
from leadlens.runtime import cut_lineage, new_run_folder
from leadlens.sources.csv_files import read_csv, write_csv
from leadlens.sources.schemas import fields
from leadlens.sources.tables import read_table, write_table

# Maps feed code to province name for the reported provinces, in stacking order.
PROVINCES = {"814": "shanxi", "835": "fujian", "851": "sichuan"}
USER_KINDS = ("new", "old")
GAP = "NaN"


def new_old_user_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report new and returning users per delivery date, with percentages and labels for a stacked chart."""
    output_dir = output_dir or new_run_folder(spark)
    counts = count_new_and_returning_users(
        _load_dated_visits(spark, data_dir, output_dir), "uid", "report_date"
    )
    return _build_new_and_returning_chart(
        _export_counts(counts, f"{output_dir}/new_old_counts")
    )


def new_old_report_from_csv(spark: SparkSession, input_path: str) -> DataFrame:
    """The report of new and returning users from a CSV with the header ``p_date,new,old``."""
    return _build_new_and_returning_chart(_read_counts(spark, input_path, USER_KINDS))


def province_stack_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the daily active users of three provinces as stacked series, with gaps where a feed was down."""
    output_dir = output_dir or new_run_folder(spark)
    visits = _load_dated_visits(spark, data_dir, output_dir)
    counts = pivot_daily_users(
        visits, "uid", "report_date", "province_code", list(PROVINCES)
    )
    return build_stacked_series(
        _export_counts(counts, f"{output_dir}/province_counts"),
        "report_date",
        PROVINCES,
        "users",
    )


def province_report_from_csv(spark: SparkSession, input_path: str) -> DataFrame:
    """Build the province report from a CSV with ``p_date`` and a column per province code. NaN marks missing data."""
    return build_stacked_series(
        _read_counts(spark, input_path, PROVINCES), "report_date", PROVINCES, "users"
    )


def _load_dated_visits(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Load visits that have a ``uid`` and add ``report_date``. Rows with an invalid ``p_date`` are quarantined."""
    visits = read_table(spark, data_dir, "host_visits")
    report_date = parse_compact_date(col("p_date"))
    write_table(
        visits.filter(report_date.isNull()), f"{output_dir}/quarantine/undated_visits"
    )
    return drop_missing(
        visits.withColumn("report_date", report_date), ["uid", "report_date"]
    )


def _export_counts(counts: DataFrame, path: str) -> DataFrame:
    counts = cut_lineage(counts)
    export_df = counts.select(
        compact_date(col("report_date")).alias("p_date"), "*"
    ).drop("report_date")
    write_csv(export_df.orderBy("p_date"), path, missing=GAP)
    return counts


def _read_counts(spark: SparkSession, path: str, series: Iterable[str]) -> DataFrame:
    counts = read_csv(
        spark,
        path,
        StructType(fields(IntegerType(), "p_date") + fields(LongType(), *series)),
        GAP,
    )
    invalid_date_error = raise_error(
        concat_ws(" ", lit("p_date is no yyyyMMdd date:"), "p_date")
    )
    report_date = coalesce(parse_compact_date(col("p_date")), invalid_date_error)
    return counts.select(report_date.alias("report_date"), "*").drop("p_date")


def _build_new_and_returning_chart(counts: DataFrame) -> DataFrame:
    return add_composition_columns(counts, USER_KINDS).withColumnsRenamed(
        {kind: f"{kind}_users" for kind in USER_KINDS}
    )
