"""Imputation and standardization of numeric columns, fitted on training data and applied to later batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    stddev_pop,
    transform,
    when,
    zeroifnull,
)

from leadlens.functions.arrays import column_array, item_at
from leadlens.functions.numbers import finite, finite_or_zero, is_finite, known
from leadlens.operators.ranking import add_running_total
from leadlens.operators.reshape import melt
from leadlens.sources import storage


@dataclass(frozen=True)
class MedianImputer:
    """Imputes missing values with exact medians, treating 0 as missing. Even counts use the lower median."""

    medians: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> MedianImputer:
        """Compute each column's median from a distributed running total of its value counts."""
        if not columns:
            return cls({})
        melted = melt(df, columns, "double").filter(known(col("value")).isNotNull())
        counts = melted.groupBy("column_name", "value").count()
        ranked = add_running_total(
            counts, ["column_name"], ["value"], col("count"), "rank"
        )
        sizes = ranked.groupBy("column_name").agg(F.max("rank").alias("size"))
        upper_half = ranked.join(broadcast(sizes), "column_name").filter(
            2 * col("rank") >= col("size")
        )
        medians = dict(upper_half.groupBy("column_name").agg(F.min("value")).collect())
        return cls({name: medians.get(name) for name in columns})

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_json(spark, path, self.medians)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MedianImputer:
        return cls(storage.read_json(spark, path))

    def unknown_count(self) -> Column:
        """Count the values in each row that :meth:`fill` would impute."""
        return sum(
            (known(col(name)).isNull().cast("int") for name in self.medians), lit(0)
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Replace 0, null, NaN and infinite values with the fitted medians."""
        return df.withColumns(
            {
                name: coalesce(known(col(name)), lit(median))
                for name, median in self.medians.items()
            }
        )


@dataclass(frozen=True)
class Standardizer:
    """Standardizes by mean and population stddev. Constant columns have stddev 0; empty ones have neither statistic."""

    columns: list[str]
    means: list[float | None]
    deviations: list[float | None]
    missing_as_zero: bool

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], missing_as_zero: bool = False
    ) -> Standardizer:
        """Fit the statistics, ignoring null, NaN and infinite values, or treating them as 0 if ``missing_as_zero``."""
        value = (finite_or_zero if missing_as_zero else finite)(col("value"))
        stddev = when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))
        moments = (
            melt(df, columns, "double").groupBy("column_no").agg(avg(value), stddev)
        )
        means = [None] * len(columns)
        stddevs = [None] * len(columns)
        for column_no, *statistics in moments.collect():
            means[column_no], stddevs[column_no] = statistics
        return cls(list(columns), means, stddevs, missing_as_zero)

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Standardizer:
        return cls(**storage.read_json(spark, path))

    def z_scores(self, df: DataFrame, key: str) -> DataFrame:
        """Return z-scores in long format, one row per key and column with a finite value."""
        melted = melt(df, self.columns, "double", [key]).filter(is_finite(col("value")))
        return melted.select(
            key,
            "column_name",
            self._z_score(col("value"), col("column_no")).alias("z_score"),
        )

    def vector(self) -> Column:
        """Return the z-scores of all columns as one array, replacing null scores with 0."""
        clean = finite_or_zero if self.missing_as_zero else finite
        values = column_array(self.columns, "double")
        return transform(
            values,
            lambda value, column_no: zeroifnull(self._z_score(clean(value), column_no)),
        )

    def _z_score(self, value: Column, column_no: Column) -> Column:
        mean = item_at(self.means, column_no, "double")
        stddev = item_at(self.deviations, column_no, "double")
        return when(stddev == 0, 0.0).otherwise((value - mean) / stddev)
