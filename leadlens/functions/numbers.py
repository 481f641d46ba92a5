"""Numeric expressions: missing values, vector strings, labels and percentages."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    concat,
    exp,
    floor,
    lit,
    log1p,
    nullif,
    regexp_extract_all,
    split,
    transform,
    when,
)

from leadlens.functions.arrays import pad_array, join_with_spaces
from leadlens.functions.text import text_or_empty

DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
LABEL_VECTOR_PATTERN = r"\A\[[01] [01] [01]\]\z"


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Relies on Spark ordering NaN above every other number."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return when(is_finite(value), value).otherwise(0.0)


def known(value: Column) -> Column:
    """Replace 0 and non-finite values with null, for columns that use 0 as a missing-value sentinel."""
    return when(is_finite(value) & (value != 0), value)


def logistic(value: Column) -> Column:
    """Convert a logit to a probability."""
    return 1 / (1 + exp(-value))


def binary_label(value: Column) -> Column:
    """Return 1 if the value is 1, and 0 for any other value, including null."""
    return value.eqNullSafe(1).cast("int")


def threshold_class(probability: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the probability is strictly above the threshold, else 0."""
    return (probability > threshold).cast("int")


def split_vector_string(text: Column) -> Column:
    """Split a vector string like ``[ 0.69 -1.  0. ]`` into tokens on whitespace. Null yields an empty array."""
    return regexp_extract_all(btrim(text_or_empty(text), lit("[]")), lit(r"(?U)\S+"), 0)


def parse_decimal(token: Column) -> Column:
    """Parse a finite decimal as a double, or return null if invalid. A plain cast would also accept ``1d``."""
    return when(token.rlike(DECIMAL_PATTERN), finite(token.cast("double")))


def parse_vector(text: Column, width: int) -> Column:
    """Parse a vector string, padding or truncating to ``width`` elements. Invalid tokens are replaced with 0."""
    numbers = transform(
        split_vector_string(text),
        lambda token: coalesce(parse_decimal(token), lit(0.0)),
    )
    return pad_array(numbers, width, lit(0.0))


def parse_labels(text: Column) -> Column:
    """Parse a string like ``[1 0 0]`` into three integers, returning null for any other format."""
    return when(
        text.rlike(LABEL_VECTOR_PATTERN),
        split(btrim(text, lit("[]")), " ").cast("array<int>"),
    )


def format_labels(labels: Column) -> Column:
    """Format an array of labels as a string like ``[1 0 0]``."""
    return concat(lit("["), join_with_spaces(labels), lit("]"))


def format_percent(part: Column, total: Column) -> Column:
    """Format ``part / total`` like ``7.0%``, using integer arithmetic for exact half-even rounding."""
    scaled = part.cast("bigint") * 1000
    divisor = nullif(total, lit(0))
    quotient = call_function("div", scaled, divisor)
    twice_remainder = scaled % divisor * 2
    tenths = quotient + (
        (twice_remainder > divisor)
        | ((twice_remainder == divisor) & (quotient % 2 == 1))
    ).cast("int")
    return concat(
        call_function("div", tenths, lit(10)), lit("."), tenths % 10, lit("%")
    )


def embedding_width(cardinality: Column, extra_dims: int) -> Column:
    """Return the embedding dimension for ``cardinality`` distinct ids."""
    return (floor(log1p(cardinality)) + extra_dims).cast("int")
