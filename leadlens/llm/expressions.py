"""Column expressions shared by the operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    get,
    lit,
    lower,
    split,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Used directly in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def split_lowercase_words(text: Column) -> Column:
    """Lower-case ``text`` and split it on ASCII whitespace. Null text yields an empty array."""
    return array_remove(split(lower(coalesce(text, lit(""))), r"\s+"), "")


def count_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements less than ``value`` in a sorted array of size ``length`` by binary search; 0 for null."""
    steps = array(
        *[lit(1 << power) for power in reversed(range(max(length, 1).bit_length()))]
    )

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)
