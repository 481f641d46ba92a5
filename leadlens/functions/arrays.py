"""Array expressions. Arrays of many columns or values are built in a single call to keep query planning fast."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    concat,
    expr,
    from_json,
    get,
    lit,
    map_from_arrays,
)


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_array(names: Iterable[str], element_type: str) -> Column:
    """Cast the named columns to ``element_type`` and combine them into an array."""
    elements = ", ".join(f"cast({quoted(name)} AS {element_type})" for name in names)
    return expr(f"cast(array({elements}) AS array<{element_type}>)")


def literal_array(values: Iterable, element_type: str = "string") -> Column:
    """Build a constant array, which the optimizer folds into a single literal."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def literal_map(mapping: Mapping[str, object], value_type: str) -> Column:
    """Build a constant map with string keys. Lookups are linear scans, so keep it small."""
    return map_from_arrays(
        literal_array(mapping), literal_array(mapping.values(), value_type)
    )


def item_at(
    values: Iterable, index: Column | str, element_type: str = "string"
) -> Column:
    """Return the element of ``values`` at a zero-based index, or null if the index is out of bounds."""
    return get(literal_array(values, element_type), index)


def pad_array(values: Column, length: Column | int, pad_value: Column) -> Column:
    """Truncate or right-pad ``values`` to exactly ``length`` elements."""
    return F.slice(concat(values, array_repeat(pad_value, length)), 1, length)


def join_with_spaces(values: Column) -> Column:
    """Join the array elements into a space-separated string."""
    return array_join(values.cast("array<string>"), " ")
