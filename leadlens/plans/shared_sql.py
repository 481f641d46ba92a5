"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from leadlens.columns import family_of


def names(values: Iterable[str]) -> str:
    """Format strings as a SQL list literal."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def cells(table: str, key: str, columns: Iterable[str], value_type: str) -> str:
    """Build a subquery that unpivots ``columns`` into rows of the key, ``column_no``, ``column_name`` and ``value``."""
    columns = list(columns)
    cast_exprs = ", ".join(f"{name}::{value_type}" for name in columns)
    return f"""(
        SELECT {key}, unnest(range({len(columns)})) AS column_no, unnest({names(columns)}) AS column_name,
               unnest([{cast_exprs}]) AS value
        FROM {table})"""


def sequence_layout_sql(lengths: Mapping[str, int]) -> str:
    """Build a subquery with each sequence's ``column_name``, ``family`` and ``length``."""
    rows = ", ".join(
        f"('{name}', '{family_of(name)}', {length})" for name, length in lengths.items()
    )
    return f"(FROM (VALUES {rows}) AS layout(column_name, family, length))"


def tokens_sql(text: str) -> str:
    """Build an expression that lowercases ``text``, splits it on spaces and drops empty tokens."""
    return f"list_filter(string_split(lower(coalesce({text}, '')), ' '), lambda piece: piece <> '')"


def words_sql(text: str) -> str:
    """Build an expression that lowercases ASCII letters, strips punctuation and splits ``text`` on whitespace."""
    lowercased = f"translate(coalesce({text}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"regexp_extract_all(regexp_replace({lowercased}, '[[:punct:]]', '', 'g'), '[^[:space:]]+')"


# Defines the CTEs capacities(family, capacity) and token_ids(family, token, ...). Requires pieces(family, piece).
TOKEN_IDS = """
capacities AS (
    SELECT family, 100 + count(*) FILTER (occurrences > 5) AS capacity
    FROM (SELECT family, piece, count(*) AS occurrences FROM pieces GROUP BY ALL) GROUP BY ALL),
token_ids AS (
    SELECT family, token, occurrences,
           (1 + row_number() OVER (PARTITION BY family ORDER BY occurrences DESC, token))::INT AS token_id
    FROM (SELECT family, lower(piece) AS token, count(*) AS occurrences FROM pieces WHERE piece <> '' GROUP BY ALL)
    JOIN capacities USING (family)
    QUALIFY token_id < capacity)"""

# Extracts taxonomy terms from the result column, in order of appearance.
TERMS_IN_RESULT = """regexp_extract_all(coalesce(result, ''), (
    SELECT string_agg(regexp_escape(feature), '|' ORDER BY line_no) FROM taxonomy_terms WHERE feature <> ''))"""

CURRENT_REPLIES = """(
    FROM domain_replies WHERE result IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY replied_at DESC, reply_id DESC) = 1)"""

CONTACTS = """(
    SELECT DISTINCT * FROM outreach_log
    WHERE uid IS NOT NULL AND event_at IS NOT NULL AND product_line IN ('insure', 'loan')
      AND event_type IN ('send', 'click', 'call', 'pick', 'call_send', 'call_click'))"""

AGED_VISITS = """(
    SELECT DISTINCT *, DATE '2025-06-30' - visited_at::DATE AS age FROM host_visits
    WHERE uid IS NOT NULL AND age >= 0)"""
