"""DuckDB reference queries for the wide user table jobs."""

from leadlens.columns import (
    ALIGNED_GROUPS,
    CATEGORICALS,
    FAMILIES,
    LABELS,
    NUMERICS,
    SEQUENCE_LENGTHS,
    SEQUENCES,
    family_of,
)
from leadlens.plans.shared_sql import cells, names, sequence_layout_sql, tokens_sql

FIRST_USERS = (
    f"SELECT uid, {', '.join(CATEGORICALS)} FROM user_features ORDER BY uid LIMIT 5"
)

COLUMN_COMPLETENESS = f"""
SELECT column_name, count(*) FILTER (is_present) AS present, count(*) - present AS missing
FROM (SELECT column_name, NOT isnan(value) AS is_present
      FROM {cells("user_features", "uid", NUMERICS + LABELS, "DOUBLE")}
      UNION ALL
      SELECT column_name, value IS NOT NULL
      FROM {cells("user_features", "uid", ("uid", *CATEGORICALS, *SEQUENCES), "VARCHAR")})
GROUP BY column_name"""

CATEGORY_CARDINALITY = f"""
SELECT column_name, count(DISTINCT value) AS distinct_values, distinct_values + 2 AS one_hot_width,
       floor(ln(1 + distinct_values))::INT + 1 AS embedding_width
FROM {cells("user_features", "uid", CATEGORICALS, "VARCHAR")} GROUP BY column_name"""


def _token_counts_sql(
    item_col: str, age_col: str, frequency_col: str | None = None
) -> str:
    return f"""
    SELECT uid, '{item_col}' AS item_column, len({tokens_sql(item_col)})::INT AS item_tokens,
           len({tokens_sql(age_col)})::INT AS date_tokens,
           {f"len({tokens_sql(frequency_col)})" if frequency_col else "NULL"}::INT AS fre_tokens
    FROM user_features"""


MISALIGNED_SEQUENCES = f"""
FROM ({" UNION ALL ".join(_token_counts_sql(*group) for group in ALIGNED_GROUPS.values())})
WHERE item_tokens <> date_tokens OR item_tokens <> fre_tokens"""


def _vocabulary_items_sql(table: str) -> str:
    return f"""(
    SELECT column_name, column_name AS scope, value AS item FROM {cells(table, "uid", CATEGORICALS, "VARCHAR")}
    WHERE value IS NOT NULL
    UNION ALL
    SELECT column_name, family, unnest({tokens_sql("value")})
    FROM {cells(table, "uid", SEQUENCES, "VARCHAR")} JOIN {sequence_layout_sql(SEQUENCE_LENGTHS)} USING (column_name))"""


UNSEEN_VALUE_RATES = f"""
SELECT column_name, count(item) AS item_count, count(item) FILTER (seen IS NULL) AS unseen_count,
       count(DISTINCT item) FILTER (seen IS NULL) AS distinct_unseen,
       unseen_count / nullif(item_count, 0) AS unseen_rate
FROM (SELECT unnest({names(CATEGORICALS + SEQUENCES)}) AS column_name)
LEFT JOIN {_vocabulary_items_sql("scoring_users")} USING (column_name)
LEFT JOIN (SELECT DISTINCT scope, item, true AS seen FROM {_vocabulary_items_sql("user_features")}) USING (scope, item)
GROUP BY column_name"""


def _family_text_sql(family: str) -> str:
    return " || ' ' || ".join(
        f"coalesce({name}, '')" for name in SEQUENCES if family_of(name) == family
    )


MERGED_TOKEN_FAMILIES = f"""
SELECT uid, {", ".join(f"{_family_text_sql(family)} AS {family}" for family in FAMILIES)},
       printf('[%d %d %d]', coalesce(regged, 0), coalesce(ordered, 0), coalesce(paid, 0)) AS label
FROM user_features"""

MERGED_USER_SNAPSHOTS = """
SELECT uid,
       CASE WHEN row_id IS NULL THEN 'kept' WHEN uid IN (SELECT uid FROM user_features) THEN 'updated'
            ELSE 'inserted' END AS origin,
       row_id, snapshot_at, phone_model, host_0009, model_value
FROM (FROM scoring_users WHERE uid IS NOT NULL UNION ALL BY NAME FROM user_features)
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY snapshot_at DESC NULLS LAST, row_id DESC) = 1"""
