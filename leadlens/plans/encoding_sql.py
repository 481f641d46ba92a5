"""DuckDB reference queries for the encoding jobs."""

from leadlens.columns import CATEGORICALS, NUMERICS, SEQUENCE_LENGTHS, SEQUENCES
from leadlens.plans.shared_sql import TOKEN_IDS, cells, sequence_layout_sql, tokens_sql

CATEGORY_INDEX = f"""
SELECT column_name, value AS category, count(*) AS users,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::INT AS code
FROM {cells("user_features", "uid", CATEGORICALS, "VARCHAR")} WHERE value IS NOT NULL GROUP BY column_name, value"""

ONE_HOT_SLOTS = f"""
WITH blocks AS (
    SELECT column_no, count(DISTINCT value) + 1 AS width, sum(width) OVER (ORDER BY column_no) - width AS start
    FROM {cells("user_features", "uid", CATEGORICALS, "VARCHAR")} GROUP BY column_no)
SELECT row_id, column_name, coalesce(known.code, width - 1)::INT AS code, width::INT AS width,
       (start + coalesce(known.code, width - 1))::INT AS slot
FROM (SELECT *, value AS category FROM {cells("scoring_users", "row_id", CATEGORICALS, "VARCHAR")})
JOIN blocks USING (column_no) LEFT JOIN ({CATEGORY_INDEX}) AS known USING (column_name, category)"""


def _impute_median_sql(column: str) -> str:
    is_valid = f"isfinite({column}) AND {column} <> 0"
    return f"if({is_valid}, {column}, (SELECT quantile_disc({column}, 0.5) FROM user_features WHERE {is_valid})) AS {column}"


IMPUTED_PROFILES = f"""
SELECT row_id, {_impute_median_sql("new_age")}, {_impute_median_sql("active_duration")}, {_impute_median_sql("avg_price")},
       3 - len([x FOR x IN [s.new_age, s.active_duration, s.avg_price] IF isfinite(x) AND x <> 0])::INT AS imputed
FROM scoring_users AS s"""

Z_SCORES = f"""
SELECT row_id, column_name, if(is_constant, 0, (value - mean) / deviation) AS z_score
FROM {cells("scoring_users", "row_id", NUMERICS, "DOUBLE")}
LEFT JOIN (
    SELECT column_name, avg(value) AS mean, stddev_pop(value) AS deviation, min(value) = max(value) AS is_constant
    FROM {cells("user_features", "uid", NUMERICS, "DOUBLE")} WHERE isfinite(value) GROUP BY ALL
) USING (column_name)
WHERE isfinite(value)"""

# Token ids from the training users' sequences, with one shared vocabulary per sequence family.
USER_TOKEN_IDS = f"""
pieces AS (
    SELECT family, unnest(string_split(coalesce(value, ''), ' ')) AS piece
    FROM {cells("user_features", "uid", SEQUENCES, "VARCHAR")}
    JOIN {sequence_layout_sql(SEQUENCE_LENGTHS)} USING (column_name)),
{TOKEN_IDS}"""

ENCODED_SCORING_SEQUENCES = f"""
WITH {USER_TOKEN_IDS},
positions AS (
    SELECT row_id, column_name, family, greatest(len(tokens) - length, 0)::INT AS dropped,
           unnest(range(length)) AS position, unnest(tokens[:length]) AS token
    FROM (SELECT *, {tokens_sql("value")} AS tokens FROM {cells("scoring_users", "row_id", SEQUENCES, "VARCHAR")})
    JOIN {sequence_layout_sql(SEQUENCE_LENGTHS)} USING (column_name))
SELECT row_id, column_name,
       string_agg(if(token IS NULL, 0, coalesce(token_id, 1)), ' ' ORDER BY position) AS token_ids, dropped
FROM positions LEFT JOIN token_ids USING (family, token) GROUP BY ALL"""
