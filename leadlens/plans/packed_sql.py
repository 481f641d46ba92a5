"""DuckDB reference queries for the packed export jobs."""

from leadlens.columns import PACKED_FAMILIES, PACKED_SEQUENCE_LENGTHS
from leadlens.plans.shared_sql import (
    TOKEN_IDS,
    cells,
    names,
    sequence_layout_sql,
    tokens_sql,
)

_RAW_TOKENS = f"""
pieces AS (
    SELECT column_name AS family, unnest(string_split(value, ' ')) AS piece
    FROM {cells("packed_samples", "sample_id", PACKED_FAMILIES, "VARCHAR")})"""


def vector_cells_sql(width: str) -> str:
    """Build a query that explodes each vector string into ``width`` rows of ``pos``, ``value`` and ``parsed``."""
    return rf"""
    WITH vectors AS (
        SELECT sample_id,
               regexp_extract_all(trim(coalesce(numerical_features, ''), '[]'), '[^[:space:]\pZ]+') AS pieces
        FROM packed_samples),
    numbers AS (
        SELECT sample_id, pos::INT AS pos, try_cast(piece AS DOUBLE) AS number,
               coalesce(regexp_full_match(piece, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(number), false)
                   AS parsed
        FROM (SELECT sample_id, unnest(range(width)) AS pos, unnest(pieces[:width]) AS piece
              FROM (SELECT *, {width} AS width FROM vectors)))
    SELECT sample_id, pos, if(parsed, number, 0) AS value, parsed FROM numbers"""


PARSED_VECTORS = vector_cells_sql("max(len(pieces)) OVER ()")

FREQUENT_TOKENS = f"""
WITH {_RAW_TOKENS}
SELECT family, piece AS token, count(*) AS occurrences,
       row_number() OVER (PARTITION BY family ORDER BY count(*) DESC, piece)::INT AS place
FROM pieces GROUP BY family, piece HAVING occurrences > 5"""

VOCABULARY_SIZES = f"""
SELECT family, count(token) AS frequent_tokens, frequent_tokens + 100 AS capacity,
       floor(ln(1 + capacity))::INT + 2 AS embedding_width
FROM (SELECT unnest({names(PACKED_FAMILIES)}) AS family) LEFT JOIN ({FREQUENT_TOKENS}) USING (family)
GROUP BY family"""

TOKEN_INDEX = f"WITH {_RAW_TOKENS}, {TOKEN_IDS} FROM token_ids"

# Token ids, with one row per sample, sequence and position.
SAMPLE_TOKEN_IDS = f"""
{_RAW_TOKENS}, {TOKEN_IDS},
sample_ids AS (
    SELECT sample_id, column_no, column_name, family, position, if(token IS NULL, 0, coalesce(token_id, 1)) AS id
    FROM (SELECT *, unnest(range(length)) AS position, unnest({tokens_sql("value")}[:length]) AS token
          FROM {cells("packed_samples", "sample_id", PACKED_SEQUENCE_LENGTHS, "VARCHAR")}
          JOIN {sequence_layout_sql(PACKED_SEQUENCE_LENGTHS)} USING (column_name))
    LEFT JOIN token_ids USING (family, token))"""

# The deep dataset summary, excluding the randomly assigned split column.
ENCODED_SAMPLES = rf"""
WITH {SAMPLE_TOKEN_IDS}
SELECT sample_id, label[2]::INT AS regged, label[4]::INT AS ordered, label[6]::INT AS paid, numeric_norm, token_ids
FROM packed_samples
JOIN (SELECT sample_id, sqrt(sum(value * value)) AS numeric_norm FROM ({vector_cells_sql("230")}) GROUP BY ALL)
    USING (sample_id)
JOIN (SELECT sample_id, string_agg(id, ' ' ORDER BY column_no, position) AS token_ids FROM sample_ids GROUP BY ALL)
    USING (sample_id)
WHERE regexp_full_match(label, '\[[01] [01] [01]\]')"""

PARSED_LABELS = r"""
SELECT sample_id, if(parsed, label[2], NULL)::INT AS regged, if(parsed, label[4], NULL)::INT AS ordered,
       if(parsed, label[6], NULL)::INT AS paid, parsed
FROM (SELECT *, coalesce(regexp_full_match(label, '\[[01] [01] [01]\]'), false) AS parsed FROM packed_samples)"""
