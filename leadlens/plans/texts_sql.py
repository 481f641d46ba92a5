"""DuckDB reference queries for the text jobs."""

from leadlens.plans.shared_sql import words_sql

VECTORIZED_DOCUMENTS = f"""
WITH words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS position, unnest(words) AS word
    FROM (SELECT doc_id, {words_sql("text")} AS words FROM documents)),
vocabulary AS (
    SELECT word, 1 + row_number() OVER (ORDER BY count(*) DESC, word) AS id FROM words GROUP BY word
    QUALIFY id < 1000)
SELECT doc_id,
       array_to_string(list_resize(list(if(word IS NULL, 0, coalesce(id, 1)) ORDER BY position), 50, 0), ' ')
           AS token_ids,
       count(word)::INT AS token_count, (count(word) - count(id))::INT AS unknown_count
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN vocabulary USING (word) GROUP BY doc_id"""

SENTENCE_PAIRS = """
SELECT line_id, parts[1] AS source, parts[2] AS target,
       if(len(parts) > 2, array_to_string(parts[3:], chr(9)), NULL) AS notes
FROM (SELECT line_id, string_split(raw_line, chr(9)) AS parts FROM sentence_lines)
WHERE len(parts) > 1"""
