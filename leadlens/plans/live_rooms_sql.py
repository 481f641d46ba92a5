"""DuckDB reference queries for the live room jobs."""

ROOM_IDS = """
SELECT page_id, generate_subscripts(ids, 1)::INT AS match_no, unnest(ids) AS room_id
FROM (SELECT page_id, regexp_extract_all(html, 'room_id%22%3A%22([0-9]+)%22', 1) AS ids FROM live_pages)"""
