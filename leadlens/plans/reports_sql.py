"""DuckDB reference queries for the daily reports."""

_DATED_VISITS = """(
    SELECT *, try_strptime(p_date::VARCHAR, '%Y%m%d')::DATE AS report_date FROM host_visits
    WHERE uid IS NOT NULL AND p_date BETWEEN 10000000 AND 99999999 AND report_date IS NOT NULL)"""

NEW_AND_RETURNING_USERS = f"""
WITH counts AS (
    SELECT report_date, count(DISTINCT uid) FILTER (is_new) AS new_users,
           count(DISTINCT uid) FILTER (NOT is_new) AS old_users, count(DISTINCT uid) AS total
    FROM (SELECT *, report_date = min(report_date) OVER (PARTITION BY uid) AS is_new FROM {_DATED_VISITS})
    GROUP BY ALL)
SELECT *, 100 * new_users / total AS new_pct, 100 * old_users / total AS old_pct,
       printf('%.1f%%', round_even(1000 * new_users / total, 0) / 10) AS new_label,
       printf('%.1f%%', round_even(1000 * old_users / total, 0) / 10) AS old_label,
       new_users / 2 AS new_mid, new_users + old_users / 2 AS old_mid
FROM counts"""

PROVINCE_STACKS = f"""
WITH counts AS (
    SELECT report_date, province_code, count(DISTINCT uid) AS users FROM {_DATED_VISITS}
    WHERE province_code IN ('814', '835', '851') GROUP BY ALL),
segments AS (
    SELECT report_date, unnest(['814', '835', '851']) AS province_code,
           unnest(['shanxi', 'fujian', 'sichuan']) AS series
    FROM (SELECT DISTINCT report_date FROM counts))
SELECT report_date, series, users, stack_top - coalesce(users, 0) AS stack_bottom, stack_top
FROM (SELECT *, sum(coalesce(users, 0)) OVER (PARTITION BY report_date ORDER BY province_code)::BIGINT AS stack_top
      FROM segments LEFT JOIN counts USING (report_date, province_code))"""
