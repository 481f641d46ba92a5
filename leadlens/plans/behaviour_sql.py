"""DuckDB reference queries for the behaviour jobs."""

from leadlens.plans.shared_sql import AGED_VISITS, CONTACTS

_EVENTS = """(
    SELECT DISTINCT *, DATE '2025-06-30' - event_at::DATE AS age FROM outreach_log
    WHERE uid IS NOT NULL AND age >= 0)"""

_CALLS = f"""(
    FROM (SELECT *, unnest([30, 60, 90, 120]) AS window_days FROM {_EVENTS} WHERE event_type = 'pick')
    WHERE age < window_days)"""

_HOST_VISITS = f"(SELECT * REPLACE (lower(host) AS host) FROM {AGED_VISITS} WHERE host <> '' AND host NOT LIKE '% %')"

_CATEGORY_VISITS = f"""(
    SELECT uid, age, wanted AS category, wanted = 'all' OR wanted IS NOT DISTINCT FROM actual AS hit
    FROM (SELECT uid, age, category AS actual,
                 unnest(['all', 'ins', 'loan', 'credit', 'car', 'pro', 'edu', 'inv', 'health']) AS wanted
          FROM {AGED_VISITS} WHERE age < 30))"""


def _trailing_counts_sql(as_of_expr: str, arrival_filter: str = "true") -> str:
    return f"""(
    SELECT as_of, uid, event_type, product_line,
           count(*) FILTER (age < 30) AS n_30, count(*) FILTER (age < 60) AS n_60,
           count(*) FILTER (age < 90) AS n_90, count(*) FILTER (age < 180) AS n_180, min(age)::INT AS days_since
    FROM (SELECT *, as_of - event_at::DATE AS age FROM (SELECT *, {as_of_expr} AS as_of FROM {CONTACTS}))
    WHERE age >= 0 AND {arrival_filter} GROUP BY ALL)"""


OUTREACH_COUNTS_AND_RECENCY = "SELECT * EXCLUDE (as_of) FROM " + _trailing_counts_sql(
    "DATE '2025-06-30'"
)

REFRESHED_OUTREACH_FEATURES = "SELECT * EXCLUDE (as_of) FROM " + _trailing_counts_sql(
    "(SELECT max(received_at)::DATE FROM outreach_log)"
)

BACKFILLED_OUTREACH_FEATURES = "FROM " + _trailing_counts_sql(
    "unnest([last_day(make_date(2025, month, 1)) FOR month IN range(1, 7)])",
    "received_at::DATE <= as_of",
)

CALL_ENGAGEMENT = f"""
SELECT uid, window_days, count(*) AS calls, sum(if(duration > 0, duration, 0))::BIGINT AS duration,
       sum(if(interact > 0, interact, 0))::BIGINT AS interact,
       sum(if(say_count > 0, say_count, 0))::BIGINT AS say_count,
       count(*) FILTER (hangup = 1) AS hangup_1, count(*) FILTER (hangup = 2) AS hangup_2,
       hangup_1 / calls AS hangup_1_prob
FROM {_CALLS} GROUP BY uid, window_days"""

CALL_TOKEN_SEQUENCES = f"""
SELECT uid, field, window_days,
       array_to_string(
           list(token ORDER BY event_at DESC, event_id DESC)[:if(field = 'semantic' AND window_days >= 90, 5, 3)],
           ' ') AS tokens,
       count(*) AS token_count
FROM (SELECT *, unnest(['keypress', 'rule_name', 'semantic']) AS field,
             unnest([keypress, rule_name, semantic]) AS token
      FROM {_CALLS})
WHERE token <> '' AND token NOT LIKE '% %' GROUP BY uid, field, window_days"""

PRODUCT_SEQUENCES = f"""
WITH sequences(sequence_name, event_type, span, length) AS (VALUES
    ('clicked_products_0009', 'click', 0, 3), ('sms_sent_products_0009', 'send', 0, 10),
    ('sms_sent_products_1019', 'send', 1, 9), ('called_products_0009', 'call', 0, 10),
    ('called_products_1019', 'call', 1, 6), ('picked_products_0009', 'pick', 0, 3),
    ('outbound_sent_products_0009', 'call_send', 0, 3), ('label_0009', 'pick', 0, 3), ('label_1019', 'pick', 1, 3)),
kept AS (
    SELECT uid, sequence_name, age, if(sequence_name LIKE 'label%', intent_label, product) AS token,
           row_number() OVER (PARTITION BY uid, sequence_name ORDER BY event_at DESC, event_id DESC) AS place
    FROM {_EVENTS} JOIN sequences USING (event_type)
    WHERE age // 10 = span AND token <> '' AND token NOT LIKE '% %' QUALIFY place <= length)
SELECT uid, sequence_name, string_agg(token, ' ' ORDER BY place) AS tokens,
       string_agg(age, ' ' ORDER BY place) AS ages
FROM kept GROUP BY ALL"""

HOST_CATEGORY_SHARES = f"""
SELECT uid, category, count(*) FILTER (hit AND age < 10) AS fre_10, count(*) FILTER (hit AND age < 20) AS fre_20,
       count(*) FILTER (hit) AS fre_30, fre_10 / nullif(count(*) FILTER (age < 10), 0) AS rate_10,
       fre_20 / nullif(count(*) FILTER (age < 20), 0) AS rate_20, fre_30 / count(*) AS rate_30
FROM {_CATEGORY_VISITS} GROUP BY uid, category"""

HOST_ACTIVITY_DISPERSION = f"""
WITH spans AS (
    SELECT uid, category, count(*) FILTER (hit AND age // 10 = span) AS fre,
           fre / greatest(count(*) FILTER (age // 10 = span), 1) AS rate
    FROM (SELECT *, unnest([0, 1, 2]) AS span FROM {_CATEGORY_VISITS}) GROUP BY uid, category, span)
SELECT uid, category, avg(fre) AS fre_avg, stddev_samp(fre) AS fre_sd, fre_sd / nullif(fre_avg, 0) AS fre_cv,
       avg(rate) AS rate_avg, stddev_samp(rate) AS rate_sd, rate_sd / nullif(rate_avg, 0) AS rate_cv
FROM spans GROUP BY uid, category"""

HOST_SEQUENCES = f"""
SELECT uid, ['0009', '1019', '2029'][age // 10 + 1] AS span,
       array_to_string(list(host ORDER BY age, host)[:10], ' ') AS hosts,
       array_to_string(list(age ORDER BY age, host)[:10], ' ') AS ages,
       array_to_string(list(visits ORDER BY age, host)[:10], ' ') AS frequencies, count(*) AS entries
FROM (SELECT uid, host, age, count(*) AS visits FROM {_HOST_VISITS} WHERE age < 30 GROUP BY ALL)
GROUP BY uid, span"""

INSURANCE_HOST_SETS = f"""
SELECT uid, window_days, string_agg(DISTINCT host, ' ' ORDER BY host) AS hosts, count(DISTINCT host) AS host_count
FROM (SELECT *, unnest([180, 360]) AS window_days FROM {_HOST_VISITS} WHERE category = 'ins')
WHERE age < window_days GROUP BY ALL"""

USER_FEATURE_CELLS = f"""
WITH features AS (
    SELECT uid, value::DOUBLE AS value,
           if(field = 'days_since', format('days_since_{{}}_{{}}_date', event_type, product_line),
              concat_ws('_', event_type, product_line, field[3:])) AS feature
    FROM ({OUTREACH_COUNTS_AND_RECENCY}) UNPIVOT (value FOR field IN (n_30, n_60, n_90, n_180, days_since))
    UNION ALL
    SELECT uid, value, if(field LIKE 'fre%', 'fre_' || category || '_host' || field[4:], category || '_fre_' || field)
    FROM ({HOST_CATEGORY_SHARES}) UNPIVOT (value FOR field IN (fre_10, fre_20, fre_30, rate_10, rate_20, rate_30))
    UNION ALL
    SELECT uid, value,
           if(field LIKE 'fre%', 'fre_' || category || '_host' || field[4:], category || '_fre_' || field) || '_30'
    FROM ({HOST_ACTIVITY_DISPERSION})
    UNPIVOT (value FOR field IN (fre_avg, fre_sd, fre_cv, rate_avg, rate_sd, rate_cv))
    UNION ALL
    SELECT uid, value, if(field IN ('hangup_1', 'hangup_2'), 'freq_', '') || field || '_' || window_days
    FROM ({CALL_ENGAGEMENT})
    UNPIVOT (value FOR field IN (duration, interact, say_count, hangup_1, hangup_2, hangup_1_prob)))
SELECT uid, feature, value FROM features
WHERE NOT starts_with(feature, 'all_') AND (value <> 0 OR starts_with(feature, 'days_since'))"""

LOG_DAYS = """
    WITH times AS (
        SELECT 'visited_at' AS time_column, visited_at AS moment, visit_id AS id, uid FROM host_visits
        UNION SELECT 'event_at', event_at, event_id, uid FROM outreach_log
        UNION SELECT 'received_at', received_at, event_id, uid FROM outreach_log)
    SELECT time_column, coalesce(strftime(moment, '%Y-%m-%d'), 'none') AS day, count(*) AS row_count,
        count(DISTINCT uid) AS users, min(id) AS first_id, max(id) AS last_id
    FROM times GROUP BY 1, 2"""
