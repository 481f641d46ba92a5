"""DuckDB reference queries for the evaluation jobs."""

from leadlens.columns import PARTNER_SCORES
from leadlens.plans.shared_sql import cells

_TASKS = "unnest(['regged', 'ordered', 'paid']) AS task, unnest([regged, ordered, paid]) IS NOT DISTINCT FROM 1 AS y"

# Add a null placeholder row per task so that tasks without valid predictions are still reported.
_CASES = f"""
cases AS (
    SELECT {_TASKS}, unnest([score_1, score_2, score_3]) AS p FROM user_features
    WHERE score_1 BETWEEN 0 AND 1 AND score_2 BETWEEN 0 AND 1 AND score_3 BETWEEN 0 AND 1
      AND NOT isnan(list_sum([score_1, score_2, score_3]))
    UNION ALL SELECT unnest(['regged', 'ordered', 'paid']), NULL, NULL),
pooled AS (FROM cases UNION ALL SELECT 'all', y, p FROM cases)"""

LOG_LOSS_AND_ACCURACY = f"""
WITH {_CASES}
SELECT task, count(p) AS cases, avg(-ln(if(y, clipped, 1 - clipped))) FILTER (p IS NOT NULL) AS log_loss,
       avg(((p > 0.5) = y)::INT) AS accuracy
FROM (SELECT *, least(greatest(p, 1e-7), 1 - 1e-7) AS clipped FROM pooled) GROUP BY task"""

FOCAL_LOSS = f"""
WITH {_CASES},
losses AS (
    SELECT task, count(q) AS users, avg(0.5 * pow(1 - q, 3) * -ln(least(greatest(q, 1e-7), 1 - 1e-7))) AS focal_loss
    FROM (SELECT task, if(y, p, 1 - p) AS q FROM cases) GROUP BY task)
FROM losses UNION ALL SELECT 'all', max(users), sum(focal_loss) FROM losses"""

THRESHOLDED_AUC = f"""
WITH {_CASES},
points AS (
    SELECT task, threshold, count(*) FILTER (y) AS positives, count(*) FILTER (NOT y) AS negatives,
           count(*) FILTER (y AND p > threshold) / nullif(positives, 0) AS hit_rate,
           count(*) FILTER (NOT y AND p > threshold) / nullif(negatives, 0) AS alarm_rate
    FROM (SELECT *, unnest([-1e-7, 1 + 1e-7] || [i / 199 FOR i IN range(1, 199)]) AS threshold FROM pooled)
    GROUP BY task, threshold)
SELECT task, positives, negatives, sum(area) AS auc
FROM (SELECT *, (alarm_rate - lead(alarm_rate) OVER rising) * (hit_rate + lead(hit_rate) OVER rising) / 2 AS area
      FROM points WINDOW rising AS (PARTITION BY task ORDER BY threshold))
GROUP BY ALL"""

PARTNER_SCORE_AUC = f"""
WITH cases AS (
    SELECT score_name, value, task, if(isfinite(value), y, NULL) AS y
    FROM (SELECT column_name AS score_name, value, {_TASKS}
          FROM {cells("user_features", "regged, ordered, paid", PARTNER_SCORES, "DOUBLE")})),
compared AS (
    SELECT *, sum((NOT y)::INT) OVER (PARTITION BY score_name, task ORDER BY value)
              - sum((NOT y)::INT) OVER (PARTITION BY score_name, task, value) / 2 AS beaten
    FROM cases)
SELECT score_name, task, count(*) FILTER (y) AS positives, count(*) FILTER (NOT y) AS negatives,
       sum(beaten) FILTER (y) / nullif(positives * negatives, 0) AS auc
FROM compared GROUP BY score_name, task"""

DUAL_OUTPUT_ERRORS = """
SELECT count(*) AS users, sqrt(avg(pow(score_1 - y, 2))) AS main_rmse, sqrt(avg(pow(score_4 - y, 2))) AS aux_rmse,
       avg(0.9 * pow(score_1 - y, 2) + 0.1 * pow(score_4 - y, 2)) AS weighted_mse
FROM (SELECT score_1, score_4, if(regged = 1, 1, 0) AS y FROM user_features)
WHERE isfinite(score_1) AND isfinite(score_4)"""
