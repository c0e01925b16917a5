"""DuckDB reference SQL for the monitoring queries."""

from stayscore.queries.inputs_sql import (
    CUSTOMERS_CTES,
    MATCHED_OUTCOMES_CTES,
    REQUESTS_CTES,
    build_auc_query,
    cells,
    finite_or_null,
)

_WEEK_START_EXPR = "date_trunc('week', requested_at)::DATE AS week_start"

NUMERIC_DRIFT = f"""
WITH {CUSTOMERS_CTES}, {REQUESTS_CTES},
baseline AS (
    SELECT column_name, 1 - count(v) / count(*) AS baseline_missing_rate, avg(v) AS baseline_mean,
           if(min(v) < max(v), stddev_pop(v), NULL) AS deviation
    FROM (SELECT column_name, {finite_or_null("x")} AS v FROM customer_numbers) GROUP BY ALL
),
weeks AS (
    SELECT {_WEEK_START_EXPR}, column_name, count(*) AS n_requests, 1 - count(x) / count(*) AS missing_rate,
           avg(x) AS week_mean
    FROM request_numbers GROUP BY ALL
)
SELECT week_start, column_name, n_requests, missing_rate, baseline_missing_rate, week_mean,
       baseline_mean, (week_mean - baseline_mean) / deviation AS mean_shift
FROM weeks JOIN baseline USING (column_name)
"""

CATEGORY_DRIFT = f"""
WITH {CUSTOMERS_CTES}, {REQUESTS_CTES},
seen AS (SELECT {_WEEK_START_EXPR}, column_name, category, count(*) AS n FROM request_levels GROUP BY ALL),
known AS (SELECT column_name, category, count(*) AS m FROM customer_levels GROUP BY ALL),
paired AS (
    SELECT week_start, column_name, category, sum(n) AS n, sum(m) AS m,
           sum(n) / sum(sum(n)) OVER own - sum(m) / sum(sum(m)) OVER own AS change
    FROM (
        SELECT *, 0 AS m FROM seen
        UNION ALL
        SELECT week_start, column_name, category, 0, m
        FROM known JOIN (SELECT DISTINCT week_start, column_name FROM seen) USING (column_name)
    )
    GROUP BY 1, 2, 3 WINDOW own AS (PARTITION BY week_start, column_name)
)
SELECT week_start, column_name, sum(n)::BIGINT AS n_requests,
       sum(if(category IS NULL, n, 0))::BIGINT AS n_null,
       sum(if(category IS NOT NULL AND m = 0, n, 0))::BIGINT AS n_unseen,
       sum(abs(change)) / 2 AS distance
FROM paired GROUP BY ALL
"""

UNSEEN_CATEGORIES = f"""
WITH {CUSTOMERS_CTES}, {REQUESTS_CTES}
SELECT column_name, category, count(*) AS n_requests, count(DISTINCT customer_id) AS n_customers,
       min(requested_at)::DATE AS first_day, max(requested_at)::DATE AS last_day
FROM request_levels ANTI JOIN customer_levels USING (column_name, category)
WHERE category IS NOT NULL GROUP BY ALL
"""

LIVE_MODEL_QUALITY = f"""
WITH {MATCHED_OUTCOMES_CTES},
judged AS (
    SELECT *, date_trunc('month', observed_at)::DATE AS month_start
    FROM matched WHERE label IS NOT NULL AND pred IS NOT NULL
)
SELECT model_group, month_start, tn, fp, fn, tp, roc_auc
FROM (SELECT model_group, month_start, {cells("pred = 1")} FROM judged GROUP BY ALL)
JOIN ({build_auc_query("judged", "model_group, month_start")}) USING (model_group, month_start)
"""
