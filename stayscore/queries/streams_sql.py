"""DuckDB reference SQL for the streaming jobs' output after all input has been processed."""

from stayscore.queries.inputs_sql import (
    MATCHED_OUTCOMES_CTES,
    REQUESTS_CTES,
    SCORED_REQUESTS_CTES,
    cells,
)

STREAM_SCORE_REQUESTS = f"""
WITH {SCORED_REQUESTS_CTES}
SELECT request_id, requested_at::DATE AS request_day, customer_id, version_id, proba, pred
FROM scored
"""

STREAM_DAILY_RISK = f"""
WITH {SCORED_REQUESTS_CTES}
SELECT requested_at::DATE AS request_day, model_group, count(*) AS n_requests,
       sum(pred)::BIGINT AS flagged,
       count(*) FILTER (received_at > requested_at + INTERVAL 24 HOURS) AS late_requests,
       avg(proba) AS mean_proba
FROM scored GROUP BY ALL
"""

STREAM_FIRST_ALERTS = f"""
WITH {SCORED_REQUESTS_CTES}
SELECT customer_id, first(request_id ORDER BY requested_at, request_id) AS first_request_id,
       min(requested_at)::DATE AS first_day, count(*) AS times_flagged, max(proba) AS max_proba
FROM scored WHERE customer_id IS NOT NULL AND pred = 1 GROUP BY ALL
"""

STREAM_INPUT_QUALITY = f"""
WITH {REQUESTS_CTES},
sources AS (SELECT source_column, list(category) AS known FROM saved_features GROUP BY ALL)
SELECT requested_at::DATE AS request_day, source_column, count(*) AS n_requests,
       count(*) FILTER (x IS NULL AND category IS NULL) AS n_missing,
       count(*) FILTER (NOT list_contains(known, category)) AS n_unseen
FROM (SELECT * FROM request_numbers UNION ALL BY NAME SELECT * FROM request_levels)
JOIN sources ON column_name = source_column GROUP BY ALL
"""

STREAM_OUTCOME_CONFUSION = f"""
WITH {MATCHED_OUTCOMES_CTES}
SELECT observed_at::DATE AS observed_day, count(*) FILTER (label IS NULL) AS unlabelled,
       count(*) FILTER (label IS NOT NULL AND pred IS NULL) AS unmatched, {cells("pred = 1")}
FROM matched GROUP BY ALL
"""
