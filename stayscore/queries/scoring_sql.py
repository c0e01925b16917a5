"""DuckDB reference SQL for the scoring queries."""

from stayscore.queries.inputs_sql import (
    CUSTOMERS_CTES,
    ENCODED_REQUESTS_CTES,
    FEATURES,
    MATRIX_CTES,
    SCORED_REQUESTS_CTES,
    VERSIONS_CTES,
    build_auc_query,
    finite_or_null,
    probability,
)

_LATEST_REQUESTS_CTES = f"""{SCORED_REQUESTS_CTES},
latest AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS n_requests
    FROM scored WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC
    ) = 1
)"""

SERVING_MODELS = f"""
WITH {VERSIONS_CTES}
SELECT model_group, version_id, version_no, job_name, threshold,
       CASE WHEN typed IS NOT NULL THEN 'override' WHEN tuned IS NOT NULL THEN 'evaluation'
            ELSE 'default' END AS threshold_source
FROM serving
"""

SCORE_LATEST_APPROVED = f"""
WITH {MATRIX_CTES}, {VERSIONS_CTES}
SELECT row_id, version_id,
       CASE WHEN version_id IS NULL THEN 'no_model' WHEN complete THEN 'scored'
            ELSE 'bad_features' END AS outcome,
       CASE WHEN complete THEN {probability("serving")} END AS proba,
       (proba >= threshold)::INT AS pred
FROM matrix LEFT JOIN serving USING (model_group)
"""

ENCODE_SAVED_FEATURES = f"""
WITH {ENCODED_REQUESTS_CTES}
SELECT request_id, {", ".join(f"features[{index}] AS {name}" for index, name in enumerate(FEATURES, 1))}
FROM encoded
"""

SCORE_RAW_REQUESTS = f"""
WITH {SCORED_REQUESTS_CTES}
SELECT request_id, r.customer_id, r.model_group, version_id, proba, pred
FROM requests r LEFT JOIN scored USING (request_id)
"""

SCORE_AS_OF_REQUEST = f"""
WITH {ENCODED_REQUESTS_CTES}, {VERSIONS_CTES}
SELECT request_id, version_id, threshold, {probability("v")} AS proba,
       (proba >= threshold)::INT AS pred
FROM requests r JOIN encoded USING (request_id)
LEFT JOIN versions v
    ON v.model_group = r.model_group AND approval_status = 'Approved' AND created_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC, version_no DESC) = 1
"""

COMPARE_PENDING_VERSION = f"""
WITH {SCORED_REQUESTS_CTES},
rescored AS (
    SELECT model_group, s.version_id AS serving_version_id, v.version_id AS pending_version_id,
           proba, pred = 1 AS was, {probability("v")} AS other, other >= v.threshold AS would
    FROM scored s JOIN versions v USING (model_group)
    WHERE is_newest AND approval_status = 'PendingManualApproval'
)
SELECT model_group, serving_version_id, pending_version_id, count(*) AS n_requests,
       count(*) FILTER (was AND would) AS both_flagged,
       count(*) FILTER (was AND NOT would) AS only_serving,
       count(*) FILTER (would AND NOT was) AS only_pending,
       avg(abs(proba - other)) AS mean_abs_change, max(abs(proba - other)) AS max_abs_change
FROM rescored GROUP BY ALL
"""

VERSION_LEADERBOARD = f"""
WITH {MATRIX_CTES},
tested AS (
    SELECT version_id, label, {probability("model_versions")} AS proba
    FROM usable JOIN model_versions USING (model_group) WHERE split_name = 'test'
)
SELECT version_id, model_group, approval_status, coalesce(n_rows, 0) AS n_rows, roc_auc, pr_auc,
       (row_number() OVER (
           PARTITION BY model_group ORDER BY roc_auc DESC NULLS LAST, version_no DESC
       ))::INT AS place
FROM model_versions LEFT JOIN ({build_auc_query("tested", "version_id")}) USING (version_id)
"""

UPSERT_CUSTOMER_RISK = f"""
WITH {_LATEST_REQUESTS_CTES} SELECT customer_id, request_id, model_group, proba, pred, n_requests FROM latest
"""

RETENTION_LIST = f"""
WITH {_LATEST_REQUESTS_CTES}
SELECT model_group,
       (row_number() OVER (PARTITION BY model_group ORDER BY proba DESC, customer_id))::INT
           AS place,
       customer_id, request_id, proba
FROM latest WHERE pred = 1 QUALIFY place <= 100
"""

RISK_BY_SEGMENT = f"""
WITH {_LATEST_REQUESTS_CTES}
SELECT contract, internet_service, count(*) AS customers, sum(pred)::BIGINT AS flagged,
       sum(proba) AS expected_leavers,
       sum(proba * coalesce({finite_or_null("monthly_charges")}, 0)) AS charges_at_risk
FROM latest GROUP BY ALL
"""

EXPLAIN_FLAGGED_REQUESTS = f"""
WITH {CUSTOMERS_CTES}, {SCORED_REQUESTS_CTES},
means AS (
    SELECT feature_name[2:]::INT + 1 AS n, source_column,
           avg(coalesce({finite_or_null("x")}, TRY_CAST(fill_value AS DOUBLE)) / divisor) AS mean
    FROM customer_numbers JOIN saved_features ON column_name = source_column GROUP BY ALL
    UNION ALL
    SELECT feature_name[2:]::INT + 1, source_column,
           avg((coalesce(c.category, fill_value) IS NOT DISTINCT FROM s.category)::DOUBLE)
    FROM customer_levels c JOIN saved_features s ON column_name = source_column GROUP BY ALL
),
contributions AS (
    SELECT request_id, version_id, source_column,
           sum(coefficients[n] * (features[n] - mean)) AS contribution
    FROM scored JOIN serving USING (version_id), means WHERE pred = 1 GROUP BY ALL
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY -contribution, source_column) AS place,
       version_id, source_column, contribution
FROM contributions WHERE contribution > 1e-9 QUALIFY place <= 3
"""
