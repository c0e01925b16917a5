"""DuckDB reference SQL for the model registry jobs."""


def _json_metric_expr(metric: str) -> str:
    json_path = f"'$.test.{metric}'"
    return (
        f"CASE WHEN json_type(document, {json_path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
        f" THEN json_extract(document, {json_path})::DOUBLE END AS {metric}"
    )


REGISTER_MODEL_JOB = f"""
WITH latest AS (
    SELECT model_group, job_name, object_key, CASE WHEN json_valid(body) THEN body END AS document
    FROM training_runs JOIN artifact_files
        ON ends_with(object_key, 'artifacts/evaluation/' || job_name || '/evaluation.json')
    WHERE coefficients IS NOT NULL AND intercept IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model_group ORDER BY modified_at DESC, object_key DESC
    ) = 1
),
highest AS (SELECT model_group, max(version_no) AS version_no FROM model_versions GROUP BY ALL)
SELECT model_group, coalesce(version_no, 0) + 1 AS version_no, job_name,
       'PendingManualApproval' AS approval_status, object_key AS evaluation_key,
       {_json_metric_expr("roc_auc")}, {_json_metric_expr("pr_auc")}, TRUE AS is_new
FROM latest LEFT JOIN highest USING (model_group) ANTI JOIN model_versions USING (job_name)
WHERE roc_auc IS NOT NULL AND pr_auc IS NOT NULL
UNION ALL
SELECT model_group, version_no, job_name, approval_status, evaluation_key, NULL, NULL, FALSE
FROM model_versions
"""

APPROVE_MODELS_JOB = """
WITH winners AS (
    SELECT * FROM approval_decisions
    WHERE new_status IN ('Approved', 'Rejected', 'PendingManualApproval')
    QUALIFY row_number() OVER (
        PARTITION BY version_id ORDER BY decided_at DESC, decision_id DESC
    ) = 1
),
decided AS (
    SELECT *, coalesce(new_status, approval_status) AS status
    FROM model_versions LEFT JOIN winners USING (version_id)
)
SELECT version_id, model_group, version_no, approval_status AS old_status,
       status AS approval_status, decision_id, review_note,
       status = 'Approved' AND row_number() OVER (
           PARTITION BY model_group, status ORDER BY created_at DESC, version_no DESC
       ) = 1 AS is_serving
FROM decided
"""
