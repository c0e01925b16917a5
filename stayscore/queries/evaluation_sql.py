"""DuckDB reference SQL for the evaluation queries."""

from stayscore.queries.inputs_sql import build_auc_query, cells, render_per_column


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


_RUN_KEYS = "job_name, split_name"
_METRIC_EXPRS = f"""
    {_safe_divide("tp", "tp + fp")} AS "precision", {_safe_divide("tp", "tp + fn")} AS recall,
    {_safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1"""

_SCORES_CTES = f"""
scores AS (SELECT * FROM scored_examples WHERE label IN (0, 1) AND proba BETWEEN 0 AND 1),
confusion AS (SELECT {_RUN_KEYS}, {cells("proba >= 0.5")} FROM scores GROUP BY ALL),
ranking AS ({build_auc_query("scores", _RUN_KEYS)}),
levels AS (
    SELECT *, (sum(pos) OVER falling)::BIGINT AS tp, (sum(neg) OVER falling)::BIGINT AS fp,
           positives - tp AS fn, coalesce(lead(threshold) OVER falling, 0) AS threshold_ref,
           row_number() OVER falling > 1 AND lead([pos, neg]) OVER falling = [pos, neg] AS repeats
    FROM (
        SELECT {_RUN_KEYS}, proba AS threshold, sum(label) AS pos, sum(1 - label) AS neg
        FROM scores GROUP BY ALL
    )
    JOIN ranking USING ({_RUN_KEYS})
    WINDOW falling AS (PARTITION BY {_RUN_KEYS} ORDER BY threshold DESC)
),
points AS (
    SELECT {_RUN_KEYS}, tp + fp AS flagged, threshold, threshold_ref, tp / (tp + fp) AS "precision",
           {_safe_divide("tp", "positives")} AS recall, positives / n_rows AS baseline
    FROM levels
    UNION ALL
    SELECT {_RUN_KEYS}, 0, NULL, max(threshold), 1, 0, max(positives / n_rows)
    FROM levels GROUP BY {_RUN_KEYS}
),
best AS (
    SELECT {_RUN_KEYS}, threshold, threshold_ref, {_METRIC_EXPRS}
    FROM levels QUALIFY row_number() OVER (PARTITION BY {_RUN_KEYS} ORDER BY f1 DESC, threshold) = 1
)"""

CONFUSION_MATRIX = f"WITH {_SCORES_CTES} SELECT * FROM confusion"

BINARY_METRICS = f"""
WITH {_SCORES_CTES}
SELECT {_RUN_KEYS}, threshold, (tp + tn) / (tn + fp + fn + tp) AS accuracy, {_METRIC_EXPRS}
FROM (
    SELECT {_RUN_KEYS}, threshold, {cells("proba >= threshold")}
    FROM (SELECT *, unnest(range(1, 20)) / 20 AS threshold FROM scores) GROUP BY ALL
)
"""

CLASSIFICATION_REPORT = f"""
WITH {_SCORES_CTES},
classes AS (
    SELECT {_RUN_KEYS}, report_row, {_METRIC_EXPRS}, tp + fn AS support,
           (tp + tn) / (tn + fp + fn + tp) AS accuracy
    FROM (
        SELECT {_RUN_KEYS}, '1' AS report_row, tn, fp, fn, tp FROM confusion
        UNION ALL SELECT {_RUN_KEYS}, '0', tp, fn, fp, tn FROM confusion
    )
    WHERE tp + fp + fn > 0
)
SELECT * FROM classes
UNION ALL
SELECT {_RUN_KEYS}, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, accuracy
FROM classes GROUP BY {_RUN_KEYS}, accuracy
UNION ALL
SELECT {_RUN_KEYS}, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT, accuracy
FROM classes GROUP BY {_RUN_KEYS}, accuracy
"""

ROC_CURVE = f"""
WITH {_SCORES_CTES}
SELECT {_RUN_KEYS}, tp, fp, threshold, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
FROM (
    SELECT {_RUN_KEYS}, tp, fp, threshold, positives, negatives FROM levels WHERE repeats IS NOT TRUE
    UNION ALL SELECT {_RUN_KEYS}, 0, 0, NULL, positives, negatives FROM ranking
)
"""

ROC_AUC = f"WITH {_SCORES_CTES} SELECT {_RUN_KEYS}, positives, negatives, roc_auc FROM ranking"

PR_CURVE = f"WITH {_SCORES_CTES} SELECT * EXCLUDE (threshold_ref) FROM points"

AVERAGE_PRECISION = (
    f"WITH {_SCORES_CTES} SELECT {_RUN_KEYS}, n_rows, positives, pr_auc FROM ranking"
)

THRESHOLD_SWEEP = f"""
WITH {_SCORES_CTES}
SELECT * EXCLUDE (baseline), 2 * "precision" * recall / ("precision" + recall + 1e-12) AS f1
FROM points
"""

BEST_F1_THRESHOLD = f"WITH {_SCORES_CTES} SELECT * FROM best"

_METRIC_TEMPLATE = (
    f"""SELECT {_RUN_KEYS}, '@' AS metric, "@" AS metric_value FROM figures"""
)
SPLIT_METRICS = f"""
WITH {_SCORES_CTES},
figures AS (
    SELECT *, (tp + tn) / n_rows AS accuracy, {_METRIC_EXPRS} FROM confusion JOIN ranking USING ({_RUN_KEYS})
)
{render_per_column(["roc_auc", "pr_auc", "accuracy", "precision", "recall", "f1"], _METRIC_TEMPLATE)}
"""

HOLDOUT_THRESHOLD_REPORT = f"""
WITH {_SCORES_CTES},
chosen AS (
    SELECT job_name, unnest(['default', 'tuned']) AS point, unnest([0.5, threshold]) AS threshold
    FROM best WHERE split_name = 'val'
)
SELECT job_name, point, threshold, tn, fp, fn, tp, {_METRIC_EXPRS}, roc_auc, pr_auc
FROM (
    SELECT {_RUN_KEYS}, point, threshold, {cells("proba >= threshold")}
    FROM scores JOIN chosen USING (job_name) WHERE split_name = 'test' GROUP BY ALL
)
JOIN ranking USING ({_RUN_KEYS})
"""

_SEGMENT_KEYS = "job_name, segment_column, segment"
_SEGMENT_ROWS_TEMPLATE = """
SELECT *, '@' AS segment_column, @::VARCHAR AS segment
FROM scores WHERE split_name = 'test' AND @ IS NOT NULL
"""
SEGMENT_METRICS = f"""
WITH {_SCORES_CTES}, members AS ({render_per_column(["contract", "senior_citizen"], _SEGMENT_ROWS_TEMPLATE)})
SELECT {_SEGMENT_KEYS}, n_rows, positives, tp + fp AS flagged, {_safe_divide("tp", "tp + fp")} AS "precision",
       {_safe_divide("tp", "positives")} AS recall, roc_auc
FROM (SELECT {_SEGMENT_KEYS}, {cells("proba >= 0.5")} FROM members GROUP BY ALL)
JOIN ({build_auc_query("members", _SEGMENT_KEYS)}) USING ({_SEGMENT_KEYS})
"""

OUTREACH_GAINS = f"""
WITH {_SCORES_CTES}
SELECT {_RUN_KEYS}, tenths::INT AS tenths, threshold, tp + fp AS contacted, tp AS reached,
       tp / nullif(positives, 0) AS gain, gain / (contacted / n_rows) AS lift
FROM (SELECT *, unnest(range(1, 11)) AS tenths FROM levels)
WHERE tp + fp >= ceil(tenths * n_rows / 10)
QUALIFY row_number() OVER (PARTITION BY {_RUN_KEYS}, tenths ORDER BY threshold DESC) = 1
"""
