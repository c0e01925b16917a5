"""DuckDB SQL for the cleaned, encoded and scored forms of the warehouse tables.

The ``*_CTES`` constants are common table expressions for use after ``WITH``. They share no logic
with the Spark code, so they provide an independent reference to test it against.
"""

from stayscore.layout import CATEGORICAL, NUMERIC, encoded_column_names

FEATURES = encoded_column_names(24)
FEATURE_LIST = f"[{', '.join(FEATURES)}]"
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def number(expr: str) -> str:
    """Return SQL that parses a string as a decimal or infinity, yielding null if invalid."""
    is_numeric = f"regexp_full_match({strip_whitespace(expr)}, '{DECIMAL_PATTERN}|[+-]?inf(inity)?', 'i')"
    return (
        f"CASE WHEN {is_numeric} THEN TRY_CAST({strip_whitespace(expr)} AS DOUBLE) END"
    )


def finite_or_null(expr: str) -> str:
    """Return SQL that casts a value to double, yielding null if it is not finite."""
    return f"CASE WHEN isfinite(({expr})::DOUBLE) THEN ({expr})::DOUBLE END"


def label(expr: str) -> str:
    """Return SQL that parses a string as a 0/1 label, yielding null if invalid."""
    normalized = f"lower({strip_whitespace(expr)})"
    return (
        f"(CASE WHEN {normalized} IN ('yes', 'true', '1') THEN 1"
        f" WHEN {normalized} IN ('no', 'false', '0') THEN 0 END)::BIGINT"
    )


def probability(model_alias: str) -> str:
    """Return SQL for a logistic regression model's predicted probability given ``features``."""
    terms = (
        f"{model_alias}.coefficients[{i}] * features[{i}]"
        for i, _ in enumerate(FEATURES, 1)
    )
    return f"1 / (1 + exp(-({model_alias}.intercept + ({' + '.join(terms)}))))"


def render_per_column(columns, template: str, separator: str = " UNION ALL ") -> str:
    """Render the template once per column, replacing ``@`` with its name, and join the results."""
    return separator.join(template.replace("@", name) for name in columns)


_CLEANING_EXPRS = f"""
    CASE WHEN NOT isnan(monthly_charges) THEN monthly_charges END AS monthly_charges,
    {number("total_charges")} AS total_charges,
    {render_per_column(CATEGORICAL, f"{strip_whitespace('@')} AS @", ", ")}
"""

CUSTOMERS_CTES = f"""
customers AS (
    SELECT * REPLACE ({_CLEANING_EXPRS}, {strip_whitespace("churn")} AS churn), {label("churn")} AS label
    FROM subscribers
),
customer_numbers AS (
    {render_per_column(NUMERIC, "SELECT '@' AS column_name, @::DOUBLE AS x, label FROM customers")}
),
customer_levels AS (
    {render_per_column(CATEGORICAL, "SELECT '@' AS column_name, @ AS category, churn, label FROM customers")}
)"""

_REQUEST_COLUMNS_TEMPLATE = "request_id, customer_id, requested_at, '@' AS column_name"

REQUESTS_CTES = f"""
requests AS (SELECT DISTINCT * REPLACE ({_CLEANING_EXPRS}) FROM score_requests),
request_numbers AS ({render_per_column(NUMERIC, f"SELECT {_REQUEST_COLUMNS_TEMPLATE}, {finite_or_null('@')} AS x FROM requests")}),
request_levels AS ({render_per_column(CATEGORICAL, f"SELECT {_REQUEST_COLUMNS_TEMPLATE}, @ AS category FROM requests")})"""

_TUNED_THRESHOLD_EXPR = "CASE WHEN json_valid(body) THEN json_extract_string(body, '$.test.threshold_star') END"

VERSIONS_CTES = f"""
versions AS (
    SELECT model_versions.*,
           {finite_or_null(number("threshold_override"))} AS typed,
           {finite_or_null(number(_TUNED_THRESHOLD_EXPR))} AS tuned,
           coalesce(typed, tuned, 0.5) AS threshold,
           row_number() OVER (
               PARTITION BY model_group, approval_status ORDER BY created_at DESC, version_no DESC
           ) = 1 AS is_newest
    FROM model_versions LEFT JOIN artifact_files ON object_key = evaluation_key
),
serving AS (SELECT * FROM versions WHERE is_newest AND approval_status = 'Approved')"""

ENCODED_REQUESTS_CTES = f"""{REQUESTS_CTES},
encoded AS (
    SELECT request_id, list(value ORDER BY feature_name[2:]::INT) AS features
    FROM (
        SELECT request_id, feature_name,
               coalesce(x, TRY_CAST(fill_value AS DOUBLE)) / divisor AS value
        FROM request_numbers JOIN saved_features ON column_name = source_column
        UNION ALL
        SELECT request_id, feature_name,
               (coalesce(r.category, fill_value) IS NOT DISTINCT FROM s.category)::DOUBLE
        FROM request_levels r JOIN saved_features s ON column_name = source_column
    )
    GROUP BY request_id
)"""

SCORED_REQUESTS_CTES = f"""{ENCODED_REQUESTS_CTES}, {VERSIONS_CTES},
scored AS (
    SELECT requests.*, features, version_id, {probability("serving")} AS proba,
           (proba >= threshold)::INT AS pred
    FROM requests JOIN encoded USING (request_id) JOIN serving USING (model_group)
)"""

MATCHED_OUTCOMES_CTES = f"""{SCORED_REQUESTS_CTES},
matched AS (
    SELECT observed_at, {label("o.churn")} AS label, model_group, proba, pred, features,
           greatest(observed_at, o.received_at, s.received_at) AS known_at
    FROM (SELECT DISTINCT * FROM churn_outcomes) o
    LEFT JOIN scored s ON s.customer_id = o.customer_id AND requested_at <= observed_at
    QUALIFY row_number() OVER (
        PARTITION BY outcome_id ORDER BY requested_at DESC, request_id DESC
    ) = 1
)"""

MATRIX_CTES = f"""
matrix AS (
    SELECT *, {FEATURE_LIST} AS features,
           coalesce({render_per_column(FEATURES, "isfinite(@)", " AND ")}, FALSE) AS complete
    FROM feature_rows
),
usable AS (SELECT * FROM matrix WHERE complete AND label IN (0, 1))"""


def cells(predicted_positive: str) -> str:
    """Return SQL aggregates for the confusion matrix (tn, fp, fn, tp) over labelled rows."""
    return f"""
        count(*) FILTER (label = 0 AND NOT ({predicted_positive})) AS tn,
        count(*) FILTER (label = 0 AND {predicted_positive}) AS fp,
        count(*) FILTER (label = 1 AND NOT ({predicted_positive})) AS fn,
        count(*) FILTER (label = 1 AND {predicted_positive}) AS tp"""


def build_auc_query(table: str, group_keys: str) -> str:
    """Build a query for ROC AUC (using the rank-sum formula) and average precision per group."""
    return f"""
    SELECT {group_keys}, count(*) AS n_rows, count(*) FILTER (label = 1) AS positives,
           n_rows - positives AS negatives,
           (sum(middle_rank) FILTER (label = 1) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS roc_auc,
           avg(share_above) FILTER (label = 1) AS pr_auc
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank,
               avg(label) OVER (PARTITION BY {group_keys} ORDER BY proba DESC) AS share_above
        FROM {table} WINDOW rising AS (PARTITION BY {group_keys} ORDER BY proba)
    )
    GROUP BY {group_keys}"""
