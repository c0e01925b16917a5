"""DuckDB reference SQL for the cleaning and profiling queries."""

from stayscore.layout import DATA_COLUMNS, NUMERIC
from stayscore.queries.inputs_sql import (
    CUSTOMERS_CTES,
    FEATURE_LIST,
    finite_or_null,
    render_per_column,
)


def _round_ratio_half_even(numerator: str, denominator: str, decimals: int) -> str:
    return (
        f"round_even({numerator} * {10**decimals} / {denominator}, 0) / {10**decimals}"
    )


_COLUMN_KIND_TEMPLATE = (
    f"CASE WHEN '@' = 'churn' THEN 'target' WHEN '@' IN {NUMERIC} THEN 'numeric'"
    " ELSE 'categorical' END AS kind"
)
_ANY_NOT_NULL = render_per_column(DATA_COLUMNS, "@ IS NOT NULL", " OR ")

_OUTLIERS_CTES = f"""{CUSTOMERS_CTES},
fences AS (
    SELECT column_name, count(x) AS n_values,
           {finite_or_null("quantile_cont(x, 0.25)")} AS q1, {finite_or_null("quantile_cont(x, 0.75)")} AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM customer_numbers GROUP BY column_name
),
outliers AS (
    SELECT fences.*, count(*) FILTER (x < lower_fence OR x > upper_fence) AS outside_count,
           count(*) FILTER (q1 < q3 AND (x < lower_fence OR x > upper_fence)) AS outlier_count
    FROM fences JOIN customer_numbers USING (column_name) GROUP BY ALL
)"""

CLEAN_SUBSCRIBERS = f"""
WITH {CUSTOMERS_CTES} SELECT * EXCLUDE (customer_id, label) FROM customers WHERE {_ANY_NOT_NULL}
"""

ENCODE_LABELS = (
    f"WITH {CUSTOMERS_CTES} SELECT row_id, label FROM customers WHERE label IS NOT NULL"
)

VALIDATE_BINARY_LABELS = """
SELECT label AS bad_label, count(*) AS n_rows, (sum(count(*)) OVER ())::BIGINT AS total_bad_rows
FROM feature_rows WHERE NOT isnan(label) AND label NOT IN (0, 1)
GROUP BY label ORDER BY label LIMIT 10
"""

_OVERVIEW_TEMPLATE = f"""
SELECT '@' AS column_name, replace(lower(typeof(min(@))), 'varchar', 'string') AS column_type,
       {_COLUMN_KIND_TEMPLATE}, count(@) AS non_null, count(*) AS n_rows, {len(DATA_COLUMNS)} AS n_columns
FROM customers
"""
TABLE_OVERVIEW = (
    f"WITH {CUSTOMERS_CTES} {render_per_column(DATA_COLUMNS, _OVERVIEW_TEMPLATE)}"
)

_PROFILE_TEMPLATE = f"""
SELECT '@' AS column_name, {_COLUMN_KIND_TEMPLATE}, count(*) AS n_rows, count(*) - count(@) AS null_count,
       count(DISTINCT @) AS distinct_count
FROM kept
"""
PROFILE_REPORT = f"""
WITH {_OUTLIERS_CTES},
kept AS (SELECT * FROM customers WHERE {_ANY_NOT_NULL}),
counts AS ({render_per_column(DATA_COLUMNS, _PROFILE_TEMPLATE)})
SELECT counts.*, outlier_count FROM counts LEFT JOIN outliers USING (column_name)
"""

_NULL_COUNT_TEMPLATE = "SELECT '@' AS column_name, count(*) AS n, n - count(@) AS null_count FROM customers"
NULL_PROFILE = f"""
WITH {CUSTOMERS_CTES}
SELECT column_name, null_count, {_round_ratio_half_even("null_count", "n", 4)} AS null_rate,
       (row_number() OVER (ORDER BY null_count DESC, column_name))::INT AS place
FROM ({render_per_column(DATA_COLUMNS, _NULL_COUNT_TEMPLATE)}) WHERE null_count > 0
"""

NULL_ROWS = f"""
WITH {CUSTOMERS_CTES}
SELECT row_id, c.tenure, c.monthly_charges, s.total_charges AS raw_total_charges
FROM customers c JOIN subscribers s USING (row_id)
WHERE c.total_charges IS NULL ORDER BY row_id LIMIT 10
"""

NULL_MASK = f"""
WITH {CUSTOMERS_CTES}
SELECT row_id, {render_per_column(DATA_COLUMNS, "@ IS NULL AS @", ", ")}
FROM customers ORDER BY row_id LIMIT 1000
"""

NULL_PATTERNS = f"""
WITH {CUSTOMERS_CTES}
SELECT concat_ws(',', {render_per_column(sorted(DATA_COLUMNS), "if(@ IS NULL, '@', NULL)", ", ")})
           AS null_columns,
       {render_per_column(DATA_COLUMNS, "(@ IS NULL)::INT", " + ")} AS n_columns,
       count(*) AS n_rows, count(*) / (SELECT count(*) FROM subscribers) AS share
FROM customers GROUP BY 1, 2
"""

NULL_BREAKDOWN = f"""
WITH {CUSTOMERS_CTES}
SELECT tenure, count(*) AS n_rows FROM customers
WHERE total_charges IS NULL AND tenure IS NOT NULL GROUP BY tenure
"""

CLASS_DISTRIBUTION = f"""
WITH {CUSTOMERS_CTES}
SELECT churn, count(*) AS n_rows, {_round_ratio_half_even("count(*)", "sum(count(*)) OVER ()", 3)} AS share
FROM customers GROUP BY churn
"""

IQR_OUTLIERS = f"WITH {_OUTLIERS_CTES} SELECT * FROM outliers"

NUMERIC_HISTOGRAMS = f"""
WITH {CUSTOMERS_CTES},
spans AS (
    SELECT column_name, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo, max(x) + pad AS hi
    FROM customer_numbers WHERE isfinite(x) GROUP BY column_name
),
bins AS (
    SELECT column_name, n::INT AS bin_no, lo + n * ((hi - lo) / 30) AS lower_edge,
           if(n = 29, hi, lo + (n + 1) * ((hi - lo) / 30)) AS upper_edge
    FROM (SELECT *, unnest(range(30)) AS n FROM spans)
)
SELECT bins.*, count(*) FILTER (
           x >= lower_edge AND (x < upper_edge OR (bin_no = 29 AND x = upper_edge))
       ) AS n_values
FROM bins JOIN customer_numbers USING (column_name) GROUP BY ALL
"""

CHURN_RATE_BY_CATEGORY = f"""
WITH {CUSTOMERS_CTES}
SELECT column_name, category, count(*) AS n_rows, sum(label)::BIGINT AS churned,
       100 * churned / n_rows AS churn_percent,
       (row_number() OVER (PARTITION BY column_name ORDER BY churned / n_rows DESC, category))::INT
           AS place
FROM customer_levels WHERE label IS NOT NULL AND category IS NOT NULL
GROUP BY column_name, category QUALIFY place <= 12
"""

TARGET_CORRELATION = f"""
WITH {CUSTOMERS_CTES},
pairs AS (
    SELECT column_name, regr_count({finite_or_null("x")}, label)::BIGINT AS n_pairs,
           {finite_or_null(f"corr({finite_or_null('x')}, label)")} AS correlation
    FROM customer_numbers GROUP BY column_name
)
SELECT *, (row_number() OVER (ORDER BY correlation DESC NULLS LAST, column_name))::INT AS place
FROM pairs
"""

CORRELATION_MATRIX = f"""
WITH entries AS (
    SELECT row_id, n, {finite_or_null("x")} AS x
    FROM (SELECT row_id, unnest(range(24)) AS n, unnest({FEATURE_LIST}) AS x FROM feature_rows)
)
SELECT 'f' || a.n AS feature_a, 'f' || b.n AS feature_b, regr_count(a.x, b.x)::BIGINT AS n_pairs,
       {finite_or_null("corr(a.x, b.x)")} AS correlation
FROM entries a JOIN entries b ON a.row_id = b.row_id AND a.n < b.n GROUP BY 1, 2
"""

MUTUAL_INFORMATION = f"""
WITH {CUSTOMERS_CTES},
shares AS (
    SELECT column_name, category, count(*) / (SELECT count(*) FROM subscribers) AS joint, churn
    FROM customer_levels GROUP BY column_name, category, churn
),
terms AS (
    SELECT *, joint * ln(joint / sum(joint) OVER (PARTITION BY column_name, category)
                               / sum(joint) OVER (PARTITION BY column_name, churn)) AS term
    FROM shares
)
SELECT column_name, count(DISTINCT [category]) AS n_levels, greatest(sum(term), 0) AS mutual_info,
       (row_number() OVER (ORDER BY round(mutual_info, 12) DESC, column_name))::INT AS place
FROM terms GROUP BY column_name
"""
