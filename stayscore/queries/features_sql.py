"""DuckDB reference SQL for the preprocessing and weighting queries."""

from stayscore.layout import CATEGORICAL, NUMERIC
from stayscore.queries.inputs_sql import (
    CUSTOMERS_CTES,
    REQUESTS_CTES,
    finite_or_null,
    render_per_column,
)

_FIT_CTES = f"""{CUSTOMERS_CTES},
medians AS (
    SELECT column_name, median({finite_or_null("x")}) AS fill FROM customer_numbers GROUP BY column_name
),
scales AS (
    SELECT column_name, fill, if(min(filled) = max(filled), 1, stddev_pop(filled)) AS divisor
    FROM (
        SELECT *, coalesce({finite_or_null("x")}, fill) AS filled
        FROM customer_numbers JOIN medians USING (column_name)
    )
    GROUP BY column_name, fill
),
vocabulary AS (
    SELECT column_name, category,
           first(category) OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS fill,
           (row_number() OVER (ORDER BY column_name, category) - 1)::INT AS slot
    FROM customer_levels WHERE category IS NOT NULL GROUP BY column_name, category
)"""

_TRANSFORM_CTES = f"""{_FIT_CTES}, {REQUESTS_CTES},
filled_numbers AS (
    SELECT *, coalesce(x, fill) AS filled FROM request_numbers LEFT JOIN scales USING (column_name)
),
filled_levels AS (
    SELECT *, coalesce(category, fill) AS filled
    FROM request_levels
    LEFT JOIN (SELECT DISTINCT column_name, fill FROM vocabulary) USING (column_name)
)"""

_PIVOT_TEMPLATE = "max(filled) FILTER (column_name = '@') AS @"

IMPUTE_MEDIAN = f"""
WITH {_TRANSFORM_CTES}
SELECT request_id, {render_per_column(NUMERIC, _PIVOT_TEMPLATE, ", ")}, (count(*) - count(x))::INT AS n_missing
FROM filled_numbers GROUP BY request_id
"""

IMPUTE_MOST_FREQUENT = f"""
WITH {_TRANSFORM_CTES}
SELECT request_id, {render_per_column(CATEGORICAL, _PIVOT_TEMPLATE, ", ")},
       (count(*) - count(category))::INT AS n_missing
FROM filled_levels GROUP BY request_id
"""

ONE_HOT_ENCODE = f"""
WITH {_TRANSFORM_CTES}
SELECT request_id, (SELECT count(*) FROM vocabulary)::INT AS width,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS positions,
       (count(filled) - count(slot))::INT AS n_unseen
FROM filled_levels r LEFT JOIN vocabulary v ON r.column_name = v.column_name AND filled = v.category
GROUP BY request_id
"""

SCALE_NUMERIC = f"""
WITH {_TRANSFORM_CTES}
SELECT request_id,
       {render_per_column(NUMERIC, "max(filled / divisor) FILTER (column_name = '@') AS @", ", ")}
FROM filled_numbers GROUP BY request_id
"""

FIT_PREPROCESSING = f"""
WITH {_FIT_CTES}
SELECT (row_number() OVER (ORDER BY category IS NOT NULL, source_column, category) - 1)::INT
           AS feature_no, *
FROM (
    SELECT column_name AS feature_name, column_name AS source_column, NULL AS category,
           fill AS fill_number, NULL AS fill_category, divisor
    FROM scales WHERE fill IS NOT NULL
    UNION ALL
    SELECT column_name || '_' || category, column_name, category, NULL, fill, NULL FROM vocabulary
)
"""

FIT_APPLY_FEATURES = f"""
WITH {_TRANSFORM_CTES}
SELECT request_id, list(value ORDER BY slot, column_name) AS features
FROM (
    SELECT request_id, column_name, -1 AS slot, filled / divisor AS value
    FROM filled_numbers WHERE fill IS NOT NULL
    UNION ALL
    SELECT request_id, column_name, slot, (filled = v.category)::DOUBLE
    FROM filled_levels JOIN vocabulary v USING (column_name)
)
GROUP BY request_id
"""

CLASS_WEIGHTS = """
SELECT model_group, label::BIGINT AS label, count(*) AS n_rows,
       sum(count(*)) OVER own / (count(*) OVER own * count(*)) AS weight
FROM feature_rows WHERE split_name = 'train' AND model_group IS NOT NULL AND label IN (0, 1)
GROUP BY model_group, label WINDOW own AS (PARTITION BY model_group)
"""

WEIGHT_ROWS = """
WITH saved AS (
    SELECT max(body) AS body FROM artifact_files
    WHERE object_key = 'artifacts/preprocess/class_weights.json'
),
balanced AS (
    SELECT row_id, label::BIGINT AS label, 1::DOUBLE AS weight_none,
           count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label))
               AS weight_balanced
    FROM feature_rows WHERE split_name = 'train' AND label IN (0, 1)
)
SELECT *, coalesce(
           json_extract_string((SELECT body FROM saved), '$."' || label || '"')::DOUBLE,
           weight_balanced
       ) AS weight_auto
FROM balanced
"""
