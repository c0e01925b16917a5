"""DuckDB reference SQL for the file queries that do not require a CSV parser."""

from stayscore.queries.inputs_sql import DECIMAL_PATTERN, MATRIX_CTES, strip_whitespace

_OUTPUT_CTES = rf"""
outputs AS (
    SELECT object_key,
           list_filter(regexp_split_to_array(decode(body), '\r?\n'), lambda l: l != '') AS lines
    FROM processed_files WHERE object_key LIKE 'artifacts/batch/%.out'
),
predictions AS (
    SELECT object_key, record_no, TRY_CAST(line[:-3] AS DOUBLE) AS proba,
           (line[-1] = '1')::INT AS pred
    FROM (
        SELECT object_key, unnest(lines[2:]) AS line, unnest(range(1, len(lines))) AS record_no
        FROM outputs
    )
    WHERE regexp_full_match(line, '{DECIMAL_PATTERN},[01]') AND proba BETWEEN 0 AND 1
)"""

WRITE_FEATURE_SPLITS = f"""
WITH {MATRIX_CTES}
SELECT split_name, features, label::BIGINT AS label
FROM usable WHERE split_name IN ('train', 'val', 'test')
"""

NEWEST_SNAPSHOT = """
SELECT object_key, modified_at, octet_length(body) AS size_bytes
FROM processed_files
WHERE regexp_full_match(object_key, '(data/processed|artifacts/preprocess)/.*test[.]csv')
QUALIFY parse_dirpath(object_key)
    = first(parse_dirpath(object_key)) OVER (ORDER BY modified_at DESC, object_key DESC)
"""

VERIFY_PREDICTIONS_JOB = f"""
WITH {_OUTPUT_CTES}
SELECT object_key,
       CASE WHEN len(lines) = 0 THEN 'empty'
            WHEN lower({strip_whitespace("lines[1]")}) = 'proba,pred' THEN 'ok'
            ELSE 'bad_header' END AS file_status,
       coalesce(n, 0) AS predictions, len(lines[2:]) - coalesce(n, 0) AS bad_lines,
       coalesce(ones, 0)::BIGINT AS flagged, mean_proba
FROM outputs LEFT JOIN (
    SELECT object_key, count(*) AS n, sum(pred) AS ones, avg(proba) AS mean_proba
    FROM predictions GROUP BY ALL
) USING (object_key)
"""

READ_PREDICTIONS = f"WITH {_OUTPUT_CTES} SELECT * FROM predictions"
