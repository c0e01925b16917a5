"""Read warehouse tables, each stored as a Parquet file or folder named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscore.layout import CATEGORICAL, encoded_column_names

STORED_FEATURES = encoded_column_names(24)

_RAW_FEATURES = (
    "senior_citizen bigint, tenure bigint, monthly_charges double, total_charges string, "
    + ", ".join(f"{name} string" for name in CATEGORICAL)
)
_ENCODED_FEATURES = ", ".join(f"{name} double" for name in STORED_FEATURES)

SCHEMAS = {
    "subscribers": f"row_id bigint, customer_id string, {_RAW_FEATURES}, churn string",
    "score_requests": (
        "request_id bigint, customer_id string, model_group string, requested_at timestamp_ntz,"
        f" received_at timestamp_ntz, {_RAW_FEATURES}, agent_note string"
    ),
    "churn_outcomes": (
        "outcome_id bigint, customer_id string, observed_at timestamp_ntz,"
        " received_at timestamp_ntz, churn string"
    ),
    "raw_files": "object_key string, modified_at timestamp_ntz, body binary",
    "processed_files": "object_key string, modified_at timestamp_ntz, body binary",
    "artifact_files": "object_key string, modified_at timestamp_ntz, body string",
    "feature_rows": (
        f"row_id bigint, model_group string, split_name string, {_ENCODED_FEATURES}, label double"
    ),
    "scored_examples": (
        "example_id bigint, job_name string, split_name string, contract string,"
        " senior_citizen bigint, label bigint, proba double"
    ),
    "saved_features": (
        "feature_name string, source_column string, category string, fill_value string,"
        " divisor double"
    ),
    "training_runs": (
        "job_name string, model_group string, created_at timestamp_ntz, run_status string,"
        " coefficients array<double>, intercept double"
    ),
    "model_versions": (
        "version_id bigint, model_group string, version_no bigint, job_name string,"
        " approval_status string, created_at timestamp_ntz, coefficients array<double>,"
        " intercept double, evaluation_key string, threshold_override string"
    ),
    "approval_decisions": (
        "decision_id bigint, version_id bigint, decided_at timestamp_ntz, new_status string,"
        " review_note string"
    ),
}


def read_table(
    spark: SparkSession, warehouse: str, name: str, as_stored: bool = False
) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job.

    Declared columns missing from the files are read as null. When a missing column must be an
    error, such as before imputation or labelling, set ``as_stored`` to use the files' own schema.
    """
    reader = spark.read if as_stored else spark.read.schema(SCHEMAS[name])
    return reader.parquet(f"{warehouse}/{name}.parquet")


def stream_table(
    spark: SparkSession, warehouse: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or glob; the braces turn a single file path into a glob.
    return reader.parquet(f"{warehouse}/{{{name}}}.parquet")
