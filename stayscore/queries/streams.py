"""Streaming jobs over the warehouse. Each processes all available data and returns its output table.

A query resumes from its checkpoint when called again with the same ``job``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscore.queries.inputs import (
    build_request_scorer,
    load_saved_encoding,
    load_scored_requests,
)
from stayscore.sources.tables import stream_table
from stayscore.storage.scratch import new_scratch_path
from stayscore.streaming.delivery import StreamJob
from stayscore.streaming.exports import ingest_exports
from stayscore.streaming.outcomes import maintain_daily_confusion
from stayscore.streaming.requests import (
    maintain_daily_risk,
    maintain_first_alerts,
    maintain_input_quality,
    write_predictions,
)


def _get_or_create_job(spark: SparkSession, job: StreamJob | None) -> StreamJob:
    return job or StreamJob(new_scratch_path(spark, "stream"))


def stream_ingest_raw_files(
    spark: SparkSession, warehouse: str, job: StreamJob | None = None
) -> DataFrame:
    """Ingest uploaded exports into the cleaned customer table and return the ingestion log."""
    return ingest_exports(
        stream_table(spark, warehouse, "raw_files"), _get_or_create_job(spark, job)
    )


def stream_score_requests(
    spark: SparkSession, warehouse: str, job: StreamJob | None = None
) -> DataFrame:
    """Score requests as they arrive, writing each prediction exactly once."""
    request_stream = stream_table(spark, warehouse, "score_requests")
    return write_predictions(
        request_stream,
        build_request_scorer(spark, warehouse),
        _get_or_create_job(spark, job),
    )


def stream_daily_risk(
    spark: SparkSession, warehouse: str, job: StreamJob | None = None
) -> DataFrame:
    """Maintain daily request counts and the mean churn score per model group."""
    request_stream = stream_table(spark, warehouse, "score_requests")
    return maintain_daily_risk(
        request_stream,
        build_request_scorer(spark, warehouse),
        _get_or_create_job(spark, job),
    )


def stream_first_alerts(
    spark: SparkSession, warehouse: str, job: StreamJob | None = None
) -> DataFrame:
    """Maintain one retention alert per customer, dated by their earliest flagged request."""
    request_stream = stream_table(spark, warehouse, "score_requests")
    return maintain_first_alerts(
        request_stream,
        build_request_scorer(spark, warehouse),
        _get_or_create_job(spark, job),
    )


def stream_input_quality(
    spark: SparkSession, warehouse: str, job: StreamJob | None = None
) -> DataFrame:
    """Maintain daily counts of imputed and unseen request values under the saved preprocessing."""
    request_stream = stream_table(spark, warehouse, "score_requests")
    return maintain_input_quality(
        request_stream,
        load_saved_encoding(spark, warehouse),
        _get_or_create_job(spark, job),
    )


def stream_outcome_confusion(
    spark: SparkSession, warehouse: str, job: StreamJob | None = None
) -> DataFrame:
    """Update the serving models' daily confusion matrix as delayed outcomes arrive."""
    outcome_stream = stream_table(spark, warehouse, "churn_outcomes")
    return maintain_daily_confusion(
        outcome_stream,
        load_scored_requests(spark, warehouse),
        _get_or_create_job(spark, job),
    )
