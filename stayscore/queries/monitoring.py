"""Queries that monitor serving models for input drift and prediction quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscore.layout import CATEGORICAL, NUMERIC
from stayscore.operators import drift, outcomes
from stayscore.plans.monitoring import DriftMonitor
from stayscore.queries.inputs import load_scored_requests
from stayscore.sources.tables import read_table
from stayscore.storage.scratch import new_scratch_path


def numeric_drift(spark: SparkSession, warehouse: str) -> DataFrame:
    """Measure weekly numeric drift from the customer table to detect new prices or broken feeds."""
    baseline = drift.numeric_baseline(
        read_table(spark, warehouse, "subscribers"), NUMERIC
    )
    return drift.numeric_drift(
        read_table(spark, warehouse, "score_requests"), NUMERIC, baseline
    )


def category_drift(spark: SparkSession, warehouse: str) -> DataFrame:
    """Measure each categorical column's weekly distribution drift from the customer table."""
    baseline = drift.category_baseline(
        read_table(spark, warehouse, "subscribers"), CATEGORICAL
    )
    requests_df = read_table(spark, warehouse, "score_requests")
    return drift.category_drift(requests_df, CATEGORICAL, baseline).drop(
        "null_rate_rise"
    )


def unseen_categories(spark: SparkSession, warehouse: str) -> DataFrame:
    """List request categories absent from the customer table, which are encoded as all zeros."""
    baseline = drift.category_baseline(
        read_table(spark, warehouse, "subscribers"), CATEGORICAL
    )
    requests_df = read_table(spark, warehouse, "score_requests")
    return drift.unseen_categories(requests_df, CATEGORICAL, baseline)


def live_model_quality(spark: SparkSession, warehouse: str) -> DataFrame:
    """Evaluate the serving models by month against the outcomes later reported by billing."""
    return outcomes.monthly_quality(
        outcomes.labelled_outcomes(read_table(spark, warehouse, "churn_outcomes")),
        outcomes.prediction_history(load_scored_requests(spark, warehouse)),
    )


def drift_monitor_job(
    spark: SparkSession, warehouse: str, location: str | None = None
) -> DataFrame:
    """Run one scheduled drift check and return all violations found so far.

    The first run at a location derives the baseline from the customer table.
    """
    monitor = DriftMonitor(spark, location or new_scratch_path(spark, "monitor"))
    if not monitor.has_baseline:
        monitor.set_baseline(
            read_table(spark, warehouse, "subscribers"), NUMERIC, CATEGORICAL
        )
    return monitor.check(read_table(spark, warehouse, "score_requests"))
