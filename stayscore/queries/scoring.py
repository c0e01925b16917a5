"""Queries for scoring feature rows and requests with registered models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayscore.operators import outreach, reasons, scoring
from stayscore.operators.versions import PENDING, approved_periods, newest_versions
from stayscore.plans.batch_scoring import score_requests
from stayscore.plans.customer_risk import CustomerRisk
from stayscore.queries import inputs
from stayscore.runtime.tasks import run_concurrently
from stayscore.sources.tables import STORED_FEATURES, read_table
from stayscore.storage.scratch import new_scratch_path


def serving_models(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each group's latest approved version, decision threshold and threshold source."""
    return inputs.load_selected_models(spark, warehouse).table.selectExpr(
        "model_group",
        "version_id",
        "version_no",
        "job_name",
        "threshold",
        "threshold_source",
    )


def score_latest_approved(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score each feature row with its group's serving model, or report why it was skipped."""
    feature_rows = read_table(spark, warehouse, "feature_rows", as_stored=True)
    scored = scoring.score_encoded(
        feature_rows, STORED_FEATURES, inputs.load_selected_models(spark, warehouse)
    )
    return scored.selectExpr("row_id", "version_id", "outcome", "proba", "pred")


def encode_saved_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Encode each request with the saved preprocessing that the stored models expect."""
    encoding = inputs.load_saved_encoding(spark, warehouse)
    requests = read_table(spark, warehouse, "score_requests")
    deduplicated = requests.select("request_id", *encoding.sources).distinct()
    return encoding.encode(deduplicated).drop(*encoding.sources)


def score_raw_requests(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Clean, encode and score every request with its group's serving model; store the result."""
    return score_requests(
        read_table(spark, warehouse, "score_requests"),
        inputs.build_request_scorer(spark, warehouse),
        output or new_scratch_path(spark, "scores"),
    )


def score_as_of_request(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score each request with the latest approved version as of the request time."""
    scorer = inputs.build_request_scorer(spark, warehouse, approved_periods)
    scored = scorer.score_as_of(read_table(spark, warehouse, "score_requests"))
    return scored.selectExpr(
        "request_id", "version_id", "threshold", "proba", "pred"
    ).distinct()


def compare_pending_version(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count predictions that would change if each group's latest pending version were approved."""
    scorer, pending_models = run_concurrently(
        spark,
        lambda: inputs.build_request_scorer(spark, warehouse),
        lambda: inputs.load_selected_models(
            spark, warehouse, partial(newest_versions, status=PENDING)
        ),
    )
    return scoring.compare_versions(
        read_table(spark, warehouse, "score_requests"), scorer, pending_models
    )


def version_leaderboard(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank all registered versions by performance on their group's current test split."""
    test_df = inputs.read_valid_split(spark, warehouse, "test")
    versions = read_table(spark, warehouse, "model_versions")
    return scoring.version_leaderboard(test_df, STORED_FEATURES, versions)


def upsert_customer_risk(
    spark: SparkSession, warehouse: str, location: str | None = None
) -> DataFrame:
    """Upsert scored requests into the current customer risk table, one month at a time."""
    risk_table = CustomerRisk(
        spark, location or new_scratch_path(spark, "customer-risk")
    )
    risk_table.merge(inputs.load_scored_requests(spark, warehouse))
    return risk_table.read()


def retention_list(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each group's 100 highest-risk flagged customers, based on their latest request."""
    return outreach.retention_list(inputs.load_scored_requests(spark, warehouse))


def risk_by_segment(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate expected churn and monthly charges at risk by contract and internet service."""
    scored = inputs.load_scored_requests(spark, warehouse)
    return outreach.risk_by_segment(
        scored, ["contract", "internet_service"], "monthly_charges"
    )


def explain_flagged_requests(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the three attributes that raise each flagged request's score most above average."""
    return reasons.top_reasons(
        read_table(spark, warehouse, "score_requests"),
        inputs.build_request_scorer(spark, warehouse),
        read_table(spark, warehouse, "subscribers"),
    )
