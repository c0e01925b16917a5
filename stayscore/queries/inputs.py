"""Shared helpers that load query inputs from the warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stayscore.functions.sql import literal
from stayscore.layout import NUMERIC
from stayscore.operators.cleaning import filter_valid_rows
from stayscore.operators.lookup import LookupTable
from stayscore.operators.saved_encoding import SavedEncoding
from stayscore.operators.scoring import RequestScorer
from stayscore.operators.versions import newest_versions, resolve_thresholds
from stayscore.runtime.frames import require_columns
from stayscore.runtime.tasks import run_concurrently
from stayscore.sources.column_contract import SavedArtifacts
from stayscore.sources.tables import STORED_FEATURES, read_table

VersionSelector = Callable[[DataFrame], DataFrame]


def load_saved_artifacts(spark: SparkSession, warehouse: str) -> SavedArtifacts:
    """Load the column contract and class weights from the artifact files."""
    return SavedArtifacts.read(read_table(spark, warehouse, "artifact_files"))


def read_valid_split(spark: SparkSession, warehouse: str, split_name: str) -> DataFrame:
    """Read a split of the feature matrix, keeping rows with finite features and a binary label."""
    split_df = read_table(spark, warehouse, "feature_rows").filter(
        f"split_name = {literal(split_name)}"
    )
    return filter_valid_rows(split_df, STORED_FEATURES)


def load_saved_encoding(spark: SparkSession, warehouse: str) -> SavedEncoding:
    """Load the encoding the stored models expect; raise if the requests lack a required column."""
    encoding, requests_df = run_concurrently(
        spark,
        lambda: SavedEncoding.from_table(
            read_table(spark, warehouse, "saved_features"), NUMERIC
        ),
        lambda: read_table(spark, warehouse, "score_requests", as_stored=True),
    )
    require_columns(requests_df, encoding.sources)
    return encoding


def load_selected_models(
    spark: SparkSession, warehouse: str, selector: VersionSelector = newest_versions
) -> LookupTable:
    """Load model versions with their thresholds, defaulting to the latest approved per group."""
    versions_df = selector(read_table(spark, warehouse, "model_versions"))
    return resolve_thresholds(
        versions_df, read_table(spark, warehouse, "artifact_files")
    )


def build_request_scorer(
    spark: SparkSession, warehouse: str, selector: VersionSelector = newest_versions
) -> RequestScorer:
    """Build a scorer from the saved encoding and the selected models."""
    encoding, models = run_concurrently(
        spark,
        lambda: load_saved_encoding(spark, warehouse),
        lambda: load_selected_models(spark, warehouse, selector),
    )
    return RequestScorer(encoding, models)


def load_scored_requests(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score the requests that have an approved model, without deduplicating redeliveries."""
    return build_request_scorer(spark, warehouse).score(
        read_table(spark, warehouse, "score_requests")
    )
