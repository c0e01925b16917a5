"""Queries for training models on the feature matrix or the raw customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscore.layout import CATEGORICAL, NUMERIC, TARGET
from stayscore.operators.cleaning import with_label
from stayscore.plans import group_models, training
from stayscore.plans.backtest import backtest
from stayscore.plans.registry import Registry
from stayscore.queries.inputs import load_scored_requests, read_valid_split
from stayscore.sources.tables import STORED_FEATURES, read_table
from stayscore.storage.scratch import new_scratch_path


def train_logistic(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Fit and save one class-balanced churn model across all groups, and return its terms."""
    train_df = read_valid_split(spark, warehouse, "train")
    output = output or new_scratch_path(spark, "model")
    return training.train_on_matrix(train_df, STORED_FEATURES, output)


def tune_logistic(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Tune regularisation strength and weighting on the validation split; save the best model."""
    train_df, val_df = (
        read_valid_split(spark, warehouse, split) for split in ("train", "val")
    )
    return training.tune(
        train_df, val_df, STORED_FEATURES, output or new_scratch_path(spark, "model")
    )


def cross_validate_logistic(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each training row's out-of-fold score from stratified 5-fold cross-validation."""
    train_df = read_valid_split(spark, warehouse, "train")
    return training.cross_validate(train_df, STORED_FEATURES, ["row_id"])


def train_per_group(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Fit and save one churn model per model group."""
    models = group_models.train_per_group(
        read_valid_split(spark, warehouse, "train"),
        STORED_FEATURES,
        output or new_scratch_path(spark, "models"),
    )
    fit_columns = "coefficients", "intercept", "objective"
    return models.selectExpr("model_group", "n_rows", "positives", *fit_columns)


def refit_serving_models(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Warm-start from each group's approved model and fit to convergence on current training data."""
    models = group_models.refit_serving_models(
        read_valid_split(spark, warehouse, "train"),
        STORED_FEATURES,
        read_table(spark, warehouse, "model_versions"),
        output or new_scratch_path(spark, "models"),
    )
    fit_columns = (
        "start_objective",
        "objective",
        "coefficients",
        "intercept",
        "iterations",
    )
    return models.selectExpr("model_group", "version_id", "n_rows", *fit_columns)


def train_raw_and_score(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Fit a preprocessing and model bundle on the raw customer table, then score the requests."""
    output = output or new_scratch_path(spark, "bundle")
    customers = read_table(spark, warehouse, "subscribers", as_stored=True)
    training.train_bundle(customers, NUMERIC, CATEGORICAL, TARGET, output)
    bundle = training.Bundle.load(spark, output)
    requests = read_table(spark, warehouse, "score_requests", as_stored=True)
    scored = bundle.score(requests, ["request_id"]).distinct()
    feature_count_expr = f"{bundle.preprocessing.width} AS feature_count"
    return scored.selectExpr("request_id", feature_count_expr, "proba", "pred")


def retrain_and_compare(
    spark: SparkSession, warehouse: str, registry: str | None = None
) -> DataFrame:
    """Retrain served groups, compare against the approved models, and register the candidates."""
    registry_path = registry or new_scratch_path(spark, "registry")
    return group_models.retrain_and_compare(
        read_valid_split(spark, warehouse, "train"),
        read_valid_split(spark, warehouse, "test"),
        STORED_FEATURES,
        Registry(
            spark, registry_path, seed=read_table(spark, warehouse, "model_versions")
        ),
        f"{registry_path}/candidates",
    )


def backtest_retraining_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Retrain each group on data available at each month's start; compare with its serving model."""
    outcomes = with_label(read_table(spark, warehouse, "churn_outcomes"), TARGET)
    return backtest(outcomes, load_scored_requests(spark, warehouse), STORED_FEATURES)
