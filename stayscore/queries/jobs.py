"""Model lifecycle jobs that run on the warehouse's file tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayscore.operators.splitting import SplitSettings
from stayscore.plans.batch_scoring import (
    get_approved_model,
    get_latest_scoring_input,
    reconcile,
    score_exports,
    score_files,
)
from stayscore.plans.evaluation import evaluate_newest_runs
from stayscore.plans.exploration import explore
from stayscore.plans.preprocess import ARTIFACTS_FOLDER, preprocess, read_membership
from stayscore.plans.registry import Registry, register_evaluated
from stayscore.plans.training import TrainSettings, train_from_files
from stayscore.plans.workflow import Workflow
from stayscore.queries.inputs import load_saved_artifacts
from stayscore.runtime.tasks import run_concurrently
from stayscore.sources.column_contract import SavedArtifacts
from stayscore.sources.files import below, read_folder
from stayscore.sources.raw_exports import RECORD_KEY, TARGET_HEADER
from stayscore.sources.tables import read_table
from stayscore.storage.commits import resolve_current_folder
from stayscore.storage.scratch import new_scratch_path, scratch_scope


def eda_job(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    prefix: str = "",
    target: str = TARGET_HEADER,
) -> DataFrame:
    """Profile the raw exports: shape, class balance, missing values and the strongest features."""
    files_df = read_table(spark, warehouse, "raw_files")
    return explore(files_df, output or new_scratch_path(spark, "eda"), prefix, target)


def preprocess_job(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    target: str = TARGET_HEADER,
    settings: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Encode raw exports into train, validation and test splits, with artifacts and a report."""
    files_df = read_table(spark, warehouse, "raw_files")
    return preprocess(
        files_df, output or new_scratch_path(spark, "preprocess"), target, settings
    )


def train_job(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    settings: TrainSettings = TrainSettings(),
) -> DataFrame:
    """Train the churn model on the encoded splits and save it with validation and test metrics."""
    return train_from_files(
        read_table(spark, warehouse, "processed_files"),
        load_saved_artifacts(spark, warehouse),
        output or new_scratch_path(spark, "train"),
        settings,
    )


def evaluate_job(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate each group's latest trained run on the test files and publish its best threshold."""
    return evaluate_newest_runs(
        read_table(spark, warehouse, "training_runs"),
        read_table(spark, warehouse, "processed_files"),
        load_saved_artifacts(spark, warehouse).contract,
        output or new_scratch_path(spark, "evaluate"),
        groups,
    )


def _open_registry(
    spark: SparkSession, warehouse: str, location: str | None
) -> Registry:
    seed_df = read_table(spark, warehouse, "model_versions")
    return Registry(spark, location or new_scratch_path(spark, "registry"), seed_df)


def register_model_job(
    spark: SparkSession, warehouse: str, registry: str | None = None
) -> DataFrame:
    """Submit each group's latest evaluated run for approval, and list the resulting registry."""
    versions_df = register_evaluated(
        _open_registry(spark, warehouse, registry),
        read_table(spark, warehouse, "artifact_files"),
        read_table(spark, warehouse, "training_runs"),
    )
    version_columns = (
        "model_group",
        "version_no",
        "job_name",
        "approval_status",
        "evaluation_key",
    )
    metric_exprs = (
        f"IF(is_new, {metric}, NULL) AS {metric}" for metric in ("roc_auc", "pr_auc")
    )
    return versions_df.selectExpr(*version_columns, *metric_exprs, "is_new")


def approve_models_job(
    spark: SparkSession, warehouse: str, registry: str | None = None
) -> DataFrame:
    """Apply the approval decisions to the registry, and list every version's old and new status."""
    decisions_df = read_table(spark, warehouse, "approval_decisions")
    versions_df = _open_registry(spark, warehouse, registry).decide(decisions_df)
    status_exprs = (
        "initial_status AS old_status",
        "approval_status",
        "decision_id",
        "review_note",
    )
    return versions_df.selectExpr(
        "version_id", "model_group", "version_no", *status_exprs, "is_serving"
    )


def batch_score_job(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    group: str = "consumer",
    prefix: str | None = None,
    threshold: float | None = None,
    registry: str | None = None,
) -> DataFrame:
    """Score the CSV files under a prefix, or the latest snapshot, with a group's approved model."""
    files_df = read_table(spark, warehouse, "processed_files")
    versions_df = _open_registry(spark, warehouse, registry).versions()
    input_files_df, contract, approved_model = run_concurrently(
        spark,
        lambda: (
            files_df.filter(below(prefix, ".csv"))
            if prefix
            else get_latest_scoring_input(files_df)
        ),
        lambda: load_saved_artifacts(spark, warehouse).required_contract(),
        lambda: get_approved_model(
            versions_df, read_table(spark, warehouse, "artifact_files"), group
        ),
    )
    output = output or new_scratch_path(spark, "batch")
    return score_files(input_files_df, contract, approved_model, output, threshold)


def reconcile_predictions_job(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Score the latest snapshot, then reconcile its records against predictions and rejections."""
    output = output or new_scratch_path(spark, "batch")
    _, snapshot_df, contract = run_concurrently(
        spark,
        lambda: batch_score_job(spark, warehouse, output),
        lambda: get_latest_scoring_input(
            read_table(spark, warehouse, "processed_files")
        ),
        lambda: load_saved_artifacts(spark, warehouse).required_contract(),
    )
    return reconcile(snapshot_df, contract, output)


def score_raw_exports_job(
    spark: SparkSession, warehouse: str, root: str | None = None
) -> DataFrame:
    """Train a model bundled with its preprocessing; score all raw records using only the bundle."""
    root = root or new_scratch_path(spark, "raw-scoring")
    files_df = read_table(spark, warehouse, "raw_files")
    with scratch_scope():
        preprocess(files_df, f"{root}/splits")
    splits_path = resolve_current_folder(spark, f"{root}/splits")
    artifacts = SavedArtifacts.load(spark, f"{splits_path}/{ARTIFACTS_FOLDER}")
    train_from_files(
        read_folder(spark, splits_path, "*.csv"), artifacts, f"{root}/model", prefix=""
    )
    scored_df = score_exports(files_df, f"{root}/model", f"{root}/scores")
    return scored_df.join(
        read_membership(spark, splits_path), list(RECORD_KEY), "left"
    ).select(*RECORD_KEY, "customer_id", "label", "split_name", "proba", "pred")


def raw_to_predictions_job(
    spark: SparkSession, warehouse: str, root: str | None = None
) -> DataFrame:
    """Run or resume the end-to-end workflow from raw exports to predictions on the test split."""
    workflow = Workflow(root or new_scratch_path(spark, "workflow"))
    return workflow.run(read_table(spark, warehouse, "raw_files"))
