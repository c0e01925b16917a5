"""Evaluation queries over the validation and test scores logged by training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscore.operators import calibration, confusion, curves, estimates
from stayscore.plans.calibration import load_corrections, publish_corrections
from stayscore.plans.evaluation import holdout_report, write_split_metrics
from stayscore.sources.tables import read_table
from stayscore.storage.scratch import new_scratch_path

_GROUPS = ["job_name", "split_name"]
_THRESHOLD_GRID = [step / 20 for step in range(1, 20)]


def _read_valid_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    return confusion.filter_valid_scores(
        read_table(spark, warehouse, "scored_examples")
    )


def _levels(spark: SparkSession, warehouse: str) -> DataFrame:
    return curves.counts_by_threshold(_read_valid_scores(spark, warehouse), _GROUPS)


def _evaluate_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    return curves.evaluate(_read_valid_scores(spark, warehouse), _GROUPS)


def confusion_matrix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the confusion matrix per run and split at the default threshold."""
    return confusion.confusion_counts(_read_valid_scores(spark, warehouse), _GROUPS)


def binary_metrics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 per run and split at thresholds 0.05 to 0.95."""
    return confusion.metrics_at_thresholds(
        _read_valid_scores(spark, warehouse), _GROUPS, _THRESHOLD_GRID
    )


def classification_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, with averages, per run and split."""
    return confusion.classification_report(
        _read_valid_scores(spark, warehouse), _GROUPS
    )


def roc_curve(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the exact ROC curve per run and split."""
    return curves.roc_curve(_levels(spark, warehouse), _GROUPS)


def roc_auc(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the exact ROC AUC per run and split."""
    return _evaluate_scores(spark, warehouse).selectExpr(
        *_GROUPS, "positives", "negatives", "roc_auc"
    )


def pr_curve(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the exact precision-recall curve per run and split."""
    return curves.pr_curve(_levels(spark, warehouse), _GROUPS)


def average_precision(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the exact average precision, reported as PR AUC, per run and split."""
    return _evaluate_scores(spark, warehouse).selectExpr(
        *_GROUPS, "n_rows", "positives", "pr_auc"
    )


def threshold_sweep(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute precision, recall and F1 at every candidate threshold per run and split."""
    return curves.threshold_sweep(_levels(spark, warehouse), _GROUPS)


def best_f1_threshold(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find the threshold that maximizes F1 per run and split."""
    return curves.best_thresholds(_evaluate_scores(spark, warehouse), _GROUPS)


def split_metrics(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Compute six metrics per run and split, and write one ``metrics.json`` per run."""
    output = output or new_scratch_path(spark, "metrics")
    return write_split_metrics(_read_valid_scores(spark, warehouse), output)


def holdout_threshold_report(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Report each run's test metrics at the default and validation-tuned thresholds."""
    return holdout_report(
        _read_valid_scores(spark, warehouse),
        output or new_scratch_path(spark, "holdout"),
    )


def segment_metrics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each run's test metrics by contract and by senior status to find weak segments."""
    test_df = _read_valid_scores(spark, warehouse).filter("split_name = 'test'")
    return curves.segment_metrics(test_df, ["job_name"], ["contract", "senior_citizen"])


def outreach_gains(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute cumulative gains: the share of churners reached by contacting the top deciles."""
    return curves.gains_by_decile(_levels(spark, warehouse), _GROUPS)


def approx_ranking_metrics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate ROC AUC and average precision with bounded error, without sorting the scores."""
    return estimates.estimate_ranking_metrics(
        _read_valid_scores(spark, warehouse), _GROUPS
    )


def approx_best_threshold(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find a threshold with near-optimal F1, without sorting the scores."""
    return estimates.estimate_best_threshold(
        _read_valid_scores(spark, warehouse), _GROUPS
    )


def calibrate_scores_job(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Fit each run's calibration on the validation split and apply it to the test scores."""
    scores_df = _read_valid_scores(spark, warehouse)
    output = output or new_scratch_path(spark, "calibration")
    publish_corrections(scores_df.filter("split_name = 'val'"), output)
    score_counts_df = calibration.count_by_score(
        scores_df.filter("split_name = 'test'")
    )
    return calibration.apply_calibration(
        score_counts_df, load_corrections(spark, output)
    )
