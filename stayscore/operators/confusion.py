"""Confusion matrices and classification metrics computed from ``label`` and ``proba`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayscore.functions.metrics import (
    ACCURACY,
    F1,
    PRECISION,
    RECALL,
    confusion_matrix_aggs,
    safe_divide,
)
from stayscore.functions.sql import double_array_literal, literal, struct_of
from stayscore.layout import DEFAULT_THRESHOLD
from stayscore.runtime.frames import aggregate


def filter_valid_scores(scored: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a probability in [0, 1]."""
    return scored.filter("label IN (0, 1) AND proba >= 0 AND proba <= 1")


def confusion_counts(
    scored: DataFrame, groups: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count tn, fp, fn and tp per group, predicting positive when ``proba >= threshold``."""
    return aggregate(
        scored, groups, *confusion_matrix_aggs(f"proba >= {literal(threshold)}")
    )


def metrics_at_thresholds(
    scored: DataFrame, groups: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Compute accuracy, precision, recall and F1 per group and threshold.

    Rows are pre-aggregated by the highest threshold they meet, so only the counts are exploded.
    """
    thresholds_desc = sorted(set(thresholds), reverse=True)
    when_clauses = " ".join(
        f"WHEN proba >= {threshold} THEN {threshold}"
        for threshold in map(literal, thresholds_desc)
    )
    bin_expr = f"CASE {when_clauses} END AS reached"
    bin_counts = aggregate(
        scored, [*groups, bin_expr], "sum(label) AS pos", "sum(1 - label) AS neg"
    )
    exploded = bin_counts.selectExpr(
        "*", f"explode({double_array_literal(thresholds_desc)}) AS threshold"
    )
    keys = [*groups, "threshold"]
    counts = aggregate(
        exploded, keys, *confusion_matrix_aggs("reached >= threshold", "pos", "neg")
    )
    return counts.selectExpr(
        *keys,
        f"{ACCURACY} AS accuracy",
        f"{PRECISION} AS precision",
        f"{RECALL} AS recall",
        f"{F1} AS f1",
    )


def with_classification_report(counts: DataFrame) -> DataFrame:
    """Add ``accuracy`` and ``report`` columns to confusion matrix counts.

    The report is an array with one entry per class present in the labels or predictions, followed
    by the macro and support-weighted averages.
    """
    negative_metrics = {
        "precision": safe_divide("tn", "tn + fn"),
        "recall": safe_divide("tn", "tn + fp"),
        "f1": safe_divide("2 * tn", "2 * tn + fp + fn"),
    }
    positive_metrics = {"precision": PRECISION, "recall": RECALL, "f1": F1}
    class_metrics = counts.selectExpr(
        "*",
        f"{struct_of(report_row=literal('0'), **negative_metrics, support='tn + fp')} AS _0",
        f"{struct_of(report_row=literal('1'), **positive_metrics, support='tp + fn')} AS _1",
    )
    class_present = "tn + fp + fn > 0", "tp + fp + fn > 0"

    def build_average_row(name: str, weight0: str, weight1: str) -> str:
        averages = {
            metric: f"({weight0} * _0.{metric} + {weight1} * _1.{metric}) / ({weight0} + {weight1})"
            for metric in positive_metrics
        }
        return struct_of(
            report_row=literal(name), **averages, support="_0.support + _1.support"
        )

    report_rows = (
        f"IF({class_present[0]}, _0, NULL)",
        f"IF({class_present[1]}, _1, NULL)",
        build_average_row(
            "macro avg", f"int({class_present[0]})", f"int({class_present[1]})"
        ),
        build_average_row("weighted avg", "_0.support", "_1.support"),
    )
    return class_metrics.selectExpr(
        "* EXCEPT (_0, _1)",
        f"{ACCURACY} AS accuracy",
        f"array_compact(array({', '.join(report_rows)})) AS report",
    )


def classification_report(
    scored: DataFrame, groups: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute precision, recall, F1 and support per group and class, plus averages and accuracy."""
    reports = with_classification_report(confusion_counts(scored, groups, threshold))
    return reports.selectExpr(*groups, "inline(report)", "accuracy")
