"""Approximate ranking metrics from a score histogram, with a guaranteed error bound.

A single pass counts rows in narrow log-odds bins, which preserve resolution near 0 and 1, and
shuffles only those counts. The bins also give an upper bound on each estimate's error. Groups
whose scores are too concentrated to meet the tolerance fall back to exact computation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayscore.functions.sql import literal
from stayscore.operators.curves import BEST_F1, ROC_AUC, evaluate
from stayscore.operators.lookup import LookupTable
from stayscore.runtime.frames import aggregate, window_clause

DEFAULT_TOLERANCE = 0.002

# The log-odds of doubles span less than 800, which limits each group to about 200,000 bins.
_BINS_PER_LOGIT = 256


def estimate_ranking_metrics(
    scored: DataFrame, groups: Sequence[str], tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Estimate ROC AUC and average precision per group to within ``tolerance + 1 / positives``."""
    # Precision is highest when a bin's positives rank above all its negatives, lowest when below.
    best_precision = "IF(mixed, tp / (tp + fp - neg), tp / (tp + fp))"
    worst_precision = "IF(mixed, (tp - pos + 1) / (tp - pos + 1 + fp), tp / (tp + fp))"
    pr_auc_upper, pr_auc_lower = (
        f"try_divide(sum(IF(pos > 0, pos * {precision}, 0D)), sum(pos))"
        for precision in (best_precision, worst_precision)
    )
    ambiguous_pair_rate = (
        "try_divide(sum(IF(mixed, double(pos) * neg, 0D)), double(sum(pos)) * sum(neg))"
    )
    estimates = aggregate(
        _bin_scores(scored, groups),
        groups,
        "sum(pos) AS positives",
        "sum(neg) AS negatives",
        f"{ROC_AUC} AS roc_auc",
        f"({pr_auc_upper} + {pr_auc_lower}) / 2 AS pr_auc",
        f"greatest({ambiguous_pair_rate}, {pr_auc_upper} - {pr_auc_lower}) / 2 AS error",
    )
    exact_exprs = ["positives", "negatives", "roc_auc", "pr_auc"]
    return _apply_exact_fallback(estimates, scored, groups, tolerance, exact_exprs)


def estimate_best_threshold(
    scored: DataFrame, groups: Sequence[str], tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Estimate the F1-optimal threshold for each group that has positives.

    The exact F1 at that threshold is within ``tolerance + 1 / positives`` of the best F1.
    """
    f1_expr = "2 * tp / (tp + fp + positives)"
    estimates = aggregate(
        _bin_scores(scored, groups).filter("positives > 0"),
        groups,
        "sum(pos + neg) AS n_rows",
        "sum(pos) AS positives",
        f"max_by(threshold, struct({f1_expr}, -threshold)) AS threshold",
        f"max({f1_expr}) AS f1",
        f"max(2 * tp / (tp + fp - IF(mixed, neg, 0) + positives)) - max({f1_expr}) AS error",
    )
    exact_exprs = ["n_rows", "positives", "best.threshold", f"{BEST_F1} AS f1"]
    return _apply_exact_fallback(estimates, scored, groups, tolerance, exact_exprs)


def _bin_scores(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute a binned ``counts_by_threshold``; ``mixed`` bins contain multiple distinct scores."""
    bin_expr = f"floor((ln(proba) - log1p(-proba)) * {_BINS_PER_LOGIT})"
    bin_counts = aggregate(
        scored,
        [*groups, f"{bin_expr} AS band", "proba = 1 AS certain"],
        "sum(label) AS pos",
        "sum(1 - label) AS neg",
        "min(proba) AS threshold",
        "min(proba) < max(proba) AS mixed",
    )
    running_window = window_clause(groups, "threshold DESC", running=True)
    return bin_counts.selectExpr(
        "*",
        f"sum(pos) {running_window} AS tp",
        f"sum(neg) {running_window} AS fp",
        f"sum(pos) {window_clause(groups)} AS positives",
    )


def _apply_exact_fallback(
    estimates: DataFrame,
    scored: DataFrame,
    groups: Sequence[str],
    tolerance: float,
    exact_exprs: list[str],
) -> DataFrame:
    """Keep estimates whose ``error`` is within the bound and recompute the other groups exactly."""
    exceeds_bound = (
        f"(error > {literal(tolerance)} + try_divide(1, positives)) IS TRUE AS doubtful"
    )
    checked_df = LookupTable.of(
        estimates.selectExpr("* EXCEPT (error)", exceeds_bound)
    ).table
    accepted_df = checked_df.filter("NOT doubtful").drop("doubtful")
    rejected_df = checked_df.filter("doubtful")
    if rejected_df.isEmpty():
        return accepted_df
    fallback_groups = LookupTable.of(rejected_df.select(*groups, "doubtful"))
    exact_metrics = evaluate(fallback_groups.join_to(scored, groups), groups)
    return accepted_df.unionByName(exact_metrics.selectExpr(*groups, *exact_exprs))
