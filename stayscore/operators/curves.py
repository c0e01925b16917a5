"""Exact ranking curves and summary metrics, all derived from per-threshold counts (``levels``)."""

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
from stayscore.functions.sql import array_of, literal, quote, struct_of
from stayscore.layout import DEFAULT_THRESHOLD
from stayscore.operators.ordering import range_slice_expr
from stayscore.runtime.frames import aggregate, window_clause
from stayscore.runtime.sizing import is_small

METRICS = {
    "roc_auc": "roc_auc",
    "pr_auc": "pr_auc",
    "accuracy": ACCURACY,
    "f1": F1,
    "precision": PRECISION,
    "recall": RECALL,
}

# Aggregates over per-threshold counts. A tied positive-negative pair gets half credit in ROC AUC.
ROC_AUC = "try_divide(sum(double(neg) * (2 * tp - pos)), 2D * sum(pos) * sum(neg))"
AVERAGE_PRECISION = "try_divide(sum(pos * (tp / (tp + fp))), sum(pos))"

# F1 at the best threshold, evaluated on the output of summarize_curves.
BEST_F1 = "2 * best.tp / (best.tp + best.fp + positives)"

# Avoids division by zero in the sweep's F1 when precision and recall are both 0.
_SWEEP_EPSILON = 1e-12


def counts_by_threshold(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return label counts per group and distinct ``proba``, which is renamed to ``threshold``.

    ``pos`` and ``neg`` count rows with exactly that score, ``tp`` and ``fp`` count rows at or above
    it, and ``positives`` and ``negatives`` are group totals. ``lower`` holds the next lower
    threshold and its counts. Tied scores are partially aggregated before the shuffle.
    """
    levels = aggregate(
        scored,
        [*groups, "proba AS threshold"],
        "sum(label) AS pos",
        "sum(1 - label) AS neg",
    )
    return with_cumulative_counts(
        levels, groups, scored.selectExpr("proba AS threshold")
    )


def with_cumulative_counts(
    levels: DataFrame, groups: Sequence[str], scores: DataFrame
) -> DataFrame:
    """Add the cumulative columns of ``counts_by_threshold`` to counts per group and ``threshold``.

    Unless the counts are known to fit in one task, they are range-partitioned by score into
    equal-sized slices, so even a single very large group is ranked in parallel. Slice boundaries
    come from one pass over the ``threshold`` column of ``scores``.
    """
    columns = list(map(quote, levels.columns))
    if is_small(levels):
        partition_cols = groups
        cross_slice_exprs = (
            "0",
            "0",
            f"sum(pos) {window_clause(groups)}",
            f"sum(neg) {window_clause(groups)}",
            "NULL",
        )
    else:
        partition_cols = ["_slice"]
        slice_fields = [
            *groups,
            f"{range_slice_expr(scores, 'threshold')} AS _slice_no",
        ]
        sliced = levels.selectExpr("*", f"struct({', '.join(slice_fields)}) AS _slice")
        levels = _with_slice_offsets(sliced.repartition("_slice"), groups)
        cross_slice_exprs = "pos_above", "neg_above", "all_pos", "all_neg", "next_top"
    pos_offset, neg_offset, positives, negatives, next_slice_top = cross_slice_exprs
    running_window = window_clause(partition_cols, "threshold DESC", running=True)
    next_level = f"lead(struct(threshold, pos, neg)) {window_clause(partition_cols, 'threshold DESC')}"
    return levels.selectExpr(
        *columns,
        f"{pos_offset} + sum(pos) {running_window} AS tp",
        f"{neg_offset} + sum(neg) {running_window} AS fp",
        f"{positives} AS positives",
        f"{negatives} AS negatives",
        f"coalesce({next_level}, {next_slice_top}) AS lower",
    )


def _with_slice_offsets(sliced: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add count offsets from higher slices, group totals and the next slice's highest threshold.

    The totals, this join and the downstream windows all reuse the same shuffle by slice.
    """
    top_level = struct_of(
        threshold="max(threshold)",
        pos="max_by(pos, threshold)",
        neg="max_by(neg, threshold)",
    )
    running_window = window_clause(groups, "_slice_no DESC", running=True)
    group_window = window_clause(groups, "_slice_no DESC", until="UNBOUNDED FOLLOWING")
    slice_totals = aggregate(
        sliced, ["_slice"], "sum(pos) AS pos", "sum(neg) AS neg", f"{top_level} AS top"
    )
    slice_offsets = slice_totals.selectExpr("*", "_slice.*").selectExpr(
        "_slice",
        f"sum(pos) {running_window} - pos AS pos_above",
        f"sum(neg) {running_window} - neg AS neg_above",
        f"sum(pos) {group_window} AS all_pos",
        f"sum(neg) {group_window} AS all_neg",
        f"lead(top) {window_clause(groups, '_slice_no DESC')} AS next_top",
    )
    return sliced.join(slice_offsets, "_slice", "left")


def summarize_curves(
    levels: DataFrame, groups: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute per-group label totals, AUCs, confusion counts at ``threshold``, and ``best``.

    ``best`` describes the threshold with the highest F1, choosing the lowest threshold on ties.
    ROC AUC is null unless both classes are present, and average precision (``pr_auc``) is null
    if there are no positives.
    """
    level_struct = struct_of(threshold="threshold", tp="tp", fp="fp", lower="lower")
    return aggregate(
        levels,
        groups,
        "sum(pos + neg) AS n_rows",
        "sum(pos) AS positives",
        "sum(neg) AS negatives",
        f"{ROC_AUC} AS roc_auc",
        f"{AVERAGE_PRECISION} AS pr_auc",
        f"max_by({level_struct}, struct(2 * tp / (tp + fp + positives), -threshold)) AS best",
        *confusion_matrix_aggs(f"threshold >= {literal(threshold)}", "pos", "neg"),
    )


def evaluate(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the ``summarize_curves`` metrics from scored rows."""
    return summarize_curves(counts_by_threshold(scored, groups), groups)


def unpivot_metrics(summary: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot a summary to long format, with one ``metric`` and ``metric_value`` per row."""
    metric_structs = array_of(
        struct_of(metric=literal(name), metric_value=expr)
        for name, expr in METRICS.items()
    )
    return summary.selectExpr(*id_cols, f"inline({metric_structs})")


def best_thresholds(summary: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return each group's best threshold and metrics; ``threshold_ref`` is the next lower score."""
    return summary.selectExpr(
        *groups,
        "best.threshold",
        "coalesce(best.lower.threshold, 0D) AS threshold_ref",
        "best.tp / (best.tp + best.fp) AS precision",
        f"{safe_divide('best.tp', 'positives')} AS recall",
        f"{BEST_F1} AS f1",
    )


def _with_origin(levels: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return a curve point per threshold, plus each group's origin (no predicted positives)."""
    point = struct_of(
        threshold="threshold", below="coalesce(lower.threshold, 0D)", tp="tp", fp="fp"
    )
    origin = struct_of(threshold="double(NULL)", below="threshold", tp="0L", fp="0L")
    points = f"IF(tp = pos AND fp = neg, array({point}, {origin}), array({point}))"
    return levels.selectExpr(*groups, "positives", "negatives", f"inline({points})")


def roc_curve(levels: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the ROC curve from the origin, dropping intermediate points between equal steps."""
    corners = levels.filter(
        "lower IS NULL OR (tp = pos AND fp = neg) OR pos != lower.pos OR neg != lower.neg"
    )
    return _with_origin(corners, groups).selectExpr(
        *groups,
        "tp",
        "fp",
        "threshold",
        "try_divide(tp, positives) AS tpr",
        "try_divide(fp, negatives) AS fpr",
    )


def _precision_recall(levels: DataFrame, groups: Sequence[str]) -> DataFrame:
    return _with_origin(levels, groups).selectExpr(
        "*",
        "tp + fp AS flagged",
        "IF(tp + fp = 0, 1D, tp / (tp + fp)) AS precision",
        f"{safe_divide('tp', 'positives')} AS recall",
    )


def pr_curve(levels: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the precision-recall curve with its endpoint; ``baseline`` is the positive rate."""
    baseline_expr = "positives / (positives + negatives) AS baseline"
    return _precision_recall(levels, groups).selectExpr(
        *groups, "flagged", "threshold", "precision", "recall", baseline_expr
    )


def threshold_sweep(levels: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 at every point on the precision-recall curve.

    ``threshold_ref`` is the next lower score. It identifies the same point in reports that use a
    strict ``>`` comparison instead of ``>=``.
    """
    f1_expr = f"2 * precision * recall / (precision + recall + {literal(_SWEEP_EPSILON)}) AS f1"
    return _precision_recall(levels, groups).selectExpr(
        *groups,
        "flagged",
        "threshold",
        "below AS threshold_ref",
        "precision",
        "recall",
        f1_expr,
    )


def gains_by_decile(levels: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute cumulative gain and lift per group and score decile, highest scores first.

    Rows with tied scores are never split, so one threshold can be the cutoff for several deciles.
    """
    decile_ranges = levels.selectExpr(
        "*",
        "int(10 * (tp + fp - pos - neg) DIV (positives + negatives)) + 1 AS first_tenth",
        "int(10 * (tp + fp) DIV (positives + negatives)) AS last_tenth",
    )
    return decile_ranges.filter("first_tenth <= last_tenth").selectExpr(
        *groups,
        "explode(sequence(first_tenth, last_tenth)) AS tenths",
        "threshold",
        "tp + fp AS contacted",
        "tp AS reached",
        "try_divide(tp, positives) AS gain",
        "try_divide(tp, positives) / ((tp + fp) / (positives + negatives)) AS lift",
    )


def segment_metrics(
    scored: DataFrame, groups: Sequence[str], segment_cols: Sequence[str]
) -> DataFrame:
    """Compute counts, precision, recall and ROC AUC per non-null value of each segment column."""
    segment_structs = array_of(
        struct_of(segment_column=literal(name), segment=f"string({quote(name)})")
        for name in segment_cols
    )
    exploded = scored.selectExpr(
        *groups, "label", "proba", f"inline({segment_structs})"
    )
    keys = [*groups, "segment_column", "segment"]
    return evaluate(exploded.filter("segment IS NOT NULL"), keys).selectExpr(
        *keys,
        "n_rows",
        "positives",
        "tp + fp AS flagged",
        f"{PRECISION} AS precision",
        f"{RECALL} AS recall",
        "roc_auc",
    )
