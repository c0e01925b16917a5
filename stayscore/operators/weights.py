"""Compute class weights to correct for class imbalance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stayscore.functions.sql import literal, quote
from stayscore.runtime.frames import aggregate, window_clause

WEIGHT_MODES = ("none", "balanced", "auto")


def balanced_weights(counts: Sequence[int]) -> dict[int, float]:
    """Compute balanced weights for the observed classes from row counts indexed by label."""
    nonzero_counts = {label: count for label, count in enumerate(counts) if count}
    return {
        label: sum(counts) / (len(nonzero_counts) * count)
        for label, count in nonzero_counts.items()
    }


def resolve_weights(
    mode: str, counts: Sequence[int], saved_weights: Mapping[int, float] | None = None
) -> tuple[float, float]:
    """Return weights for labels 0 and 1. ``auto`` uses saved weights, falling back to balanced."""
    if mode not in WEIGHT_MODES:
        raise ValueError(f"The weight mode must be one of {WEIGHT_MODES}, not {mode!r}")
    balanced = balanced_weights(counts)
    weights = {"none": {}, "balanced": balanced, "auto": saved_weights or balanced}[
        mode
    ]
    return float(weights.get(0, 1)), float(weights.get(1, 1))


def class_weights(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return the row count and balanced weight of each ``label`` within each group."""
    keys = list(map(quote, group_columns))
    counts_df = aggregate(df, [*keys, "label"], "count(*) AS n_rows")
    group_size_expr = f"sum(n_rows) {window_clause(keys)}"
    num_classes_expr = f"count(*) {window_clause(keys)}"
    return counts_df.selectExpr(
        "*", f"{group_size_expr} / ({num_classes_expr} * n_rows) AS weight"
    )


def with_weights(
    df: DataFrame,
    saved_weights: Mapping[int, float] | None = None,
    modes: Sequence[str] = WEIGHT_MODES,
) -> DataFrame:
    """Add a ``weight_<mode>`` column for each mode."""
    counts = aggregate(df, [], "count_if(label = 0)", "count_if(label = 1)").first()
    weight_exprs = []
    for mode in modes:
        negative_weight, positive_weight = map(
            literal, resolve_weights(mode, counts, saved_weights)
        )
        weight_exprs.append(
            f"IF(label = 1, {positive_weight}, {negative_weight}) AS weight_{mode}"
        )
    return df.selectExpr("*", *weight_exprs)
