"""Exact quantiles without sorting a column or collecting its values on one node.

A log-scale histogram, which needs no prior scan of the data, locates the bucket containing each
target rank. While that bucket has more than one distinct value, another pass splits it into
equal-width buckets. All columns share every pass, and only bucket counts are shuffled. Columns of
counts or prices take two passes regardless of row count, and no double column takes more than five.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from stayscore.functions.sql import array_of, double_array_literal, literal, quote
from stayscore.operators.cleaning import nullify_non_finite
from stayscore.runtime.frames import aggregate, aggregate_per_column

# Buckets are 0.5% wide: a few thousand cover typical data, and under 600,000 cover all doubles.
_BUCKETS_PER_LOG_UNIT = 200
_BUCKETS_PER_REFINEMENT = 16_384


@dataclass(frozen=True)
class NumericSummary:
    """Statistics of a column's non-null values. If it has none, all but the counts are None."""

    count: int
    missing: int
    quantiles: tuple[float | None, ...]
    minimum: float | None = None
    maximum: float | None = None
    mean: float | None = None
    variance: float | None = None


def describe(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, NumericSummary]:
    """Compute moments and exact, linearly interpolated quantiles of NaN-free numeric columns."""
    histograms = _compute_histograms(
        df,
        [f"double({quote(name)})" for name in columns],
        [
            "signum(value) AS side",
            f"rint(ln(abs(value)) * {_BUCKETS_PER_LOG_UNIT}) AS cell",
        ],
    )
    non_null = {
        name: buckets.dropna(subset="low") for name, buckets in zip(columns, histograms)
    }
    positions = {
        name: [probability * (buckets.n.sum() - 1) for probability in probabilities]
        for name, buckets in non_null.items()
        if len(buckets)
    }
    target_ranks = {
        (name, round_fn(position))
        for name in positions
        for position in positions[name]
        for round_fn in (math.floor, math.ceil)
    }
    values = _find_values_at_ranks(df, non_null, target_ranks)

    def interpolate_quantile(name: str, position: float) -> float:
        lower = values[name, math.floor(position)]
        upper = values[name, math.ceil(position)]
        return (
            lower if lower == upper else lower + (upper - lower) * float(position % 1)
        )

    summaries = {}
    for name, buckets in zip(columns, histograms):
        null_count = int(buckets.n.sum() - non_null[name].n.sum())
        if name in positions:
            quantiles = tuple(
                interpolate_quantile(name, position) for position in positions[name]
            )
            summaries[name] = _build_summary(non_null[name], null_count, quantiles)
        else:
            summaries[name] = NumericSummary(
                0, null_count, (None,) * len(probabilities)
            )
    return summaries


def _build_summary(
    buckets: pd.DataFrame, null_count: int, quantiles: tuple[float, ...]
) -> NumericSummary:
    with np.errstate(all="ignore"):
        mean = np.average(buckets.centre, weights=buckets.n)
        variance = np.average(
            buckets.spread + (buckets.centre - mean) ** 2, weights=buckets.n
        )
    stats = map(float, (buckets.low.min(), buckets.high.max(), mean, variance))
    return NumericSummary(int(buckets.n.sum()), null_count, quantiles, *stats)


def _compute_histograms(
    df: DataFrame,
    value_exprs: list[str],
    bucket_exprs: list[str],
    counted: str = "TRUE",
) -> list[pd.DataFrame]:
    """Return one histogram per value expression, with buckets in ascending order.

    ``bucket_exprs`` may reference ``number``, the index of the value expression.
    """
    if not value_exprs:
        return []
    buckets_df = aggregate(
        df.selectExpr(f"posexplode({array_of(value_exprs)}) AS (number, value)").where(
            counted
        ),
        ["number", *bucket_exprs],
        "count(*) AS n",
        "min(value) AS low",
        "max(value) AS high",
        "avg(value) AS centre",
        "var_pop(value) AS spread",
    )
    sorted_buckets = buckets_df.toArrow().to_pandas().sort_values("low")
    return [
        sorted_buckets[sorted_buckets.number == index]
        for index in range(len(value_exprs))
    ]


def _find_values_at_ranks(
    df: DataFrame,
    histograms: dict[str, pd.DataFrame],
    target_ranks: set[tuple[str, int]],
) -> dict[tuple[str, int], float]:
    """Return the value at each requested (column, zero-based rank)."""
    values = {}
    searches = {(name, rank): (histograms[name], rank) for name, rank in target_ranks}
    while searches:
        unresolved = {}
        for (name, rank), (buckets, local_rank) in searches.items():
            is_before = buckets.n.cumsum() <= local_rank
            bucket, offset = (
                buckets[~is_before].iloc[0],
                local_rank - buckets.n[is_before].sum(),
            )
            if bucket.low == bucket.high or offset in (0, bucket.n - 1):
                values[name, rank] = float(bucket.high if offset else bucket.low)
            else:
                unresolved[name, rank] = (
                    name,
                    float(bucket.low),
                    float(bucket.high),
                ), offset
        ranges = sorted({bounds for bounds, _ in unresolved.values()})
        refined = dict(zip(ranges, _refine_histograms(df, ranges)))
        searches = {
            key: (refined[bounds], offset)
            for key, (bounds, offset) in unresolved.items()
        }
    return values


def _refine_histograms(
    df: DataFrame, ranges: list[tuple[str, float, float]]
) -> list[pd.DataFrame]:
    """Compute an equal-width histogram for each (column, low, high) range."""
    value_exprs = [
        f"IF({quote(name)} BETWEEN {literal(low)} AND {literal(high)}, double({quote(name)}), NULL)"
        for name, low, high in ranges
    ]
    lows = double_array_literal(low for _, low, _ in ranges)
    widths = double_array_literal(high - low for _, low, high in ranges)
    bucket_expr = f"rint((value - {lows}[number]) / {widths}[number] * {_BUCKETS_PER_REFINEMENT}) AS cell"
    return _compute_histograms(
        df, value_exprs, [bucket_expr], counted="value IS NOT NULL"
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 2.5e-4,
) -> DataFrame:
    """Estimate quantiles of finite values in one pass, each within ``rank_error`` of its rank."""
    probs_expr = double_array_literal(probabilities)
    estimates_df = aggregate_per_column(
        nullify_non_finite(df, columns),
        columns,
        lambda col: {
            "n_values": f"count({col})",
            "estimates": f"percentile_approx({col}, {probs_expr}, {math.ceil(1 / rank_error)})",
        },
    )
    return estimates_df.selectExpr(
        "*", f"posexplode({probs_expr}) AS (number, probability)"
    ).selectExpr(
        "column_name", "probability", "n_values", "estimates[number] AS estimate"
    )
