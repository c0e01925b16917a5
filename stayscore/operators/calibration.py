"""Isotonic calibration: fit a non-decreasing mapping from a run's scores to observed churn rates.

The pool adjacent violators algorithm (PAVA) gives the same fit regardless of merge order. Score
slices are therefore pooled in parallel, and the much smaller results from adjacent slices are
merged repeatedly until one list of pools remains per run.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from stayscore.operators.as_of import join_as_of
from stayscore.operators.ordering import slice_count, range_slice_expr
from stayscore.runtime.frames import aggregate, window_clause, with_columns
from stayscore.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

CORRECTION_SCHEMA = "job_name string, start double, flat_until double, rate double, stop double, next_rate double"
_SLICE_MERGE_FACTOR = 256


def count_by_score(scored: DataFrame) -> DataFrame:
    """Count ``n_rows`` and ``positives`` per ``job_name`` and distinct ``proba``."""
    return aggregate(
        scored, ["job_name", "proba"], "count(*) AS n_rows", "sum(label) AS positives"
    )


def fit_corrections(scored: DataFrame) -> DataFrame:
    """Fit a piecewise linear calibration curve for each run, returning one row per segment.

    A segment covers scores from ``start`` up to ``stop``. It is constant at ``rate`` until
    ``flat_until``, then increases linearly to ``next_rate``.
    """
    pools = count_by_score(scored).selectExpr(
        "* EXCEPT (proba)",
        "proba AS low",
        "proba AS high",
        f"{range_slice_expr(scored, 'proba')} AS slice",
    )
    pools = _pool_by_slice(pools)
    n_slices = slice_count(scored)
    while n_slices > 1:
        pools = _pool_by_slice(
            with_columns(pools, {"slice": f"slice DIV {_SLICE_MERGE_FACTOR}"})
        )
        n_slices /= _SLICE_MERGE_FACTOR
    score_window = window_clause(["job_name"], "low")
    return pools.selectExpr(
        "job_name",
        f"IF(row_number() {score_window} = 1, double('-inf'), low) AS start",
        "high AS flat_until",
        "positives / n_rows AS rate",
        f"lead(low) {score_window} AS stop",
        f"lead(positives / n_rows) {score_window} AS next_rate",
    )


def _pool_by_slice(pools: DataFrame) -> DataFrame:
    return pools.groupBy("job_name", "slice").applyInArrow(
        _pool_adjacent_violators, pools.schema
    )


def _pool_adjacent_violators(pools: pa.Table) -> pa.Table:
    pools = pools.sort_by("low")
    merged: list[tuple[int, int, int, int]] = []
    counts = zip(
        pools["n_rows"].to_numpy().tolist(), pools["positives"].to_numpy().tolist()
    )
    for end_idx, (n_rows, positives) in enumerate(counts):
        start_idx = end_idx
        while merged and merged[-1][3] * n_rows >= positives * merged[-1][2]:
            start_idx, _, prev_n_rows, prev_positives = merged.pop()
            n_rows = n_rows + prev_n_rows
            positives = positives + prev_positives
        merged.append((start_idx, end_idx, n_rows, positives))
    start_indices, end_indices, row_counts, positive_counts = map(list, zip(*merged))
    columns = {name: pools[name].take(start_indices) for name in pools.column_names}
    columns |= {
        "high": pools["high"].take(end_indices),
        "n_rows": row_counts,
        "positives": positive_counts,
    }
    return pa.table(columns, pools.schema)


def apply_calibration(distinct_scores: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add a ``calibrated`` probability to each distinct (``job_name``, ``proba``) pair.

    The value is null for runs with no fitted correction.
    """
    matched = join_as_of(
        distinct_scores, corrections, "job_name", "proba", "start", "flat_until"
    )
    fraction = "(proba - match.flat_until) / (match.stop - match.flat_until)"
    interpolated_rate = f"least(match.rate + (match.next_rate - match.rate) * ({fraction}), match.next_rate)"
    needs_interpolation = "proba > match.flat_until AND match.stop IS NOT NULL"
    return matched.selectExpr(
        "* EXCEPT (match)",
        f"IF({needs_interpolation}, {interpolated_rate}, match.rate) AS calibrated",
    )
