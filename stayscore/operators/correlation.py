"""Pairwise column correlations, each computed over the rows where both values are finite."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayscore.functions.sql import array_of, literal, quote
from stayscore.runtime.frames import aggregate, window_clause
from stayscore.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_PER_COLUMN_STATS = ("mean", "spread", "low", "high")
_MOMENT_SCHEMA = "a bigint, b bigint, n double, joint double, " + ", ".join(
    f"{stat}_{side} double" for stat in _PER_COLUMN_STATS for side in "ab"
)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for each pair of columns, or null if either column is constant.

    Runs in a single pass. Each task computes pairwise moments with matrix products, which is much
    cheaper than hundreds of separate aggregates. Spark then merges the partial moments around
    the global means.
    """
    numeric_df = df.selectExpr(
        *(f"double({quote(name)}) AS {quote(name)}" for name in columns)
    )
    pair_window = window_clause(["a", "b"])
    moments = numeric_df.mapInArrow(_pair_moments, _MOMENT_SCHEMA).selectExpr(
        "*",
        *(
            f"mean_{side} - try_divide(sum(n * mean_{side}) {pair_window}, sum(n) {pair_window}) AS offset_{side}"
            for side in "ab"
        ),
    )
    denominator = " * ".join(
        f"sqrt(sum(spread_{side} + n * pow(offset_{side}, 2)))" for side in "ab"
    )
    corr_expr = f"try_divide(sum(joint + n * offset_a * offset_b), {denominator})"
    names_array = array_of(map(literal, columns))
    correlations = aggregate(
        moments,
        ["a", "b"],
        "bigint(sum(n)) AS n_pairs",
        f"IF(min(low_a) < max(high_a) AND min(low_b) < max(high_b), {corr_expr}, NULL) AS correlation",
    )
    return correlations.selectExpr(
        f"{names_array}[int(a)] AS feature_a",
        f"{names_array}[int(b)] AS feature_b",
        "n_pairs",
        "correlation",
    )


class _PairMomentAccumulator:
    """Running statistics where entry [a, b] covers column a over rows where a and b are finite."""

    def __init__(self, first_batch: np.ndarray) -> None:
        n_columns = first_batch.shape[1]
        # Centre on the first batch's median to avoid catastrophic cancellation with large values.
        self.centre = np.ma.median(np.ma.masked_invalid(first_batch), axis=0).filled(
            0.0
        )
        self.n, self.total, self.squares, self.products = np.zeros(
            (4, n_columns, n_columns)
        )
        self.low = np.full((n_columns, n_columns), np.inf)
        self.high = np.full((n_columns, n_columns), -np.inf)

    def add(self, values: np.ndarray) -> None:
        finite_mask = np.isfinite(values)
        indicators = finite_mask.astype(float)
        centred = np.where(finite_mask, values - self.centre, 0.0)
        self.n += indicators.T @ indicators
        self.total += centred.T @ indicators
        self.squares += (centred * centred).T @ indicators
        self.products += centred.T @ centred

        complete_mask = finite_mask.all(axis=1)
        self._extend(slice(None), values[complete_mask])
        incomplete_rows = np.where(finite_mask, values, np.nan)[~complete_mask]
        for col_idx, row_mask in enumerate(finite_mask[~complete_mask].T):
            self._extend(slice(col_idx, col_idx + 1), incomplete_rows[row_mask])

    def _extend(self, col_slice: slice, values: np.ndarray) -> None:
        batch_min = np.fmin.reduce(values, axis=0, initial=np.inf)
        batch_max = np.fmax.reduce(values, axis=0, initial=-np.inf)
        self.low[:, col_slice] = np.minimum(self.low[:, col_slice], batch_min[:, None])
        self.high[:, col_slice] = np.maximum(
            self.high[:, col_slice], batch_max[:, None]
        )

    def moments(self) -> pa.RecordBatch:
        a, b = np.triu_indices(len(self.n), 1)
        offset = self.total / np.maximum(self.n, 1)
        mean = offset + self.centre[:, None]
        sum_sq_deviations = self.squares - self.total * offset
        comoment = self.products - self.total * offset.T
        columns = {"a": a, "b": b, "n": self.n[a, b], "joint": comoment[a, b]}
        for stat, matrix in zip(
            _PER_COLUMN_STATS, (mean, sum_sq_deviations, self.low, self.high)
        ):
            columns[f"{stat}_a"], columns[f"{stat}_b"] = matrix[a, b], matrix[b, a]
        return pa.RecordBatch.from_pydict(columns)


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    accumulator = None
    for batch in batches:
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        accumulator = accumulator or _PairMomentAccumulator(values)
        accumulator.add(values)
    if accumulator:
        yield accumulator.moments()
