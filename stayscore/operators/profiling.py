"""Profiling of a cleaned table. The number of passes is independent of the number of columns."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame

from stayscore.functions.metrics import rounded_ratio
from stayscore.functions.sql import array_of, double_array_literal, literal, quote
from stayscore.operators.cleaning import nullify_non_finite, split_columns_by_type
from stayscore.operators.quantiles import describe
from stayscore.runtime.frames import (
    aggregate,
    create_local_dataframe,
    aggregate_per_column,
    union_all,
)
from stayscore.runtime.tasks import run_concurrently

# 2**14 HyperLogLog registers give a relative standard error of 0.8%.
_SKETCH_BITS = 14


def infer_column_roles(
    df: DataFrame, columns: Sequence[str], target: str
) -> dict[str, str]:
    """Return each column's role: ``target``, ``numeric`` or ``categorical``."""
    numeric, _ = split_columns_by_type(df, columns)
    roles = {name: "numeric" if name in numeric else "categorical" for name in columns}
    return {name: "target" if name == target else role for name, role in roles.items()}


def table_overview(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Return each column's type, role and non-null count, along with the table's shape."""
    metadata_exprs = {
        quote(name): {
            "column_type": literal(df.schema[name].dataType.simpleString()),
            "kind": literal(role),
        }
        for name, role in infer_column_roles(df, columns, target).items()
    }
    shape = {"n_rows": "count(*)", "n_columns": str(len(columns))}
    return aggregate_per_column(
        df,
        columns,
        lambda col: {**metadata_exprs[col], "non_null": f"count({col})", **shape},
    )


def value_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Return the count and relative frequency of each value in a column, including null."""
    counts_df = aggregate(df, [quote(column)], "count(*) AS n_rows")
    return counts_df.withColumn(
        "_total", df.selectExpr("count(*)").scalar()
    ).selectExpr(
        quote(column), "n_rows", f"{rounded_ratio('n_rows', '_total', 3)} AS share"
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row count, null count and exact distinct count.

    Columns of the same type share one scan and one shuffle, with numbers compared by value.
    """
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[df.schema[name].dataType].append(name)
    return union_all(_distinct_counts(df, names) for names in columns_by_type.values())


def _distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted_df = df.selectExpr(
        f"posexplode({array_of(map(quote, columns))}) AS (number, value)"
    )
    return aggregate(
        aggregate(unpivoted_df, ["number", "value"], "count(*) AS n"),
        [f"{array_of(map(literal, columns))}[number] AS column_name"],
        "sum(n) AS n_rows",
        "sum(IF(value IS NULL, n, 0)) AS null_count",
        "count(value) AS distinct_count",
    )


def approximate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count and estimated distinct count, shuffling only sketches.

    Values are hashed first because the HLL sketch does not support doubles and skips empty strings.
    """
    hashed_df = df.selectExpr(
        *(
            f"IF({name} IS NULL, NULL, xxhash64({name})) AS {name}"
            for name in map(quote, columns)
        )
    )
    return aggregate_per_column(
        hashed_df,
        columns,
        lambda col: {
            "non_null": f"count({col})",
            "distinct_estimate": f"hll_sketch_estimate(hll_sketch_agg({col}, {_SKETCH_BITS}))",
        },
    )


@dataclass(frozen=True)
class Outliers:
    """A column's quartiles and IQR fences (None unless finite) and the count outside the fences.

    ``outlier_count`` equals ``outside_count``, except that a column with equal quartiles,
    such as a rarely set flag, has no outliers.
    """

    n_values: int
    q1: float | None
    q3: float | None
    lower_fence: float | None
    upper_fence: float | None
    outside_count: int
    outlier_count: int


def find_outliers(
    df: DataFrame, columns: Sequence[str], iqr_factor: float = 1.5
) -> dict[str, Outliers]:
    """Count the values more than ``iqr_factor`` interquartile ranges beyond the exact quartiles."""
    summaries = describe(df, columns, [0.25, 0.75])
    bounds = {
        name: _compute_quartiles_and_fences(*summary.quantiles, iqr_factor)
        for name, summary in summaries.items()
    }
    count_exprs = [
        (
            "0L"
            if None in (lower, upper)
            else f"count_if({quote(name)} < {literal(lower)} OR {quote(name)} > {literal(upper)})"
        )
        for name, (_, _, lower, upper) in bounds.items()
    ]
    counts = aggregate(df, [], *count_exprs).first() if count_exprs else ()
    return {
        name: Outliers(
            summaries[name].count, q1, q3, lower, upper, count, 0 if q1 == q3 else count
        )
        for (name, (q1, q3, lower, upper)), count in zip(bounds.items(), counts)
    }


def _compute_quartiles_and_fences(
    q1: float | None, q3: float | None, iqr_factor: float
) -> list[float | None]:
    if q1 is None:
        return [None] * 4
    bounds = q1, q3, q1 - iqr_factor * (q3 - q1), q3 + iqr_factor * (q3 - q1)
    return [bound if math.isfinite(bound) else None for bound in bounds]


def outlier_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``find_outliers`` statistics as a DataFrame with one row per column."""
    return create_local_dataframe(
        df.sparkSession,
        [(name, *astuple(stats)) for name, stats in find_outliers(df, columns).items()],
        "column_name string, n_values bigint, q1 double, q3 double, lower_fence double,"
        " upper_fence double, outside_count bigint, outlier_count bigint",
    )


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Compute an equal-width histogram of each column's finite values, including empty bins.

    The last bin includes the maximum, and a constant column's range is padded by 0.5 on each side.
    Values are compared directly with the reported edges, so rounding cannot pick the wrong bin.
    """
    finite_df = nullify_non_finite(df, columns)
    ranges_df = aggregate_per_column(
        finite_df, columns, lambda col: {"low": f"min({col})", "high": f"max({col})"}
    )
    bin_edges = {
        name: _compute_bin_edges(low, high, bins)
        for name, low, high in ranges_df.collect()
        if low is not None
    }
    unpivot_expr = (
        f"posexplode({array_of(map(quote, bin_edges), 'DOUBLE')}) AS (number, value)"
    )
    non_null_df = finite_df.selectExpr(unpivot_expr).filter("value IS NOT NULL")
    binned_df = non_null_df.selectExpr(
        "number", *_build_bin_search_exprs(list(bin_edges.values()), bins)
    )
    count_rows = aggregate(binned_df, ["number", "bin_no"], "count(*)").collect()
    counts = {(col_index, bin_no): count for col_index, bin_no, count in count_rows}
    return create_local_dataframe(
        df.sparkSession,
        [
            (
                name,
                bin_no,
                edges[bin_no],
                edges[bin_no + 1],
                counts.get((col_index, bin_no), 0),
            )
            for col_index, (name, edges) in enumerate(bin_edges.items())
            for bin_no in range(bins)
        ],
        "column_name string, bin_no int, lower_edge double, upper_edge double, n_values bigint",
    )


def _compute_bin_edges(low: float, high: float, bins: int) -> list[float]:
    if low == high:
        low, high = low - 0.5, high + 0.5
    return [low + bin_no * ((high - low) / bins) for bin_no in range(bins)] + [high]


def _build_bin_search_exprs(bin_edges: list[list[float]], bins: int) -> list[str]:
    """Build SQL that finds ``bin_no`` by binary search for ``value`` in column ``number``'s edges."""
    bits = bins.bit_length()
    padding = [math.inf] * (2**bits - bins)
    flat_edges = double_array_literal(
        edge for edges in bin_edges for edge in edges[:bins] + padding
    )
    exprs, index_expr = [], "0"
    for bit in reversed(range(bits)):
        edge = f"get({flat_edges}, number * {2**bits} + {index_expr} + {2**bit})"
        exprs.append(f"{index_expr} + IF(value >= {edge}, {2**bit}, 0) AS found{bit}")
        index_expr = f"found{bit}"
    return [*exprs, f"{index_expr} AS bin_no"]


@dataclass(frozen=True)
class ColumnProfile:
    """Column statistics used to compare two runs."""

    column_name: str
    kind: str
    n_rows: int
    null_count: int
    distinct_count: int
    outlier_count: int | None


def profile_columns(
    df: DataFrame, columns: Sequence[str], target: str
) -> list[ColumnProfile]:
    """Compute null and exact distinct counts per column, plus outlier counts for numeric ones."""
    roles = infer_column_roles(df, columns, target)
    counts_by_column, outliers = run_concurrently(
        df.sparkSession,
        lambda: {
            name: counts for name, *counts in distinct_counts(df, columns).collect()
        },
        lambda: find_outliers(
            df, [name for name in columns if roles[name] == "numeric"]
        ),
    )
    return [
        ColumnProfile(
            name,
            roles[name],
            *counts_by_column.get(name, (0, 0, 0)),
            outliers[name].outlier_count if name in outliers else None,
        )
        for name in columns
    ]
