"""Weekly feature drift in requests, measured against the training data baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from stayscore.functions.sql import quote
from stayscore.functions.values import week_start
from stayscore.operators.cleaning import clean_values, nullify_non_finite
from stayscore.operators.lookup import LookupTable
from stayscore.runtime.frames import (
    aggregate,
    compact_distinct,
    count_categories,
    melt,
    melted_column_exprs,
    aggregate_per_column,
)

_WEEK = f"{week_start('requested_at')} AS week_start"


def numeric_baseline(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's missing rate, mean and standard deviation (null if constant)."""
    return aggregate_per_column(
        nullify_non_finite(clean_values(train_df, numeric=columns), columns),
        columns,
        lambda col_expr: {
            "baseline_missing_rate": f"avg(int({col_expr} IS NULL))",
            "baseline_mean": f"avg({col_expr})",
            "baseline_deviation": f"IF(min({col_expr}) < max({col_expr}), stddev_pop({col_expr}), NULL)",
        },
    )


def category_baseline(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the relative frequency of each category per column, treating null as a category."""
    counts = count_categories(clean_values(train_df, text=columns), columns)
    return counts.withColumn(
        "_total", train_df.selectExpr("count(*)").scalar()
    ).selectExpr("column_name", "category", "n_rows / _total AS baseline_share")


def clean_requests(
    requests: DataFrame, numeric: Sequence[str] = (), categorical: Sequence[str] = ()
) -> DataFrame:
    """Return the request ID, timestamp and cleaned values of the given columns."""
    cleaned = nullify_non_finite(clean_values(requests, numeric, categorical), numeric)
    return cleaned.selectExpr(
        "request_id", "requested_at", *map(quote, [*numeric, *categorical])
    )


def weekly_sums(distinct_requests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the request count, non-null count and sum per week and numeric column."""
    return aggregate_per_column(
        distinct_requests.selectExpr("*", _WEEK),
        columns,
        lambda col_expr: {
            "n_rows": "count(*)",
            "n_values": f"count({col_expr})",
            "total": f"sum({col_expr})",
        },
        ["week_start"],
    )


def weekly_counts(distinct_requests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count requests per week, categorical column and category."""
    return count_categories(
        distinct_requests.selectExpr("*", _WEEK), columns, ["week_start"]
    )


def numeric_drift(
    requests: DataFrame, columns: Sequence[str], baseline: DataFrame
) -> DataFrame:
    """Compute the missing rate, mean and mean shift per week and column.

    The shift is measured in baseline standard deviations.
    """
    distinct_requests = clean_requests(requests, numeric=columns).distinct()
    return drift_from_sums(weekly_sums(distinct_requests, columns), baseline)


def drift_from_sums(sums: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the ``numeric_drift`` metrics from the output of ``weekly_sums``."""
    weekly_stats = sums.selectExpr(
        "*",
        "n_rows AS n_requests",
        "(n_rows - n_values) / n_rows AS missing_rate",
        "try_divide(total, n_values) AS week_mean",
    )
    # The baseline has one row per column, so it is small enough to broadcast.
    return weekly_stats.join(broadcast(baseline), "column_name").selectExpr(
        "week_start",
        "column_name",
        "n_requests",
        "missing_rate",
        "baseline_missing_rate",
        "week_mean",
        "baseline_mean",
        "try_divide(week_mean - baseline_mean, baseline_deviation) AS mean_shift",
    )


def category_drift(
    requests: DataFrame, columns: Sequence[str], baseline: DataFrame
) -> DataFrame:
    """Compute null and unseen-value counts and total variation distance per week and column."""
    distinct_requests = compact_distinct(
        clean_requests(requests, categorical=columns), columns
    )
    return drift_from_counts(
        weekly_counts(distinct_requests, columns), len(columns), baseline
    )


def drift_from_counts(
    counts: DataFrame, n_columns: int, baseline: DataFrame
) -> DataFrame:
    """Compute the ``category_drift`` metrics from ``weekly_counts`` over ``n_columns`` columns.

    Increases and decreases in category share cancel out, so total variation distance equals the
    sum of the increases. Categories absent from a week therefore need no row.
    """
    totals = aggregate(
        counts, ["week_start"], f"sum(n_rows) DIV {n_columns} AS n_requests"
    )
    join_key_expr = "struct(column_name, category) AS level"
    shares = (
        counts.join(totals, "week_start")
        .selectExpr("*", join_key_expr)
        .join(baseline.selectExpr(join_key_expr, "baseline_share"), "level", "left")
    )
    share_increase = "greatest(n_rows / n_requests - coalesce(baseline_share, 0D), 0D)"
    return aggregate(
        shares,
        ["week_start", "column_name", "n_requests"],
        "sum(IF(category IS NULL, n_rows, 0)) AS n_null",
        "sum(IF(category IS NOT NULL AND baseline_share IS NULL, n_rows, 0)) AS n_unseen",
        f"sum({share_increase}) AS distance",
        f"sum(IF(category IS NULL, {share_increase}, 0D)) AS null_rate_rise",
    )


def unseen_categories(
    requests: DataFrame, columns: Sequence[str], baseline: DataFrame
) -> DataFrame:
    """Return categories not in the baseline, with request and customer counts and date range."""
    keys = ["column_name", "category"]
    melted = melt(clean_values(requests, text=columns), columns).filter(
        "_category IS NOT NULL"
    )
    request_categories = melted.selectExpr(
        "request_id",
        "customer_id",
        "to_date(requested_at) AS day",
        *melted_column_exprs(columns),
    )
    unseen = LookupTable.of(baseline.select(keys)).join_to(
        request_categories, keys, "left_anti"
    )
    return aggregate(
        unseen,
        keys,
        "count(DISTINCT request_id) AS n_requests",
        "count(DISTINCT customer_id) AS n_customers",
        "min(day) AS first_day",
        "max(day) AS last_day",
    )
