"""Measures of association between feature columns and the target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayscore.functions.sql import quote
from stayscore.operators.cleaning import nullify_non_finite
from stayscore.runtime.frames import (
    aggregate,
    count_categories,
    window_clause,
    aggregate_per_column,
    with_row_number,
)

# Mutual information below this value is floating-point error from the logarithms.
_INFORMATION_NOISE = 1e-13


def rate_by_category(
    df: DataFrame, columns: Sequence[str], top_n: int = 12
) -> DataFrame:
    """Return each column's ``top_n`` non-null categories by churn rate (percent with ``label`` 1)."""
    counts = count_categories(df, columns, churned="sum(label)").filter(
        "category IS NOT NULL"
    )
    rank_expr = f"row_number() {window_clause(['column_name'], 'churned / n_rows DESC, category')} AS place"
    rates = counts.selectExpr("*", "100 * churned / n_rows AS churn_percent", rank_expr)
    return rates.filter(f"place <= {top_n:d}")


def target_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r between each column's finite values and ``label``.

    Columns are ranked by signed correlation, descending. Constant columns are detected with min
    and max, because rounding can leave a variance merged across partitions slightly above zero.
    """

    def build_aggs(col_expr: str) -> dict[str, str]:
        label_expr = f"IF({col_expr} IS NULL, NULL, label)"
        has_variance = f"min({col_expr}) < max({col_expr}) AND min({label_expr}) < max({label_expr})"
        corr_expr = f"try_divide(covar_pop({col_expr}, label), stddev_pop({col_expr}) * stddev_pop({label_expr}))"
        return {
            "n_pairs": f"count({col_expr})",
            "correlation": f"IF({has_variance}, {corr_expr}, NULL)",
        }

    correlations = aggregate_per_column(
        nullify_non_finite(df.filter("label IS NOT NULL"), columns), columns, build_aggs
    )
    return with_row_number(
        correlations, "correlation IS NULL", "-correlation", "column_name"
    )


def mutual_information(
    df: DataFrame, columns: Sequence[str], target_col: str
) -> DataFrame:
    """Compute each column's mutual information with the target, in nats.

    Null counts as a category in both the column and the target. The result is calculated as
    H(column) + H(target) - H(column, target) from a cube of the joint counts, so high-cardinality
    columns need no window or join. Terms are summed as decimals, which makes the sum
    order-independent and preserves exact ties.
    """
    with_outcome = df.selectExpr("*", f"{quote(target_col)} AS _outcome")
    joint_counts = count_categories(with_outcome, columns, ["_outcome"])
    grouping_sets = [["category", "_outcome"], ["category"], ["_outcome"], []]
    cube = joint_counts.groupingSets(
        [["column_name", *keys] for keys in grouping_sets],
        "column_name",
        "category",
        "_outcome",
    ).agg(
        expr("sum(n_rows) AS n"),
        expr("grouping(category) = 1 AS any_category"),
        expr("grouping(_outcome) = 1 AS any_outcome"),
    )
    entropy_term = (
        "CAST(IF(any_category = any_outcome, n, -n) * ln(n) AS DECIMAL(36, 18))"
    )
    mutual_info_expr = f"double(sum({entropy_term})) / max(n)"
    mutual_info_df = aggregate(
        cube,
        ["column_name"],
        "count_if(any_outcome AND NOT any_category) AS n_levels",
        f"IF({mutual_info_expr} < {_INFORMATION_NOISE}, 0D, {mutual_info_expr}) AS mutual_info",
    )
    return with_row_number(mutual_info_df, "-mutual_info", "column_name")
