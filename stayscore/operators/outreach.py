"""Retention outreach lists and revenue-at-risk summaries built from scored requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayscore.functions.sql import quote
from stayscore.functions.values import finite_or_null
from stayscore.operators.cleaning import clean_values
from stayscore.runtime.frames import aggregate, max_row_by_key, window_clause


def get_latest_requests(scored_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return each customer's latest scored request. Map-side aggregation limits shuffle skew."""
    columns = [
        "customer_id",
        "requested_at",
        "request_id",
        "proba",
        "pred",
        *map(quote, keep_cols),
    ]
    valid_df = scored_df.filter("customer_id IS NOT NULL").selectExpr(*columns)
    return max_row_by_key(valid_df, ["customer_id"], "requested_at", "request_id")


def retention_list(scored_df: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` currently flagged customers per model group by churn probability."""
    flagged_df = get_latest_requests(scored_df, ["model_group"]).filter("pred = 1")
    rank_expr = f"row_number() {window_clause(['model_group'], 'proba DESC, customer_id')} AS place"
    ranked_df = flagged_df.selectExpr(
        "model_group", rank_expr, "customer_id", "request_id", "proba"
    )
    return ranked_df.filter(f"place <= {top_n:d}")


def risk_by_segment(
    scored_df: DataFrame, segment_cols: Sequence[str], charge_col: str
) -> DataFrame:
    """Return total and flagged customer counts, expected churn and charges at risk per segment."""
    return aggregate(
        clean_values(
            get_latest_requests(scored_df, [*segment_cols, charge_col]),
            [charge_col],
            segment_cols,
        ),
        map(quote, segment_cols),
        "count(*) AS customers",
        "sum(pred) AS flagged",
        "sum(proba) AS expected_leavers",
        f"sum(proba * coalesce({finite_or_null(quote(charge_col))}, 0D)) AS charges_at_risk",
    )
