"""Maintain a table of each customer's current churn risk, updated incrementally from requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscore.runtime.frames import aggregate
from stayscore.storage.ledger import LedgerTable, PeriodSpec

_ARRIVAL_MONTHS = PeriodSpec("request_id", "received_at", "month")
_PREDICTION_COLUMNS = ("request_id", "model_group", "proba", "pred")


def _to_risk_updates(requests: DataFrame) -> DataFrame:
    latest_expr = f"struct(requested_at, {', '.join(_PREDICTION_COLUMNS)}) AS latest"
    return requests.selectExpr("customer_id", latest_expr, "1L AS n_requests")


def _aggregate_by_customer(rows: DataFrame) -> DataFrame:
    agg_exprs = "max(latest) AS latest", "sum(n_requests) AS n_requests"
    return aggregate(rows, ["customer_id"], *agg_exprs)


class CustomerRisk:
    """A table of each customer's latest scored request and scored request count."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._table = LedgerTable(
            spark, location, _ARRIVAL_MONTHS, _aggregate_by_customer
        )

    def merge(self, scored_df: DataFrame) -> None:
        """Merge scored requests in one atomic batch per calendar month of ``received_at``.

        Requests are deduplicated by ID, so batches may overlap, repeat or arrive out of order.
        """
        requests_df = scored_df.filter("customer_id IS NOT NULL").select(
            "customer_id", "received_at", "requested_at", *_PREDICTION_COLUMNS
        )
        self._table.absorb(requests_df, _to_risk_updates, period_by_period=True)

    def read(self) -> DataFrame:
        """Return one row per customer with the latest prediction and the request count."""
        latest_columns = (f"latest.{name}" for name in _PREDICTION_COLUMNS)
        return self._table.read().selectExpr(
            "customer_id", *latest_columns, "n_requests"
        )
