"""Score rows with registered models, joining each row to its model on ``model_group``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayscore.functions.metrics import dot, sigmoid
from stayscore.functions.sql import quote
from stayscore.operators.cleaning import all_finite
from stayscore.operators.curves import evaluate
from stayscore.operators.lookup import LookupTable
from stayscore.operators.saved_encoding import SavedEncoding
from stayscore.runtime.frames import (
    aggregate,
    with_codegen_barrier,
    window_clause,
    require_columns,
)

PREDICTION_EXPR = "int(proba >= threshold) AS pred"


def probability(features: Sequence[str], model_struct: str = "") -> str:
    """Build the probability expression from a joined model's top-level columns or struct fields."""
    prefix = f"{model_struct}." if model_struct else ""
    weighted_sum = dot(f"{prefix}coefficients", list(map(quote, features)))
    return sigmoid(f"{prefix}intercept + {weighted_sum}")


def score_encoded(
    df: DataFrame, features: Sequence[str], models: LookupTable
) -> DataFrame:
    """Append the model columns, ``proba``, ``pred`` and an ``outcome`` explaining null scores."""
    require_columns(df, features)
    outcome_expr = (
        "CASE WHEN version_id IS NULL THEN 'no_model'"
        f" WHEN {all_finite(features)} THEN 'scored' ELSE 'bad_features' END AS outcome"
    )
    proba_expr = f"IF(outcome = 'scored', {probability(features)}, NULL) AS proba"
    joined_df = models.join_to(df, ["model_group"], "left")
    return joined_df.selectExpr("*", outcome_expr, proba_expr, PREDICTION_EXPR)


@dataclass(frozen=True)
class RequestScorer:
    """Cleans, encodes and scores raw requests, in batch or streaming mode, without a shuffle.

    Duplicate requests get identical results, so callers deduplicate afterwards on fewer columns.
    """

    encoding: SavedEncoding
    models: LookupTable

    def score(self, requests_df: DataFrame, keep_unserved: bool = False) -> DataFrame:
        """Append the model columns, ``proba`` and ``pred``.

        With ``keep_unserved``, requests that match no model are kept with nulls in these columns.
        """
        return self._apply(requests_df, "left" if keep_unserved else "inner", "TRUE")

    def score_as_of(self, requests_df: DataFrame) -> DataFrame:
        """Score each request using a point-in-time join against ``approved_periods``."""
        in_period = (
            "created_at <= requested_at AND (replaced_at <= requested_at) IS NOT TRUE"
        )
        return self._apply(requests_df, "left", in_period)

    def _apply(self, requests_df: DataFrame, how: str, condition: str) -> DataFrame:
        encoded_df = with_codegen_barrier(self.encoding.encode(requests_df))
        joined_df = self.models.join_to(encoded_df, ["model_group"], how, condition)
        return joined_df.selectExpr(
            "*", f"{probability(self.encoding.names)} AS proba", PREDICTION_EXPR
        )


def compare_versions(
    requests_df: DataFrame, scorer: RequestScorer, pending: LookupTable
) -> DataFrame:
    """Compare the scores and predictions of the serving and pending versions per model group."""
    features = scorer.encoding.names
    serving_df = scorer.score(requests_df).selectExpr(
        "request_id",
        "model_group",
        *map(quote, features),
        "version_id AS serving_version_id",
        "proba AS old",
        "pred = 1 AS was_flagged",
    )
    comparison_df = pending.join_to(
        with_codegen_barrier(serving_df), ["model_group"]
    ).selectExpr(
        "request_id",
        "model_group",
        "serving_version_id",
        "version_id AS pending_version_id",
        "old",
        f"{probability(features)} AS new",
        "was_flagged",
        "new >= threshold AS is_flagged",
    )
    return aggregate(
        comparison_df.distinct(),
        ["model_group", "serving_version_id", "pending_version_id"],
        "count(*) AS n_requests",
        "count_if(was_flagged AND is_flagged) AS both_flagged",
        "count_if(was_flagged AND NOT is_flagged) AS only_serving",
        "count_if(is_flagged AND NOT was_flagged) AS only_pending",
        "avg(abs(new - old)) AS mean_abs_change",
        "max(abs(new - old)) AS max_abs_change",
    )


def version_leaderboard(
    test_df: DataFrame, features: Sequence[str], versions_df: DataFrame
) -> DataFrame:
    """Return each version's ROC AUC, average precision and rank on its model group's test rows."""
    models = LookupTable.of(versions_df)
    scored_df = models.join_to(test_df, ["model_group"]).selectExpr(
        "version_id", "label", f"{probability(features)} AS proba"
    )
    rank_window = window_clause(
        ["model_group"], "roc_auc DESC NULLS LAST, version_no DESC"
    )
    return models.table.join(
        evaluate(scored_df, ["version_id"]), "version_id", "left"
    ).selectExpr(
        "version_id",
        "model_group",
        "approval_status",
        "coalesce(n_rows, 0) AS n_rows",
        "roc_auc",
        "pr_auc",
        f"row_number() {rank_window} AS place",
    )
