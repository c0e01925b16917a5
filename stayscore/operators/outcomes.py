"""Evaluation of past predictions against the outcomes later reported by billing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stayscore.functions.metrics import confusion_matrix_aggs
from stayscore.layout import TARGET
from stayscore.operators.as_of import join_as_of
from stayscore.operators.cleaning import with_label
from stayscore.operators.curves import ROC_AUC, with_cumulative_counts
from stayscore.runtime.frames import aggregate
from stayscore.runtime.sizing import is_small
from stayscore.storage.scratch import materialize

_CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")


def labelled_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Select the outcome columns used for matching; ``label`` is null if it cannot be parsed."""
    return with_label(outcomes_df, TARGET).selectExpr(
        "outcome_id", "customer_id", "observed_at", "label"
    )


def prediction_history(scored_df: DataFrame) -> DataFrame:
    """Select the scored request columns used for matching."""
    return scored_df.selectExpr(
        "customer_id", "requested_at", "request_id", "model_group", "proba", "pred"
    )


def match_outcomes(outcomes_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Count outcomes per customer and timestamp, then as-of join the prediction as ``match``."""
    counts_df = aggregate(
        outcomes_df,
        ["customer_id", "observed_at"],
        "count_if(label = 1) AS pos",
        "count_if(label = 0) AS neg",
        "count_if(label IS NULL) AS unlabelled",
    )
    return join_as_of(
        counts_df,
        history_df,
        "customer_id",
        "observed_at",
        "requested_at",
        "request_id",
    )


def daily_confusion(outcomes_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return daily unlabelled, unmatched and confusion matrix counts for deduplicated outcomes."""
    matched_count_exprs = ("IF(match IS NULL, 0, pos)", "IF(match IS NULL, 0, neg)")
    return aggregate(
        match_outcomes(outcomes_df, history_df),
        ["to_date(observed_at) AS observed_day"],
        "sum(unlabelled) AS unlabelled",
        "sum(IF(match IS NULL, pos + neg, 0)) AS unmatched",
        *confusion_matrix_aggs("match.pred = 1", *matched_count_exprs),
    )


def monthly_quality(outcomes_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return confusion matrix counts and ROC AUC per model group and observation month."""
    valid_df = outcomes_df.filter(
        "label IS NOT NULL AND customer_id IS NOT NULL"
    ).distinct()
    counts_df = aggregate(
        match_outcomes(valid_df, history_df).filter("match IS NOT NULL"),
        [
            "match.model_group AS model_group",
            "trunc(to_date(observed_at), 'month') AS month_start",
            "match.proba AS threshold",
        ],
        "sum(pos) AS pos",
        "sum(neg) AS neg",
        f"struct({', '.join(confusion_matrix_aggs('match.pred = 1', 'pos', 'neg'))}) AS cells",
    )
    group_keys = ["model_group", "month_start"]
    confusion_aggs = (
        f"sum(cells.{column}) AS {column}" for column in _CONFUSION_COLUMNS
    )
    counts_df = counts_df if is_small(counts_df) else materialize(counts_df)
    return aggregate(
        with_cumulative_counts(counts_df, group_keys, counts_df),
        group_keys,
        *confusion_aggs,
        f"{ROC_AUC} AS roc_auc",
    )
