"""Streaming job for the churn outcomes reported by billing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stayscore.operators.lookup import LookupTable
from stayscore.operators.outcomes import (
    daily_confusion,
    labelled_outcomes,
    prediction_history,
)
from stayscore.runtime.frames import sum_by_key
from stayscore.storage.scratch import materialize
from stayscore.streaming.delivery import StreamJob, deduplicate_events


def maintain_daily_confusion(
    outcomes_df: DataFrame, scored_df: DataFrame, job: StreamJob
) -> DataFrame:
    """Maintain a daily confusion matrix of outcomes against predictions as of observation time.

    The prediction history is computed once. Each micro-batch is materialized because it is read
    more than once, and is joined only to its own customers' predictions. The customer IDs are
    broadcast or, if there are too many, joined with salting on hot keys.
    """
    history_df = materialize(prediction_history(scored_df))

    def compute_confusion(batch_df: DataFrame) -> DataFrame:
        staged_df = materialize(batch_df)
        lookup = LookupTable.of(staged_df.select("customer_id").dropna().distinct())
        return daily_confusion(
            staged_df, lookup.join_to(history_df, ["customer_id"], "left_semi")
        )

    return job.maintain(
        "daily_confusion",
        deduplicate_events(labelled_outcomes(outcomes_df), "outcome_id"),
        changes=compute_confusion,
        combine=lambda df: sum_by_key(df, ["observed_day"]),
    )
