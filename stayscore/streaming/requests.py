"""Streaming jobs for scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stayscore.functions.sql import quote
from stayscore.operators.saved_encoding import SavedEncoding
from stayscore.operators.scoring import RequestScorer
from stayscore.runtime.frames import aggregate, aggregate_per_column, sum_by_key
from stayscore.streaming.delivery import StreamJob, deduplicate_events

_REQUEST_DAY_EXPR = "to_date(requested_at) AS request_day"
_IS_LATE_EXPR = "received_at - requested_at > INTERVAL 24 HOURS"


def write_predictions(
    requests_df: DataFrame, scorer: RequestScorer, job: StreamJob
) -> DataFrame:
    """Append each request's prediction to ``predictions`` exactly once and return all scored rows.

    Requests without a model are written to the ``status=quarantined`` partition of the same table,
    so a single file sink commit covers both scored and quarantined rows.
    """
    spark = requests_df.sparkSession
    path = f"{job.root}/predictions"
    scored_df = scorer.score(requests_df, keep_unserved=True).selectExpr(
        "request_id",
        _REQUEST_DAY_EXPR,
        "customer_id",
        "model_group",
        "version_id",
        "proba",
        "pred",
    )
    output_df = deduplicate_events(scored_df, "request_id").selectExpr(
        "*", "IF(version_id IS NULL, 'quarantined', 'scored') AS status"
    )
    writer = (
        output_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", path)
    )
    job.run(spark, writer)
    predictions_df = spark.read.schema(output_df.schema).parquet(path)
    return predictions_df.filter("status = 'scored'").drop("status", "model_group")


def maintain_daily_risk(
    requests_df: DataFrame, scorer: RequestScorer, job: StreamJob
) -> DataFrame:
    """Maintain request counts and the mean score per day and model group.

    Late-arriving requests are counted under their event date.
    """
    metrics_df = scorer.score(requests_df).selectExpr(
        "request_id",
        _REQUEST_DAY_EXPR,
        "model_group",
        "1 AS n_requests",
        "pred AS flagged",
        f"int({_IS_LATE_EXPR}) AS late_requests",
        "proba AS total_proba",
    )
    daily_df = job.maintain(
        "daily_risk",
        deduplicate_events(metrics_df, "request_id"),
        changes=lambda batch_df: batch_df.drop("request_id"),
        combine=lambda df: sum_by_key(df, ["request_day", "model_group"]),
    )
    return daily_df.selectExpr(
        "* EXCEPT (total_proba)", "total_proba / n_requests AS mean_proba"
    )


def maintain_first_alerts(
    requests_df: DataFrame, scorer: RequestScorer, job: StreamJob
) -> DataFrame:
    """Maintain one alert per flagged customer, backdating it if an earlier request arrives late."""
    flagged_df = scorer.score(requests_df).filter(
        "customer_id IS NOT NULL AND pred = 1"
    )
    events_df = flagged_df.selectExpr(
        "request_id", "requested_at", "customer_id", "proba"
    )
    alerts_df = job.maintain(
        "alerts",
        deduplicate_events(events_df, "request_id"),
        changes=lambda batch_df: batch_df.selectExpr(
            "customer_id",
            "struct(requested_at, request_id) AS first",
            "1L AS times_flagged",
            "proba AS max_proba",
        ),
        combine=lambda df: aggregate(
            df,
            ["customer_id"],
            "min(first) AS first",
            "sum(times_flagged) AS times_flagged",
            "max(max_proba) AS max_proba",
        ),
    )
    return alerts_df.selectExpr(
        "customer_id",
        "first.request_id AS first_request_id",
        "to_date(first.requested_at) AS first_day",
        "times_flagged",
        "max_proba",
    )


def maintain_input_quality(
    requests_df: DataFrame, encoding: SavedEncoding, job: StreamJob
) -> DataFrame:
    """Maintain daily per-column counts of missing values and values unseen by the saved encoding."""
    check_exprs = (
        f"{encoding.is_known(name)} AS {quote(name)}" for name in encoding.sources
    )
    events_df = encoding.clean(requests_df).selectExpr(
        "request_id", _REQUEST_DAY_EXPR, *check_exprs
    )

    def build_count_exprs(is_known: str) -> dict[str, str]:
        return {
            "n_requests": "count(*)",
            "n_missing": f"count_if({is_known} IS NULL)",
            "n_unseen": f"count_if(NOT {is_known})",
        }

    def aggregate_by_day(batch_df: DataFrame) -> DataFrame:
        df = aggregate_per_column(
            batch_df, encoding.sources, build_count_exprs, ["request_day"]
        )
        return df.withColumnRenamed("column_name", "source_column")

    return job.maintain(
        "input_quality",
        deduplicate_events(events_df, "request_id"),
        changes=aggregate_by_day,
        combine=lambda df: sum_by_key(df, ["request_day", "source_column"]),
    )
