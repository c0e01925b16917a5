"""Batch score datasets with trained models, then write and validate the predictions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayscore.functions.sql import literal
from stayscore.layout import (
    DEFAULT_THRESHOLD,
    IDENTIFIER,
    PREPROCESS_PREFIX,
    PROCESSED_PREFIX,
)
from stayscore.operators.logistic import LinearModel
from stayscore.operators.scoring import RequestScorer
from stayscore.operators.versions import serving_models
from stayscore.plans.training import Bundle
from stayscore.runtime.frames import aggregate
from stayscore.runtime.tasks import run_concurrently
from stayscore.sources.column_contract import ColumnContract
from stayscore.sources.csv_records import read_blocks
from stayscore.sources.encoded_files import (
    validate_records,
    read_csv,
    get_rejections,
    screen_records,
    write_csv,
)
from stayscore.sources.files import (
    get_latest_snapshot,
    open_files,
    read_folder,
    require_files,
)
from stayscore.sources.predictions import verify_output
from stayscore.sources.raw_exports import IDENTIFIER_HEADERS, RECORD_KEY, read_exports
from stayscore.storage.commits import resolve_current_folder, publish
from stayscore.storage.documents import exists
from stayscore.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

PREDICTIONS = "predictions"
PREDICTION_SCHEMA = "object_key string, record_no bigint, proba double, pred int"

_FILES_NAMED = 100


def get_latest_scoring_input(files: DataFrame) -> DataFrame:
    """Return the files of the latest encoded snapshot, the default scoring input."""
    return get_latest_snapshot(files, [PROCESSED_PREFIX, PREPROCESS_PREFIX], "test.csv")


def get_approved_model(versions: DataFrame, artifacts: DataFrame, group: str) -> dict:
    """Return the registry entry of a group's serving model, including its threshold."""
    models = serving_models(
        versions.filter(f"model_group = {literal(group)}"), artifacts
    )
    if models.is_empty:
        raise LookupError(f"Model group {group} has no approved version")
    return next(iter(models))


@scratch_scope()
def score_files(
    files: DataFrame,
    contract: ColumnContract,
    serving: dict,
    output: str,
    threshold: float | None = None,
    key_columns: Sequence[str] = (),
) -> DataFrame:
    """Score encoded CSV files with a version from ``get_approved_model`` and return predictions.

    Publishes the ``predictions`` CSV folder and the ``quarantine`` table only after reading the
    predictions back and verifying the row count. Rows are keyed by file and record number, or by
    ``key_columns``, two input columns that hold such a key from an upstream job.
    """
    spark = files.sparkSession
    model = LinearModel(serving["coefficients"], serving["intercept"])
    if len(model.coefficients) != len(contract.features):
        raise ValueError(
            f"Version {serving['version_id']} does not take the contract's features"
        )
    blocks = read_blocks(require_files(files, "file to score"))
    proba_expr = f"IF(reason IS NULL, {model.on_array('features')}, NULL) AS proba"
    records_df = validate_records(blocks, contract, labelled=False, carry=key_columns)
    scored_df = materialize(records_df.selectExpr("* EXCEPT (features)", proba_expr))

    upstream_key_exprs = "carried[0] AS object_key", "bigint(carried[1]) AS record_no"
    threshold_expr = literal(
        float(serving["threshold"] if threshold is None else threshold)
    )
    predictions_df = scored_df.filter("reason IS NULL").selectExpr(
        *(upstream_key_exprs if key_columns else RECORD_KEY),
        "proba",
        f"int(proba >= {threshold_expr}) AS pred",
    )
    with publish(spark, output) as folder:
        written_df, _ = run_concurrently(
            spark,
            lambda: _write_and_verify_predictions(predictions_df, folder),
            lambda: get_rejections(scored_df).write.parquet(f"{folder}/quarantine"),
        )
    version_expr = f"{literal(serving['version_id'])} AS version_id"
    return written_df.selectExpr(*RECORD_KEY, version_expr, "proba", "pred")


def _write_and_verify_predictions(predictions_df: DataFrame, folder: str) -> DataFrame:
    """Write the ``predictions`` CSV folder, verify its row count and return the written rows."""
    spark = predictions_df.sparkSession
    expected_count, _ = run_concurrently(
        spark,
        predictions_df.count,
        lambda: write_csv(predictions_df, f"{folder}/{PREDICTIONS}"),
    )
    written_df = read_scores(spark, folder)
    complete_count = written_df.selectExpr(
        f"count({', '.join(written_df.columns)})"
    ).first()[0]
    if complete_count != expected_count:
        raise OSError(
            f"Wrote {expected_count} predictions to {folder}, but read back {complete_count}"
        )
    return written_df


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest predictions that ``score_files`` or ``score_exports`` wrote to ``output``."""
    return read_csv(
        spark,
        f"{resolve_current_folder(spark, output)}/{PREDICTIONS}",
        PREDICTION_SCHEMA,
    )


def score_exports(
    files: DataFrame, model: str, output: str, threshold: float | None = None
) -> DataFrame:
    """Score labelled or unlabelled raw exports using only the saved model bundle.

    Columns absent from a file are imputed as missing values. Publishes the ``predictions`` CSV
    folder and the ``quarantine`` table, and returns the predictions with their ``customer_id``.
    """
    spark = files.sparkSession
    saved_bundle = Bundle.load(spark, model)
    # Headers come from the input data, so alias the columns to avoid name collisions.
    aliases = {
        header: f"c{i}" for i, header in enumerate(saved_bundle.preprocessing.columns)
    }
    bundle = Bundle(saved_bundle.preprocessing.renamed(aliases), saved_bundle.model)
    headers = {IDENTIFIER: IDENTIFIER_HEADERS} | {
        alias: [header] for header, alias in aliases.items()
    }
    decision_threshold = DEFAULT_THRESHOLD if threshold is None else float(threshold)
    with scratch_scope() as materialize_result, publish(spark, output) as folder:
        records_df = read_exports(files, f"{folder}/quarantine", headers)
        scored_df = materialize_result(
            bundle.score(records_df, [*RECORD_KEY, IDENTIFIER], decision_threshold)
        )
        _write_and_verify_predictions(scored_df.drop(IDENTIFIER), folder)
    return scored_df


def verify_folder(
    spark: SparkSession, output: str, prefix: str = "", ending: str = ".out"
) -> DataFrame:
    """Validate a scoring run's prediction files, falling back to the files under ``prefix``."""
    predictions_path = f"{resolve_current_folder(spark, output)}/{PREDICTIONS}"
    if exists(spark, predictions_path):
        return verify_output(
            read_folder(spark, predictions_path, keep_empty=True),
            "",
            ".csv",
            keyed=True,
        )
    return verify_output(open_files(spark, output, keep_empty=True), prefix, ending)


def reconcile(files: DataFrame, contract: ColumnContract, output: str) -> DataFrame:
    """Reconcile records with predictions for each input file of a completed ``score_files`` run.

    Revalidates the input and joins it to the written predictions. Raises if an output file is
    invalid, or if predictions are missing, duplicated or orphaned (listing the input files).
    """
    spark = files.sparkSession
    if (
        invalid_file := verify_folder(spark, output)
        .filter("file_status != 'ok' OR bad_lines > 0")
        .first()
    ):
        raise ValueError(
            f"The output file {invalid_file.object_key} breaks the output contract"
        )
    agg_exprs = "count(*) AS predictions", "sum(pred) AS flagged", "sum(proba) AS total"
    prediction_stats_df = aggregate(read_scores(spark, output), RECORD_KEY, *agg_exprs)
    file_stats_df = aggregate(
        screen_records(files, contract).join(
            prediction_stats_df, list(RECORD_KEY), "full"
        ),
        ["object_key"],
        "bool_or(lacks) AS lacks",
        "count(record_no) AS n_records",
        "count(record_no) - count_if(accepted) AS rejected",
        "coalesce(sum(predictions), 0) AS predictions",
        "coalesce(sum(flagged), 0) AS flagged",
        "sum(total) / sum(predictions) AS mean_proba",
        "bool_and(coalesce(predictions, 0) = int(accepted IS TRUE)) AS balanced",
    )
    report_df = materialize(file_stats_df)
    mismatched_df = report_df.filter("NOT balanced").orderBy("object_key")
    if mismatched_keys := [row.object_key for row in mismatched_df.take(_FILES_NAMED)]:
        raise ValueError(
            f"Predictions are lost, repeated or without a record in {mismatched_df.count()}"
            f" input file(s): {', '.join(mismatched_keys)}"
        )
    status_expr = (
        "CASE WHEN lacks THEN 'missing_features' WHEN n_records = 0 THEN 'empty'"
        " WHEN rejected > 0 THEN 'incomplete' ELSE 'complete' END AS file_status"
    )
    return report_df.selectExpr(
        "object_key", status_expr, "* EXCEPT (object_key, lacks, balanced)"
    )


def score_requests(
    requests: DataFrame, scorer: RequestScorer, output: str
) -> DataFrame:
    """Publish the ``predictions`` table, one row per request, and log how many have no model."""
    spark = requests.sparkSession
    predictions_df = scorer.score(requests, keep_unserved=True).selectExpr(
        "request_id", "customer_id", "model_group", "version_id", "proba", "pred"
    )
    with publish(spark, output) as folder:
        predictions_df.distinct().write.parquet(f"{folder}/{PREDICTIONS}")
    written_df = spark.read.schema(predictions_df.schema).parquet(
        f"{folder}/{PREDICTIONS}"
    )
    if unserved_count := written_df.filter("version_id IS NULL").count():
        log.warning(
            "%d requests name no model group with an approved version", unserved_count
        )
    return written_df
