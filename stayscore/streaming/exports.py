"""Streaming ingestion of raw exports into the cleaned customer table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from stayscore.functions.sql import literal, full_match
from stayscore.functions.values import INTEGER, parse_number, strip
from stayscore.layout import CATEGORICAL, DATA_COLUMNS, IDENTIFIER, TARGET
from stayscore.operators.cleaning import clean_values, has_any_value, with_label
from stayscore.runtime.frames import aggregate, with_columns
from stayscore.runtime.tasks import run_concurrently
from stayscore.sources import raw_exports
from stayscore.sources.csv_records import read_blocks
from stayscore.sources.files import ends_in, read_batch_files
from stayscore.storage.tables import StoredTable
from stayscore.streaming.delivery import StreamJob, add_batch, create_empty_batch

_IS_STORED_EXPR = (
    f"(NOT overlong AND ({has_any_value(DATA_COLUMNS)} OR size(extras) > 0))"
)
_CAST_EXPRS = {
    name: f"IF({full_match(name, INTEGER)}, try_cast({name} AS BIGINT), NULL)"
    for name in ("senior_citizen", "tenure")
} | {"monthly_charges": parse_number("monthly_charges")}


def ingest_exports(files_df: DataFrame, job: StreamJob) -> DataFrame:
    """Ingest each uploaded export exactly once and return the ``load_log``, one row per file.

    Cleaned records are appended to ``customers``, and records with extra fields to ``quarantine``.
    Unrecognized columns go to the ``extras`` map to allow for schema drift. Values that fail a
    numeric cast are also preserved there, except in ``total_charges``, where they count as missing.
    """
    spark = files_df.sparkSession

    def append_to_table(table_name: str, df: DataFrame, batch_id: int) -> None:
        add_batch(StoredTable(spark, f"{job.root}/{table_name}"), df, batch_id)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = _clean_records(batch_df).persist()
        outputs = {
            "customers": raw_exports.filter_valid_records(
                records_df.filter(_IS_STORED_EXPR)
            ),
            "quarantine": records_df.filter("overlong").select(
                *raw_exports.RECORD_KEY, "record"
            ),
            "load_log": _build_load_log(records_df),
        }
        try:
            run_concurrently(
                spark,
                *(
                    partial(append_to_table, *output, batch_id)
                    for output in outputs.items()
                ),
            )
        finally:
            records_df.unpersist()

    job.run(
        spark,
        files_df.filter(ends_in(raw_exports.EXPORT_ENDINGS)).writeStream.foreachBatch(
            load_batch
        ),
    )
    log = StoredTable(spark, f"{job.root}/load_log")
    return (
        log.read()
        if log.exists
        else _build_load_log(_clean_records(create_empty_batch(files_df)))
    )


def _clean_records(files_df: DataFrame) -> DataFrame:
    aligned_df = raw_exports.align_records(
        read_blocks(read_batch_files(files_df))
    ).drop(IDENTIFIER)
    cleaned_df = clean_values(
        aligned_df, ["total_charges"], [*_CAST_EXPRS, *CATEGORICAL, TARGET]
    )
    failed_cast_entries = ", ".join(
        f"{literal(raw_exports.DEFAULT_HEADER_ALIASES[name][0])}, IF({expr} IS NULL, {name}, NULL)"
        for name, expr in _CAST_EXPRS.items()
    )
    extras_expr = (
        f"map_concat(transform_values(extras, (name, value) -> {strip('value')}),"
        f" map_filter(map({failed_cast_entries}), (name, value) -> value IS NOT NULL))"
    )
    return with_columns(
        with_label(cleaned_df, TARGET), {**_CAST_EXPRS, "extras": extras_expr}
    )


def _build_load_log(records_df: DataFrame) -> DataFrame:
    return aggregate(
        records_df.selectExpr("*", f"{_IS_STORED_EXPR} AS is_stored"),
        ["object_key"],
        "count(record_no) AS n_records",
        "count_if(overlong) AS quarantined",
        "count_if(NOT overlong AND NOT is_stored) AS dropped_empty",
        "count_if(is_stored) AS stored",
        "count_if(is_stored AND label IS NOT NULL) AS labelled",
        "count_if(is_stored AND label = 1) AS positives",
    )
