"""Queries that read, validate and write CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscore.layout import BATCH_PREFIX
from stayscore.plans.batch_scoring import get_latest_scoring_input, verify_folder
from stayscore.plans.preprocess import export_matrix
from stayscore.queries.inputs import load_saved_artifacts
from stayscore.sources import encoded_files, predictions, raw_exports
from stayscore.sources.csv_records import read_blocks
from stayscore.sources.files import ends_in
from stayscore.sources.tables import STORED_FEATURES, read_table
from stayscore.storage.scratch import new_scratch_path


def read_raw_files(
    spark: SparkSession, warehouse: str, quarantine: str | None = None
) -> DataFrame:
    """Read all raw exports as string columns aligned by header; other columns go to ``extras``."""
    records_df = raw_exports.read_exports(
        read_table(spark, warehouse, "raw_files"),
        quarantine or new_scratch_path(spark, "quarantine"),
    )
    extras_expr = "sort_array(transform(map_entries(extras), extra -> extra.key || '=' || extra.value))"
    return records_df.selectExpr("* EXCEPT (extras)", f"{extras_expr} AS extras")


def audit_raw_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report each upload's encoding, header and record counts to diagnose load failures."""
    return raw_exports.audit_exports(read_table(spark, warehouse, "raw_files"))


def infer_column_types(spark: SparkSession, warehouse: str) -> DataFrame:
    """Infer the data type and kind of each export column across all files."""
    files_df = read_table(spark, warehouse, "raw_files").filter(
        ends_in(raw_exports.EXPORT_ENDINGS)
    )
    return raw_exports.infer_types(read_blocks(files_df))


def read_feature_splits(
    spark: SparkSession,
    warehouse: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read the encoded split files as typed rows, quarantining column contract violations."""
    files_df = read_table(spark, warehouse, "processed_files")
    contract = load_saved_artifacts(spark, warehouse).contract
    splits = encoded_files.read_splits(files_df, contract, strict=strict)
    splits.rejected.write.parquet(quarantine or new_scratch_path(spark, "quarantine"))
    return splits.rows


def check_feature_contract(spark: SparkSession, warehouse: str) -> DataFrame:
    """Check whether each encoded CSV file can be scored and report any contract violations."""
    files_df = read_table(spark, warehouse, "processed_files").filter(ends_in([".csv"]))
    return encoded_files.check_files(
        files_df, load_saved_artifacts(spark, warehouse).required_contract()
    )


def write_feature_splits(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Export the feature matrix as one CSV folder per split, and return the rows read back."""
    features_df = read_table(spark, warehouse, "feature_rows")
    return export_matrix(
        features_df, STORED_FEATURES, output or new_scratch_path(spark, "splits")
    )


def newest_snapshot(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the latest batch scoring input files with their modification times and sizes."""
    files_df = get_latest_scoring_input(read_table(spark, warehouse, "processed_files"))
    return files_df.selectExpr(
        "object_key", "modified_at", "bigint(length(body)) AS size_bytes"
    )


def verify_predictions_job(
    spark: SparkSession,
    warehouse: str,
    folder: str = BATCH_PREFIX,
    output: str | None = None,
) -> DataFrame:
    """Report status and line counts for each batch output file in a folder or scoring run."""
    if output:
        return verify_folder(spark, output)
    return predictions.verify_output(
        read_table(spark, warehouse, "processed_files"), folder
    )


def read_predictions(
    spark: SparkSession, warehouse: str, folder: str = BATCH_PREFIX
) -> DataFrame:
    """Read well-formed predictions from the batch output files, with their record numbers."""
    lines_df = predictions.read_output_lines(
        read_table(spark, warehouse, "processed_files"), folder
    )
    return lines_df.filter("proba IS NOT NULL").drop("file_status")
