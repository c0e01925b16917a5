"""Convert raw exports or an encoded matrix into train, validation and test splits."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from stayscore.functions.sql import array_of, literal, is_in, quote
from stayscore.layout import SPLITS, encoded_column_names
from stayscore.operators.cleaning import is_valid_row, labelled, filter_valid_rows
from stayscore.operators.preprocessing import Preprocessing
from stayscore.operators.splitting import SplitResult, SplitSettings, stratified_split
from stayscore.operators.weights import balanced_weights
from stayscore.plans.exploration import TableProfile
from stayscore.runtime.tasks import run_concurrently
from stayscore.sources.column_contract import ColumnContract
from stayscore.sources.encoded_files import csv_field, read_written_splits, write_splits
from stayscore.sources.files import ends_in
from stayscore.sources.raw_exports import (
    EXPORT_ENDINGS,
    RECORD_KEY,
    TARGET_HEADER,
    ExportTable,
    load_exports,
)
from stayscore.storage.commits import resolve_current_folder, publish
from stayscore.storage.documents import write_json

log = logging.getLogger(__name__)

ARTIFACTS_FOLDER = "artifacts"
_MEMBERSHIP_TABLE = "membership"


def preprocess(
    files_df: DataFrame,
    output: str,
    target: str = TARGET_HEADER,
    settings: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Clean, label, split and encode raw exports, fitting the encoding on the train split only.

    Publishes the CSV folders ``train``, ``val`` and ``test``; ``artifacts`` with the fitted
    preprocessing, class weights and column contract; ``report.json``; the ``membership`` table;
    and the ``quarantine``. Returns the encoded records with their split and class weight.
    """
    spark = files_df.sparkSession
    with publish(spark, output) as folder:
        table = load_exports(
            files_df.filter(ends_in(EXPORT_ENDINGS)), target, f"{folder}/quarantine"
        )
        (split, feature_count, encoded_df), profile = run_concurrently(
            spark,
            lambda: _split_and_encode(table, folder, settings),
            lambda: TableProfile.of(table.rows, list(table.headers), table.target),
        )
        if (
            dropped_count := profile.n_rows
            + profile.empty_rows
            - sum(split.sizes.values())
        ):
            log.warning(
                "Dropped %d records whose %s gives no label", dropped_count, target
            )
        weights = balanced_weights(split.label_counts("train"))
        write_json(spark, f"{folder}/{ARTIFACTS_FOLDER}/class_weights.json", weights)
        report = profile.renamed(table.headers).document() | {
            "dropped_labels": dropped_count,
            "splits": {
                f"{name}_rows": sum(split.label_counts(name)) for name in SPLITS
            },
            "class_weights": weights,
            "feature_count_after_encoding": feature_count,
            "params": {"target": target, **asdict(settings)},
        }
        write_json(spark, f"{folder}/report.json", report)
    weight_expr = (
        f"double(IF(label = 1, {literal(weights.get(1))}, {literal(weights.get(0))}))"
    )
    return encoded_df.selectExpr("*", f"{weight_expr} AS class_weight")


def _split_and_encode(
    table: ExportTable, folder: str, settings: SplitSettings
) -> tuple[SplitResult, int, DataFrame]:
    spark = table.rows.sparkSession
    artifacts_path = f"{folder}/{ARTIFACTS_FOLDER}"
    split = stratified_split(labelled(table.rows, table.target), RECORD_KEY, settings)
    train_df = split.rows.filter("split_name = 'train'")
    preprocessing = Preprocessing.fit(train_df, table.numeric, table.categorical)
    membership_cols = [*RECORD_KEY, "label", "split_name"]

    def save_splits() -> None:
        names_expr = f"transform(array_repeat('f', {preprocessing.width}), (f, number) -> concat(f, number))"
        header_expr = (
            f"concat_ws(',', 'object_key', 'record_no', {names_expr}, 'label')"
        )
        key_expr = f"{csv_field('object_key')}, ',', record_no, ','"
        line_expr = f"concat({key_expr}, {preprocessing.feature_text()}, label)"
        write_splits(
            preprocessing.encode(split.rows, membership_cols),
            folder,
            header_expr,
            line_expr,
            preprocessing.width + 3,
        )

    def save_artifacts() -> None:
        renamed_preprocessing = preprocessing.renamed(table.headers)
        renamed_preprocessing.save(spark, artifacts_path)
        features_df = (
            renamed_preprocessing.feature_table(spark)
            .orderBy("feature_no")
            .select("feature_name")
        )
        feature_names = (row.feature_name for row in features_df.toLocalIterator())
        contract = ColumnContract(encoded_column_names(preprocessing.width))
        contract.save(spark, artifacts_path, feature_names, table.headers[table.target])

    run_concurrently(
        spark,
        save_splits,
        save_artifacts,
        lambda: split.rows.select(membership_cols).write.parquet(
            f"{folder}/{_MEMBERSHIP_TABLE}"
        ),
    )
    return (
        split,
        preprocessing.width,
        preprocessing.transform(split.rows, membership_cols),
    )


def read_membership(spark: SparkSession, output: str) -> DataFrame:
    """Read the key, ``label`` and ``split_name`` of every record in the published splits."""
    schema = "object_key string, record_no bigint, label bigint, split_name string"
    return spark.read.schema(schema).parquet(
        f"{resolve_current_folder(spark, output)}/{_MEMBERSHIP_TABLE}"
    )


def export_matrix(df: DataFrame, features: Sequence[str], output: str) -> DataFrame:
    """Publish an encoded matrix's valid rows as one CSV folder per split, with the column contract.

    Logs the number of excluded rows and returns the data read back from the written files.
    """
    spark = df.sparkSession
    contract = ColumnContract(list(features))
    columns = [*features, "label"]
    header_expr = (
        f"concat_ws(',', {array_of(csv_field(literal(name)) for name in columns)})"
    )
    line_expr = f"concat_ws(',', {', '.join(map(quote, columns))})"
    is_exportable = f"{is_valid_row(features)} AND {is_in('split_name', SPLITS)}"
    with publish(spark, output) as folder:
        excluded_count, *_ = run_concurrently(
            spark,
            df.filter(f"({is_exportable}) IS NOT TRUE").count,
            lambda: write_splits(
                filter_valid_rows(df, features),
                folder,
                header_expr,
                line_expr,
                len(columns),
            ),
            lambda: contract.save(spark, f"{folder}/{ARTIFACTS_FOLDER}"),
        )
    if excluded_count:
        log.warning(
            "Left out %d rows for their split, features or label", excluded_count
        )
    quoted_names = list(map(quote, features))
    schema = ", ".join([*(f"{name} double" for name in quoted_names), "label bigint"])
    written_df = read_written_splits(spark, folder, schema)
    return written_df.selectExpr(
        "split_name", f"{array_of(quoted_names, 'DOUBLE')} AS features", "label"
    )
