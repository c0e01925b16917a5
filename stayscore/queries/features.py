"""Queries that split customers, fit preprocessing on them and apply it to requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscore.layout import CATEGORICAL, NUMERIC, TARGET
from stayscore.operators import splitting, weights
from stayscore.operators.cleaning import clean_values, nullify_non_finite, labelled
from stayscore.operators.preprocessing import (
    UNSEEN,
    Preprocessing,
    fit_modes,
    fit_numeric_rules,
    impute,
)
from stayscore.queries.inputs import load_saved_artifacts
from stayscore.runtime.frames import compact_distinct, create_local_dataframe
from stayscore.runtime.tasks import run_concurrently
from stayscore.sources.tables import read_table
from stayscore.storage.commits import publish
from stayscore.storage.scratch import new_scratch_path

_SEGMENT = ("town", "plan_name")


def _split(spark: SparkSession, warehouse: str) -> splitting.SplitResult:
    labelled_df = labelled(read_table(spark, warehouse, "subscribers"), TARGET).select(
        "row_id", "label"
    )
    return splitting.stratified_split(labelled_df, ["row_id"])


def stratified_split(spark: SparkSession, warehouse: str) -> DataFrame:
    """Split labelled customers into stratified train, validation and test sets of exact sizes."""
    return _split(spark, warehouse).rows


def split_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report row counts per split and label for the default split, with training class weights."""
    split = _split(spark, warehouse)
    class_weight = weights.balanced_weights(split.label_counts("train"))
    return create_local_dataframe(
        spark,
        [
            (
                name,
                label,
                size,
                size / sum(split.label_counts(name)),
                class_weight.get(label),
            )
            for (name, label), size in split.sizes.items()
            if size
        ],
        "split_name string, label bigint, n_rows bigint, share double, class_weight double",
    )


def split_by_segment(spark: SparkSession, warehouse: str) -> DataFrame:
    """Split labelled customers within each town and plan segment."""
    cleaned_df = clean_values(
        read_table(spark, warehouse, "subscribers"), text=_SEGMENT
    )
    labelled_df = labelled(cleaned_df, TARGET).select("row_id", *_SEGMENT, "label")
    return splitting.split_by_segment(labelled_df, ["row_id"], _SEGMENT)


def impute_median(spark: SparkSession, warehouse: str) -> DataFrame:
    """Impute missing numeric request values with the customer table's medians."""
    rules = fit_numeric_rules(read_table(spark, warehouse, "subscribers"), NUMERIC)
    requests_df = read_table(spark, warehouse, "score_requests").select(
        "request_id", *NUMERIC
    )
    numeric_df = nullify_non_finite(clean_values(requests_df, NUMERIC), NUMERIC)
    return impute(
        numeric_df, {rule.column: rule.fill for rule in rules}, ["request_id"]
    ).distinct()


def impute_most_frequent(spark: SparkSession, warehouse: str) -> DataFrame:
    """Impute missing categorical request values with the customer table's modes."""
    modes = fit_modes(read_table(spark, warehouse, "subscribers"), CATEGORICAL)
    requests_df = clean_values(
        read_table(spark, warehouse, "score_requests"), text=CATEGORICAL
    )
    return compact_distinct(impute(requests_df, modes, ["request_id"]), CATEGORICAL)


def one_hot_encode(spark: SparkSession, warehouse: str) -> DataFrame:
    """Encode each request's categories as indices into the customer table's vocabulary."""
    preprocessor = Preprocessing.fit(
        read_table(spark, warehouse, "subscribers"), (), CATEGORICAL
    )
    encoded_df = preprocessor.encode(
        read_table(spark, warehouse, "score_requests"), ["request_id"]
    )
    return encoded_df.distinct().selectExpr(
        "request_id",
        f"{preprocessor.width} AS width",
        f"array_remove({preprocessor.slot_array()}, {UNSEEN}) AS positions",
        f"{preprocessor.unseen_count()} AS n_unseen",
    )


def scale_numeric(spark: SparkSession, warehouse: str) -> DataFrame:
    """Impute numeric request values and scale them by the customer table's standard deviations."""
    rules = fit_numeric_rules(read_table(spark, warehouse, "subscribers"), NUMERIC)
    requests_df = clean_values(read_table(spark, warehouse, "score_requests"), NUMERIC)
    scaled_exprs = (f"{rule.scaled()} AS {rule.column}" for rule in rules)
    return requests_df.selectExpr("request_id", *scaled_exprs).distinct()


def _fit_and_save(
    spark: SparkSession, warehouse: str, output: str | None
) -> tuple[Preprocessing, str]:
    customers_df = read_table(spark, warehouse, "subscribers", as_stored=True)
    preprocessor = Preprocessing.fit(customers_df, NUMERIC, CATEGORICAL)
    with publish(spark, output or new_scratch_path(spark, "preprocessing")) as folder:
        preprocessor.save(spark, folder)
    return preprocessor, folder


def fit_preprocessing(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Fit preprocessing on the customer table, save it, and list the encoded features in order."""
    preprocessor, _ = _fit_and_save(spark, warehouse, output)
    return preprocessor.feature_table(spark)


def fit_apply_features(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Fit, save and reload preprocessing, then build each request's feature vector."""
    (_, folder), requests_df = run_concurrently(
        spark,
        lambda: _fit_and_save(spark, warehouse, output),
        lambda: read_table(spark, warehouse, "score_requests", as_stored=True),
    )
    preprocessor = Preprocessing.load(spark, folder)
    encoded_df = preprocessor.encode(requests_df, ["request_id"]).distinct()
    return encoded_df.selectExpr(
        "request_id", f"{preprocessor.feature_array()} AS features"
    )


def fit_transform_splits(spark: SparkSession, warehouse: str) -> DataFrame:
    """Split labelled customers and encode them using statistics from the training split only."""
    customers_df = labelled(
        read_table(spark, warehouse, "subscribers", as_stored=True), TARGET
    )
    splits_df = splitting.stratified_split(customers_df, ["row_id"]).rows
    preprocessor = Preprocessing.fit(
        splits_df.filter("split_name = 'train'"), NUMERIC, CATEGORICAL
    )
    return preprocessor.transform(splits_df, ["row_id", "label", "split_name"])


def _read_train_labels(spark: SparkSession, warehouse: str) -> DataFrame:
    features_df = read_table(spark, warehouse, "feature_rows")
    train_df = features_df.filter("split_name = 'train' AND (label = 0 OR label = 1)")
    return train_df.selectExpr("row_id", "model_group", "bigint(label = 1) AS label")


def class_weights(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute balanced class weights for each model group from its training labels."""
    labels_df = _read_train_labels(spark, warehouse).filter("model_group IS NOT NULL")
    return weights.class_weights(labels_df, ["model_group"])


def weight_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each training row's sample weight under all three weighting modes."""
    labels_df = _read_train_labels(spark, warehouse).drop("model_group")
    return weights.with_weights(
        labels_df, load_saved_artifacts(spark, warehouse).class_weights
    )
