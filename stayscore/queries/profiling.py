"""Queries for cleaning and profiling the customer table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from stayscore.layout import (
    CATEGORICAL,
    DATA_COLUMNS,
    FEATURE_COLUMNS,
    IDENTIFIER,
    NUMERIC,
    TARGET,
)
from stayscore.operators import (
    association,
    cleaning,
    correlation,
    missing,
    profiling,
    splitting,
)
from stayscore.operators.quantiles import approximate_quantiles
from stayscore.plans.exploration import TableProfile
from stayscore.runtime.frames import create_local_dataframe
from stayscore.sources.tables import STORED_FEATURES, read_table
from stayscore.storage.commits import publish
from stayscore.storage.documents import write_json
from stayscore.storage.scratch import new_scratch_path

_TEXT = (*CATEGORICAL, TARGET)


def _read_subscribers(
    spark: SparkSession,
    warehouse: str,
    numeric: Sequence[str] = NUMERIC,
    text: Sequence[str] = (),
) -> DataFrame:
    """Read all subscribers and clean the given columns.

    Trimming never produces nulls, so queries that count nulls can skip it.
    """
    return cleaning.clean_values(
        read_table(spark, warehouse, "subscribers"), numeric, text
    )


def clean_subscribers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Trim strings, parse charges, and drop the identifier column and all-null rows."""
    subscribers = read_table(spark, warehouse, "subscribers")
    return cleaning.clean_table(subscribers, NUMERIC, _TEXT, [IDENTIFIER])


def encode_labels(spark: SparkSession, warehouse: str) -> DataFrame:
    """Encode the target as a 0/1 label, dropping unlabelled rows and logging their count."""
    subscribers = read_table(spark, warehouse, "subscribers", as_stored=True)
    return cleaning.labelled(subscribers, TARGET, report=True).select("row_id", "label")


def validate_binary_labels(
    spark: SparkSession, warehouse: str, strict: bool = False
) -> DataFrame:
    """Return the ten lowest label values in the feature matrix that are neither 0 nor 1."""
    return cleaning.find_invalid_labels(
        read_table(spark, warehouse, "feature_rows"), "label", strict=strict
    )


def table_overview(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the customer table's shape and each column's type and non-null count."""
    return profiling.table_overview(
        _read_subscribers(spark, warehouse), DATA_COLUMNS, TARGET
    )


def profile_report(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Return null, distinct and outlier counts per cleaned column, and write ``report.json``."""
    profile = TableProfile.of(
        _read_subscribers(spark, warehouse, NUMERIC, _TEXT), DATA_COLUMNS, TARGET
    )
    with publish(spark, output or new_scratch_path(spark, "profile")) as report_dir:
        write_json(spark, f"{report_dir}/report.json", profile.document())
    return create_local_dataframe(
        spark,
        map(astuple, profile.columns),
        "column_name string, kind string, n_rows bigint, null_count bigint, distinct_count bigint,"
        " outlier_count bigint",
    )


def null_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank columns by null count."""
    return missing.null_profile(_read_subscribers(spark, warehouse), DATA_COLUMNS)


def null_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the first ten customers whose total charges parse to null, with the raw value."""
    subscribers = read_table(spark, warehouse, "subscribers").selectExpr(
        "row_id",
        "tenure",
        "monthly_charges",
        "total_charges",
        "total_charges AS raw_total_charges",
    )
    cleaned = cleaning.clean_values(subscribers, ["monthly_charges", "total_charges"])
    return missing.first_null_rows(cleaned, "total_charges", "row_id").drop(
        "total_charges"
    )


def null_mask(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the null mask for the first 1,000 customer rows."""
    return missing.null_mask(
        _read_subscribers(spark, warehouse), DATA_COLUMNS, "row_id"
    )


def null_patterns(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count rows for each combination of null columns."""
    return missing.null_patterns(_read_subscribers(spark, warehouse), DATA_COLUMNS)


def null_breakdown(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count customers with null total charges by tenure. Most are new customers."""
    return missing.null_breakdown(
        _read_subscribers(spark, warehouse), "total_charges", by="tenure"
    )


def class_distribution(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each raw target value's count and share, to detect imbalance and invalid labels."""
    return profiling.value_frequencies(
        _read_subscribers(spark, warehouse, (), [TARGET]), TARGET
    )


def sample_rows(
    spark: SparkSession, warehouse: str, count: int = 5, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of raw customer rows."""
    subscribers = read_table(spark, warehouse, "subscribers")
    return splitting.sample_rows(subscribers, ["row_id"], count, seed)


def iqr_outliers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts for the numeric columns."""
    return profiling.outlier_table(_read_subscribers(spark, warehouse), NUMERIC)


def numeric_histograms(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute a histogram with 30 equal-width bins for each numeric column."""
    return profiling.histograms(_read_subscribers(spark, warehouse), NUMERIC)


def churn_rate_by_category(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top 12 values by churn rate for each categorical column."""
    labelled = cleaning.labelled(
        _read_subscribers(spark, warehouse, (), CATEGORICAL), TARGET
    )
    return association.rate_by_category(labelled, CATEGORICAL)


def target_correlation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank numeric columns by their correlation with churn."""
    labelled = cleaning.with_label(_read_subscribers(spark, warehouse), TARGET)
    return association.target_correlation(labelled, NUMERIC)


def correlation_matrix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute pairwise correlations of the encoded features to identify redundant ones."""
    feature_rows = read_table(spark, warehouse, "feature_rows")
    return correlation.correlation_matrix(feature_rows, STORED_FEATURES)


def mutual_information(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank categorical columns by their mutual information with the target."""
    subscribers = _read_subscribers(spark, warehouse, (), _TEXT)
    return association.mutual_information(subscribers, CATEGORICAL, TARGET)


def approx_distinct_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the cardinality of request columns to detect identifiers and free text."""
    requests = read_table(spark, warehouse, "score_requests")
    return profiling.approximate_distinct_counts(
        cleaning.clean_values(requests, NUMERIC, CATEGORICAL),
        [IDENTIFIER, "agent_note", *FEATURE_COLUMNS],
    )


def approx_quartiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the quartiles and median of each numeric column in a single pass."""
    return approximate_quantiles(
        _read_subscribers(spark, warehouse), NUMERIC, [0.25, 0.5, 0.75]
    )
