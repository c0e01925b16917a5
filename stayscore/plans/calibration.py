"""Persist each run's calibration correction for downstream jobs to apply to new scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscore.operators.calibration import CORRECTION_SCHEMA, fit_corrections
from stayscore.storage.commits import resolve_current_folder, publish


def publish_corrections(scored_df: DataFrame, output: str) -> None:
    """Fit each run's calibration on labelled scores and publish the ``corrections`` table."""
    with publish(scored_df.sparkSession, output) as folder:
        fit_corrections(scored_df).write.parquet(f"{folder}/corrections")


def load_corrections(spark: SparkSession, output: str) -> DataFrame:
    """Load the latest calibration corrections published to ``output``."""
    folder = resolve_current_folder(spark, output)
    return spark.read.schema(CORRECTION_SCHEMA).parquet(f"{folder}/corrections")
