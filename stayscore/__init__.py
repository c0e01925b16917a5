"""Churn modelling on Spark: from raw CSV exports to monitored predictions."""

__version__ = "0.1.0"
