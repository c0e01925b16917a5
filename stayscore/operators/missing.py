"""Missing value profiling by column, by row and by combination of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayscore.functions.metrics import rounded_ratio
from stayscore.functions.sql import literal, quote
from stayscore.runtime.frames import aggregate, aggregate_per_column, with_row_number


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count and rate of each column with nulls, ranked by descending count."""
    counts_df = aggregate_per_column(
        df,
        columns,
        lambda column: {"null_count": f"count(*) - count({column})", "n": "count(*)"},
    )
    rates_df = counts_df.filter("null_count > 0").selectExpr(
        "column_name",
        "null_count",
        f"{rounded_ratio('null_count', 'n', 4)} AS null_rate",
    )
    return with_row_number(rates_df, "-null_count", "column_name")


def first_null_rows(df: DataFrame, column: str, key: str, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows where ``column`` is null, ordered by ``key``."""
    return df.filter(f"{quote(column)} IS NULL").orderBy(quote(key)).limit(limit)


def null_mask(
    df: DataFrame, columns: Sequence[str], key: str, limit: int = 1_000
) -> DataFrame:
    """Return an is-null flag per column for the first ``limit`` rows, ordered by ``key``.

    The cutoff key is computed first, so the other columns are only read up to that key.
    """
    max_key_df = (
        df.select(quote(key))
        .orderBy(quote(key))
        .limit(limit)
        .selectExpr(f"max({quote(key)})")
    )
    head_df = df.filter(df[quote(key)] <= max_key_df.scalar())
    null_flags = [f"{quote(name)} IS NULL AS {quote(name)}" for name in columns]
    return head_df.selectExpr(quote(key), *null_flags).orderBy(quote(key)).limit(limit)


def null_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and fraction of rows for each combination of null columns."""
    null_flags = {f"_null{i}": name for i, name in enumerate(sorted(columns))}
    group_keys = [
        f"{quote(name)} IS NULL AS {flag}" for flag, name in null_flags.items()
    ]
    counts_df = aggregate(df, group_keys, "count(*) AS n_rows")
    null_names_sql = ", ".join(
        f"IF({flag}, {literal(name)}, NULL)" for flag, name in null_flags.items()
    )
    return counts_df.withColumn(
        "_total", df.selectExpr("count(*)").scalar()
    ).selectExpr(
        f"concat_ws(',', {null_names_sql}) AS null_columns",
        f"{' + '.join(f'int({flag})' for flag in null_flags)} AS n_columns",
        "n_rows",
        "n_rows / _total AS share",
    )


def null_breakdown(df: DataFrame, column: str, by: str) -> DataFrame:
    """Count the rows where ``column`` is null, grouped by the non-null values of ``by``."""
    missing_df = df.filter(f"{quote(column)} IS NULL AND {quote(by)} IS NOT NULL")
    return aggregate(missing_df, [quote(by)], "count(*) AS n_rows")
