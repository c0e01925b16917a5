"""Clean raw customer data and convert the target column to a binary label."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from stayscore.functions.sql import quote
from stayscore.functions.values import (
    finite_or_null,
    is_finite,
    parse_label,
    parse_number,
    strip,
)
from stayscore.runtime.frames import aggregate, require_columns, with_columns

log = logging.getLogger(__name__)


def split_columns_by_type(
    df: DataFrame, columns: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split columns into numeric and categorical lists based on the schema."""
    numeric = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    return numeric, [name for name in columns if name not in numeric]


def clean_values(
    df: DataFrame, numeric: Sequence[str] = (), text: Sequence[str] = ()
) -> DataFrame:
    """Trim text columns and parse numeric columns; NaN and unparseable values become null."""
    require_columns(df, [*numeric, *text])
    clean_exprs = {name: strip(f"string({quote(name)})") for name in text}
    for name in numeric:
        data_type = df.schema[name].dataType
        if isinstance(data_type, StringType):
            clean_exprs[name] = parse_number(quote(name))
        elif isinstance(data_type, (DoubleType, FloatType)):
            clean_exprs[name] = f"nanvl({quote(name)}, NULL)"
    return with_columns(df, clean_exprs)


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric columns to double, replacing NaN and infinite values with null."""
    return with_columns(df, {name: finite_or_null(quote(name)) for name in columns})


def has_any_value(columns: Sequence[str]) -> str:
    """Return a SQL predicate checking that at least one of the columns is non-null."""
    return "(" + " OR ".join(f"{quote(name)} IS NOT NULL" for name in columns) + ")"


def all_finite(columns: Sequence[str]) -> str:
    """Return a SQL predicate checking that all columns are finite; it never evaluates to null.

    Multiplying by zero gives zero for finite values, and NaN or null for anything else.
    """
    return (
        f"({is_finite(' + '.join(f'0D * {quote(name)}' for name in columns))} IS TRUE)"
    )


def clean_table(
    df: DataFrame,
    numeric: Sequence[str],
    text: Sequence[str],
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Drop ID columns, clean values and remove rows where all cleaned columns are null."""
    parsed = clean_values(df.drop(*id_cols), numeric)
    return clean_values(parsed.filter(has_any_value([*numeric, *text])), text=text)


def find_invalid_labels(
    df: DataFrame, label_col: str, listed: int = 10, strict: bool = False
) -> DataFrame:
    """Return the ``listed`` lowest labels other than 0 and 1, with per-value and total row counts.

    Labels are not rounded, so 0.5 is invalid. In strict mode, any invalid label raises ValueError.
    """
    labels = df.selectExpr(f"double({quote(label_col)}) AS bad_label")
    invalid_df = labels.filter(
        "NOT isnan(bad_label) AND bad_label != 0 AND bad_label != 1"
    )
    counts = aggregate(invalid_df, ["bad_label"], "count(*) AS n_rows")
    lowest_labels = counts.orderBy("bad_label").limit(listed)
    if strict and (
        invalid_values := [row.bad_label for row in lowest_labels.collect()]
    ):
        raise ValueError(
            f"Column {label_col} holds labels other than 0 and 1: {invalid_values}"
        )
    return lowest_labels.select(
        "*", counts.selectExpr("sum(n_rows)").scalar().alias("total_bad_rows")
    )


def with_label(df: DataFrame, target_col: str) -> DataFrame:
    """Add ``label`` from a string, boolean or 0/1 target; null if it is missing or unparseable."""
    require_columns(df, [target_col])
    data_type = df.schema[target_col].dataType
    target_expr = quote(target_col)
    if isinstance(data_type, BooleanType):
        label_expr = f"bigint({target_expr})"
    elif isinstance(data_type, NumericType):
        find_invalid_labels(df, target_col, strict=True)
        label_expr = f"bigint({finite_or_null(target_expr)})"
    else:
        label_expr = parse_label(target_expr)
    return with_columns(df, {"label": label_expr})


def labelled(df: DataFrame, target_col: str, report: bool = False) -> DataFrame:
    """Add ``label`` and drop rows where it is null, logging their count if ``report`` is set."""
    df = with_label(df, target_col)
    if report and (n_dropped := df.filter("label IS NULL").count()):
        log.warning("Dropped %d rows whose %s gives no label", n_dropped, target_col)
    return df.filter("label IS NOT NULL")


def is_valid_row(feature_cols: Sequence[str]) -> str:
    """Return a SQL predicate checking that encoded features are finite and the label is 0 or 1."""
    return f"((label = 0 OR label = 1) AND {all_finite(feature_cols)})"


def filter_valid_rows(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Keep encoded rows that are valid for training or evaluation, casting ``label`` to bigint."""
    require_columns(df, [*feature_cols, "label"])
    return with_columns(
        df.filter(is_valid_row(feature_cols)), {"label": "bigint(label = 1)"}
    )
