"""DataFrame utilities shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayscore.functions.sql import array_of, literal, quote, struct_of

_SEPARATOR = literal("\x1f")
_NULL_MARK = literal("\x00")


def require_columns(rows: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    existing_columns = set(rows.columns)
    missing_columns = [
        column for column in dict.fromkeys(columns) if column not in existing_columns
    ]
    if missing_columns:
        raise ValueError(f"The input lacks these columns: {', '.join(missing_columns)}")


def aggregate(rows: DataFrame, keys: Iterable[str], *agg_exprs: str) -> DataFrame:
    """Group by the key expressions and compute ``agg_exprs``. With no keys, aggregate globally."""
    return rows.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def sum_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all remaining columns."""
    value_columns = (quote(name) for name in rows.columns if name not in keys)
    return aggregate(
        rows, map(quote, keys), *(f"sum({name}) AS {name}" for name in value_columns)
    )


def max_row_by_key(rows: DataFrame, keys: Iterable[str], *order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key.

    Using an aggregate lets partial aggregation reduce hot keys before the shuffle.
    """
    max_row_expr = f"max_by(struct(*), struct({', '.join(order_by)})) AS _winner"
    return aggregate(rows, keys, max_row_expr).select("_winner.*")


def with_columns(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns in place and append new ones, in a single projection."""
    projection = {name: quote(name) for name in rows.columns}
    projection.update(
        {name: f"{expr} AS {quote(name)}" for name, expr in expressions.items()}
    )
    return rows.selectExpr(*projection.values())


def compact_distinct(rows: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Deduplicate like ``rows.distinct()``, shuffling ``text_columns`` as one delimited string.

    Spark stores an offset, a length and padding for every string. This overhead exceeds the size
    of a short value and compresses poorly.
    """
    deduplicated = _pack_text_columns(rows, text_columns).distinct()
    return _unpack_text_columns(deduplicated, text_columns).selectExpr(
        *map(quote, rows.columns)
    )


def _pack_text_columns(rows: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Replace ``text_columns`` with a single delimited ``_line`` column.

    Rows containing the separator, the null marker or invalid UTF-8 would not round-trip, so their
    values are hex-encoded and ``_plain`` is set to false.
    """
    raw_values = array_of(map(quote, text_columns))
    hex_values = array_of(f"hex({quote(name)})" for name in text_columns)
    has_reserved_char = (
        f"contains(_content, {_SEPARATOR}) OR contains(_content, {_NULL_MARK})"
    )
    packed = rows.selectExpr(
        "*",
        f"concat_ws(' ', {raw_values}) AS _content",
        f"is_valid_utf8(_content) AND NOT ({has_reserved_char}) AS _plain",
        f"array_join(IF(_plain, {raw_values}, {hex_values}), {_SEPARATOR}, {_NULL_MARK}) AS _line",
    )
    return packed.drop("_content", *text_columns)


def _unpack_text_columns(rows: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Restore the columns packed by ``_pack_text_columns``, appending them to the DataFrame."""
    split_df = rows.selectExpr("*", f"split(_line, {_SEPARATOR}) AS _cells")
    extract_exprs = {
        name: f"nullif(_cells[{index}], {_NULL_MARK})"
        for index, name in enumerate(text_columns)
    }
    decode_exprs = {
        name: f"IF(_plain, {quote(name)}, string(unhex({quote(name)})))"
        for name in text_columns
    }
    return with_columns(with_columns(split_df, extract_exprs), decode_exprs)


def with_non_inlined_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Append expensive columns so that downstream filters cannot inline and re-evaluate them."""
    return rows.selectExpr("*", f"inline(array({struct_of(**expressions)}))")


def with_codegen_barrier(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or partitioning.

    Spark fuses consecutive projections into one method. The JVM interprets methods over 8,000
    bytes instead of JIT-compiling them, at a third of the speed. A no-op coalesce stops the fusion.
    """
    return rows.coalesce(2**31 - 1)


def window_clause(
    partition_by: Iterable[str],
    order_by: str = "",
    running: bool = False,
    until: str = "",
) -> str:
    """Build a SQL ``OVER`` clause.

    Setting ``running`` or ``until`` adds a cumulative frame. It ends at the current row, unless
    ``until`` specifies another bound, such as ``1 PRECEDING``.
    """
    partition_keys = ", ".join(partition_by)
    clauses = (
        partition_keys and f"PARTITION BY {partition_keys}",
        order_by and f"ORDER BY {order_by}",
        (running or until)
        and f"ROWS BETWEEN UNBOUNDED PRECEDING AND {until or 'CURRENT ROW'}",
    )
    return f"OVER ({' '.join(filter(None, clauses))})"


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side records via Arrow, without running a Spark job."""
    struct_type = StructType.fromDDL(schema)
    record_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(struct_type)), struct_type
    )


def aggregate_per_column(
    rows: DataFrame,
    columns: Sequence[str],
    build_agg_exprs: Callable[[str], Mapping[str, str]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate all columns in one pass and return one row per group and ``column_name``.

    ``build_agg_exprs`` takes a column expression and returns its named aggregate expressions.
    """
    if not columns:
        placeholder_df = rows.selectExpr("*", "double(NULL) AS _blank")
        return aggregate_per_column(
            placeholder_df, ["_blank"], build_agg_exprs, keys
        ).where("FALSE")
    column_stats = array_of(
        struct_of(column_name=literal(column), **build_agg_exprs(quote(column)))
        for column in columns
    )
    return aggregate(rows, keys, f"{column_stats} AS _entries").selectExpr(
        *keys, "inline(_entries)"
    )


def melt(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns``, appending the index as ``_column`` and string value as ``_category``."""
    values = array_of(f"string({quote(column)})" for column in columns)
    return rows.selectExpr("*", f"posexplode({values}) AS (_column, _category)")


def melted_column_exprs(columns: Sequence[str]) -> list[str]:
    """Return expressions that map the output of ``melt`` to ``column_name`` and ``category``."""
    return [
        f"{array_of(map(literal, columns))}[_column] AS column_name",
        "_category AS category",
    ]


def count_categories(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), **agg_exprs: str
) -> DataFrame:
    """Count rows per group, ``column_name`` and ``category`` (including null) in one pass."""
    agg_exprs = {"n_rows": "count(*)", **agg_exprs}
    counts = aggregate(
        melt(rows, columns),
        [*keys, "_column", "_category"],
        *(f"{expr} AS {name}" for name, expr in agg_exprs.items()),
    )
    return counts.selectExpr(*keys, *melted_column_exprs(columns), *agg_exprs)


def with_row_number(
    report: DataFrame, *order_by: str, name: str = "place"
) -> DataFrame:
    """Add a 1-based row number in ascending ``order_by`` order.

    Use only for reports of bounded size, such as one row per column.
    """
    keyed_row = struct_of(key=f"struct({', '.join(order_by)})", entry="struct(*)")
    comparator = "(a, b) -> int(a.key > b.key) - int(a.key < b.key)"
    ordered = aggregate(
        report, [], f"array_sort(collect_list({keyed_row}), {comparator}) AS _ordered"
    )
    numbered = ordered.selectExpr("posexplode(_ordered) AS (_position, _item)")
    return numbered.selectExpr("_item.entry.*", f"_position + 1 AS {name}")
