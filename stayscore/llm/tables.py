"""Shared Spark helpers for corpus operators: materialization, size-aware joins and text UDFs."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayscore.llm.words import slice_by_bytes
from stayscore.runtime.frames import aggregate, create_local_dataframe, window_clause
from stayscore.runtime.sizing import estimate_input_bytes, get_size_limit
from stayscore.storage.scratch import materialize, scratch_scope

# Distinguishes rows that have the same id but different text.
ROW_KEY = "xxhash64(bigint(doc_id), text)"
# Row count aggregate that the joins below use to detect hot keys.
N_ROWS = "count(*) AS n_rows"

_HOT_KEY_ROWS = 1 << 17
_MAX_HOT_KEYS = 1 << 20
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def stored_steps(rows: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` for a pipeline in which every step is materialized.

    Steps are never recomputed, even after executor loss, so their shuffle files are cleaned up as
    soon as they finish. Arrow batches sent to Python workers are kept small.
    """
    conf = rows.sparkSession.conf
    with ExitStack() as stack, scratch_scope() as keep:
        for name, value in _STEP_SETTINGS.items():
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        yield keep


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough.

    Larger DataFrames use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if _is_broadcastable(df) else df


def _is_broadcastable(df: DataFrame) -> bool:
    limit = get_size_limit(df.sparkSession, "broadcastBytes")
    if estimate_input_bytes(df) > limit:
        return False
    return (
        df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    ) <= limit


def join_group_stats(
    rows: DataFrame, group_stats: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join materialized per-key statistics back to ``rows``, handling skewed keys.

    ``group_stats`` has one row per key, with the key's row count in ``n_rows``. That column is
    only used to detect hot keys and is excluded from the result.
    """
    stats = group_stats.drop("n_rows")
    if _is_broadcastable(stats):
        return rows.join(broadcast(stats), keys, how)
    return salted_join(rows, stats, keys, group_stats, how)


def salted_join(
    rows: DataFrame,
    right: DataFrame,
    keys: list[str],
    key_counts: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting keys whose ``n_rows`` in ``key_counts`` is too large.

    A hot key gets one salt value per ``spark.stayscore.hotKeyRows`` rows. Left rows are salted by
    source partition id, which also spreads exact duplicates. Right rows are replicated per salt.
    """
    threshold = int(
        rows.sparkSession.conf.get("spark.stayscore.hotKeyRows", str(_HOT_KEY_ROWS))
    )
    skewed = key_counts.where(f"n_rows > {threshold}")
    n_skewed_rows = skewed.selectExpr("sum(n_rows)").first()[0]
    if n_skewed_rows is None:
        return rows.join(right, keys, how)
    # Fewer than _MAX_HOT_KEYS keys can exceed this row count, which bounds the broadcast size.
    rows_per_salt = max(threshold, n_skewed_rows // _MAX_HOT_KEYS + 1)
    hash_col = temp_column_name()
    n_salts_col = temp_column_name()
    salt_col = temp_column_name()
    hash_expr = f"xxhash64({', '.join(keys)})"
    n_salts_expr = f"int(ceil(max(n_rows) / {rows_per_salt})) AS {n_salts_col}"
    hot_keys = materialize(
        aggregate(
            skewed.where(f"n_rows > {rows_per_salt}"),
            [f"{hash_expr} AS {hash_col}"],
            n_salts_expr,
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(broadcast(hot_keys), expr(f"{hash_expr} = {hash_col}"), "left")
        return joined.withColumn(salt_col, expr(salt_expr)).drop(hash_col, n_salts_col)

    salted_left = add_salt(rows, f"spark_partition_id() % coalesce({n_salts_col}, 1)")
    salted_right = add_salt(
        right, f"explode(sequence(0, coalesce({n_salts_col}, 1) - 1))"
    )
    return salted_left.join(salted_right, [*keys, salt_col], how).drop(salt_col)


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``row_key`` and ``text`` to avoid column name collisions later."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{ROW_KEY} AS row_key", "text"
    )


def temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def join_document_results(
    documents: DataFrame, results: DataFrame, **defaults: str
) -> DataFrame:
    """Left-join the named columns of materialized results, unique by ``doc_id`` and ``row_key``.

    Unmatched documents get each column's default expression.
    """
    result_col = temp_column_name()
    right = with_join_hint(results.selectExpr(f"struct(*) AS {result_col}"))
    condition = expr(
        f"{result_col}.row_key = {ROW_KEY} AND {result_col}.doc_id <=> bigint(doc_id)"
    )
    columns = {
        name: expr(f"coalesce({result_col}.{name}, {default})")
        for name, default in defaults.items()
    }
    return (
        documents.join(right, condition, "left").withColumns(columns).drop(result_col)
    )


def with_text_columns(
    documents: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns that ``compute`` derives from Arrow slices of ``text`` and ``extra_cols``."""
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def evaluate(*inputs: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in slice_by_bytes(inputs[0]):
            computed = zip(
                compute(*(values[row_slice] for values in inputs)), fields, strict=True
            )
            columns = [pa.array(values, field.type) for values, field in computed]
            chunks.append(pa.StructArray.from_arrays(columns, fields=fields))
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so that a downstream filter does not evaluate it again.
    udf = arrow_udf(evaluate, result_type).asNondeterministic()
    result_col = temp_column_name()
    unpacked = {name: col(result_col)[name] for name in result_type.names}
    with_result = documents.withColumn(result_col, udf("text", *extra_cols))
    return with_result.withColumns(unpacked).drop(result_col)


def with_offsets(
    rows: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col``, using a distributed sort.

    Only one total per range partition is collected to the driver.
    """
    partitioned = rows.repartitionByRange(*order_by).selectExpr(
        "*", "spark_partition_id() AS _slice"
    )
    materialized = materialize(partitioned)
    totals = dict(sorted(materialized.groupBy("_slice").sum(value_col).collect()))
    starts = zip(totals, itertools.accumulate(totals.values(), initial=0))
    offsets = create_local_dataframe(
        rows.sparkSession, starts, "_slice int, _start bigint"
    )
    local_offset = f"sum({value_col}) {window_clause(['_slice'], ', '.join(order_by), running=True)} - {value_col}"
    return materialized.join(broadcast(offsets), "_slice").selectExpr(
        *rows.columns, f"_start + {local_offset} AS {output_col}"
    )


def uniform(hash_expr: str) -> str:
    """Return a SQL expression that maps a 64-bit hash to a uniform value in [0, 1)."""
    return f"(shiftrightunsigned({hash_expr}, 11) / {2**53}D)"


def sample_by_hash(
    rows: DataFrame, hash_expr: str, stratum_size: str, sample_size: int
) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``sample_size`` distinct rows.

    ``stratum_size`` is a SQL expression for the size of the row's stratum. Strata get roughly equal
    shares, and only a few times ``sample_size`` rows per stratum pass the pre-shuffle filter.
    """
    scored = rows.selectExpr("*", f"{uniform(hash_expr)} * {stratum_size} AS _draw")
    candidates = scored.where(f"_draw < {2 * sample_size}").distinct()
    return candidates.orderBy("_draw", *rows.columns).limit(sample_size).drop("_draw")
