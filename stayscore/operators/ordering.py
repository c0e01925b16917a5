"""Range partitioning that spreads order-dependent operations across tasks.

Each window partition runs in a single task. Operators that need running totals or the previous
row therefore partition windows by (group, slice) and propagate one summary row per range slice.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayscore.functions.sql import array_of, double_array_literal, literal
from stayscore.runtime.frames import (
    aggregate,
    window_clause,
    with_columns,
    with_row_number,
)
from stayscore.runtime.sizing import estimate_input_bytes, is_small, get_task_count
from stayscore.storage.scratch import materialize

_SLICES_PER_TASK = 4
_MAX_SLICES = 32_768
_SKETCH_ENTRIES_PER_SLICE = 8
_SAMPLED_ROWS_PER_SLICE = 256
_MAX_FULL_SKETCH_BYTES = 8 << 30


def slice_count(df: DataFrame) -> int:
    """Return a slice count that gives full parallelism even if all rows are in one group."""
    return min(_SLICES_PER_TASK * get_task_count(df.sparkSession), _MAX_SLICES)


def range_slice_expr(df: DataFrame, value_expr: str) -> str:
    """Return an expression that buckets a numeric value into ordered slices of similar size.

    Boundaries come from a single quantile sketch and are inlined as a binary search, so they stay
    the same across passes without materializing anything. Equal values fall in the same slice.
    """
    depth = (slice_count(df) - 1).bit_length()
    percentiles = double_array_literal(step / 2**depth for step in range(1, 2**depth))
    sketch_expr = f"approx_percentile(double({value_expr}), {percentiles}, {_SKETCH_ENTRIES_PER_SLICE << depth})"
    if estimate_input_bytes(df) > _MAX_FULL_SKETCH_BYTES:
        # A single task merges all partial sketches, so sample large inputs to keep each one small.
        sample_size = _SAMPLED_ROWS_PER_SLICE << depth
        df = df.sample(fraction=sample_size / max(df.count(), sample_size), seed=0)
    bounds = df.selectExpr(sketch_expr).first()[0]
    if bounds is None:
        return "0"
    steps = (1 << level for level in reversed(range(depth)))
    search_tree = array_of(
        double_array_literal(bounds[step - 1 :: 2 * step]) for step in steps
    )
    return f"aggregate({search_tree}, 0, (node, cuts) -> 2 * node + int(double({value_expr}) >= cuts[node]))"


def with_row_index(df: DataFrame, order_by: Sequence[str], index_col: str) -> DataFrame:
    """Add a zero-based row index ordered by ``order_by``, sorting large inputs in parallel."""
    if is_small(df):
        return with_columns(
            with_row_number(df, *order_by, name=index_col),
            {index_col: f"{index_col} - 1L"},
        )
    partitioned_df = df.repartitionByRange(slice_count(df), *order_by)
    sliced_df = materialize(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _slice")
    )
    slice_sizes = dict(aggregate(sliced_df, ["_slice"], "count(*)").collect())
    ordered_sizes = (
        slice_sizes.get(slice_id, 0) for slice_id in range(max(slice_sizes, default=0))
    )
    offsets = array_of(map(literal, itertools.accumulate(ordered_sizes, initial=0)))
    local_index = f"row_number() {window_clause(['_slice'], ', '.join(order_by))} - 1"
    return sliced_df.selectExpr(
        "* EXCEPT (_slice)", f"{offsets}[_slice] + {local_index} AS {index_col}"
    )
