"""As-of join: match each event to the latest fact for its key at or before the event time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stayscore.functions.sql import is_in, quote
from stayscore.operators.lookup import LookupTable
from stayscore.operators.ordering import slice_count, range_slice_expr
from stayscore.runtime.frames import aggregate, window_clause
from stayscore.runtime.sizing import is_small
from stayscore.storage.scratch import materialize

_TIME_ORDER = "_at, _event IS NOT NULL"
_BUCKETS_PER_SLICE = 16
# Timestamp-to-number conversions that preserve ordering in any session time zone.
_AS_NUMBER = {
    "timestamp": "unix_micros(_at)",
    "timestamp_ntz": "CAST(_at - TIMESTAMP_NTZ'1970-01-01' AS DECIMAL(24, 6))",
}


def join_as_of(
    events: DataFrame,
    facts: DataFrame,
    join_key: str,
    event_time_col: str,
    fact_time_col: str,
    tie_break_col: str,
) -> DataFrame:
    """Add a ``match`` struct to each event: the matching fact without its join key, or null.

    Time columns may be timestamps or numeric. Among facts with the same time, the highest
    ``tie_break_col`` is selected. Null keys never match. Both inputs are read once and unioned
    into one timeline, which avoids generating event-fact pairs. Events with the same key and time
    land in the same partition, so pre-aggregate them if they could cause skew.
    """
    value_cols = [
        column
        for column in facts.columns
        if column not in (join_key, fact_time_col, tie_break_col)
    ]
    fact_fields = ", ".join(map(quote, [fact_time_col, tie_break_col, *value_cols]))
    facts = facts.filter(f"{quote(join_key)} IS NOT NULL").selectExpr(
        f"{quote(join_key)} AS _key",
        f"{quote(fact_time_col)} AS _at",
        f"struct({fact_fields}) AS _fact",
    )
    events = events.selectExpr(
        f"{quote(join_key)} AS _key",
        f"{quote(event_time_col)} AS _at",
        "struct(*) AS _event",
    )
    timeline = _build_timeline(events, facts)
    if is_small(timeline):
        return _match_latest_facts(timeline, ["_key"])
    timeline = materialize(timeline)
    is_hot_key = _hot_key_condition(timeline)
    return (
        _match_latest_facts(timeline, ["_key"])
        if is_hot_key is None
        else _match_in_time_slices(timeline, is_hot_key)
    )


def _build_timeline(events: DataFrame, facts: DataFrame) -> DataFrame:
    return facts.unionByName(events, allowMissingColumns=True)


def _hot_key_condition(timeline: DataFrame) -> str | None:
    """Return a SQL predicate covering all keys above the target slice size, or None if no skew.

    Rows are counted per hash bucket rather than per key to keep the shuffle minimal.
    """
    n_slices = slice_count(timeline)
    bucket_expr = f"pmod(xxhash64(_key), {_BUCKETS_PER_SLICE * n_slices})"
    bucket_sizes = dict(aggregate(timeline, [bucket_expr], "count(*)").collect())
    target_size = sum(bucket_sizes.values()) / n_slices
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > target_size
    ]
    return is_in(bucket_expr, hot_buckets) if hot_buckets else None


def _match_latest_facts(
    timeline: DataFrame, partition_cols: list[str], fallback_expr: str = "NULL"
) -> DataFrame:
    latest_fact = (
        f"max(_fact) {window_clause(partition_cols, _TIME_ORDER, running=True)}"
    )
    matched = timeline.selectExpr(
        "_event", f"coalesce({latest_fact}, {fallback_expr}) AS match"
    )
    return matched.filter("_event IS NOT NULL").selectExpr("_event.*", "match")


def _match_in_time_slices(timeline: DataFrame, is_hot_key: str) -> DataFrame:
    """Match facts with hot keys range-partitioned by time, forward-filling across slices."""
    hot_df = timeline.filter(is_hot_key)
    partition_cols = ["_key", "_slice"]
    time_expr = _AS_NUMBER.get(dict(timeline.dtypes)["_at"], "_at")
    slice_expr = f"IF({is_hot_key}, {range_slice_expr(hot_df, time_expr)}, 0) AS _slice"
    latest_per_slice = aggregate(
        hot_df.selectExpr("*", slice_expr), partition_cols, "max(_fact) AS _last"
    )
    previous_fact = (
        f"lag(_last) IGNORE NULLS {window_clause(['_key'], '_slice')} AS _carried"
    )
    fallback_lookup = LookupTable.of(
        latest_per_slice.selectExpr(*partition_cols, previous_fact)
    )
    # Slicing cannot split rows with the same time, so deduplicate hot-key facts by key and time.
    deduped_facts = aggregate(
        hot_df.filter("_fact IS NOT NULL"), ["_key", "_at"], "max(_fact) AS _fact"
    )
    deduped_timeline = _build_timeline(
        timeline.filter(f"_fact IS NULL OR NOT {is_hot_key}"), deduped_facts
    )
    sliced = fallback_lookup.join_to(
        deduped_timeline.selectExpr("*", slice_expr), partition_cols, "left"
    )
    return _match_latest_facts(sliced, partition_cols, "_carried")
