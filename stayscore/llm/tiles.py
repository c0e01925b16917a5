"""Co-locate rows that share a hash bucket without enumerating candidate pairs.

Rows are packed into blocks of bounded load, with likely matches adjacent. A tile is a pair of
blocks whose rows are compared by one task. Each row is shuffled once per tile rather than once per
bucket or candidate, a hot bucket is split into many bounded tasks, and each pair of rows is
compared in at most one tile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData

from stayscore.llm.tables import N_ROWS, join_group_stats, with_join_hint, with_offsets
from stayscore.runtime.frames import aggregate
from stayscore.storage.scratch import materialize


def filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Keep the (``row_key``, ``bucket``, ``load``) rows whose bucket has more than one row.

    Adds the bucket's total load as ``bucket_load`` and its minimum row key as ``leader``.
    """
    agg_exprs = ("min(row_key) AS leader", "sum(load) AS bucket_load", N_ROWS)
    bucket_stats = aggregate(members, ["bucket"], *agg_exprs).filter("n_rows > 1")
    return materialize(join_group_stats(members, materialize(bucket_stats), ["bucket"]))


def filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets with more than one ``component`` and add a ``settled`` flag.

    Rows in the same component need no comparison. ``size`` is the size of a row's component, or
    null for a singleton. ``settled`` marks the rows of each bucket's largest component, unless it
    is a singleton.
    """
    bucket_stats = aggregate(
        members,
        ["bucket"],
        "max(struct(size, component)).component AS largest",
        "min(component) < max(component) AS mixed",
        N_ROWS,
    )
    mixed = join_group_stats(
        members, materialize(bucket_stats.filter("mixed").drop("mixed")), ["bucket"]
    )
    settled_expr = "component = largest AND size IS NOT NULL AS settled"
    return materialize(
        mixed.selectExpr("row_key", "bucket", "leader", "load", settled_expr)
    )


def assign_tiles(members: DataFrame, block_load: int) -> DataFrame:
    """Assign each ``row_key`` a ``block`` and the ``tiles`` that pair it with rows in its buckets.

    ``members`` is the output of ``filter_shared_buckets`` with a ``settled`` flag. Two settled
    members of a bucket do not need to be compared.
    """
    agg_exprs = (
        "bool_and(settled) AS settled",
        "min(leader) AS leader",
        "max(load) AS load",
    )
    rows = aggregate(members, ["row_key"], *agg_exprs)
    row_offsets = with_offsets(rows, ["settled", "leader", "row_key"], "load", "offset")
    blocks = materialize(
        row_offsets.selectExpr("row_key", f"offset DIV {block_load} AS block")
    )
    member_blocks = members.select("row_key", "bucket", "settled").join(
        with_join_hint(blocks), "row_key"
    )
    bucket_blocks = aggregate(
        member_blocks,
        ["bucket"],
        "collect_set(block) AS every",
        "collect_set(block) FILTER (WHERE NOT settled) AS unsettled",
        N_ROWS,
    )
    candidate_blocks = bucket_blocks.selectExpr(
        "bucket",
        "n_rows",
        "stack(2, TRUE, unsettled, FALSE, every) AS (settled, others)",
    )
    row_candidates = aggregate(
        join_group_stats(
            member_blocks, materialize(candidate_blocks), ["bucket", "settled"]
        ),
        ["row_key", "block"],
        "array_distinct(flatten(collect_set(others))) AS others",
    )
    tile_expr = (
        "struct(least(block, other) AS low_block, greatest(block, other) AS high_block)"
    )
    return materialize(
        row_candidates.selectExpr(
            "row_key", "block", f"transform(others, other -> {tile_expr}) AS tiles"
        )
    )


def group_by_tile(rows: DataFrame, assignments: DataFrame) -> GroupedData:
    """Replicate each row once per assigned tile and group by ``low_block`` and ``high_block``."""
    exploded = rows.join(with_join_hint(assignments), "row_key").selectExpr(
        "* EXCEPT (tiles)", "inline(tiles)"
    )
    return exploded.groupBy("low_block", "high_block")
