"""Distributed connected components for graphs of any size.

Each iteration contracts bounded edge partitions with union-find, then connects every node's larger
neighbours to its smallest one. The first step includes the small-star operation and the second is
the large-star operation of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
so the number of iterations is at most polylogarithmic. No step collects a node's neighbours into a
single task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayscore.llm.tables import with_join_hint, stored_steps
from stayscore.runtime.frames import aggregate
from stayscore.storage.scratch import materialize

EDGE_SCHEMA = "member bigint, component bigint"


def connected_components(links: DataFrame, task_links: int = 1 << 19) -> DataFrame:
    """Compute connected components from ``(member, component)`` edges, with one row per member.

    In the result, ``component`` is the smallest id reachable from the member. That root id has no
    row of its own.
    """
    with stored_steps(links) as keep_result:
        # Partition by edge first, which leaves each member with at most one edge per partition.
        links, partition_key = materialize(_orient_edges(links)), "member, component"
        while n_edges := links.count():
            partition_expr = f"pmod(xxhash64({partition_key}), {math.ceil(n_edges / task_links)}) AS share"
            partitions = links.selectExpr("*", partition_expr).groupBy("share")
            links = materialize(partitions.applyInArrow(_contract_edges, EDGE_SCHEMA))
            if _is_star_forest(links):
                break
            links, partition_key = materialize(_propagate_min_labels(links)), "member"
        return keep_result(links)


def min_reachable_nodes(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node in ``0..n_nodes-1``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _contract_edges(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate(
        [links["member"].to_numpy(), links["component"].to_numpy()]
    )
    ids, indices = np.unique(endpoints, return_inverse=True)
    roots = ids[min_reachable_nodes(len(ids), *np.split(indices, 2))]
    return pa.table({"member": ids[ids != roots], "component": roots[ids != roots]})


def _orient_edges(links: DataFrame) -> DataFrame:
    edge_exprs = (
        "greatest(member, component) AS member",
        "least(member, component) AS component",
    )
    return links.filter("member != component").selectExpr(*edge_exprs).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every member has exactly one edge, counting both directions."""
    endpoints_df = links.selectExpr(
        "stack(2, member, TRUE, component, FALSE) AS (id, is_member)"
    )
    nodes_df = aggregate(
        endpoints_df, ["id"], "bool_or(is_member) AND count(*) > 1 AS tangled"
    )
    return not nodes_df.selectExpr("bool_or(tangled)").first()[0]


def _propagate_min_labels(links: DataFrame) -> DataFrame:
    min_labels_df = aggregate(links, ["member"], "min(component)").toDF(
        "component", "lowest"
    )
    joined_df = links.join(
        with_join_hint(materialize(min_labels_df)), "component", "left"
    )
    return joined_df.selectExpr(
        "member", "coalesce(lowest, component) AS component"
    ).distinct()
