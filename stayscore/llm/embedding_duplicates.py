"""Near-duplicate embedding detection using multi-probe E8 lattice hashing.

Identical vectors are deduplicated first. Dense LSH buckets are grouped into clusters, and vectors
within half the threshold angle of a cluster's centroid form its core. By the triangle inequality,
all vectors in a core are linked, so their links are counted without pairwise comparison. Every
other pair that shares a bucket is assigned to exactly one tile, which verifies cosine similarity
and returns one row per vector rather than one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stayscore.functions.sql import literal
from stayscore.llm.components import connected_components, min_reachable_nodes
from stayscore.llm.lattice import LatticeHash
from stayscore.llm.tables import N_ROWS, join_group_stats, with_join_hint, stored_steps
from stayscore.llm.tiles import (
    group_by_tile,
    assign_tiles,
    filter_mixed_buckets,
    filter_shared_buckets,
)
from stayscore.llm.words import list_array
from stayscore.runtime.frames import aggregate, with_non_inlined_columns
from stayscore.storage.scratch import materialize

_IS_VALID_EMBEDDING = (
    "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> abs(x) < double('inf'))"
)
# Two differently seeded hashes form a 128-bit fingerprint of the label and embedding.
_FINGERPRINT_EXPRS = {
    "row_key": "xxhash64(label, embedding)",
    "check": "xxhash64(1, embedding, label)",
}
_LINK_SCHEMA = (
    "row_key bigint, check bigint, n_links bigint, member bigint, component bigint"
)
_HASH_BATCH_SIZE = 128
_ROUNDING_MARGIN = 1e-9


def find_embedding_duplicates(
    embeddings: DataFrame, lsh: LatticeHash = LatticeHash(), block_vectors: int = 1024
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    Two rows are linked if they have the same ``label``, share an LSH bucket, and the cosine
    similarity of their ``embedding`` values, in double precision, meets the threshold. The component
    id is the smallest id in the connected component. ``block_vectors`` limits per-task memory and
    never causes a link to be missed.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or
    contains a null or non-finite value. Vectors of different dimensions are never linked. Duplicate
    rows are linked to each other, rows with the same id share a component, and a row with a null id
    has no component and is kept. Other columns are ignored, and empty input produces empty output.
    """
    fingerprint_exprs = [
        f"IF({_IS_VALID_EMBEDDING}, {expr}, NULL) AS {name}"
        for name, expr in _FINGERPRINT_EXPRS.items()
    ]
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "label", "embedding", *fingerprint_exprs
    )
    with stored_steps(embeddings) as persist:
        rows = materialize(rows)
        deduplicated = aggregate(
            rows.filter("row_key IS NOT NULL"),
            [*_FINGERPRINT_EXPRS, "label", "embedding"],
            "min(vec_id) AS first_id",
            "count(*) AS copies",
        ).selectExpr("* EXCEPT (label)", "xxhash64(label, size(embedding)) AS scope")
        output_schema = f"{deduplicated.schema.toDDL()}, cells array<bigint>"
        vectors = materialize(
            deduplicated.mapInArrow(
                lambda batches: _assign_lsh_buckets(batches, lsh), output_schema
            )
        )
        return persist(
            _build_group_report(
                rows,
                vectors,
                materialize(_find_similarity_links(vectors, lsh, block_vectors)),
            )
        )


def _find_similarity_links(
    vectors: DataFrame, lsh: LatticeHash, block_vectors: int
) -> DataFrame:
    """Return partial link counts for distinct vectors, with the smallest locally reachable id."""

    def verify_candidates(df: DataFrame, bucket_members: DataFrame) -> DataFrame:
        tiles = group_by_tile(df, assign_tiles(bucket_members, block_vectors))
        return tiles.applyInArrow(lambda tile: _link(tile, lsh), _LINK_SCHEMA)

    buckets = vectors.selectExpr("row_key", "1L AS load", "explode(cells) AS bucket")
    members = filter_shared_buckets(buckets)
    dense_members = members.filter(f"bucket_load > {block_vectors // 2}")
    if dense_members.isEmpty():
        singletons = vectors.selectExpr("*", "row_key AS component")
        return verify_candidates(
            singletons, members.selectExpr("*", "FALSE AS settled")
        )
    cores = _find_cluster_cores(
        vectors.join(_assign_dense_clusters(dense_members), "row_key"), lsh.threshold
    )
    core_lookup = with_join_hint(cores.select("row_key", "core", "size"))

    def with_cores(df: DataFrame) -> DataFrame:
        component_expr = "coalesce(core, row_key) AS component"
        return df.join(core_lookup, "row_key", "left").selectExpr("*", component_expr)

    intra_core_links = cores.selectExpr(
        *_FINGERPRINT_EXPRS, "size - copies", "first_id", "core_id"
    )
    return verify_candidates(
        with_cores(vectors), filter_mixed_buckets(with_cores(members))
    ).union(intra_core_links)


def _assign_dense_clusters(dense_members: DataFrame) -> DataFrame:
    """Assign each row a cluster id: the largest bucket of any row it shares a bucket with."""
    largest_buckets = aggregate(
        dense_members, ["row_key"], "max(struct(bucket_load, bucket)) AS top"
    )
    with_largest = dense_members.join(
        with_join_hint(materialize(largest_buckets)), "row_key"
    )
    bucket_stats = aggregate(with_largest, ["bucket"], "max(top) AS top", N_ROWS)
    with_stats = join_group_stats(dense_members, materialize(bucket_stats), ["bucket"])
    return aggregate(with_stats, ["row_key"], "max(top).bucket AS crowd")


def _find_cluster_cores(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return vectors near their cluster centroid, with their ``core``, its ``size`` and min id."""

    def dot_product(left: str, right: str) -> str:
        products = f"zip_with({left}, {right}, (x, y) -> double(x) * y)"
        return f"aggregate({products}, 0D, (total, term) -> total + term)"

    with_norm = with_non_inlined_columns(
        vectors, norm=f"sqrt({dot_product('embedding', 'embedding')})"
    )
    unit_vectors = materialize(
        with_norm.filter("norm > 1e-100 AND norm < 1e100").selectExpr(
            *(*_FINGERPRINT_EXPRS, "first_id", "copies"),
            "xxhash64(crowd, scope) AS core",
            "transform(embedding, x -> x / norm) AS unit",
        )
    )
    coordinates = unit_vectors.selectExpr("core", "posexplode(unit) AS (axis, value)")
    centroids = aggregate(
        aggregate(coordinates, ["core", "axis"], "sum(value) AS total", N_ROWS),
        ["core"],
        "sort_array(collect_list(struct(axis, total))).total AS centre",
        "sqrt(sum(total * total)) AS norm",
        "max(n_rows) AS n_rows",
    )
    half_angle_cosine = literal(math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN)
    with_centroid = join_group_stats(unit_vectors, materialize(centroids), ["core"])
    near_centroid = with_centroid.filter(
        f"{dot_product('unit', 'centre')} > norm * {half_angle_cosine}"
    )
    core_members = materialize(near_centroid.drop("unit", "centre", "norm"))
    core_stats = aggregate(
        core_members,
        ["core"],
        "sum(copies) AS size",
        "min(first_id) AS core_id",
        N_ROWS,
    )
    return materialize(
        join_group_stats(core_members, materialize(core_stats), ["core"])
    )


def _build_group_report(
    rows: DataFrame, vectors: DataFrame, links: DataFrame
) -> DataFrame:
    fingerprint_cols = list(_FINGERPRINT_EXPRS)
    exact_duplicates = vectors.filter("copies > 1").selectExpr(
        *fingerprint_cols, "copies - 1", "first_id"
    )
    partial_counts = links.select(*fingerprint_cols, "n_links", "member").union(
        exact_duplicates
    )
    link_counts = aggregate(
        partial_counts,
        fingerprint_cols,
        "sum(n_links) AS n_links",
        "min(member) AS first_id",
    )
    with_counts = materialize(
        rows.join(
            with_join_hint(materialize(link_counts)), fingerprint_cols, "left"
        ).selectExpr("vec_id AS member", "first_id", "coalesce(n_links, 0) AS n_links")
    )
    edges = links.select("member", "component").union(
        with_counts.select("member", "first_id")
    )
    return with_counts.join(
        with_join_hint(connected_components(edges)), "member", "left"
    ).selectExpr(
        "member AS vec_id",
        "n_links",
        "coalesce(component, member) AS component_id",
        "component IS NULL AS kept",
    )


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _scaled(embeddings: pa.Array) -> np.ndarray:
    """Convert same-dimension vectors to float64, scaled by powers of two to keep squares in range."""
    vectors = _to_matrix(embeddings).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _assign_lsh_buckets(
    batches: Iterator[pa.RecordBatch], lsh: LatticeHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"])
        for dim in dims.unique():
            same_dim_rows = batch.filter(pc.equal(dims, dim))
            for start in range(0, len(same_dim_rows), _HASH_BATCH_SIZE):
                chunk = same_dim_rows.slice(start, _HASH_BATCH_SIZE)
                vectors = _scaled(chunk["embedding"])
                unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                buckets = lsh.cells(
                    unit_vectors, chunk["scope"].to_numpy().view(np.uint64)
                )
                yield chunk.append_column("cells", list_array(buckets))


def _link(tile: pa.Table, lsh: LatticeHash) -> pa.Table:
    """Return the link count and smallest reachable id for each linked vector in the tile."""
    tile = tile.sort_by("first_id")
    scopes = tile["scope"].to_numpy()
    pairs = []
    for scope in np.unique(scopes):
        row_indices = np.flatnonzero(scopes == scope)
        pairs.append(row_indices[_find_similar_pairs(tile.take(row_indices), lsh)])
    left, right = np.concatenate(pairs).T
    ids = tile["first_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, np.append(left, right), np.append(copies[right], copies[left]))
    columns = {
        **{name: tile[name] for name in _FINGERPRINT_EXPRS},
        "n_links": n_links,
        "member": ids,
        "component": ids[min_reachable_nodes(len(tile), left, right)],
    }
    return pa.table(columns).filter(n_links > 0)


def _find_similar_pairs(tile: pa.Table, lsh: LatticeHash) -> np.ndarray:
    """Return this tile's row index pairs that meet the similarity threshold and share a bucket.

    All rows must have the same scope. Pairs within a core are excluded. Cosine similarity is
    checked first because a single matrix product is cheaper than comparing buckets.
    """
    vectors = _scaled(tile["embedding"].combine_chunks())
    blocks = tile["block"].to_numpy()
    low = np.flatnonzero(blocks == tile["low_block"][0].as_py())
    high = np.flatnonzero(blocks == tile["high_block"][0].as_py())
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors[low] @ vectors[high].T / np.outer(norms[low], norms[high])
    cores = tile["component"].to_numpy()
    is_candidate = (cosines >= lsh.threshold) & (cores[low, None] != cores[high])
    left, right = np.nonzero(
        np.triu(is_candidate, 1) if np.array_equal(low, high) else is_candidate
    )
    pairs = np.column_stack([low[left], high[right]])
    unmatched = np.arange(len(pairs))
    for buckets in np.hsplit(_to_matrix(tile["cells"].combine_chunks()), lsh.tables):
        right_buckets = buckets[pairs[unmatched, 1]]
        shares_bucket = np.zeros(len(unmatched), bool)
        for probe in buckets.T:
            shares_bucket |= (right_buckets == probe[pairs[unmatched, :1]]).any(axis=1)
        unmatched = unmatched[~shares_bucket]
    return np.delete(pairs, unmatched, axis=0)
