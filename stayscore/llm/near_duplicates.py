"""Near-duplicate clustering using MinHash LSH with sequential Bayesian verification.

1. Compute a sketch of every text in one pass. Texts with identical shingle sets are linked
   immediately and deduplicated to one representative.
2. Compare each member of an oversized LSH bucket within two random samples of bounded size. This
   connects a very large cluster of near duplicates in linear time.
3. Compare, in tiles, all pairs that share a bucket but are still in different components, so no
   candidate pair is missed.

Within a tile, candidates are pruned by the Bayesian test on their signatures, and the rest are
verified on their full shingle sets. Tasks return a spanning forest rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayscore.llm.components import EDGE_SCHEMA, connected_components
from stayscore.llm.minhash import MinHash
from stayscore.llm.tables import (
    N_ROWS,
    join_group_stats,
    select_keyed_texts,
    with_join_hint,
    stored_steps,
    temp_column_name,
)
from stayscore.llm.tiles import (
    group_by_tile,
    assign_tiles,
    filter_mixed_buckets,
    filter_shared_buckets,
)
from stayscore.llm.words import lengths_to_offsets, list_array, split_text_batches
from stayscore.runtime.frames import aggregate
from stayscore.storage.scratch import materialize

_SKETCH_SCHEMA = "doc_id bigint, row_key bigint, n_shingles bigint, digest binary, bands array<bigint>"
_BLOCK_DOCUMENTS = 1024


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = 1 << 19
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Documents are linked if the Jaccard similarity of their shingle sets meets the threshold. Each
    connected component is identified by its smallest id, which is the document marked ``kept``.
    ``block_shingles`` bounds per-task memory and does not affect the result.

    A text shorter than the shingle size yields one shingle. A null or blank text yields none and
    is never linked. Rows that share an id count as one document with the edges of all its texts.
    A row with a null id is never linked, has a null component and is kept. Long texts are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    with stored_steps(documents) as persist_result:
        texts = select_keyed_texts(documents)
        sketches = materialize(
            texts.mapInArrow(
                lambda batches: _compute_sketches(batches, minhash), _SKETCH_SCHEMA
            )
        )
        representatives, exact_edges = _deduplicate_shingle_sets(sketches)
        near_edges = _find_near_duplicate_links(
            texts, representatives, minhash, block_shingles
        )
        labelled = _with_components(
            sketches, connected_components(exact_edges.union(near_edges))
        )
        return persist_result(
            labelled.selectExpr(
                "doc_id",
                "n_shingles",
                "component AS component_id",
                "doc_id <=> component AS kept",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep rows whose id is null or the smallest in its component, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    id_column = temp_column_name()
    with stored_steps(documents) as persist_result:
        components = find_near_duplicates(documents, minhash).filter(
            "doc_id IS NOT NULL"
        )
        id_counts = aggregate(components, [f"doc_id AS {id_column}", "kept"], N_ROWS)
        affected_ids = persist_result(id_counts.filter("NOT kept OR n_rows > 1"))
    join_condition = expr(f"doc_id = {id_column}")
    repeated_ids = affected_ids.filter("kept")
    unique_rows = documents.join(
        with_join_hint(affected_ids.select(id_column)), join_condition, "left_anti"
    )
    if repeated_ids.isEmpty():
        return unique_rows
    repeated_rows = documents.join(
        with_join_hint(repeated_ids.select(id_column)), join_condition, "left_semi"
    )
    return unique_rows.union(repeated_rows.dropDuplicates(["doc_id", "text"]))


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        shingle_sets = minhash.shingle_sets(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "bands": list_array(
                    minhash.band_keys(minhash.signatures(shingle_sets))
                ),
            }
        )


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative sketch per distinct shingle set, and edges from its duplicates."""
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first_expr = "min(struct(doc_id, row_key, n_shingles, bands)) AS first"
    representatives = materialize(
        aggregate(valid_sketches, ["digest"], first_expr, N_ROWS).select(
            "digest", "n_rows", "first.*"
        )
    )
    duplicate_groups = representatives.filter("n_rows > 1").selectExpr(
        "digest", "n_rows", "doc_id AS component"
    )
    duplicates = join_group_stats(
        valid_sketches, materialize(duplicate_groups), ["digest"]
    )
    return representatives, duplicates.selectExpr("doc_id AS member", "component")


def _find_near_duplicate_links(
    texts: DataFrame, representatives: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return edges that span each connected component of the representatives' similarity graph."""
    load_expr = f"greatest(n_shingles, {block_shingles // _BLOCK_DOCUMENTS}) AS load"
    members = filter_shared_buckets(
        representatives.selectExpr(
            "doc_id", "row_key", load_expr, "explode(bands) AS bucket"
        )
    )
    candidate_keys = materialize(members.select("doc_id", "row_key").distinct())
    candidates = materialize(
        texts.join(
            with_join_hint(candidate_keys), candidate_keys.columns, "left_semi"
        ).distinct()
    )

    def verify_candidates(df: DataFrame, tile_assignments: DataFrame) -> DataFrame:
        return group_by_tile(df, tile_assignments).applyInArrow(
            lambda tile: _link(tile, minhash), EDGE_SCHEMA
        )

    skewed_members = members.filter(f"bucket_load > {block_shingles}")
    singletons = candidates.selectExpr("*", "doc_id AS component")
    if skewed_members.isEmpty():
        pending_members = members.selectExpr("*", "FALSE AS settled")
        return verify_candidates(
            singletons, assign_tiles(pending_members, block_shingles)
        )
    components = connected_components(
        verify_candidates(singletons, _sample_tiles(skewed_members, block_shingles))
    )
    band_rows_expr = f"count(*) * {minhash.banding[0]} AS n_rows"
    component_sizes = materialize(
        aggregate(components, ["component"], "count(*) AS size", band_rows_expr)
    )
    labelled = join_group_stats(
        _with_components(members, components), component_sizes, ["component"], "left"
    )
    tile_assignments = assign_tiles(filter_mixed_buckets(labelled), block_shingles)
    return components.union(
        verify_candidates(_with_components(candidates, components), tile_assignments)
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    component_lookup = with_join_hint(components.withColumnRenamed("member", "doc_id"))
    return df.join(component_lookup, "doc_id", "left").selectExpr(
        *df.columns, "coalesce(component, doc_id) AS component"
    )


def _sample_tiles(skewed_members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each row to two salted blocks: one in its largest bucket and one in a random one."""

    def build_tile_expr(salt: int, order_by: str) -> str:
        partition_expr = (
            f"pmod(xxhash64(row_key, {salt}), bucket_load DIV {block_shingles} + 1)"
        )
        block_expr = f"max_by(xxhash64(bucket, {partition_expr}, {salt}), struct({order_by}, bucket))"
        return f"struct({block_expr} AS low_block, {block_expr} AS high_block)"

    tiles_expr = f"array({build_tile_expr(0, 'bucket_load')}, {build_tile_expr(1, 'xxhash64(bucket, row_key)')}) AS tiles"
    return materialize(
        aggregate(skewed_members, ["row_key"], tiles_expr).selectExpr(
            "*", "0L AS block"
        )
    )


def _link(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return edges that merge the components connected by a similar pair in this tile."""
    tile = tile.sort_by("block")
    shingle_sets = minhash.shingle_sets(tile["text"].combine_chunks())
    signatures = minhash.signatures(shingle_sets)
    bands = minhash.band_keys(signatures)
    verifier = _JaccardVerifier(shingle_sets, minhash.threshold)
    old_labels = tile["component"].to_numpy()
    labels = old_labels.copy()
    blocks = tile["block"].to_numpy()
    is_diagonal = tile["low_block"][0] == tile["high_block"][0]
    candidate_ends = (
        np.arange(len(tile)) if is_diagonal else np.searchsorted(blocks, blocks)
    )
    for row in np.flatnonzero(candidate_ends):
        candidates = np.flatnonzero(labels[: candidate_ends[row]] != labels[row])
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if not len(candidates):
            continue
        # One match per component is enough, and its first member usually matches.
        first_indices = np.unique(labels[candidates], return_index=True)[1]
        for subset in (candidates[first_indices], np.delete(candidates, first_indices)):
            unmerged = subset[labels[subset] != labels[row]]
            matches = verifier.similar(
                row, minhash.survivors(signatures, row, unmerged)
            )
            if len(matches):
                merged_labels = np.append(labels[matches], labels[row])
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
    return pa.table(
        {
            "member": old_labels[old_labels != labels],
            "component": labels[old_labels != labels],
        }
    )


class _JaccardVerifier:
    """Verifies candidate pairs within one tile using exact Jaccard similarity."""

    def __init__(self, shingle_sets: list[np.ndarray], threshold: float) -> None:
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.sizes = np.array([len(shingles) for shingles in shingle_sets])
        unique_shingles, codes = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self.sets = np.split(codes, np.cumsum(self.sizes[:-1]))
        self.marked = np.zeros(len(unique_shingles), np.int32)

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        if not len(candidates):
            return candidates
        self.marked[self.sets[row]] = 1
        is_shared = self.marked[
            np.concatenate([self.sets[candidate] for candidate in candidates])
        ]
        self.marked[self.sets[row]] = 0
        intersection = np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )
        union = self.sizes[candidates] + self.sizes[row] - intersection
        return candidates[
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        ]
