import itertools
import math

import numpy as np
import pytest

from stayscore.llm.embedding_duplicates import find_embedding_duplicates
from stayscore.llm.lattice import LatticeHash, nearest_points, minimal_vectors
from stayscore.runtime.frames import create_local_dataframe
from tests.llm.corpora import sort_rows, label_connected_components


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2_000, 8))
    min_vectors = minimal_vectors()
    nearest = nearest_points(points)
    assert len(min_vectors) == 240 and set(np.square(min_vectors).sum(axis=1)) == {2}
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ min_vectors.T <= 1).all()


def test_hashes_collide_at_threshold_but_not_for_dissimilar_pairs():
    rng = np.random.default_rng(1)
    hasher = LatticeHash(0.98)
    scopes = np.zeros(1_000, np.uint64)
    vectors, noise = _l2_normalize(rng.normal(size=(2, 1_000, 64)))
    orthogonal = _l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )

    def compute_collision_rate(cosine: float) -> float:
        rotated_cells = hasher.cells(
            cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal, scopes
        )
        return (
            (hasher.cells(vectors, scopes)[:, :, None] == rotated_cells[:, None])
            .any(axis=(1, 2))
            .mean()
        )

    assert (
        compute_collision_rate(0.98) >= 0.998 and compute_collision_rate(0.3) <= 0.002
    )


def _brute_force_duplicates(rows: list[tuple]) -> list[tuple]:
    valid_rows = {
        index: (label, len(vector), _l2_normalize(np.array(vector)))
        for index, (vec_id, vector, label) in enumerate(rows)
        if None not in (vec_id, vector, label)
        and any(vector)
        and all(value is not None and math.isfinite(value) for value in vector)
    }
    edges = [
        (src, dst)
        for (src, left), (dst, right) in itertools.combinations(valid_rows.items(), 2)
        if left[:2] == right[:2] and left[2] @ right[2] >= 0.98
    ]
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows))
    components = label_connected_components(
        ids, [(ids[src], ids[dst]) for src, dst in edges]
    )
    return [
        (n, degree, components[n], n == components[n])
        for n, degree in zip(ids, degrees.tolist())
    ]


@pytest.mark.parametrize(
    ("block_vectors", "broadcast_bytes"),
    [(1_024, 1 << 20), (30, 0)],
    ids=["roomy", "tight"],
)
def test_edge_counts_and_components_match_brute_force(
    spark, limits, block_vectors, broadcast_bytes
):
    rng = np.random.default_rng(2)
    cluster = _l2_normalize(rng.normal(size=32)) + rng.normal(
        0, [[0.024], [0.012]] * 70, (140, 32)
    )
    vectors = np.vstack(
        [cluster, cluster[:9], 3 * cluster[:5], rng.normal(size=(80, 32))]
    )
    labels = [0] * 100 + [1] * 40 + [0] * 94
    ids = rng.permutation(len(vectors)).tolist()
    rows = list(zip(ids, vectors.astype(np.float32).tolist(), labels))
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows += [(500 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(600, [1.0, 2.0], None), (601, [1.0, 2.0], None), (None, [1.0, 2.0], 0)]
    rows += [
        (602, [1.0, 2.0], 0),
        (602, [1.0, 2.0], 0),
        (603, [2.0, 4.0], 0),
        (604, [1, 2, 0], 0),
    ]
    vectors_df = create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<float>, label int"
    )
    with limits(broadcastBytes=broadcast_bytes):
        conflicting_df = vectors_df.selectExpr(
            "*", "0 AS row_key", "0 AS n_links", "0 AS cells"
        )
        components_df = find_embedding_duplicates(
            conflicting_df, block_vectors=block_vectors
        )
    assert sort_rows(components_df.collect()) == sort_rows(
        _brute_force_duplicates(rows)
    )
