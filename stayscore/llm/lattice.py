"""Locality-sensitive hashing (LSH) of unit vectors using the E8 lattice.

Decoding follows Conway and Sloane, "Fast Quantizing and Decoding Algorithms for Lattice Quantizers
and Codes" (1982).
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np

from stayscore.llm.words import hash_multipliers, mix_bits


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each 8-dimensional row."""
    integers = _nearest_even_sum(points)
    half_integers = _nearest_even_sum(points - 0.5) + 0.5
    use_integers = np.square(points - integers).sum(axis=1) <= np.square(
        points - half_integers
    ).sum(axis=1)
    return np.where(use_integers[:, None], integers, half_integers)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_cols = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.where(
        points[odd_rows, max_error_cols] >= rounded[odd_rows, max_error_cols], 1, -1
    )
    return rounded


def minimal_vectors() -> np.ndarray:
    """Return the 240 minimal vectors of E8, one for each facet of a Voronoi cell."""
    half_integers = np.array(list(itertools.product((0.5, -0.5), repeat=8)))
    integer_roots = [
        sign_i * e_i + sign_j * e_j
        for e_i, e_j in itertools.combinations(np.eye(8), 2)
        for sign_i, sign_j in itertools.product((1, -1), repeat=2)
    ]
    return np.vstack([integer_roots, half_integers[half_integers.sum(axis=1) % 2 == 0]])


@dataclass(frozen=True)
class LatticeHash:
    """LSH with ``tables`` hash tables, where each bucket is a product of ``lattices`` E8 cells.

    Projections are scaled so that two vectors with cosine similarity equal to ``threshold`` differ
    by about ``spread`` lattice units per coordinate. With the defaults, over 99.9% of such pairs
    share a bucket. More lattices make buckets more selective, and more tables increase recall.
    """

    threshold: float = 0.98
    tables: int = 12
    lattices: int = 4
    spread: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1")

    def cells(self, unit_vectors: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Return each vector's base bucket per table, plus the nearest adjacent one per lattice.

        Vectors with different ``scopes`` hash to different buckets.
        """
        n_vectors = len(unit_vectors)
        projected_dim = self.tables * self.lattices * 8
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        scale = self.spread / math.sqrt(2 - 2 * self.threshold)
        projection = rng.standard_normal((unit_vectors.shape[1], projected_dim)) * scale
        points = (unit_vectors @ projection + rng.uniform(0, 2, projected_dim)).reshape(
            -1, 8
        )
        quantized = nearest_points(points)
        probe_offsets = minimal_vectors()
        nearest_facets = ((points - quantized) @ probe_offsets.T).argmax(axis=1)
        multipliers = hash_multipliers(projected_dim).reshape(
            self.tables, self.lattices, 8
        )

        def linear_hash(lattice_points: np.ndarray) -> np.ndarray:
            doubled = (2 * lattice_points).astype(np.int64).view(np.uint64)
            return (doubled.reshape(n_vectors, *multipliers.shape) * multipliers).sum(
                axis=3
            )

        base_buckets = linear_hash(quantized).sum(axis=2, keepdims=True)
        base_buckets += mix_bits(
            scopes[:, None] + hash_multipliers(self.tables, seed=1)
        )[:, :, None]
        probe_buckets = base_buckets + linear_hash(probe_offsets[nearest_facets])
        return np.concatenate([base_buckets, probe_buckets], axis=2).reshape(
            n_vectors, -1
        )
