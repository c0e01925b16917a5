"""Shingling, MinHash signatures and sequential Bayesian pruning of candidate pairs.

Pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012), with a uniform prior.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayscore.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    slice_by_weight,
    ngram_hashes,
    hash_multipliers,
    mix_bits,
)

# Shingles per chunk, sized to stay in the CPU cache while all permutations are applied.
_CACHED_SHINGLES = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for near-duplicate detection with a target false negative rate.

    A pair with similarity equal to ``threshold`` shares no band with probability at most
    ``miss_probability``. A candidate is pruned once its probability of meeting the threshold falls
    below that same value.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6
    batches: int = 9
    batch_hashes: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1"
            )
        if self._bands_needed(1) > self.length:
            raise ValueError(
                "The signature is too short for this threshold and miss probability"
            )

    @property
    def length(self) -> int:
        """The number of hashes in a signature."""
        return self.batches * self.batch_hashes

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The most selective (band count, hashes per band) that fits in a signature."""
        widths = range(1, self.length + 1)
        valid_widths = itertools.takewhile(
            lambda n: n * self._bands_needed(n) <= self.length, widths
        )
        width = max(valid_widths)
        return self._bands_needed(width), width

    def _bands_needed(self, width: int) -> int:
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-(self.threshold**width))
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matching hashes needed to remain a candidate after each batch.

        Given m matches among n hashes, the posterior probability that the similarity is at least t
        equals the probability of at most m successes in n + 1 trials with success probability t.
        """
        pmf = np.array([1 - self.threshold, self.threshold])
        min_matches = []
        for n_compared in range(1, self.length + 1):
            pmf = np.convolve(pmf, [1 - self.threshold, self.threshold])
            if n_compared % self.batch_hashes == 0:
                min_matches.append(
                    int(np.searchsorted(np.cumsum(pmf), self.miss_probability))
                )
        return min_matches

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes after ASCII lowercasing."""
        tokens = TokenizedTexts.of(pc.ascii_lower(texts))
        hashes = tokens.hashes()
        offsets = range(self.shingle_words)
        shingles = ngram_hashes(hashes, offsets)
        sets = []
        for start, stop in itertools.pairwise(tokens.bounds.tolist()):
            if stop - start < self.shingle_words:
                sets.append(ngram_hashes(hashes[start:stop], offsets)[:1])
            else:
                sorted_shingles = np.sort(
                    shingles[start : stop - self.shingle_words + 1]
                )
                sets.append(
                    sorted_shingles[
                        np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                    ]
                )
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature per shingle set (all zeros for an empty set)."""
        sizes = np.array([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(sizes)
        multipliers = hash_multipliers(self.length, seed=1).astype(np.uint32)
        signatures = np.zeros((len(sets), self.length), np.uint32)
        for chunk in slice_by_weight(sizes[non_empty], _CACHED_SHINGLES):
            rows = non_empty[chunk]
            values = mix_bits(np.concatenate([sets[row] for row in rows])).astype(
                np.uint32
            )
            starts = lengths_to_offsets(sizes[rows])[:-1]
            permuted = np.empty_like(values)
            min_hashes = np.empty((self.length, len(rows)), np.uint32)
            for multiplier, output_row in zip(multipliers, min_hashes):
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted),
                    starts,
                    out=output_row,
                )
            signatures[rows] = min_hashes.T
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return an LSH bucket key for each band of each signature."""
        n_bands, width = self.banding
        weighted = signatures[:, : n_bands * width] * hash_multipliers(
            n_bands * width, seed=2
        )
        return weighted.reshape(len(signatures), n_bands, width).sum(axis=2)

    def survivors(
        self, signatures: np.ndarray, query_row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates for ``query_row`` that pass Bayesian pruning after every batch."""
        matches = np.zeros(len(candidates), np.int64)
        for i, min_matches in enumerate(self.least_matches):
            if not len(candidates):
                break
            batch = signatures[:, i * self.batch_hashes : (i + 1) * self.batch_hashes]
            matches += np.count_nonzero(batch[candidates] == batch[query_row], axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates
