"""Word-level sparse suffix trees: minimizer-based suffix sampling and repeat detection.

A subtree is stored as its sorted leaves and the depth at which each leaf branches from the previous
one (the LCP array), as in Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree
Construction for Very Long Strings" (2011). An internal node of depth d is a maximal run of leaves
that branch at depth d or deeper.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stayscore.llm.words import TokenizedTexts, ngram_hashes, concat_ranges


class Minimizers(NamedTuple):
    """Anchor positions whose suffixes represent all sliding windows in a batch of texts.

    Each window is represented by its minimizer, the n-gram with the lowest hash, so identical
    windows have the same n-gram at the same offset. The windows that an anchor represents lie
    within the word range ``[position - lead, position + follow)``.
    """

    position: np.ndarray
    gram: np.ndarray
    lead: np.ndarray
    follow: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, window: int, ngram_size: int) -> Minimizers:
        """Compute the minimizers of all windows that do not cross a text boundary."""
        ngrams = ngram_hashes(words.hashes(), range(ngram_size))
        rolling_min = ngrams >> 32 << 32 | np.arange(len(ngrams), dtype=np.uint64)
        n_covered = 1
        ngrams_per_window = window - ngram_size + 1
        while n_covered < ngrams_per_window:
            step = min(n_covered, ngrams_per_window - n_covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            n_covered += step
        starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.lengths - window + 1, 0)
        )
        anchors = rolling_min[starts].astype(np.uint32).astype(np.int64)
        run_bounds = np.flatnonzero(np.diff(anchors, prepend=-1, append=-1))
        position = anchors[run_bounds[:-1]]
        first_start = starts[run_bounds[:-1]]
        last_start = starts[run_bounds[1:] - 1]
        return cls(
            position,
            ngrams[position].view(np.int64),
            position - first_start,
            last_start + window - position,
        )


class Subtree:
    """A depth-limited compacted trie of word sequences."""

    def __init__(
        self, words: TokenizedTexts, max_depth: int, backwards: bool = False
    ) -> None:
        self.lengths = words.lengths
        row_indices = np.repeat(np.arange(len(self.lengths)), self.lengths)
        offsets = np.arange(len(row_indices)) - words.bounds[row_indices]
        # Reserve the last column so that every sequence ends in a terminator.
        paths = np.full((len(self.lengths), max_depth + 1), -1, np.int32)
        paths[
            row_indices,
            self.lengths[row_indices] - 1 - offsets if backwards else offsets,
        ] = words.codes
        self.leaves = np.argsort(paths.view(f"V{paths.strides[0]}").ravel())
        sorted_paths = paths[self.leaves]
        is_mismatch = (sorted_paths[1:] != sorted_paths[:-1]) | (sorted_paths[1:] < 0)
        self.branch_depths = np.append(-1, is_mismatch.argmax(axis=1))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of the first node at ``depth`` or deeper on each sequence's path."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.branch_depths < depth) - 1
        return node_ids


def find_maximal_repeats(
    suffixes: TokenizedTexts, contexts: TokenizedTexts, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far matches with earlier documents extend left and right of each suffix's start.

    A deep node in the suffix tree is a right-maximal repeat. The trie of the reversed left
    ``contexts`` extends it to the left. Both extents are 0 unless together they cover a full
    ``window`` shared with a document that has a smaller id.
    """
    suffix_tree = Subtree(suffixes, window)
    context_tree = Subtree(contexts, int(contexts.lengths.max()), backwards=True)
    doc_order = np.argsort(doc_ids, kind="stable")
    left_extent, right_extent = np.zeros((2, len(doc_ids)), np.int32)
    for n_left in range(context_tree.lengths.max() + 1):
        covers_window = (context_tree.lengths >= n_left) & (
            suffix_tree.lengths >= window - n_left
        )
        leaves = doc_order[covers_window[doc_order]]
        window_keys = suffix_tree.nodes_at(window - n_left) * len(
            doc_ids
        ) + context_tree.nodes_at(n_left)
        _, first_indices, group_ids = np.unique(
            window_keys[leaves], return_index=True, return_inverse=True
        )
        repeats = leaves[doc_ids[leaves] > doc_ids[leaves[first_indices]][group_ids]]
        left_extent[repeats] = n_left
        right_extent[repeats] = np.maximum(right_extent[repeats], window - n_left)
    return left_extent, right_extent
