"""Vectorized word splitting and hashing for batches of texts, using flat arrays within tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum bytes of text a task processes at once. A longer text gets its own slice and is not split.
_SLICE_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace. A null text has no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        bounds = word_lists.offsets.to_numpy().astype(np.int64)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds).respelled(
            encoded.dictionary
        )

    def respelled(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Return a copy with the vocabulary replaced, dropping words that become empty."""
        non_empty = (byte_lengths(vocabulary) > 0)[self.codes]
        bounds = self.bounds - np.searchsorted(np.flatnonzero(~non_empty), self.bounds)
        return TokenizedTexts(vocabulary, self.codes[non_empty], bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word of each text."""
        vocab_hashes = map(xxhash.xxh3_64_intdigest, as_bytes(self.vocabulary))
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text's raw bytes, which may not be valid UTF-8. Nulls become empty bytes."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return each text's length in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``.

    An item that exceeds the limit gets its own slice.
    """
    cumulative = np.cumsum(weights)
    start = 0
    while start < len(weights):
        cutoff = np.searchsorted(
            cumulative, cumulative[start] - weights[start] + limit, "right"
        )
        stop = max(start + 1, int(cutoff))
        yield slice(start, stop)
        start = stop


def slice_by_bytes(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of at most ``max_bytes`` of text. A longer text gets its own slice."""
    yield from slice_by_weight(byte_lengths(texts), max_bytes)
    # Workers are reused across tasks, and Arrow would otherwise retain its peak memory in each.
    pa.default_memory_pool().release_unused()


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column to bound memory use."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    bounds = lengths_to_offsets(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of rows, returning 0 for empty segments. Segments must cover all rows."""
    non_empty = bounds[:-1] < bounds[1:]
    sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every input bit affects all 64 output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Return pseudorandom odd 64-bit multipliers that are deterministic across processes."""
    return (
        mix_bits(mix_bits(np.arange(1, count + 1, dtype=np.uint64)) + np.uint64(seed))
        | 1
    )


def ngram_hashes(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the n-gram formed by the words at ``offsets`` from each position.

    Text boundaries are ignored, so callers must filter out n-grams that extend past their text.
    """
    combined = np.zeros(len(word_hashes), np.uint64)
    multipliers = hash_multipliers(max(offsets) + 1)
    for offset in offsets:
        shifted = word_hashes[offset:]
        combined[: len(shifted)] += shifted * multipliers[offset]
    return combined


def list_array(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.ListArray:
    """Build an Arrow list array from flat values and ``bounds``, or from matrix rows if omitted."""
    if bounds is None:
        bounds = np.arange(len(values) + 1) * values.shape[1]
    flat = values.ravel()
    signed = flat.view(np.int64) if flat.dtype == np.uint64 else flat
    return pa.ListArray.from_arrays(bounds.astype(np.int32), signed)
