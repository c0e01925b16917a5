"""Directly addressable codes (DACs): variable-length integer encoding with random access.

See Brisaboa, Ladra and Navarro, "DACs: Bringing Direct Access to Variable-Length Codes" (2013).

Values are first replaced by their frequency rank, so that most fit in one byte. Level 0 stores the
lowest byte of every rank, level 1 the next byte of ranks that need one, and so on. A continuation
bitmap marks those entries, and a directory stores the number of set bits before each bitmap block,
which gives an entry's index in the next level. All numbers are little-endian. The layout is::

    "DAC1"  uint32 number of symbols  uint32 entries in each of 4 levels
    uint32 symbols by rank
    per level:  uint8 chunks, and if a level follows:  bitmap (lowest bit first)  uint32 directory
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAGIC = b"DAC1"
_HEADER = "<4sI4I"
_HEADER_BYTES = struct.calcsize(_HEADER)
_LEVELS = 4
_BLOCK_BITS = 512


def encode_values(values: np.ndarray) -> bytes:
    """Encode a sequence of unsigned 32-bit integers in DAC format."""
    symbols, counts = np.unique(values, return_counts=True)
    symbols = symbols[np.argsort(-counts, kind="stable")]
    rank_by_symbol = np.zeros(int(symbols.max(initial=0)) + 1, np.uint32)
    rank_by_symbol[symbols] = np.arange(len(symbols))
    remaining = rank_by_symbol[values]
    sizes = []
    sections = [symbols.astype("<u4")]
    for _ in range(_LEVELS):
        sizes.append(len(remaining))
        sections.append(remaining.astype(np.uint8))
        has_next_byte = remaining > 0xFF
        remaining = remaining[has_next_byte] >> 8
        if len(remaining):
            bitmap = np.packbits(has_next_byte, bitorder="little")
            block_offsets = np.arange(0, len(bitmap), _BLOCK_BITS // 8)
            popcounts = np.add.reduceat(
                np.bitwise_count(bitmap), block_offsets, dtype=np.int64
            )
            sections += [bitmap, (np.cumsum(popcounts) - popcounts).astype("<u4")]
    return b"".join([struct.pack(_HEADER, _MAGIC, len(symbols), *sizes), *sections])


class _Level(NamedTuple):
    size: int
    chunks: int
    bitmap: int
    directory: int


class DacReader:
    """Random-access reader for local or remote DAC data, fetched via ``read(offset, length)``."""

    def __init__(self, read: Callable[[int, int], bytes]) -> None:
        self._read = read
        magic, self._n_symbols, *sizes = struct.unpack(_HEADER, read(0, _HEADER_BYTES))
        if magic != _MAGIC:
            raise ValueError("These bytes are not directly addressable codes")
        self._levels = []
        offset = _HEADER_BYTES + 4 * self._n_symbols
        for size in filter(None, sizes):
            level = _Level(size, offset, offset + size, offset + size + -(-size // 8))
            self._levels.append(level)
            offset = level.directory + 4 * -(-size // _BLOCK_BITS)

    def __len__(self) -> int:
        return self._levels[0].size if self._levels else 0

    def __getitem__(self, place: int) -> int:
        """Decode only the value at index ``place``, reading at most 69 bytes per level."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        rank = 0
        for depth, level in enumerate(self._levels):
            rank |= self._number(level.chunks + place, 1) << 8 * depth
            if level is self._levels[-1]:
                break
            block, bit = divmod(place, _BLOCK_BITS)
            bits = self._number(level.bitmap + block * _BLOCK_BITS // 8, bit // 8 + 1)
            if not bits >> bit & 1:
                break
            place = (
                self._number(level.directory + 4 * block, 4)
                + (bits % (1 << bit)).bit_count()
            )
        return self._number(_HEADER_BYTES + 4 * rank, 4)

    def _number(self, offset: int, length: int) -> int:
        return int.from_bytes(self._read(offset, length), "little")

    def decode(self) -> np.ndarray:
        """Decode all values as little-endian unsigned 32-bit integers."""
        ranks = np.zeros(0, np.uint32)
        for level in reversed(self._levels):
            high_bits = ranks << 8
            ranks = np.frombuffer(
                self._read(level.chunks, level.size), np.uint8
            ).astype(np.uint32)
            if len(high_bits):
                bitmap = self._read(level.bitmap, level.directory - level.bitmap)
                has_next_byte = np.unpackbits(
                    np.frombuffer(bitmap, np.uint8), bitorder="little"
                )
                ranks[np.flatnonzero(has_next_byte.view(bool))] |= high_bits
        return np.frombuffer(self._read(_HEADER_BYTES, 4 * self._n_symbols), "<u4")[
            ranks
        ]
