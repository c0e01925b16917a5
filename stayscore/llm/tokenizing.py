"""Encode batches of texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import itertools
import re
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stayscore.llm.words import (
    TokenizedTexts,
    as_bytes,
    lengths_to_offsets,
    byte_lengths,
    segment_sums,
)

_WORD_CACHE_SIZE = 1 << 19
_MAX_CACHED_WORD_LENGTH = 32
_IS_PUNCTUATION = np.array([chr(byte) in ".,;:!?#$%&*" for byte in range(256)])
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))


class TextEncoder:
    """Encodes each text in a single call, which works with any tokenizer.

    The tokenizer definition is serialized with the encoder and sent to the executors.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text counts, without adding special tokens."""
        encoded = [_encode_text(self._tokenizer, text) for text in as_bytes(texts)]
        ids = np.fromiter(itertools.chain.from_iterable(encoded), np.uint32)
        return ids, np.array([len(text_ids) for text_ids in encoded])


class CachedWordEncoder(TextEncoder):
    """Produces the same ids as ``TextEncoder`` several times faster, using a per-task word cache.

    The tokenizer must drop whitespace, normalize Latin letters independently, and always split on
    whitespace and between a letter and a following punctuation mark in ``.,;:!?#$%&*``.
    """

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """See ``TextEncoder.encode``."""
        words = TokenizedTexts.of(_separate_punctuation(texts))
        packed = list(map(self._packed_ids.__getitem__, as_bytes(words.vocabulary)))
        encoded_vocab = pa.array(packed, pa.large_binary())
        counts = segment_sums(
            (byte_lengths(encoded_vocab) // 4)[words.codes], words.bounds
        )
        _, _, ids = encoded_vocab.take(words.codes).buffers()
        return np.frombuffer(ids, np.uint32, counts.sum()), counts

    @cached_property
    def _packed_ids(self) -> _BoundedCache:
        """Cache of packed token ids by word.

        As a fast path, words of known Latin letters are normalized with a lookup table and passed
        directly to the tokenizer's model.
        """
        tokenizer = self._tokenizer
        char_map = self._letter_spellings()
        tokenize = tokenizer.model.tokenize
        is_latin_word = re.compile(
            f"[{''.join(map(chr, char_map))}]+" if char_map else ""
        ).fullmatch

        def encode_word(word: bytes) -> bytes:
            text = word.decode(errors="replace")
            if text and is_latin_word(text):
                return array(
                    "I", [t.id for t in tokenize(text.translate(char_map))]
                ).tobytes()
            return array("I", _encode_text(tokenizer, word)).tobytes()

        return _BoundedCache(encode_word)

    def _letter_spellings(self) -> dict[int, str]:
        """Map Latin letters to their normalized forms, skipping any the pre-tokenizer splits on."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char_map = {}
        for letter in _LATIN_LETTERS:
            word = (
                normalizer.normalize_str(f"a{letter}a") if normalizer else f"a{letter}a"
            )
            (piece, _), *rest = pre_tokenizer.pre_tokenize_str(word)
            if not rest and piece[0] == piece[-1] == "a":
                char_map[ord(letter)] = piece[1:-1]
        return char_map


def _encode_text(tokenizer: Tokenizer, text: bytes) -> list[int]:
    return tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids


class _BoundedCache(dict):
    """A size-limited cache with no eviction, since frequent words tend to appear early."""

    def __init__(self, compute: Callable[[bytes], bytes]) -> None:
        self._compute = compute

    def __missing__(self, word: bytes) -> bytes:
        result = self._compute(word)
        if len(self) < _WORD_CACHE_SIZE and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = result
        return result


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before any of ``.,;:!?#$%&*`` that follows an ASCII or Latin-1 letter."""
    data = np.frombuffer(b"".join(as_bytes(texts)), np.uint8)
    punct_indices = np.flatnonzero(_IS_PUNCTUATION[data[2:]]) + 2
    prev_byte = data[punct_indices - 1]
    lead_byte = data[punct_indices - 2]
    # UTF-8 encodes U+00C0 to U+00FF as the byte 0xC3 followed by the code point minus 0x40.
    prev_code_point = np.where(
        lead_byte == 0xC3, prev_byte + 0x40, np.where(prev_byte < 0x80, prev_byte, 0)
    )
    punct_indices = punct_indices[
        np.char.isalpha(prev_code_point.astype("<u4").view("<U1"))
    ]
    bounds = lengths_to_offsets(byte_lengths(texts))
    buffers = bounds + np.searchsorted(punct_indices, bounds), np.insert(
        data, punct_indices, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))
