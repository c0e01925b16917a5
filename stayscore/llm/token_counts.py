"""Count greedy WordPiece tokens in one linear pass, without building the pieces.

The automaton is LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (2021), with each
node's list of failure pops reduced to its length.
"""

from __future__ import annotations

import functools
from collections import deque
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from stayscore.llm.tables import with_text_columns
from stayscore.llm.words import TokenizedTexts, as_bytes, segment_sums

_WORD_START, _CONTINUATION, _DEAD_END = 0, 1, -1
_WORD_CACHE_SIZE = 1 << 18


class WordPieceAutomaton:
    """A trie of word-initial and continuation pieces.

    When no edge matches, a node's failure link points to the state reached after removing the
    longest matching prefixes. ``pops`` holds the number of pieces removed.
    """

    def __init__(self, initial: Iterable[str], continuations: Iterable[str]) -> None:
        self.edges: list[dict[str, int]] = [{}, {}]
        terminals = {self._insert(_WORD_START, piece) for piece in initial}
        terminals |= {
            self._insert(_CONTINUATION, piece) for piece in continuations if piece
        }
        self.links = [
            _CONTINUATION if n in terminals else _DEAD_END
            for n in range(len(self.edges))
        ]
        self.pops = [int(node in terminals) for node in range(len(self.edges))]
        queue = deque([_CONTINUATION, _WORD_START])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                queue.append(node)
                if node not in terminals:
                    self._link(node, parent, character)

    @classmethod
    def from_sentencepiece(cls, path: str) -> WordPieceAutomaton:
        """Build an automaton from a SentencePiece model's regular pieces.

        SentencePiece marks word-initial pieces with U+2581.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [
            model.id_to_piece(piece_id)
            for piece_id in range(model.vocab_size())
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        ]
        initial = [piece[1:] for piece in pieces if piece.startswith("▁")]
        return cls(initial, [piece for piece in pieces if not piece.startswith("▁")])

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self.edges[node].setdefault(character, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _link(self, node: int, parent: int, character: str) -> None:
        fallback = self.links[parent]
        n_pops = self.pops[parent]
        while fallback != _DEAD_END and character not in self.edges[fallback]:
            fallback, n_pops = self.links[fallback], n_pops + self.pops[fallback]
        if fallback != _DEAD_END:
            self.links[node], self.pops[node] = self.edges[fallback][character], n_pops

    def count(self, word: str) -> int:
        """Return a word's longest-match-first piece count, or 0 if it cannot be tokenized."""
        edges = self.edges
        links = self.links
        pops = self.pops
        node, n_pieces = _WORD_START, 0
        for character in word:
            while character not in edges[node]:
                node, n_pieces = links[node], n_pieces + pops[node]
                if node == _DEAD_END:
                    return 0
            node = edges[node][character]
        while node != _CONTINUATION:
            node, n_pieces = links[node], n_pieces + pops[node]
            if node == _DEAD_END:
                return 0
        return n_pieces


def count_tokens(documents: DataFrame, automaton: WordPieceAutomaton) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` without a shuffle.

    A word that cannot be tokenized counts as one unknown token. There is no word length limit,
    rows are processed independently, and null or blank text gives zero for all three counts.
    Existing columns with these names are replaced. Empty input produces empty output.
    """
    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return with_text_columns(documents, _CachedTokenCounter(automaton), schema)


class _CachedTokenCounter:
    """Counts tokens in batches of texts, with a per-task LRU cache keyed by word."""

    def __init__(self, automaton: WordPieceAutomaton) -> None:
        self.automaton = automaton

    @functools.cached_property
    def _count_word(self) -> Callable[[bytes], int]:
        count = self.automaton.count
        memoize = functools.lru_cache(_WORD_CACHE_SIZE)
        return memoize(lambda word: count(word.decode(errors="replace")))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = TokenizedTexts.of(texts)
        vocab_piece_counts = np.fromiter(
            map(self._count_word, as_bytes(words.vocabulary)), np.int64
        )
        piece_counts = vocab_piece_counts[words.codes]
        n_unknown = segment_sums((piece_counts == 0).astype(np.int64), words.bounds)
        return (
            words.lengths,
            segment_sums(piece_counts, words.bounds) + n_unknown,
            n_unknown,
        )
