"""A linear-chain conditional random field (CRF) for word-level language identification.

See Lafferty et al., "Conditional Random Fields" (2001).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stayscore.llm.factorization import AdaGrad
from stayscore.llm.words import (
    TokenizedTexts,
    as_bytes,
    lengths_to_offsets,
    ngram_hashes,
    mix_bits,
    segment_sums,
)

_FEATURE_BITS = 17
# Index 0 is reserved for "no feature" and always has zero weight.
_HASHED_FEATURES = 1 + (1 << _FEATURE_BITS)
_GRAM_LENGTHS, _AFFIX_LENGTHS = (1, 2, 3), (3, 4)
_LEXICON_MIN_COUNT = 3


class WordFeatures(NamedTuple):
    """Hashed features for a batch of words, after lowercasing and removing non-letters.

    ``grams`` has a column for each letter and for the boundary before each word; word ``i`` spans
    columns ``bounds[i]:bounds[i + 1]``. ``affixes`` has one column per word.
    """

    grams: np.ndarray
    bounds: np.ndarray
    affixes: np.ndarray
    identities: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> WordFeatures:
        """Hash each word along with its character n-grams, prefixes and suffixes."""
        text = b" ".join([b"", *as_bytes(words), b""]).decode(errors="replace").lower()
        characters = np.frombuffer(text.encode("utf-32-le"), "<U1")
        characters = characters[
            np.char.isalpha(characters) | (characters.view("<u4") == 32)
        ]
        code_points = characters.view("<u4").astype(np.uint64)
        bounds = np.flatnonzero(code_points == 32)
        is_boundary = code_points == 32
        hashes = {n: ngram_hashes(code_points, range(n)) for n in _GRAM_LENGTHS}
        ngrams = np.array([_feature_index(hashes[n][:-1]) for n in _GRAM_LENGTHS])
        ngrams[0, is_boundary[:-1]] = ngrams[2, is_boundary[1:]] = 0
        word_lengths = np.diff(bounds) - 1
        ngrams[:, bounds[:-1][word_lengths == 0]] = 0
        affixes = []
        for length in _AFFIX_LENGTHS:
            for start in (bounds[:-1], bounds[1:] - length):
                affix = np.zeros(len(word_lengths), np.uint64)
                for offset in range(length + 1):
                    affix = mix_bits(
                        affix + code_points.take(start + offset, mode="clip")
                    )
                affixes.append(
                    np.where(word_lengths >= length, _feature_index(affix), 0)
                )
        trigram_hashes = np.where(is_boundary[1:], 0, mix_bits(hashes[3][:-1]))
        return cls(
            ngrams, bounds, np.array(affixes), segment_sums(trigram_hashes, bounds)
        )

    @property
    def has_letters(self) -> np.ndarray:
        """Boolean mask of the words that contain at least one letter."""
        return np.diff(self.bounds) > 1


def _feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _FEATURE_BITS).view(np.int64) + 1


def forward_backward(
    emissions: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label marginals and expected transition counts.

    Sequence ``i`` is ``emissions[bounds[i]:bounds[i + 1]]``. Sequences are packed by time step,
    longest first, so that each step is one matrix multiplication for the whole batch.
    """
    lengths = np.diff(bounds)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = np.arange(len(emissions)) - np.repeat(bounds[:-1], lengths)
    step_offsets = lengths_to_offsets(np.bincount(steps))
    packed_indices = step_offsets[steps] + np.repeat(ranks, lengths)
    exp_emissions = np.empty(emissions.shape)
    exp_emissions[packed_indices] = np.exp(
        emissions - emissions.max(axis=1, keepdims=True)
    )
    exp_transitions = np.exp(transitions)
    ones = np.ones(transitions.shape)
    offsets = step_offsets.tolist()
    step_slices = [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for prev_start, start, stop in zip(offsets, offsets[1:], offsets[2:])
    ]
    forward = exp_emissions.copy()
    backward = np.ones(emissions.shape)
    for previous, current in step_slices:
        unscaled_forward = forward[previous] @ exp_transitions * exp_emissions[current]
        forward[current] = unscaled_forward / (unscaled_forward @ ones)
    expected = np.zeros(transitions.shape)
    for previous, current in reversed(step_slices):
        weighted_backward = exp_emissions[current] * backward[current]
        unscaled_backward = weighted_backward @ exp_transitions.T
        normalizer = (forward[previous] * unscaled_backward) @ ones
        backward[previous] = unscaled_backward / normalizer
        expected += forward[previous].T @ (weighted_backward / normalizer)
    joint = forward * backward
    return (joint / (joint @ ones))[packed_indices], expected * exp_transitions


@dataclass(frozen=True)
class WordTagger:
    """CRF tagger with emission weights per feature and label, transition weights and a lexicon.

    The lexicon holds the sorted hashes of frequent words. Each maps to a feature indicating the
    language in which the word occurs most often.
    """

    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    lexicon_features: np.ndarray

    def tag(self, texts: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's label probabilities and a mask of the words that contain letters."""
        features = WordFeatures.of(texts.vocabulary)
        emissions = self._emissions(features, self._word_features(features))
        marginals, _ = forward_backward(
            emissions[texts.codes], texts.bounds, self.transitions
        )
        return marginals, features.has_letters[texts.codes]

    def _word_features(self, features: WordFeatures) -> np.ndarray:
        indices = np.searchsorted(self.lexicon, features.identities, "right") - 1
        in_lexicon = self.lexicon[indices] == features.identities
        return np.vstack(
            [features.affixes, np.where(in_lexicon, self.lexicon_features[indices], 0)]
        )

    def _emissions(
        self, features: WordFeatures, word_feature_ids: np.ndarray
    ) -> np.ndarray:
        def sum_weights(feature_ids: np.ndarray) -> np.ndarray:
            return sum(self.weights.take(row, axis=0) for row in feature_ids)

        return segment_sums(sum_weights(features.grams), features.bounds) + sum_weights(
            word_feature_ids
        )

    @classmethod
    def fit(
        cls,
        texts: TokenizedTexts,
        labels: np.ndarray,
        n_labels: int,
        steps: int = 100,
        batch_shape: tuple[int, int] = (160, 24),
        switch_rate: float = 0.06,
    ) -> WordTagger:
        """Fit by maximum likelihood on code-switched sequences spliced from monolingual texts.

        Each step samples a batch of shape ``batch_shape`` (sequences, words). A sequence reads
        consecutive words, jumping to a random position with probability ``switch_rate`` per word.
        """
        word_labels = np.repeat(labels, texts.lengths)
        tagger = cls(
            np.zeros((_HASHED_FEATURES + n_labels, n_labels), np.float32),
            np.zeros((n_labels, n_labels)),
            *_build_lexicon(texts, word_labels, n_labels),
        )
        optimizers = AdaGrad(tagger.weights, 0.2, 10), AdaGrad(
            tagger.transitions, 0.5, 10
        )
        rng = np.random.default_rng(0)
        positions = np.arange(batch_shape[1])
        for _ in range(steps):
            switch_points = np.where(
                rng.random(batch_shape) < switch_rate, positions, 0
            )
            random_offsets = rng.integers(len(texts.codes), size=batch_shape)
            offsets = np.take_along_axis(
                random_offsets, np.maximum.accumulate(switch_points, axis=1), axis=1
            )
            word_indices = (offsets + positions) % len(texts.codes)
            words = texts.vocabulary.take(texts.codes[word_indices.ravel()])
            gradients = tagger.gradients(words, word_labels[word_indices])
            for optimizer, gradient in zip(optimizers, gradients):
                optimizer.descend(gradient)
        return tagger

    def gradients(
        self, words: pa.Array, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the weight and transition gradients as expected minus observed counts.

        Each row of ``labels`` is one sequence.
        """
        features = WordFeatures.of(words)
        word_feature_ids = self._word_features(features)
        bounds = np.arange(len(labels) + 1) * labels.shape[1]
        emissions = self._emissions(features, word_feature_ids)
        errors, transition_grad = forward_backward(emissions, bounds, self.transitions)
        errors[np.arange(labels.size), labels.ravel()] -= 1
        np.subtract.at(transition_grad, (labels[:, :-1], labels[:, 1:]), 1)
        positions = np.arange(labels.size)
        ngram_to_word = np.tile(
            np.repeat(positions, np.diff(features.bounds)), len(features.grams)
        )
        feature_to_word = np.append(
            ngram_to_word, np.tile(positions, len(word_feature_ids))
        )
        feature_ids = np.append(features.grams, word_feature_ids)
        weight_grad = np.zeros_like(self.weights)
        for label, error in enumerate(errors.T):
            weight_grad[1:, label] = np.bincount(
                feature_ids, error[feature_to_word], len(weight_grad)
            )[1:]
        return weight_grad, transition_grad


def _build_lexicon(
    texts: TokenizedTexts, labels: np.ndarray, n_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of frequent words and their most-frequent-language features.

    The first entry is a sentinel: the hash of a word with no letters, which has no feature and
    gives every binary search a lower bound.
    """
    word_hashes, hash_indices = np.unique(
        WordFeatures.of(texts.vocabulary).identities, return_inverse=True
    )
    label_counts = np.zeros((len(word_hashes), n_labels), np.int32)
    np.add.at(label_counts, (hash_indices[texts.codes], labels), 1)
    is_frequent = (label_counts.max(axis=1) >= _LEXICON_MIN_COUNT) & (word_hashes != 0)
    feature_ids = _HASHED_FEATURES + label_counts[is_frequent].argmax(axis=1)
    return np.insert(word_hashes[is_frequent], 0, 0), np.insert(feature_ids, 0, 0)
