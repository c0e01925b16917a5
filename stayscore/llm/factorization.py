"""A factorization machine for binary classification (Rendle, "Factorization Machines", 2010)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from stayscore.llm.words import lengths_to_offsets, concat_ranges, segment_sums


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        """Select rows by index, in the given order."""
        lengths = np.diff(self.bounds)[indices]
        entries = concat_ranges(self.bounds[indices], lengths)
        return SparseRows(
            self.features[entries], self.values[entries], lengths_to_offsets(lengths)
        )

    def extended(self, features: np.ndarray, values: np.ndarray) -> SparseRows:
        """Return a copy with row ``i`` of ``features`` and ``values`` appended to row ``i``."""
        features, values = np.broadcast_arrays(features, values)
        row_ends = np.repeat(self.bounds[1:], values.shape[1])
        return SparseRows(
            np.insert(self.features, row_ends, features.ravel()),
            np.insert(self.values, row_ends, values.ravel()),
            self.bounds + values.shape[1] * np.arange(len(self.bounds)),
        )


class AdaGrad:
    """An optimizer that updates a weight array in place with per-parameter learning rates."""

    def __init__(
        self, weights: np.ndarray, learning_rate: float, damping: float
    ) -> None:
        self.weights, self.rate = weights, learning_rate
        self.squares = np.full_like(weights, damping)

    def descend(self, gradient: np.ndarray) -> None:
        """Apply one gradient descent step."""
        self.squares += np.square(gradient)
        self.weights -= self.rate * gradient / np.sqrt(self.squares)


@dataclass(frozen=True)
class FactorizationMachine:
    """A linear model with pairwise feature interactions weighted by dot products of ``factors``."""

    bias: np.ndarray
    linear: np.ndarray
    factors: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds for each row, in time linear in the number of stored entries."""
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(self.margins(rows))

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return margins and factor sums. Interactions are (square of sum - sum of squares) / 2."""

        def sum_by_row(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
            return segment_sums(weights[rows.features] * values, rows.bounds)

        factor_sums = np.array(
            [sum_by_row(factor, rows.values) for factor in self.factors]
        )
        sum_of_squares = sum_by_row(
            np.square(self.factors).sum(axis=0), np.square(rows.values)
        )
        interactions = (np.square(factor_sums).sum(axis=0) - sum_of_squares) / 2
        return (
            self.bias + sum_by_row(self.linear, rows.values) + interactions,
            factor_sums,
        )

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        width: int,
        rank: int = 8,
        n_steps: int = 400,
        batch_size: int = 48,
        l2_penalty: float = 1e-4,
    ) -> FactorizationMachine:
        """Minimize L2-regularized log loss on seeded minibatches. With no rows, predicts 0.5."""
        model = cls(np.zeros(1), np.zeros(width), np.zeros((rank, width)))
        if not len(labels):
            return model
        rng = np.random.default_rng(0)
        model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
        param_groups = ((model.bias, 0.5), (model.linear, 0.3), (model.factors, 0.1))
        optimizers = [
            AdaGrad(weights, learning_rate, damping=0.01)
            for weights, learning_rate in param_groups
        ]
        for _ in range(n_steps):
            batch_indices = rng.integers(len(labels), size=batch_size)
            gradients = model.gradients(rows.take(batch_indices), labels[batch_indices])
            for optimizer, gradient in zip(optimizers, gradients):
                optimizer.descend(gradient + l2_penalty * optimizer.weights)
        return model

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return gradients of the mean log loss for the bias, linear weights and factors."""
        margins, factor_sums = self._forward(rows)
        errors = (_sigmoid(margins) - labels) / len(labels)
        row_indices = np.repeat(np.arange(len(labels)), np.diff(rows.bounds))
        entry_grads = errors[row_indices] * rows.values

        def sum_by_feature(entries: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features, entries, len(self.linear))

        all_terms = np.array(
            [
                sum_by_feature(entry_grads * factor_sum[row_indices])
                for factor_sum in factor_sums
            ]
        )
        self_terms = self.factors * sum_by_feature(entry_grads * rows.values)
        return (
            errors.sum(keepdims=True),
            sum_by_feature(entry_grads),
            all_terms - self_terms,
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
