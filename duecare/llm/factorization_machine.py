"""A logistic factorization machine (Rendle, 2010) for sparse features.

Each feature has a linear weight and a latent factor vector. Each pair of co-occurring features adds
the dot product of their vectors to the score, capturing interactions that linear weights miss.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix with ``n_rows`` rows, in coordinate (COO) format."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    n_rows: int

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum ``entries``, which holds one value per non-zero entry, by row."""
        return np.bincount(self.rows, entries, self.n_rows)


@dataclass
class FactorizationMachine:
    """A second-order factorization machine. ``factors`` has shape ``(rank, n_features)``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def untrained(
        cls, n_features: int, rank: int, bias: float, rng: np.random.Generator
    ) -> FactorizationMachine:
        """Initialize with zero weights and small random factors (zero factors get no gradient)."""
        factors = 0.01 * rng.standard_normal((rank, n_features), np.float32)
        return cls(bias, np.zeros(n_features, np.float32), factors)

    def predict(self, batch: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return self._forward(batch)[0]

    def gradients(
        self, batch: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return summed log loss gradients for the bias and for each entry's weight and factors."""
        probabilities, terms, sums = self._forward(batch)
        errors = probabilities - labels
        weight_grads = errors[batch.rows] * batch.values
        return errors.sum(), np.vstack(
            [weight_grads, weight_grads * (sums[:, batch.rows] - terms)]
        )

    def _forward(self, batch: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # A row's pairwise interactions add up to (square of the sum - sum of the squares) / 2.
        terms = self.factors.take(batch.features, axis=1) * batch.values
        sums = np.reshape(
            [batch.row_sums(dimension) for dimension in terms], (-1, batch.n_rows)
        )
        unary_terms = (
            self.weights[batch.features] * batch.values
            - (terms * terms).sum(axis=0) / 2
        )
        logits = self.bias + batch.row_sums(unary_terms) + (sums * sums).sum(axis=0) / 2
        return np.exp(-np.logaddexp(0, -logits)), terms, sums


class AdagradTrainer:
    """A mini-batch Adagrad trainer that updates only the features present in each batch."""

    def __init__(
        self,
        model: FactorizationMachine,
        weight_rate: float,
        factor_rate: float,
        decay: float,
    ):
        self._machine, self._decay = model, decay
        self._rates = np.array([weight_rate] + [factor_rate] * len(model.factors))[
            :, None
        ]
        self._squares = np.full((len(self._rates), len(model.weights)), 0.1, np.float32)
        self._bias_squares = 0.1

    def step(self, batch: SparseRows, labels: np.ndarray) -> None:
        """Apply one Adagrad update to the model in place."""
        model = self._machine
        bias_grad, entry_grads = model.gradients(batch, labels)
        feature_ids, inverse = np.unique(batch.features, return_inverse=True)
        gradient = np.array(
            [np.bincount(inverse, grads) for grads in entry_grads], float
        )
        gradient[1:] += self._decay * model.factors[:, feature_ids]
        grad_squares = self._squares[:, feature_ids] = (
            self._squares[:, feature_ids] + gradient**2
        )
        update = self._rates * gradient / np.sqrt(grad_squares)
        model.weights[feature_ids] -= update[0]
        model.factors[:, feature_ids] -= update[1:]
        self._bias_squares += bias_grad**2
        model.bias -= self._rates[0, 0] * bias_grad / np.sqrt(self._bias_squares)
