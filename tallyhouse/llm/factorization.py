"""A second-order factorization machine for binary classification (Rendle, "Factorization machines", 2010).

Each feature has a linear weight and a latent vector, and each pairwise interaction is the inner product
of two such vectors. Scoring is linear in a row's number of features, and generalises to unseen pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges, sums
from tallyhouse.llm.labels import probability

_BATCH_ROWS = 256
_LEARNING_RATE = 0.05
_INIT_SCALE = 0.02
# Adam hyperparameters: beta1 and beta2 (moment decay rates), and epsilon (limits scaling of tiny gradients).
_MOMENTUM = 0.9
_MEMORY = 0.99
_SMALL_GRADIENT = 1e-4


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``features`` and ``values``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        indices = concat_ranges(self.bounds[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.features[indices], self.values[indices]
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a global ``bias``, plus a linear weight and a row of latent ``factors`` per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        features: int,
        *,
        rank: int = 4,
        steps: int = 1000,
        weight_penalty: float | np.ndarray = 1.0,
        factor_penalty: float = 10.0,
        seed: int = 0,
    ) -> FactorizationMachine:
        """Minimise the L2-regularised logistic loss with ``steps`` iterations of mini-batch Adam.

        The penalties are relative to the loss summed over all rows, so their effect shrinks with more data.
        ``weight_penalty`` may be given per feature.
        """
        rng = np.random.default_rng(seed)
        prior_log_odds = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
        if labels.all() or not labels.any():
            return cls(prior_log_odds, np.zeros(features), np.zeros((features, rank)))
        model = cls(
            prior_log_odds,
            np.zeros(features),
            rng.normal(0, _INIT_SCALE, (features, rank)),
        )
        parameters = (model.bias, model.weights, model.factors)
        moments = [np.zeros((2, *param.shape)) for param in parameters]
        for step in range(1, steps + 1):
            batch = rng.choice(
                len(labels), min(_BATCH_ROWS, len(labels)), replace=False
            )
            gradients = model.gradients(rows.take(batch), labels[batch])
            step_size = (
                _LEARNING_RATE * min(1, 2 * (1 - step / steps)) / (1 - _MOMENTUM**step)
            )
            for param, gradient, penalty, (first_moment, second_moment) in zip(
                parameters, gradients, (0, weight_penalty, factor_penalty), moments
            ):
                gradient = gradient + penalty / len(labels) * param
                first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
                second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
                param -= (
                    step_size
                    * first_moment
                    / (np.sqrt(second_moment / (1 - _MEMORY**step)) + _SMALL_GRADIENT)
                )
        return model

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return the log-odds of class 1 for each row."""
        return self._forward(rows)[0]

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean logistic loss with respect to the bias, weights and factors."""
        log_odds, terms, factor_sums = self._forward(rows)
        errors = (probability(log_odds) - labels) / len(labels)
        lengths = np.diff(rows.bounds)
        scaled_errors = np.repeat(errors, lengths) * rows.values
        factor_grads = np.empty_like(self.factors)
        for factor_idx, other_terms in enumerate(
            (np.repeat(factor_sums, lengths, axis=0) - terms).T
        ):
            factor_grads[:, factor_idx] = np.bincount(
                rows.features, scaled_errors * other_terms, len(self.weights)
            )
        return (
            errors.sum(keepdims=True),
            np.bincount(rows.features, scaled_errors, len(self.weights)),
            factor_grads,
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        factor_sums = sums(terms, rows.bounds, np.float64)
        # The pairwise interactions add up to half the squared sum, minus each feature's self-interaction.
        self_interaction = (
            np.square(self.factors).sum(axis=1)[rows.features] * rows.values / 2
        )
        unary_terms = sums(
            (self.weights[rows.features] - self_interaction) * rows.values,
            rows.bounds,
            np.float64,
        )
        return (
            self.bias + unary_terms + np.square(factor_sums).sum(axis=1) / 2,
            terms,
            factor_sums,
        )
