"""One-vs-rest linear SVM classifiers with squared hinge loss.

MLlib's ``LinearSVC`` supports only standard hinge loss and takes hundreds of iterations per class.
The squared loss is piecewise quadratic, so Newton's method converges in about ten (Keerthi and
DeCoste, "A modified finite Newton method for fast solution of large scale linear SVMs", JMLR
2005). Each iteration is a single Spark aggregation shared by all classes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.features.encoding import Scaling
from tallyhouse.mining.linear import LinearClassifier, matrix_literal, linear_score_sql
from tallyhouse.mining.training import TrainingSet
from tallyhouse.runtime import cached

SVM_MAX_ITERATIONS = 10_000
_TOLERANCE = 1e-6


@dataclass
class _OptimizerState:
    """Optimizer state for one class: the best weights so far and the trial weights to evaluate next."""

    best: np.ndarray
    trial: np.ndarray
    objective: float = np.inf

    def advance(self, gram_matrix: np.ndarray, cost: float) -> None:
        """Take a Newton step if ``trial`` improves the objective; otherwise halve the step.

        ``gram_matrix`` covers [features, 1, side] for the rows that violate ``trial``'s margin.
        """
        residual = np.append(self.trial, -1)
        objective = (
            self.trial @ self.trial / 2 + cost * residual @ gram_matrix @ residual
        )
        if objective >= self.objective:
            self.trial = (self.best + self.trial) / 2
            return
        self.best, self.objective = self.trial, objective
        hessian = np.eye(len(self.best)) + 2 * cost * gram_matrix[:-1, :-1]
        self.trial = np.linalg.solve(hessian, 2 * cost * gram_matrix[:-1, -1])

    @property
    def settled(self) -> bool:
        return (
            self.objective < np.inf
            and np.abs(self.trial - self.best).max() < _TOLERANCE
        )


def fit_linear_svm(training: TrainingSet, cost: float = 1.0) -> LinearClassifier:
    """Fit one SVM per class, minimizing ``||w||^2 / 2 + cost * loss``, where ``w`` includes the intercept."""
    scaling = Scaling.fit(training.rows, training.features)
    z_scores = scaling.z_scores()
    initial_weights = np.zeros(len(z_scores) + 1)
    states = [
        _OptimizerState(initial_weights, initial_weights) for _ in training.classes
    ]
    with cached(
        training.rows.withColumns(z_scores).select(*z_scores, training.class_index())
    ) as train_df:
        for _ in range(SVM_MAX_ITERATIONS):
            trial_weights = {
                index: state.trial
                for index, state in enumerate(states)
                if not state.settled
            }
            if not trial_weights:
                break
            for index, gram_matrix in _compute_margin_gram_matrices(
                train_df, list(z_scores), trial_weights
            ).items():
                states[index].advance(gram_matrix, cost)
    weights = np.array([state.best for state in states])
    return LinearClassifier(scaling, tuple(training.classes), weights)


def _compute_margin_gram_matrices(
    train_df: DataFrame, features: list[str], trial_weights: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Compute each class's Gram matrix of [features, 1, side] over the rows that violate its margin.

    ``side`` is the one-vs-rest label: +1 for rows of the class and -1 otherwise.
    """
    indexed_weights = np.array(
        [np.append(weights, index) for index, weights in trial_weights.items()]
    )
    terms = [*features, "1D", "side"]
    sums_sql = ", ".join(f"sum({left} * {right})" for left in terms for right in terms)
    gram_rows = (
        train_df.selectExpr("*", f"explode({matrix_literal(indexed_weights)}) AS w")
        .selectExpr(
            "*", "int(element_at(w, -1)) AS class", "if(label = class, 1D, -1D) AS side"
        )
        .filter(f"side * ({linear_score_sql('w', features)}) < 1")
        .groupBy("class")
        .agg(F.expr(f"array({sums_sql})"))
        .collect()
    )
    shape = (len(terms), len(terms))
    return {index: np.zeros(shape) for index in trial_weights} | {
        index: np.reshape(values, shape) for index, values in gram_rows
    }
