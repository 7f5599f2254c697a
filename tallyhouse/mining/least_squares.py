"""Ordinary least squares from means and covariances.

These moments are computed in one pass and can be merged, so one scan covers any number of training
periods. Unlike MLlib's solver, this one is exact even when the features are linearly dependent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.mining.training import TrainingSet
from tallyhouse.runtime import collect_bounded

_MAX_GROUPS = 10_000
# Singular values below this fraction of the largest are treated as zero (linearly dependent features).
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearRegressor:
    """A fitted linear regression model that passes through the means of the training data."""

    features: tuple[str, ...]
    slopes: tuple[float, ...]
    intercept: float

    def prediction(self) -> Column:
        """Return the prediction as a column expression."""
        terms = [
            f"{slope!r}D * {name}" for slope, name in zip(self.slopes, self.features)
        ]
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``."""
        return rows.withColumn(output_col, self.prediction())


@dataclass(frozen=True)
class Moments:
    """Row count, means and scatter matrix of the features and the target, with the target last."""

    features: tuple[str, ...]
    count: int
    means: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        count = self.count + other.count
        delta = other.means - self.means
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        means = self.means + delta * (other.count / count)
        return Moments(
            self.features, count, means, self.scatter + other.scatter + between_scatter
        )

    def solve(self) -> LinearRegressor:
        """Solve the normal equations for the least-squares fit with an intercept."""
        scales = np.sqrt(np.diag(self.scatter)[:-1])
        scales[scales == 0] = 1
        correlations = self.scatter[:-1, :-1] / np.outer(scales, scales)
        scaled_slopes, *_ = np.linalg.lstsq(
            correlations, self.scatter[:-1, -1] / scales, _RANK_TOLERANCE
        )
        slopes = scaled_slopes / scales
        intercept = self.means[-1] - slopes @ self.means[:-1]
        return LinearRegressor(self.features, tuple(slopes.tolist()), float(intercept))


def compute_group_moments(
    df: DataFrame, group_col: Column, features: Sequence[str], target: str
) -> dict:
    """Compute the :class:`Moments` for each value of ``group_col``, in ascending key order."""
    columns = [*features, target]
    means = ", ".join(f"avg({name})" for name in columns)
    # The matrix is symmetric, so sorting each pair lets Spark compute each covariance only once.
    pairs = [", ".join(sorted([left, right])) for left in columns for right in columns]
    covariances = ", ".join(f"covar_pop({pair})" for pair in pairs)
    moments_df = df.groupBy(group_col).agg(
        F.count("*"), F.expr(f"array({means})"), F.expr(f"array({covariances})")
    )
    return {
        key: Moments(
            tuple(features),
            count,
            np.array(mean),
            count * np.reshape(cov, (len(columns), -1)),
        )
        for key, count, mean, cov in sorted(
            collect_bounded(moments_df, _MAX_GROUPS, "groups")
        )
    }


def fit_least_squares(training: TrainingSet) -> LinearRegressor:
    """Fit ordinary least squares with an intercept and no regularization."""
    return compute_group_moments(
        training.rows, F.lit("all"), training.features, training.target
    )["all"].solve()
