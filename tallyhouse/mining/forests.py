"""Random forests trained with MLlib on unscaled features.

MLlib's node ID cache is left disabled. It stores one ID per row and tree, nearly tripling the data a
task reads at every level, and only saves a short traversal of each tree.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.mining.training import SEED, TrainingSet, feature_vector
from tallyhouse.runtime import collect_bounded

TREES = 100
# Each tree level requires a pass over the data and doubles the size of the split statistics.
DEPTH = 8

# Number of quantile and equal-width split candidates per feature for regression trees.
_QUANTILE_SPLITS = 32
_EQUAL_WIDTH_SPLITS = 16
# Quantiles come from a histogram with this many bins per factor of e, so they are accurate to 0.4%.
_BINS_PER_FACTOR = 256
_MAX_BINS = 2 * math.ceil(_BINS_PER_FACTOR * math.log(sys.float_info.max))
# MLlib finds split candidates in a sample of maxBins**2 rows. The values are already bucketized, so a
# high limit adds no bins; it only prevents the sample from missing rare buckets.
_BIN_LIMIT = 30_000


@dataclass(frozen=True)
class Forest:
    """A fitted random forest."""

    model: RandomForestClassificationModel | RandomForestRegressionModel
    features: Sequence[str]

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the impurity decrease, averaged over the trees."""
        return dict(
            zip(self.features, self.model.featureImportances.toArray().tolist())
        )


@dataclass(frozen=True)
class ForestClassifier(Forest):
    """A random forest that predicts one of ``classes``."""

    classes: Sequence

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the predicted class as ``predicted_status``."""
        predictions = self.model.transform(
            rows.withColumn("features", feature_vector(self.features))
        )
        predicted_class = F.get(
            F.lit(list(self.classes)), F.col("prediction").cast("int")
        )
        return predictions.select(
            *rows.columns, predicted_class.alias("predicted_status")
        )


@dataclass(frozen=True)
class ForestRegressor(Forest):
    """A random forest trained on bucketized features and a median-centred target."""

    buckets: Bucketizer
    target: ColumnDistribution

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``, clipped to the target range in case of rounding error."""
        prediction = F.col("prediction") + self.target.median
        clipped = F.least(
            F.greatest(prediction, F.lit(self.target.lowest)),
            F.lit(self.target.highest),
        )
        scored_df = self.model.transform(_bucketize(rows, self.buckets))
        return scored_df.select(*rows.columns, clipped.alias(output_col))


class ColumnDistribution(NamedTuple):
    """Range and evenly spaced quantiles of a column."""

    lowest: float
    highest: float
    quantiles: list[float]

    @property
    def median(self) -> float:
        return self.quantiles[len(self.quantiles) // 2]

    def cuts(self) -> list[float]:
        """Return bucket boundaries: the quantiles MLlib would split on, plus equal-width splits.

        Quantiles alone cannot isolate the few very large clients that account for most of the error.
        """
        equal_width_splits = np.linspace(self.lowest, self.highest, _EQUAL_WIDTH_SPLITS)
        return np.unique(
            [-np.inf, *self.quantiles, *equal_width_splits, np.inf]
        ).tolist()


def fit_forest_classifier(
    training: TrainingSet, depth: int = DEPTH
) -> ForestClassifier:
    """Fit a random forest classifier that considers sqrt(n) of the n features at each split."""
    estimator = RandomForestClassifier(
        numTrees=TREES, maxDepth=depth, featureSubsetStrategy="sqrt", seed=SEED
    )
    vector = feature_vector(training.features).alias("features")
    # A binary forest model holds a reference to the session, so it cannot be serialized for tasks
    # once the session has used an Observation. An empty third class avoids this without changing any tree.
    train_df = training.arranged().select(vector, training.class_index(at_least=3))
    return ForestClassifier(
        training.fit_classifier(estimator, train_df),
        training.features,
        training.classes,
    )


def fit_forest_regressor(training: TrainingSet, depth: int = DEPTH) -> ForestRegressor:
    """Fit a random forest regressor that considers all features at each split."""
    *feature_dists, target_dist = _compute_distributions(
        training, [*training.features, training.target]
    )
    buckets = Bucketizer(
        splitsArray=[dist.cuts() for dist in feature_dists],
        inputCols=list(training.features),
        outputCols=[f"{name}_bucket" for name in training.features],
    )
    estimator = RandomForestRegressor(
        numTrees=TREES,
        maxDepth=depth,
        maxBins=_BIN_LIMIT,
        featureSubsetStrategy="all",
        seed=SEED,
    )
    # A tree with an empty bootstrap sample predicts 0, so centre the target to make that the median.
    train_df = training.arranged().withColumn(
        "label", F.col(training.target) - target_dist.median
    )
    return ForestRegressor(
        estimator.fit(_bucketize(train_df, buckets)),
        training.features,
        buckets,
        target_dist,
    )


def _compute_distributions(
    training: TrainingSet, columns: Sequence[str]
) -> list[ColumnDistribution]:
    """Compute each column's distribution from a log-scale histogram of all rows.

    Unlike quantile sketches, histograms do not depend on how the data is partitioned.
    """
    values = F.posexplode(F.array(*(F.col(name).cast("double") for name in columns)))
    histograms = (
        training.rows.select(values)
        .groupBy(
            "pos", F.expr(f"floor(sign(col) * log1p(abs(col)) * {_BINS_PER_FACTOR})")
        )
        .agg(F.min("col"), F.max("col"), F.count("*"))
    )
    bins = np.array(
        sorted(collect_bounded(histograms, len(columns) * _MAX_BINS, "bins"))
    )
    distributions = []
    for col_index in range(len(columns)):
        bin_mins, bin_maxes, counts = bins[bins[:, 0] == col_index, 2:].T
        ranks = counts.sum() * np.arange(1, _QUANTILE_SPLITS) / _QUANTILE_SPLITS
        quantiles = bin_mins[np.searchsorted(counts.cumsum(), ranks, "right")]
        distributions.append(
            ColumnDistribution(
                float(bin_mins[0]), float(bin_maxes[-1]), quantiles.tolist()
            )
        )
    return distributions


def _bucketize(rows: DataFrame, buckets: Bucketizer) -> DataFrame:
    return buckets.transform(rows).withColumn(
        "features", feature_vector(buckets.getOutputCols())
    )
