"""Training sets and helpers for preparing estimator input."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.features.encoding import Scaling

SEED = 42

# Maximum partition count for small inputs; large inputs get one partition per 500,000 rows.
# Configured rather than derived from the core count, because a seeded fit depends on partitioning.
FIT_TASKS_SETTING = "spark.tallyhouse.fitTasks"
DEFAULT_FIT_TASKS = 8
_ROWS_PER_SMALL_TASK = 1_000
_ROWS_PER_LARGE_TASK = 500_000


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with non-null features, uniquely identified by ``keys``.

    ``target`` names the column to predict, if any. For classification, ``classes`` holds its sorted
    distinct values and ``class_weights`` optionally gives the sample weight for each class.
    """

    rows: DataFrame
    row_count: int
    keys: Sequence[str]
    features: Sequence[str]
    target: str | None = None
    classes: Sequence = ()
    class_weights: Sequence[float] = ()

    def arranged(self) -> DataFrame:
        """Return the rows with deterministic partitioning and sort order.

        MLlib generates random numbers per partition, so a seed alone does not make a fit reproducible.
        """
        return repartition_for_compute(
            self.rows, self.keys, self.row_count
        ).sortWithinPartitions(*self.keys)

    def standardized(self) -> TrainingSet:
        """Return a copy with the features standardized to z-scores."""
        z_scores = Scaling.fit(self.rows, self.features).z_scores()
        return replace(
            self, rows=self.rows.withColumns(z_scores), features=list(z_scores)
        )

    def class_index(self, at_least: int = 2) -> Column:
        """Return the target's index in ``classes`` as ``label``, with class-count metadata for MLlib."""
        index = F.array_position(F.lit(list(self.classes)), F.col(self.target)) - 1
        metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(self.classes), at_least)}
        }
        return index.cast("double").alias("label", metadata=metadata)

    def fit_classifier(self, estimator: Estimator, train_df: DataFrame) -> Transformer:
        """Fit an MLlib classifier, applying any class weights. ``train_df`` needs a :meth:`class_index` column."""
        if self.class_weights:
            train_df = train_df.withColumn(
                "weight", F.lit(list(self.class_weights))[F.col("label").cast("int")]
            )
            estimator = estimator.setWeightCol("weight")
        return estimator.fit(train_df)


def repartition_for_compute(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition narrow, CPU-intensive rows by count, since sizing by bytes would give too few tasks."""
    fit_tasks = int(df.sparkSession.conf.get(FIT_TASKS_SETTING, str(DEFAULT_FIT_TASKS)))
    min_partitions = min(math.ceil(row_count / _ROWS_PER_SMALL_TASK), fit_tasks)
    return df.repartition(
        max(1, min_partitions, math.ceil(row_count / _ROWS_PER_LARGE_TASK)), *keys
    )


def uniform_hash_sql(keys: Sequence[str]) -> str:
    """Return SQL that hashes the keys to a deterministic, uniformly distributed value between 0 and 1."""
    return f"(xxhash64({', '.join(keys)}) / pow(2, 64) + 0.5)"


def feature_vector(features: Sequence[str | Column]) -> Column:
    """Cast the features to double and assemble them into an MLlib vector."""
    columns = [
        F.col(feature) if isinstance(feature, str) else feature for feature in features
    ]
    return array_to_vector(F.array(*(column.cast("double") for column in columns)))
