"""Linear classifiers that are fitted on standardized features and predict with plain column expressions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.features.encoding import Scaling
from tallyhouse.mining.training import TrainingSet, feature_vector
from tallyhouse.runtime import small_table
from tallyhouse.sinks.versions import read_table, write_version

LOGISTIC_MAX_ITERATIONS = 2000
_LOGISTIC_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LinearClassifier:
    """A linear classifier with one row of ``weights`` per class: feature weights, then the intercept."""

    scaling: Scaling
    classes: tuple
    weights: np.ndarray

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the highest-scoring class as ``predicted_status``, along with its softmax ``probability``.

        The probability is only meaningful for logistic regression models.
        """
        z_scores = self.scaling.z_scores()
        scores_sql = f"transform({matrix_literal(self.weights)}, w -> {linear_score_sql('w', list(z_scores))})"
        best_index = F.expr("int(array_position(_scores, _best))")
        return (
            rows.withColumns(z_scores)
            .withColumn("_scores", F.expr(scores_sql))
            .withColumn("_best", F.array_max("_scores"))
            .select(
                *rows.columns,
                F.element_at(F.lit(list(self.classes)), best_index).alias(
                    "predicted_status"
                ),
                F.expr(
                    "1 / aggregate(_scores, 0D, (sum, s) -> sum + exp(s - _best)) AS probability"
                ),
            )
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model, its scaling parameters and its class labels as a single-row table."""
        class_type = "string" if isinstance(self.classes[0], str) else "double"
        scaling = self.scaling
        row = (
            scaling.features,
            scaling.means,
            scaling.deviations,
            scaling.row_count,
            self.classes,
            self.weights.tolist(),
        )
        schema = (
            "features array<string>, means array<double>, deviations array<double>, "
            f"row_count bigint, classes array<{class_type}>, weights array<array<double>>"
        )
        write_version(small_table(spark, [row], schema), location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> LinearClassifier:
        """Load the latest version of the model saved at ``location``."""
        row = read_table(spark, location).first()
        scaling = Scaling(
            tuple(row.features), tuple(row.means), tuple(row.deviations), row.row_count
        )
        return cls(scaling, tuple(row.classes), np.array(row.weights))


def fit_logistic(training: TrainingSet) -> LinearClassifier:
    """Fit multinomial logistic regression, minimizing total log loss plus the L2 penalty 0.5 * ||w||^2."""
    scaling = Scaling.fit(training.rows, training.features)
    weights = np.zeros((1, len(training.features) + 1))
    if len(training.classes) > 1:
        train_df = training.rows.select(
            feature_vector(scaling.z_scores().values()).alias("features"),
            training.class_index(),
        )
        # MLlib averages the loss over the rows, so divide the penalty by the row count to match.
        estimator = LogisticRegression(
            family="multinomial",
            regParam=1 / training.row_count,
            standardization=False,
            maxIter=LOGISTIC_MAX_ITERATIONS,
            tol=_LOGISTIC_TOLERANCE,
        )
        model = training.fit_classifier(estimator, train_df)
        weights = np.column_stack(
            [model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
        )
    return LinearClassifier(scaling, tuple(training.classes), weights)


def matrix_literal(matrix: np.ndarray) -> str:
    """Format a matrix as a SQL array-of-arrays literal."""
    rows = (
        f"array({', '.join(f'{value!r}D' for value in row)})" for row in matrix.tolist()
    )
    return f"array({', '.join(rows)})"


def linear_score_sql(weights: str, input_cols: list[str]) -> str:
    """Build SQL for the dot product of ``weights`` and ``input_cols``, plus the intercept (the last weight)."""
    return " + ".join(
        f"{weights}[{i}] * {name}" for i, name in enumerate([*input_cols, "1D"])
    )
