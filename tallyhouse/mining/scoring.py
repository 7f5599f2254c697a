"""Batch scoring with a saved loan-status model trained on all labelled loans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.features.loans import LOAN_FEATURES, LOAN_KEYS, loan_table
from tallyhouse.mining.classification import LOAN_STATUS, LOGISTIC, MIN_CLASSES
from tallyhouse.mining.linear import LinearClassifier
from tallyhouse.mining.splits import count_rows_per_class
from tallyhouse.runtime import materialize, small_table
from tallyhouse.sinks.versions import publish
from tallyhouse.warehouse.star import StarSchema

SCORES_SCHEMA = (
    "loan_id bigint, card_id bigint, predicted_status string, probability double"
)


def train_status_model(loans: DataFrame, model_path: str) -> bool:
    """Train on loans with non-null features and status, and save the model.

    Returns False without saving if those loans have fewer than two distinct statuses.
    """
    labelled_df = loans.dropna(subset=[*LOAN_FEATURES, "status"])
    class_counts = count_rows_per_class(labelled_df, "status")
    if len(class_counts) < MIN_CLASSES:
        return False
    LOAN_STATUS.fit(LOGISTIC, labelled_df, class_counts).save(
        loans.sparkSession, model_path
    )
    return True


def score_loans(model: LinearClassifier, loans: DataFrame) -> DataFrame:
    """Predict the most probable status for each loan row, skipping rows with null features."""
    predictions = model.predict(loans.dropna(subset=list(LOAN_FEATURES)))
    return predictions.select(*LOAN_KEYS, "predicted_status", "probability")


def score_unlabelled_loans(star: StarSchema, output: str) -> DataFrame:
    """Retrain and score loans without a status, writing ``model`` and ``scores`` under ``output``."""
    loans = materialize(loan_table(star))
    if train_status_model(loans, f"{output}/model"):
        model = LinearClassifier.load(star.spark, f"{output}/model")
        scores = score_loans(model, loans.filter("status IS NULL"))
    else:
        scores = small_table(star.spark, [], SCORES_SCHEMA)
    return publish(scores, f"{output}/scores")
