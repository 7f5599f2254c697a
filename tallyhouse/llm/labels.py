"""Shared classifier utilities for cleaning training labels and converting log-odds to probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_valid_labels(labels: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """Return one ``id`` and ``label`` per document, dropping null ids and non-binary or conflicting labels."""
    labels_df = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")
    )
    return (
        labels_df.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -log_odds))
