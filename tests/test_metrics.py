"""Tests for evaluation metrics against hand-computed values and reference implementations."""

from __future__ import annotations

import numpy as np
import pytest

from tallyhouse.mining.insights import compute_correlations
from tallyhouse.mining.metrics import (
    classification_scores,
    confusion_matrix,
    regression_scores,
)
from tallyhouse.mining.silhouette import compute_silhouettes
from tallyhouse.runtime import small_table
from tests import brute_force
from tests.support import collect_sorted_rows


@pytest.fixture
def guesses(spark):
    return small_table(
        spark, zip([0, 0, 0, 1, 2], [0, 0, 1, 1, 1]), "truth int, guess int"
    )


def silhouettes_of(spark, points, labels) -> dict:
    feature_cols = [f"x{i}" for i in range(len(points[0]))]
    schema = ", ".join(
        [
            "id int, clustering int, cluster int",
            *(f"{name} double" for name in feature_cols),
        ]
    )
    rows = [
        (row_id, 0, label, *point)
        for row_id, (label, point) in enumerate(zip(labels, points))
    ]
    scores_df = compute_silhouettes(
        small_table(spark, rows, schema).repartition(3), "id", feature_cols
    )
    return {row.cluster: row.silhouette for row in scores_df.collect()}


def test_accuracy_macro_f1_and_weighted_f1(guesses):
    assert classification_scores(guesses, "truth", "guess").first() == pytest.approx(
        (5, 0.6, 1.3 / 3, 0.58)
    )
    assert classification_scores(guesses.limit(0), "truth", "guess").first() == (
        0,
        None,
        None,
        None,
    )


def test_class_present_only_in_predictions_lowers_macro_f1(spark):
    predictions_df = small_table(
        spark, [("a", "a"), ("a", "b")], "truth string, guess string"
    )
    assert classification_scores(
        predictions_df, "truth", "guess"
    ).first() == pytest.approx((2, 0.5, 1 / 3, 2 / 3))


def test_confusion_matrix_includes_all_class_pairs(guesses):
    matrix = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(confusion_matrix(guesses, "truth", "guess"))
    }
    assert len(matrix) == 9
    assert (matrix[0, 0], matrix[2, 1], matrix[0, 2]) == (
        (2, 2 / 3, 1),
        (1, 1, 1 / 3),
        (0, 0, None),
    )
    assert confusion_matrix(guesses.limit(0), "truth", "guess").isEmpty()


def test_r2_can_be_negative_and_handles_constant_targets(spark):
    rows = [("reversed", 1, 3), ("reversed", 2, 2), ("reversed", 3, 1)]
    rows += [
        ("hit", 0.3, 0.1 + 0.2),
        ("hit", 0.1 + 0.2, 0.3),
        ("missed", 5, 5),
        ("missed", 5, 5.01),
    ]
    predictions_df = small_table(spark, rows, "name string, truth double, guess double")
    scores_df = regression_scores(predictions_df, "truth", "guess", ["name"]).select(
        "name", "r2_score"
    )
    assert dict(scores_df.collect()) == pytest.approx(
        {"reversed": -3, "hit": 1, "missed": 0}
    )


def test_correlation_with_constant_column_is_null(spark):
    df = spark.range(5).selectExpr("id AS b", "-2 * id AS a", "0.1D AS c")
    assert collect_sorted_rows(compute_correlations(df, df.columns)) == [
        (5, "a", "b", pytest.approx(-1)),
        (5, "a", "c", None),
        (5, "b", "c", None),
    ]


def test_silhouette_uses_unsquared_euclidean_distance(spark):
    assert silhouettes_of(spark, [[0], [1], [4], [5]], [0, 0, 1, 1])[
        None
    ] == pytest.approx(0.7460, abs=1e-4)


def test_silhouette_handles_singletons_identical_points_and_single_cluster(spark):
    assert silhouettes_of(spark, [[0], [0], [9]], [0, 0, 1]) == {
        0: 1,
        1: 0,
        None: 2 / 3,
    }
    assert silhouettes_of(spark, [[0.1]] * 9, [0] * 3 + [1] * 6) == {
        0: 0,
        1: 0,
        None: 0,
    }
    assert silhouettes_of(spark, [[0], [1]], [5, 5]) == {5: None, None: None}


@pytest.mark.parametrize(
    ("count", "tolerance"), [(2000, 1e-7), (2001, 1e-3), (8000, 0.01)]
)
@pytest.mark.parametrize("shape", ["overlapping", "heavy tails", "many copies"])
def test_silhouette_matches_exact_pairwise_computation(spark, shape, count, tolerance):
    rng = np.random.default_rng(5)
    labels = rng.choice(3, count, p=[0.8, 0.19, 0.01])
    points = (
        rng.standard_cauchy((count, 7))
        if shape == "heavy tails"
        else rng.normal(size=(count, 7))
    )
    points += labels[:, None] * 0.5
    if shape == "many copies":
        points[: count // 2] = 1
    exact_scores = brute_force.silhouette_values(points, labels)
    expected = {None: exact_scores.mean()} | {
        cluster: exact_scores[labels == cluster].mean() for cluster in range(3)
    }
    assert silhouettes_of(spark, points.tolist(), labels.tolist()) == pytest.approx(
        expected, abs=tolerance
    )
