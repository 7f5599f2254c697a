"""Tests for models trained on synthetic data, checked against exact solutions and holdout sets."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyhouse.mining import forests
from tallyhouse.mining.clustering import kmeans, ward
from tallyhouse.mining.forests import fit_forest_classifier, fit_forest_regressor
from tallyhouse.mining.least_squares import fit_least_squares
from tallyhouse.mining.linear import LinearClassifier, fit_logistic
from tallyhouse.mining.svm import fit_linear_svm
from tallyhouse.mining.training import TrainingSet
from tallyhouse.runtime import small_table
from tests import brute_force
from tests.support import collect_sorted_rows


@pytest.fixture
def rng():
    return np.random.default_rng(11)


def make_training_set(spark, points: np.ndarray, targets=None) -> TrainingSet:
    targets = np.zeros(len(points)) if targets is None else np.asarray(targets)
    is_categorical = targets.dtype.kind == "U"
    feature_cols = [f"x{i}" for i in range(points.shape[1])]
    fields = [
        "id int",
        f"y {'string' if is_categorical else 'double'}",
        *(f"{name} double" for name in feature_cols),
    ]
    rows = [
        (row_id, target, *point)
        for row_id, (target, point) in enumerate(zip(targets.tolist(), points.tolist()))
    ]
    classes = sorted(set(targets.tolist())) if is_categorical else ()
    df = small_table(spark, rows, ", ".join(fields))
    return TrainingSet(df, len(rows), ["id"], feature_cols, "y", classes)


def column(df, col_name: str) -> np.ndarray:
    return np.array(
        [value for _, value in collect_sorted_rows(df.select("id", col_name))]
    )


@pytest.mark.parametrize("names", [["no", "yes"], ["", "A", "a", "é"]])
def test_logistic_regression_converges_to_exact_solution(spark, rng, tmp_path, names):
    points = np.column_stack(
        [rng.normal(size=(200, 2)) * [1, 1e5] + [0, 9e5], np.full(200, 0.1)]
    )
    labels = np.array(names)[
        np.clip(points[:, 0] + rng.normal(1, 0.5, 200), 0, len(names) - 1).astype(int)
    ]
    train_set = make_training_set(spark, points, labels)
    fit_logistic(train_set).save(spark, str(tmp_path))
    predictions_df = LinearClassifier.load(spark, str(tmp_path)).predict(train_set.rows)

    expected_probs = brute_force.logistic_probabilities(points, labels, points)
    assert column(predictions_df, "probability") == pytest.approx(
        expected_probs.max(axis=1), rel=1e-3
    )
    assert list(column(predictions_df, "predicted_status")) == [
        names[i] for i in expected_probs.argmax(axis=1)
    ]


def test_linear_svm_gradient_is_zero_at_fitted_weights(spark, rng):
    points = np.vstack([rng.normal(size=(300, 2)), [[500, 0]]])
    labels = np.where(
        points @ [1, 1] + rng.normal(0, 0.3, 301) > 0, "up", "down"
    ).astype("U7")
    labels[-1], labels[0] = "outlier", "rare"
    model = fit_linear_svm(make_training_set(spark, points, labels))

    design_matrix = brute_force.standardized(points, points)
    for class_name, weights in zip(model.classes, model.weights):
        signed_labels = np.where(labels == class_name, 1, -1)
        slack = np.maximum(0, 1 - signed_labels * (design_matrix @ weights))
        assert weights - 2 * (signed_labels * slack) @ design_matrix == pytest.approx(
            np.zeros(3), abs=1e-3
        )


@pytest.mark.parametrize(
    "learner", [fit_logistic, fit_linear_svm, fit_forest_classifier]
)
def test_classifier_trained_on_single_row_predicts_its_label(spark, learner):
    train_set = make_training_set(spark, np.array([[1.0, 2.0]]), ["only"])
    assert list(
        column(learner(train_set).predict(train_set.rows), "predicted_status")
    ) == ["only"]


def test_least_squares_is_exact_with_collinear_and_constant_features(spark, rng):
    base_features = rng.normal(size=(300, 2)) * [1, 1e6]
    points = np.column_stack(
        [base_features, 3 * base_features[:, 0] + 1, np.full(300, 0.1)]
    )
    targets = base_features @ [2, 1e-6] + rng.normal(size=300)
    train_set = make_training_set(spark, points, targets)
    predictions = column(fit_least_squares(train_set).predict(train_set.rows, "p"), "p")
    assert predictions == pytest.approx(
        brute_force.least_squares_predictions(base_features, targets, base_features),
        abs=1e-8,
    )


def test_forest_learns_nonlinear_boundary_regardless_of_partitioning(spark, rng):
    points = rng.uniform(-1, 1, (1800, 2))
    labels = np.where(points.prod(axis=1) > 0, "same", "other")
    train_set = make_training_set(spark, points[:1500], labels[:1500])
    test_set = make_training_set(spark, points[1500:])
    forest = fit_forest_classifier(train_set)
    assert (
        column(forest.predict(test_set.rows), "predicted_status") == labels[1500:]
    ).mean() > 0.93
    refit_forest = fit_forest_classifier(
        replace(train_set, rows=train_set.rows.repartition(5))
    )
    assert refit_forest.importances() == forest.importances()


def test_binary_forest_works_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    train_set = make_training_set(
        spark, np.array([[0.0], [1.0]] * 10), ["no", "yes"] * 10
    )
    predictions_df = fit_forest_classifier(train_set).predict(train_set.arranged())
    assert list(column(predictions_df, "predicted_status")) == ["no", "yes"] * 10


@pytest.mark.parametrize(
    "fit, learner, kind",
    [
        (fit_forest_regressor, "RandomForestRegressor", float),
        (fit_forest_classifier, "RandomForestClassifier", str),
    ],
)
def test_forest_disables_node_id_cache_without_changing_trees(
    spark, rng, monkeypatch, fit, learner, kind
):
    points = rng.normal(size=(300, 3))
    train_set = make_training_set(spark, points, (points > 0).sum(axis=1).astype(kind))
    uncached_model = fit(train_set, depth=4).model
    monkeypatch.setattr(
        forests, learner, partial(getattr(forests, learner), cacheNodeIds=True)
    )
    cached_model = fit(train_set, depth=4).model
    assert cached_model.getCacheNodeIds() and not uncached_model.getCacheNodeIds()
    assert (
        uncached_model.toDebugString.splitlines()[1:]
        == cached_model.toDebugString.splitlines()[1:]
    )


@pytest.mark.parametrize("row_count", [5_000_000, 16_000_000])
def test_training_partitions_are_capped_at_about_500k_rows(spark, row_count):
    partitioned_df = TrainingSet(
        spark.range(row_count), row_count, ["id"], []
    ).arranged()
    partition_sizes = [
        count
        for _, count in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == row_count and max(partition_sizes) < 510_000


def test_forest_regressor_fits_rare_large_outliers(spark, rng):
    points = np.vstack(
        [rng.uniform(1, 50, (3000, 1)), rng.uniform(9000, 10000, (12, 1))]
    )
    targets = 100 * points[:, 0]
    forest = fit_forest_regressor(make_training_set(spark, points[::2], targets[::2]))
    predictions = column(
        forest.predict(make_training_set(spark, points[1::2]).rows, "p"), "p"
    )
    assert brute_force.r2(targets[1::2], predictions) > 0.95
    assert (
        targets[::2].min() <= predictions.min()
        and predictions.max() <= targets[::2].max()
    )


@pytest.mark.parametrize("method", [kmeans, ward])
def test_well_separated_clusters_are_recovered_and_numbered_by_min_key(
    spark, rng, method
):
    true_labels = rng.choice(3, 900, p=[0.8, 0.15, 0.05])
    points = rng.normal(size=(900, 3)) + 100 * np.eye(3)[true_labels]
    clustering = method(make_training_set(spark, points), 3)
    assert list(
        column(clustering.rows, "cluster")
    ) == brute_force.relabel_by_first_occurrence(true_labels)
    distances = column(clustering.with_distance(), "distance")
    assert (distances**2).sum() == pytest.approx(
        brute_force.inertia(points, true_labels)
    )


@pytest.mark.parametrize("method", [kmeans, ward])
@pytest.mark.parametrize(
    "values", [[5] * 9, [0] * 50 + [1], [0] * 500 + [1, 1e12]], ids=["1", "2", "3"]
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, method, values):
    clustering = method(
        make_training_set(spark, np.array(values, dtype=float)[:, None]), 3
    )
    assert list(
        column(clustering.rows, "cluster")
    ) == brute_force.relabel_by_first_occurrence(values)


def test_ward_is_exact_for_few_distinct_points_with_duplicates(spark, rng):
    distinct_points = rng.lognormal(size=(256, 3))
    points = np.vstack([distinct_points, distinct_points[rng.choice(10, 400)]])
    labels = column(ward(make_training_set(spark, points), 3).rows, "cluster")
    assert list(labels) == brute_force.relabel_by_first_occurrence(
        brute_force.ward_labels(points, 3)
    )


def test_ward_approximates_exact_result_for_many_points(spark, rng):
    points = rng.lognormal(sigma=1.5, size=(2500, 3))
    labels = column(ward(make_training_set(spark, points), 3).rows, "cluster")
    exact_labels = brute_force.ward_labels(points, 3)
    assert brute_force.inertia(points, labels) <= 1.2 * brute_force.inertia(
        points, exact_labels
    )
