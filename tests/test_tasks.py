"""Tests that mining query metrics match the persisted results and that models generalize to held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tallyhouse.definitions import get_sql_definition
from tallyhouse.features.clients import SEGMENT_FEATURES
from tallyhouse.features.loans import LOAN_FEATURES, LOAN_KEYS
from tallyhouse.features.panel import VOLUME_FEATURES
from tallyhouse.mining import queries
from tallyhouse.mining.forecasting import FORECAST_COLUMNS
from tallyhouse.sinks.versions import read_table
from tests import brute_force
from tests.support import connect, data_folder, collect_sorted_rows, run_selected_jobs

TASKS = [name for name in vars(queries) if name.startswith("task_")]
MODELS = [
    "loan_stratified_split",
    "loan_status_logistic",
    "loan_status_forest",
    "loan_model_cross_validation",
    "loan_status_batch_scoring",
    "reliability_svm",
    "reliability_forest",
    "client_kmeans",
    "client_kmeans_standardized",
    "client_ward_clusters",
    "client_segment_profiles",
    "cluster_count_search",
    "volume_linear_regression",
    "volume_forest_regression",
    "next_year_forecast",
    "volume_forecast_backtest",
    "forest_feature_importance",
]


def run_sql_definition(name: str, data_dir: str, order_by: str):
    with connect(data_dir) as connection:
        return connection.sql(get_sql_definition(name)).order(order_by).df()


def matrix(df, feature_cols) -> np.ndarray:
    return df[list(feature_cols)].to_numpy(dtype=float)


@pytest.fixture(scope="module")
def clients(generated) -> np.ndarray:
    return matrix(
        run_sql_definition("client_features", generated, "client_id"), SEGMENT_FEATURES
    )


@pytest.fixture(scope="module")
def client_years(generated):
    return (
        run_sql_definition("forecast_features", generated, "client_id, year")
        .dropna()
        .query("split != 'future'")
    )


def fit_linear_volumes(client_years, test_year: int) -> tuple[np.ndarray, np.ndarray]:
    train_df = client_years[client_years.year < test_year]
    test_df = client_years[client_years.year == test_year]
    y_pred = brute_force.least_squares_predictions(
        matrix(train_df, VOLUME_FEATURES),
        train_df.trans_amount,
        matrix(test_df, VOLUME_FEATURES),
    )
    return test_df.trans_amount.to_numpy(), y_pred


@pytest.mark.parametrize(
    ("task", "label", "average", "least"),
    [
        (queries.task_loan_classification, "status", "macro", 0.7),
        (queries.task_credit_dependency, "loan_status", "weighted", 0.8),
        (queries.task_borrower_dependency, "loan_status", "weighted", 0.5),
    ],
)
def test_classification_metrics_match_stored_predictions(
    spark, generated, tmp_path, task, label, average, least
):
    metrics = task(spark, generated, str(tmp_path)).collect()
    predictions = read_table(spark, f"{tmp_path}/predictions").toPandas()
    assert len(metrics) == 2
    for model, train_rows, test_rows, accuracy, f1 in metrics:
        y_true, y_pred = (
            predictions[predictions.model == model][[label, "predicted_status"]]
            .to_numpy()
            .T
        )
        assert len(y_true) == test_rows == (3 * (train_rows + test_rows) + 9) // 10
        assert accuracy == round((y_true == y_pred).mean(), 4) >= least
        assert f1 == round(brute_force.f1_scores(y_true, y_pred)[average], 4)
        assert len(set(y_pred)) > 1


def test_early_warning_evaluates_loans_with_history_and_known_status(
    spark, messy, tmp_path
):
    metrics = queries.task_early_warning(spark, messy, str(tmp_path)).collect()
    loans = (
        run_sql_definition("pre_loan_activity", messy, "loan_id")
        .dropna()
        .query("status in ['A', 'B', 'C', 'D']")
    )
    loan_terms = pd.read_parquet(
        f"{messy}/bank_loan.parquet",
        columns=["loan_id", "amount", "duration", "payments"],
    )
    loans = loans.merge(loan_terms.dropna())
    assert [row.train_rows + row.test_rows for row in metrics] == [len(loans)] * 2
    predictions = (
        read_table(spark, f"{tmp_path}/predictions")
        .toPandas()
        .merge(loans, on="loan_id")
    )
    assert len(predictions) == 2 * metrics[0].test_rows
    assert list(predictions.outcome == "troubled") == list(
        predictions.status.isin(["B", "D"])
    )


def test_early_warning_outperforms_random_baseline(spark, tmp_path):
    metrics = queries.task_early_warning(
        spark, data_folder("sf0.1"), str(tmp_path)
    ).collect()
    predictions = read_table(spark, f"{tmp_path}/predictions").toPandas()
    for row in metrics:
        y_true, y_pred = (
            predictions[predictions.model == row.model][["outcome", "predicted_status"]]
            == "troubled"
        ).T.values
        expected = (y_pred[y_true].mean(), y_true[y_pred].mean(), y_true.mean())
        assert (row.recall, row.precision, row.base_rate) == pytest.approx(
            expected, abs=1e-4
        )
        assert row.recall > 0.4 and row.precision > 1.5 * row.base_rate


def test_loan_split_is_stratified_by_status(spark, generated):
    splits = (
        queries.loan_stratified_split(spark, generated).orderBy(*LOAN_KEYS).toPandas()
    )
    loans = run_sql_definition("loan_features", generated, "loan_id, card_id").dropna(
        subset=[*LOAN_FEATURES, "status"]
    )
    assert list(zip(splits.loan_id, splits.status)) == list(
        zip(loans.loan_id, loans.status)
    )
    test_counts = (splits.split == "test").groupby(splits.status).agg(["sum", "count"])
    assert test_counts["sum"].sum() == (3 * len(loans) + 9) // 10
    assert (
        abs(
            test_counts["sum"]
            - test_counts["count"] * test_counts["sum"].sum() / len(loans)
        )
        < 1
    ).all()


@pytest.mark.parametrize(
    ("query", "table", "keys", "label", "least"),
    [
        (queries.loan_status_forest, "loan_features", LOAN_KEYS, "status", 0.65),
        (
            queries.reliability_svm,
            "reliability_features",
            ["client_id"],
            "loan_status",
            0.75,
        ),
        (
            queries.reliability_forest,
            "reliability_features",
            ["client_id"],
            "loan_status",
            0.75,
        ),
    ],
)
def test_classifier_scores_complete_rows_and_beats_majority_baseline(
    spark, generated, query, table, keys, label, least
):
    predictions = query(spark, generated).orderBy(*keys).toPandas()
    expected = (
        run_sql_definition(table, generated, ", ".join(keys))
        .drop(columns="card_id", errors="ignore")
        .dropna()
    )
    assert list(zip(predictions[keys[0]], predictions[label])) == list(
        zip(expected[keys[0]], expected[label])
    )
    assert set(predictions.predicted_status) <= set(
        predictions[predictions.split == "train"][label]
    )
    test_df = predictions[predictions.split == "test"]
    assert (test_df[label] == test_df.predicted_status).mean() > max(
        least, test_df[label].value_counts(normalize=True).max()
    )


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_ward_inertia_is_close_to_exact_clustering(spark, tables):
    features = matrix(
        run_sql_definition("client_features", data_folder(tables), "client_id"),
        SEGMENT_FEATURES,
    )
    labels = np.array(
        [
            cluster
            for _, cluster in collect_sorted_rows(
                queries.client_ward_clusters(spark, data_folder(tables))
            )
        ]
    )
    assert list(labels) == brute_force.relabel_by_first_occurrence(labels) and set(
        labels
    ) == {0, 1, 2}
    assert brute_force.inertia(features, labels) < 1.5 * brute_force.inertia(
        features, brute_force.ward_labels(features, 3)
    )


def test_volume_queries_use_their_respective_models(spark, generated, client_years):
    y_true, reference_pred = fit_linear_volumes(client_years, 1998)
    client_ids, amounts, linear_pred = zip(
        *collect_sorted_rows(queries.volume_linear_regression(spark, generated))
    )
    *_, forest_pred = zip(
        *collect_sorted_rows(queries.volume_forest_regression(spark, generated))
    )
    assert (
        amounts == pytest.approx(y_true)
        and linear_pred == pytest.approx(reference_pred, abs=1e-4) != forest_pred
    )
    expected = np.array(
        [client_ids, [1999] * len(client_ids), linear_pred, forest_pred]
    ).T
    assert np.array(
        collect_sorted_rows(queries.next_year_forecast(spark, generated))
    ) == pytest.approx(expected)


def test_random_forest_halves_mean_baseline_error_on_large_dataset(spark):
    panel = run_sql_definition(
        "forecast_features", data_folder("sf0.1"), "client_id, year"
    ).dropna()
    y_train, y_true = (
        panel[panel.split == split].trans_amount.to_numpy()
        for split in ("train", "test")
    )
    y_pred = np.array(
        [
            row[2]
            for row in collect_sorted_rows(
                queries.volume_forest_regression(spark, data_folder("sf0.1"))
            )
        ]
    )
    assert y_train.min() <= y_pred.min() and y_pred.max() <= y_train.max()
    assert np.median(abs(y_pred - y_true)) < 0.5 * np.median(
        abs(y_train.mean() - y_true)
    )
    assert brute_force.r2(y_true, y_pred) > 0.9


def test_empty_input_clears_previous_predictions(spark, messy, empty, tmp_path):
    for data_dir, has_rows in ((messy, True), (empty, False)):
        queries.task_credit_dependency(spark, data_dir, str(tmp_path))
        assert read_table(spark, f"{tmp_path}/predictions").isEmpty() != has_rows


def test_logistic_regression_is_fit_on_training_rows_only(spark, generated):
    predictions = (
        queries.loan_status_logistic(spark, generated).orderBy(*LOAN_KEYS).toPandas()
    )
    loans = run_sql_definition("loan_features", generated, "loan_id, card_id").dropna(
        subset=[*LOAN_FEATURES, "status"]
    )
    features = matrix(loans, LOAN_FEATURES)
    train_mask = (predictions.split == "train").to_numpy()
    expected_probs = brute_force.logistic_probabilities(
        features[train_mask], loans.status.to_numpy()[train_mask], features
    )
    assert predictions.probability.to_numpy() == pytest.approx(
        expected_probs.max(axis=1), abs=0.002
    )


def test_batch_scoring_covers_unlabeled_loans_with_complete_features(
    spark, messy, tmp_path
):
    predictions = (
        queries.loan_status_batch_scoring(spark, messy, str(tmp_path))
        .orderBy(*LOAN_KEYS)
        .toPandas()
    )
    loans = run_sql_definition("loan_features", messy, "loan_id, card_id").dropna(
        subset=LOAN_FEATURES
    )
    labeled_df = loans[loans.status.notna()]
    unlabeled_df = loans[loans.status.isna()]
    expected_probs = brute_force.logistic_probabilities(
        matrix(labeled_df, LOAN_FEATURES),
        labeled_df.status.to_numpy(),
        matrix(unlabeled_df, LOAN_FEATURES),
    )
    assert list(predictions.loan_id) == list(unlabeled_df.loan_id) != []
    assert predictions.probability.to_numpy() == pytest.approx(
        expected_probs.max(axis=1), rel=0.005
    )


def test_cross_validation_holds_out_each_row_once_per_model(spark, generated, tmp_path):
    metrics = queries.loan_model_cross_validation(
        spark, generated, str(tmp_path)
    ).toPandas()
    predictions = read_table(spark, f"{tmp_path}/predictions").toPandas()
    assert len(metrics) == 10
    assert not predictions.duplicated(["model", *LOAN_KEYS]).any()
    for row in metrics.itertuples():
        fold = predictions[
            (predictions.model == row.model) & (predictions.fold == row.fold)
        ]
        assert (row.test_rows, row.train_rows) == (
            len(fold),
            len(predictions) // 2 - len(fold),
        )
        assert row.accuracy == pytest.approx(
            (fold.status == fold.predicted_status).mean()
        )
    assert metrics.groupby("model").accuracy.mean().min() > 0.7


def test_clustering_metrics_match_stored_assignments(
    spark, generated, clients, tmp_path
):
    metrics = queries.task_client_clustering(spark, generated, str(tmp_path)).collect()
    assignments = (
        read_table(spark, f"{tmp_path}/clusters").orderBy("client_id").toPandas()
    )
    assert {row.model for row in metrics} == {"KMeans", "AgglomerativeClustering"}
    for model, client_count, cluster_count, silhouette in metrics:
        labels = assignments[assignments.model == model].cluster.to_numpy()
        assert (client_count, cluster_count) == (len(clients), 3)
        assert (
            silhouette
            == round(brute_force.silhouette_values(clients, labels).mean(), 4)
            > 0.4
        )
        assert brute_force.inertia(clients, labels) < 0.5 * brute_force.inertia(
            clients, 0 * labels
        )


def test_segment_profiles_match_kmeans_centroids(spark, generated, clients):
    _, labels, distances = map(
        np.array, zip(*collect_sorted_rows(queries.client_kmeans(spark, generated)))
    )
    profiles = np.array(
        collect_sorted_rows(queries.client_segment_profiles(spark, generated))
    )
    centroid_distances = np.linalg.norm(clients[:, None] - profiles[:, 2:], axis=2)
    assert list(profiles[:, 1]) == list(np.bincount(labels))
    assert (centroid_distances.argmin(axis=1) == labels).mean() > 0.99
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(labels)), labels]
    )


def test_standardized_kmeans_computes_distances_on_z_scores(spark, messy):
    _, labels, distances = map(
        np.array,
        zip(*collect_sorted_rows(queries.client_kmeans_standardized(spark, messy))),
    )
    features = matrix(
        run_sql_definition("client_features", messy, "client_id"), SEGMENT_FEATURES
    )
    z_scores = brute_force.standardized(features, features)
    assert set(labels) == {0, 1, 2}
    assert (distances**2).sum() == pytest.approx(brute_force.inertia(z_scores, labels))


def test_cluster_count_search_selects_highest_silhouette(
    spark, generated, clients, tmp_path
):
    metrics = queries.cluster_count_search(spark, generated, str(tmp_path)).toPandas()
    assignments = (
        read_table(spark, f"{tmp_path}/clusters").orderBy("client_id").toPandas()
    )
    assert list(metrics.k) == [2, 3, 4, 5, 6]
    assert list(metrics.chosen) == list(metrics.silhouette == metrics.silhouette.max())
    for row in metrics.itertuples():
        labels = assignments[assignments.k == row.k].cluster.to_numpy()
        assert row.inertia == pytest.approx(brute_force.inertia(clients, labels))
        assert row.silhouette == pytest.approx(
            brute_force.silhouette_values(clients, labels).mean()
        )


def test_cluster_count_search_caps_k_at_distinct_client_count(spark, tiny):
    assert [row.k for row in queries.cluster_count_search(spark, tiny).collect()] == [
        2,
        3,
    ]


def test_forecast_metrics_match_stored_predictions(
    spark, generated, client_years, tmp_path
):
    metrics_df = queries.task_volume_forecast(spark, generated, str(tmp_path))
    metrics_by_model = {row.model: row for row in metrics_df.collect()}
    predictions = (
        read_table(spark, f"{tmp_path}/predictions").orderBy("client_id").toPandas()
    )
    forecast = read_table(spark, f"{tmp_path}/forecast").orderBy("client_id").toPandas()
    y_true, reference_pred = fit_linear_volumes(client_years, 1998)
    y_train = client_years.query("split == 'train'").trans_amount
    assert set(forecast.year) == {1999}
    assert forecast.lr_trans_amount.to_numpy() == pytest.approx(
        reference_pred, abs=1e-4
    )
    for model, forecast_col in FORECAST_COLUMNS.items():
        y_pred = predictions[predictions.model == model].predicted_amount.to_numpy()
        assert list(y_pred) == list(forecast[forecast_col])
        assert metrics_by_model[model][1:] == (
            len(y_train),
            len(y_true),
            round(brute_force.r2(y_true, y_pred), 4),
        )
        assert np.median(abs(y_pred - y_true)) < 0.5 * np.median(
            abs(y_train.mean() - y_true)
        )


def test_backtest_matches_refit_for_each_year(spark, generated, client_years):
    backtest_rows = collect_sorted_rows(
        queries.volume_forecast_backtest(spark, generated)
    )
    assert [row[0] for row in backtest_rows] == sorted(set(client_years.year))[1:]
    for year, *metrics in backtest_rows:
        y_true, y_pred = fit_linear_volumes(client_years, year)
        rmse = np.sqrt(((y_true - y_pred) ** 2).mean())
        assert metrics == pytest.approx(
            [
                (client_years.year < year).sum(),
                len(y_true),
                rmse,
                brute_force.r2(y_true, y_pred),
            ]
        )


def test_feature_importances_are_normalized_and_ranked(spark, generated):
    importances = queries.forest_feature_importance(spark, generated).toPandas()
    assert list(importances.groupby("task").importance.sum()) == pytest.approx(
        [1, 1, 1]
    )
    volume_importances = importances.query(
        "task == 'task_volume_forecast'"
    ).sort_values("importance_rank")
    assert volume_importances.importance.is_monotonic_decreasing
    assert volume_importances.feature.iloc[0] == "trans_count"


@pytest.fixture(scope="module")
def without_data(request, spark, empty):
    return run_selected_jobs(
        request, lambda name: collect_sorted_rows(getattr(queries, name)(spark, empty))
    )


@pytest.mark.parametrize("name", TASKS)
def test_task_returns_placeholder_row_for_empty_input(without_data, name):
    [(model, *metrics)] = without_data[name].result()
    assert (model, set(metrics)) == ("NoData", {0})


@pytest.mark.parametrize("name", MODELS)
def test_model_returns_no_rows_for_empty_input(without_data, name):
    assert without_data[name].result() == []
