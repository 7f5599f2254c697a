"""Entry points for running models and mining tasks on a folder of Parquet source tables.

Queries that persist results write them under ``output``, which defaults to the shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.features.clients import SEGMENT_FEATURES, client_profile
from tallyhouse.features.loans import min_balances_before_loans
from tallyhouse.mining import (
    classification,
    forecasting,
    insights,
    scorecard,
    segmentation,
)
from tallyhouse.mining.classification import CREDIT_RELIABILITY, LOAN_STATUS
from tallyhouse.mining.clustering import kmeans, ward
from tallyhouse.mining.forecasting import VOLUME_FORECAST, VolumeForecast
from tallyhouse.mining.metrics import threshold_curve
from tallyhouse.mining.scoring import score_unlabelled_loans
from tallyhouse.mining.segmentation import (
    CLIENT_SEGMENTS,
    NUM_SEGMENTS,
    build_client_training_set,
)
from tallyhouse.mining.task import MiningTask
from tallyhouse.runtime import new_scratch_folder
from tallyhouse.sources.bank import BankTables
from tallyhouse.warehouse.star import open_star


def training_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Report which mining tasks have enough data to run."""
    return scorecard.readiness(open_star(spark, folder))


def task_loan_classification(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compare logistic regression and a random forest at predicting loan status."""
    return _run_task(LOAN_STATUS, spark, folder, output)


def task_client_clustering(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compare k-means and Ward clustering of all clients by silhouette score."""
    return _run_task(CLIENT_SEGMENTS, spark, folder, output)


def task_volume_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compare a linear model and a random forest at predicting yearly volume."""
    return _run_task(VOLUME_FORECAST, spark, folder, output)


def task_credit_dependency(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Test whether activity predicts credit reliability, using a linear model and a random forest."""
    return _run_task(CREDIT_RELIABILITY, spark, folder, output)


def task_borrower_dependency(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Test whether activity predicts credit reliability among borrowers only."""
    return _run_task(classification.BORROWER_RELIABILITY, spark, folder, output)


def task_early_warning(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict troubled loans from loan terms and prior account history, and report recall and precision."""
    return _run_task(classification.EARLY_WARNING, spark, folder, output)


def loan_risk_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recall and precision at every threshold, using a low pre-loan balance as the risk signal."""
    bank = BankTables.from_parquet(spark, folder)
    curve = threshold_curve(
        min_balances_before_loans(bank["loan"], bank["trans"]),
        "min_balance",
        "troubled",
    )
    return curve.withColumnRenamed("hits", "troubled_flagged")


def loan_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split loans 70/30 into training and test sets, stratified by status."""
    return LOAN_STATUS.split(open_star(spark, folder)).rows.drop(*LOAN_STATUS.features)


def loan_status_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each loan's status with multinomial logistic regression."""
    return LOAN_STATUS.predictions(open_star(spark, folder), classification.LOGISTIC)


def loan_status_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each loan's status with a random forest."""
    return LOAN_STATUS.predictions(open_star(spark, folder), classification.FOREST)


def loan_model_cross_validation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Evaluate both loan-status models with five-fold stratified cross-validation."""
    output = output or new_scratch_folder(spark, "cross-validation")
    return LOAN_STATUS.cross_validate(open_star(spark, folder), output)


def loan_status_batch_scoring(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train and save the loan-status model, then use it to score unlabelled loans."""
    return score_unlabelled_loans(
        open_star(spark, folder), output or new_scratch_folder(spark, "scoring")
    )


def reliability_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each client's reliability class with a linear SVM."""
    return CREDIT_RELIABILITY.predictions(
        open_star(spark, folder), classification.LINEAR_SVM
    )


def reliability_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each client's reliability class with a random forest."""
    return CREDIT_RELIABILITY.predictions(
        open_star(spark, folder), classification.FOREST
    )


def client_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's k-means cluster and distance to its centroid."""
    segments = kmeans(build_client_training_set(open_star(spark, folder)), NUM_SEGMENTS)
    return segments.with_distance().select("client_id", "cluster", "distance")


def client_kmeans_standardized(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster clients with k-means on z-scores, so age, product and monetary features have equal weight."""
    segments = kmeans(
        build_client_training_set(open_star(spark, folder)).standardized(), NUM_SEGMENTS
    )
    return segments.with_distance().select("client_id", "cluster", "distance")


def client_ward_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Segment clients using agglomerative clustering with Ward linkage."""
    return ward(
        build_client_training_set(open_star(spark, folder)), NUM_SEGMENTS
    ).rows.select("client_id", "cluster")


def client_segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and feature means of each k-means segment."""
    return segmentation.profile_segments(
        kmeans(build_client_training_set(open_star(spark, folder)), NUM_SEGMENTS)
    )


def cluster_count_search(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Evaluate k-means for k from 2 to 6 to validate the choice of k = 3."""
    output = output or new_scratch_folder(spark, "cluster-search")
    return segmentation.search_segment_count(open_star(spark, folder), output)


def volume_linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each client's test-year volume with least-squares regression trained on earlier years."""
    return _predict_test_year_volumes(spark, folder, forecasting.LINEAR)


def volume_forest_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each client's test-year volume with a random forest trained on earlier years."""
    return _predict_test_year_volumes(spark, folder, forecasting.FOREST)


def next_year_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each client's volume for next year with both regressors, assuming unchanged behaviour."""
    forecast = VolumeForecast(open_star(spark, folder))
    return forecasting.forecast_next_year(
        forecast.predictions(forecasting.FORECAST_COLUMNS)
    )


def volume_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the linear volume model year by year, training only on the preceding years."""
    return VolumeForecast(open_star(spark, folder)).backtest()


def volume_baseline_r2(spark: SparkSession, folder: str) -> DataFrame:
    """Score the naive baseline, which uses each client's previous-year volume as the forecast."""
    return forecasting.score_naive_baseline(open_star(spark, folder))


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return random forest feature importances for loan status, yearly volume and credit reliability."""
    return insights.forest_importances(open_star(spark, folder))


def client_feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between client age, activity, balance, products and reliability."""
    clients = client_profile(open_star(spark, folder))
    return insights.compute_correlations(
        clients, [*SEGMENT_FEATURES, "loan_status"]
    ).selectExpr("feature_a", "feature_b", "row_count AS client_count", "correlation")


def reliability_by_activity_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compare borrowers' repayment reliability across activity quintiles."""
    return insights.reliability_by_activity(open_star(spark, folder))


def _run_task(
    task: MiningTask, spark: SparkSession, folder: str, output: str | None
) -> DataFrame:
    return task.run(
        open_star(spark, folder), output or new_scratch_folder(spark, task.name)
    )


def _predict_test_year_volumes(
    spark: SparkSession, folder: str, model: str
) -> DataFrame:
    predictions = VolumeForecast(open_star(spark, folder)).predictions(
        {model: "predicted_amount"}
    )
    return predictions.select("client_id", "trans_amount", "predicted_amount")
