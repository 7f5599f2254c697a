"""Feature tables computed from a directory of Parquet source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.features import clients, loans, panel
from tallyhouse.features.encoding import Scaling
from tallyhouse.sources.bank import BankTables
from tallyhouse.warehouse.star import open_star


def client_trans_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each client's transaction count, mean transaction amount and mean balance."""
    return clients.transaction_stats(open_star(spark, source_dir)).drop(
        "card_on_transaction"
    )


def client_loan_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each borrower's mean loan amount and mean status code."""
    return clients.loan_stats(open_star(spark, source_dir)).drop(
        "troubled", "card_on_loan"
    )


def client_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the seven clustering features for each client."""
    return clients.segment_features(open_star(spark, source_dir))


def reliability_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each client's activity features and credit reliability label."""
    return clients.reliability_table(open_star(spark, source_dir))


def loan_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the six features and the label for loan status classification."""
    return loans.loan_table(open_star(spark, source_dir))


def pre_loan_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return point-in-time account activity before each loan, without leaking future data."""
    bank = BankTables.from_parquet(spark, source_dir)
    return loans.activity_before_loans(bank["loan"], bank["trans"])


def client_year_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the transaction volume panel by client and year."""
    return panel.aggregate_client_years(open_star(spark, source_dir))


def forecast_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the label-encoded panel, split by year into train, test and future sets."""
    return panel.forecast_table(open_star(spark, source_dir))


def feature_standard_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardize the forecast's training and test features using training set statistics."""
    features_df = forecast_features(spark, source_dir).filter(
        "split <> 'future' AND balance IS NOT NULL"
    )
    scaler = Scaling.fit(features_df.filter("split = 'train'"), panel.VOLUME_FEATURES)
    z_scores = scaler.z_scores()
    scaled_df = features_df.withColumns(z_scores).select(
        "client_id", "year", "split", *z_scores
    )
    return scaled_df if scaler.row_count else scaled_df.limit(0)
