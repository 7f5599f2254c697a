"""Client-level features: activity, products and credit reliability.

Each fact row is attributed to the primary account holder, regardless of its date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.codes import TROUBLED_STATUSES, loan_status_code
from tallyhouse.warehouse.dimensions import with_age
from tallyhouse.warehouse.measures import (
    money_mean,
    money_sums,
    number_mean,
    number_sums,
    value_count,
)
from tallyhouse.warehouse.star import StarSchema

SEGMENT_FEATURES = (
    "age",
    "total_transactions",
    "avg_transaction_amount",
    "avg_balance",
    "has_loan",
    "avg_loan_amount",
    "has_card",
)
ACTIVITY_FEATURES = ("total_transactions", "avg_balance")


def transaction_stats(star: StarSchema) -> DataFrame:
    """Return the non-null amount count, mean amount and mean balance for each client with transactions."""
    sum_aggs = money_sums("amount") | money_sums("balance")
    return (
        star.subtotals("trans", ["client_id", "has_card"], sum_aggs)
        .filter("client_id IS NOT NULL")
        .groupBy("client_id")
        .agg(
            value_count("amount").alias("total_transactions"),
            money_mean("amount").alias("avg_transaction_amount"),
            money_mean("balance").alias("avg_balance"),
            F.max("has_card").alias("card_on_transaction"),
        )
    )


def loan_stats(star: StarSchema) -> DataFrame:
    """Return each borrower's mean loan amount, mean status code and a flag for any troubled loan."""
    sum_aggs = number_sums("amount") | number_sums("code", loan_status_code("status"))
    troubled_agg = {"troubled": F.max(F.col("status").isin(*TROUBLED_STATUSES))}
    return (
        star.subtotals(
            "loan", ["client_id", "has_card"], sum_aggs, extremes=troubled_agg
        )
        .filter("client_id IS NOT NULL")
        .groupBy("client_id")
        .agg(
            F.lit(1).alias("has_loan"),
            number_mean("amount").alias("avg_loan_amount"),
            number_mean("code").alias("loan_status"),
            F.max("troubled").alias("troubled"),
            F.max("has_card").alias("card_on_loan"),
        )
    )


def client_profile(star: StarSchema) -> DataFrame:
    """Join every client to their transaction and loan statistics, filling nulls with 0 or false.

    ``has_card`` is set only if one of the client's fact rows has a card; owning a card is not enough.
    """
    joined_df = (
        with_age(star.dimension("client"))
        .drop("birth_number")
        .join(transaction_stats(star), "client_id", "left")
        .join(loan_stats(star), "client_id", "left")
    )
    filled_df = joined_df.fillna(
        0, [name for name in joined_df.columns if name != "client_id"]
    ).fillna(False)
    return filled_df.withColumn(
        "has_card", F.expr("int(card_on_transaction OR card_on_loan)")
    )


def segment_features(star: StarSchema) -> DataFrame:
    """Return ``client_id`` and the ``SEGMENT_FEATURES`` columns for every client."""
    return client_profile(star).select("client_id", *SEGMENT_FEATURES)


def reliability_table(star: StarSchema) -> DataFrame:
    """Return each client's activity features, with their mean loan status code as the ``loan_status`` label.

    Clients without loans get 0, the same as clients who repaid all their loans. This makes the label
    easier to predict than actual reliability; filter on ``has_loan`` to select only borrowers.
    """
    return client_profile(star).select(
        "client_id", "age", *ACTIVITY_FEATURES, "has_loan", "loan_status"
    )
