"""Loan-level features: loan terms, borrower attributes and pre-loan account history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.codes import LOAN_STATUS_CODES, TROUBLED_STATUSES
from tallyhouse.functions.dates import is_valid_key, key_date
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.operators.skew import join_lookup
from tallyhouse.warehouse.details import with_client_and_account
from tallyhouse.warehouse.measures import money_sums
from tallyhouse.warehouse.star import DerivedStar, StarSchema

LOAN_KEYS = ("loan_id", "card_id")
LOAN_FEATURES = (
    "amount",
    "duration",
    "payments",
    "client_age",
    "loan_district",
    "account_date",
)
HISTORY_FEATURES = ("total_transactions", "avg_balance", "min_balance", "last_balance")
# Features known at loan origination. The *_cover columns are balance / monthly payment, log-scaled with asinh.
WARNING_FEATURES = (
    *HISTORY_FEATURES,
    "amount",
    "duration",
    "payments",
    "avg_cover",
    "min_cover",
)
TROUBLED = "troubled"


def join_borrower_features(star: StarSchema, holders_df: DataFrame) -> DataFrame:
    """Join client and account features to account holders, dropping holders with no matching client."""
    return with_client_and_account(star, holders_df).selectExpr(
        *holders_df.columns,
        "client_age",
        "district_id AS loan_district",
        "account_date",
    )


def loan_table(star: StarSchema) -> DataFrame:
    """Return ``LOAN_KEYS``, ``LOAN_FEATURES`` and ``status`` for loan facts with a matching client."""
    loans_df = star.details(
        "loan", lambda holders_df: join_borrower_features(star, holders_df)
    )
    return loans_df.select(*LOAN_KEYS, *LOAN_FEATURES, "status")


def activity_before_loans(loans_df: DataFrame, trans_df: DataFrame) -> DataFrame:
    """For each loan with a valid date, aggregate the account's transactions strictly before that date.

    To avoid a many-to-many join, transactions are aggregated by day and each loan looks up its account's
    running totals as of the loan date. Window partition size is bounded by the number of calendar days.
    """
    dated_loans_df = loans_df.filter(is_valid_key("date")).withColumn(
        "day", key_date("date")
    )
    loan_days_df = (
        dated_loans_df.filter("account_id IS NOT NULL")
        .select("account_id", "day")
        .distinct()
    )

    last_loans_df = loan_days_df.groupBy("account_id").agg(
        F.max("day").alias("last_loan")
    )
    dated_trans_df = trans_df.select(
        "account_id", "trans_id", key_date("date").alias("day"), "amount", "balance"
    )
    prior_trans_df = (
        join_lookup(dated_trans_df, last_loans_df, ["account_id"])
        .filter("day < last_loan")
        .distinct()
    )
    daily_df = prior_trans_df.groupBy("account_id", "day").agg(
        F.count("amount").alias("amounts"),
        *(agg_expr.alias(name) for name, agg_expr in money_sums("balance").items()),
        F.min("balance").alias("lowest"),
        F.expr(
            "max_by(balance, trans_id) FILTER (WHERE balance IS NOT NULL) AS closing"
        ),
    )

    # Sort loans first within each day to exclude same-day transactions from their history.
    events_df = union_by_name(
        [
            loan_days_df.withColumn("is_loan", F.lit(True)),
            daily_df.withColumn("is_loan", F.lit(False)),
        ]
    )
    running_window = (
        Window.partitionBy("account_id")
        .orderBy("day", F.desc("is_loan"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    mean_cents = F.try_divide(
        F.sum("balance_sum").over(running_window),
        F.sum("balance_count").over(running_window),
    )
    history_df = events_df.select(
        "account_id",
        "day",
        "is_loan",
        F.sum("amounts").over(running_window).alias("total_transactions"),
        (mean_cents / 100).alias("avg_balance"),
        F.min("lowest").over(running_window).alias("min_balance"),
        F.last("closing", ignorenulls=True).over(running_window).alias("last_balance"),
    ).filter("is_loan")
    dated_loans_df = dated_loans_df.select("loan_id", "status", "account_id", "day")
    return join_lookup(
        dated_loans_df, history_df, ["account_id", "day"], "left"
    ).selectExpr(
        "loan_id",
        "status",
        "coalesce(total_transactions, 0) AS total_transactions",
        "avg_balance",
        "min_balance",
        "last_balance",
    )


def min_balances_before_loans(loans_df: DataFrame, trans_df: DataFrame) -> DataFrame:
    """Return ``min_balance`` and a ``troubled`` flag for each loan with a known status and a pre-loan balance."""
    history_df = activity_before_loans(
        loans_df.filter(F.col("status").isin(*LOAN_STATUS_CODES)), trans_df
    )
    return history_df.select(
        "min_balance", F.col("status").isin(*TROUBLED_STATUSES).alias("troubled")
    ).dropna()


def early_warning_table(star: DerivedStar) -> DataFrame:
    """Return ``WARNING_FEATURES`` and ``outcome`` ("troubled" or "in order") for loans with a known status."""
    loans_df = star.bank["loan"].filter(F.col("status").isin(*LOAN_STATUS_CODES))
    terms_df = loans_df.select("loan_id", "amount", "duration", "payments")
    coverage_ratios = {
        f"{stat}_cover": F.asinh(F.try_divide(f"{stat}_balance", "payments"))
        for stat in ("avg", "min")
    }
    outcome = F.when(F.col("status").isin(*TROUBLED_STATUSES), TROUBLED).otherwise(
        "in order"
    )
    return (
        activity_before_loans(loans_df, star.bank["trans"])
        .join(terms_df, "loan_id")
        .withColumns(coverage_ratios)
        .select("loan_id", *WARNING_FEATURES, outcome.alias("outcome"))
    )
