"""Loan arrears reporting: instalments due compared with instalments paid."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.codes import normalized_code
from tallyhouse.functions.dates import key_month, key_year
from tallyhouse.functions.money import whole_cents
from tallyhouse.operators.reshape import union_by_name

REPORTING_MONTH = datetime.date(1998, 12, 1)


def arrears_history(
    loan: DataFrame, trans: DataFrame, reporting_month: datetime.date = REPORTING_MONTH
) -> DataFrame:
    """Return the cumulative amounts due and paid, and the arrears, per account and month.

    The history runs from an account's first loan to ``reporting_month`` and combines all its loans. An
    instalment is due in each of the ``duration`` months after a loan is granted. Repayments are the
    deduplicated debits marked LOAN. Each loan is modelled as two changes to the monthly amount due, and
    events are aggregated by month before the windows, so a partition has at most one row per month.
    """
    end_month = reporting_month.year * 12 + reporting_month.month - 1
    loans_df = (
        loan.filter("account_id IS NOT NULL AND payments IS NOT NULL AND duration > 0")
        .withColumns(
            {"granted": _month_index("date"), "rate": _to_decimal_cents("payments")}
        )
        .withColumn(
            "paid_off", F.expr(f"granted + 1 + int(least(duration, {end_month}))")
        )
    )
    rate_changes = "stack(3, granted, true, null, granted + 1, false, rate, paid_off, false, -rate)"
    repayments_df = (
        trans.filter(
            (normalized_code("k_symbol") == "LOAN")
            & (normalized_code("type") == "DEBIT")
        )
        .select(
            "trans_id",
            "account_id",
            _month_index("date").alias("month"),
            _to_decimal_cents("amount").alias("paid"),
        )
        .dropna()
        .distinct()
    )
    events_df = (
        union_by_name(
            [
                loans_df.selectExpr(
                    "account_id", f"{rate_changes} AS (month, opens, rate)"
                ),
                repayments_df,
            ]
        )
        .filter(F.col("month") <= end_month)
        .groupBy("account_id", "month")
        .agg(
            F.max("opens").alias("opens"),
            F.sum("rate").alias("rate"),
            F.sum("paid").alias("paid"),
        )
    )

    account_window = Window.partitionBy("account_id").orderBy("month")
    running_totals = {
        name: F.coalesce(F.sum(name).over(account_window), F.lit(0))
        for name in ("rate", "paid")
    }
    last_month_without_arrears = F.max(
        F.when(F.col("due") <= F.col("paid"), F.col("month"))
    ).over(account_window)
    return (
        events_df.withColumn("borrowing", F.max("opens").over(account_window))
        .filter("borrowing")
        .withColumns(
            {
                **running_totals,
                "next_event": F.lead("month", default=end_month + 1).over(
                    account_window
                ),
            }
        )
        .withColumn("month", F.expr("explode(sequence(month, next_event - 1))"))
        .withColumn("due", F.sum("rate").over(account_window))
        .withColumn(
            "in_order",
            F.coalesce(
                last_month_without_arrears, F.min("month").over(account_window) - 1
            ),
        )
        .selectExpr(
            "account_id",
            "make_date(int(month div 12), month % 12 + 1, 1) AS month_start",
            "double(due / 100) AS due_amount",
            "double(paid / 100) AS paid_amount",
            "double(greatest(due - paid, 0) / 100) AS arrears",
            "month - in_order AS months_in_arrears",
        )
    )


def _month_index(date_column: str) -> Column:
    return key_year(date_column) * 12 + key_month(date_column) - 1


def _to_decimal_cents(amount_column: str) -> Column:
    return whole_cents(amount_column).cast("decimal(38, 0)")
