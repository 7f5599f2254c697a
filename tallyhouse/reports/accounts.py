"""Account-level reports: balances, standing orders and clients linked by shared accounts.

Rows with the same id are exact duplicates, so ``distinct`` over the id and the selected columns deduplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_valid_key, key_date
from tallyhouse.functions.money import whole_cents
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.operators.skew import LookupTable, join_lookup
from tallyhouse.runtime import materialize


def month_end_balances(trans_df: DataFrame) -> DataFrame:
    """Return each account's closing balance for every month from its first transaction to its last.

    The balance is forward-filled for months without transactions. Transactions are aggregated by
    month before the window, so each account's window partition has at most 1,200 rows.
    """
    valid_trans_df = (
        trans_df.filter(
            is_valid_key("date")
            & F.expr("account_id IS NOT NULL AND balance IS NOT NULL")
        )
        .select("account_id", "trans_id", key_date("date").alias("day"), "balance")
        .distinct()
    )
    monthly_df = valid_trans_df.groupBy(
        "account_id", F.trunc("day", "month").alias("month")
    ).agg(
        F.count("*").alias("postings"),
        F.max_by("balance", F.struct("day", "trans_id")).alias("closing_balance"),
    )
    next_active_month = F.lead("month").over(
        Window.partitionBy("account_id").orderBy("month")
    )
    return (
        monthly_df.withColumn(
            "held_until", F.coalesce(F.add_months(next_active_month, -1), "month")
        )
        .withColumn(
            "month_start",
            F.expr("explode(sequence(month, held_until, INTERVAL 1 MONTH))"),
        )
        .selectExpr(
            "account_id",
            "month_start",
            "if(month_start = month, postings, 0) AS trans_count",
            "closing_balance",
        )
    )


def summarize_order_executions(orders_df: DataFrame, trans_df: DataFrame) -> DataFrame:
    """Return the execution count and the first and last execution dates of each standing order.

    A transaction matches an order on account, payee and amount in cents. Transactions are
    pre-aggregated on this join key, so duplicate keys never cause a many-to-many join.
    """
    join_keys = ["account_id", "bank", "account", "cents"]
    transfers_df = (
        trans_df.filter("account_id IS NOT NULL AND amount IS NOT NULL")
        .filter("bank IS NOT NULL AND account IS NOT NULL")
        .withColumn("cents", whole_cents("amount"))
        .select(*join_keys, "trans_id", key_date("date").alias("day"))
        .distinct()
    )
    executions_df = transfers_df.groupBy(*join_keys).agg(
        F.count("*").alias("executions"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    keyed_orders_df = orders_df.withColumnsRenamed(
        {"bank_to": "bank", "account_to": "account"}
    )
    keyed_orders_df = keyed_orders_df.withColumn("cents", whole_cents("amount")).select(
        "order_id", *join_keys
    )
    return join_lookup(
        keyed_orders_df.distinct(), executions_df, join_keys, "left"
    ).selectExpr(
        "order_id",
        "account_id",
        "coalesce(executions, 0) AS executions",
        "first_date",
        "last_date",
    )


def find_linked_client_groups(disp_df: DataFrame, loan_df: DataFrame) -> DataFrame:
    """Return each client's connected component over shared accounts, with its size and loan total.

    Each account holder is linked only to the holder with the lowest id (the anchor), so the edge count
    is linear in the dispositions. The account and its loans are attributed to the anchor, so they count once.
    """
    holders_df = disp_df.select("client_id", "account_id").dropna()
    anchors = LookupTable(
        holders_df.groupBy("account_id").agg(F.min("client_id").alias("anchor")),
        ["account_id"],
    )
    components_df = connected_components(
        anchors.join(holders_df).selectExpr("client_id AS a", "anchor AS b")
    )

    loan_totals_df = loan_df.groupBy("account_id").agg(F.sum("amount").alias("lent"))
    anchor_accounts_df = anchors.table.join(
        loan_totals_df, "account_id", "left"
    ).selectExpr("anchor AS client_id", "1 AS accounts", "lent")
    members_df = materialize(
        union_by_name([anchor_accounts_df, holders_df.select("client_id")])
        .groupBy("client_id")
        .agg(F.sum("accounts").alias("accounts"), F.sum("lent").alias("lent"))
        .join(components_df.withColumnRenamed("node", "client_id"), "client_id", "left")
        .withColumn("component", F.coalesce("component", "client_id"))
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("client_id").alias("group_id"),
        F.count("*").alias("client_count"),
        F.sum("accounts").alias("account_count"),
        F.expr("coalesce(sum(lent), 0) AS loan_amount"),
    )
    return join_lookup(
        members_df.select("client_id", "component"), groups_df, ["component"]
    ).drop("component")
