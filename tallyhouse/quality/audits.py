"""Audits of foreign keys, reported totals and running balances."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.codes import normalized_code
from tallyhouse.functions.dates import is_valid_key
from tallyhouse.functions.money import cents, whole_cents
from tallyhouse.operators.copies import collapse_heavy_copies
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.operators.sequences import SkewAwareWindow
from tallyhouse.runtime import small_table
from tallyhouse.sources.bank import BankTables
from tallyhouse.sources.schemas import full_table_name
from tallyhouse.warehouse.star import FACTS, DerivedStar


class ForeignKey(NamedTuple):
    """A column whose values should exist in a parent table."""

    child: str
    column: str
    parent: str
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey("trans", "account_id", "account", "account_id"),
    ForeignKey("loan", "account_id", "account", "account_id"),
    ForeignKey("order", "account_id", "account", "account_id"),
    ForeignKey("disp", "account_id", "account", "account_id"),
    ForeignKey("disp", "client_id", "client", "client_id"),
    ForeignKey("card", "disp_id", "disp", "disp_id"),
    ForeignKey("account", "district_id", "district", "a1"),
    ForeignKey("client", "district_id", "district", "a1"),
)


def audit_foreign_keys(bank: BankTables) -> DataFrame:
    """Count the child rows, null-key rows, orphan rows and distinct orphan keys for each foreign key.

    Child and parent values of all keys go through one aggregation, which avoids a skewed join.
    """
    key_dfs = []
    for fk_id, fk in enumerate(FOREIGN_KEYS):
        key_dfs += [
            bank[fk.child].selectExpr(
                f"{fk_id} link", f"{fk.column} value", "true is_child"
            ),
            bank[fk.parent].selectExpr(
                f"{fk_id} link", f"{fk.parent_column} value", "false is_child"
            ),
        ]
    key_values_df = (
        union_by_name(key_dfs)
        .groupBy("link", "value")
        .agg(
            F.count_if("is_child").alias("children"),
            F.every("is_child").alias("no_parent"),
        )
    )
    counts_df = key_values_df.groupBy("link").agg(
        F.sum("children").alias("row_count"),
        F.expr("sum(children) FILTER (WHERE value IS NULL) AS null_rows"),
        F.expr(
            "sum(children) FILTER (WHERE no_parent AND value IS NOT NULL) AS orphan_rows"
        ),
        F.expr("count(value) FILTER (WHERE no_parent) AS orphan_keys"),
    )
    foreign_keys_df = small_table(
        counts_df.sparkSession,
        [
            (fk_id, full_table_name(fk.child), fk.column)
            for fk_id, fk in enumerate(FOREIGN_KEYS)
        ],
        "link int, child_table string, child_column string",
    )
    return foreign_keys_df.join(counts_df, "link", "left").drop("link").fillna(0)


def reconcile_facts(star: DerivedStar) -> DataFrame:
    """Reconcile the source rows of both facts with the rows that reach the district pivots.

    Each row gets the first outcome that applies. Source and fact columns differ by the rows that
    the joins drop and by the join fan-out from additional cards.
    """
    account_totals_df = union_by_name(
        star.bank[fact]
        .groupBy("account_id", is_valid_key("date").alias("dated"))
        .agg(F.count("*").alias("postings"), F.sum(cents("amount")).alias("cents"))
        .withColumn("source", F.lit(full_table_name(fact)))
        for fact in FACTS
    )
    accounts_df = star.dimension("account").selectExpr(
        "account_id", "district_id", "true AS known"
    )
    outcome = F.expr("""
        case when known IS NULL then 'no_account'
             when copies IS NULL then 'no_disposition'
             when NOT dated then 'invalid_date'
             when region IS NULL then 'no_district'
             else 'reported' end""")
    fanout_df = star.accounts.counted.select("account_id", "copies")
    joined_df = account_totals_df.join(accounts_df, "account_id", "left").join(
        fanout_df, "account_id", "left"
    )
    return (
        star.with_district(joined_df, "left")
        .groupBy("source", outcome.alias("outcome"))
        .agg(
            F.expr("sum(postings) AS source_rows"),
            F.expr("coalesce(sum(cents), 0D) / 100 AS source_amount"),
            F.expr("coalesce(sum(postings * copies), 0) AS fact_rows"),
            F.expr("coalesce(sum(cents * copies), 0D) / 100 AS fact_amount"),
        )
    )


def find_balance_mismatches(trans_df: DataFrame) -> DataFrame:
    """Return postings whose balance differs, to the cent, from the account's previous balance plus the signed amount.

    The postings are shuffled once. Duplicates sort next to each other and are skipped in the same pass.
    """
    trans_type = normalized_code("type")
    sign = F.when(trans_type == "CREDIT", 1).when(trans_type == "DEBIT", -1)
    postings_df = trans_df.filter("account_id IS NOT NULL").select(
        "account_id",
        "trans_id",
        "balance",
        (sign * whole_cents("amount")).alias("movement"),
    )
    postings_df = collapse_heavy_copies(postings_df, "trans_id")
    with_previous_df = (
        SkewAwareWindow(postings_df, "account_id", "trans_id")
        .annotate(postings_df, ["balance"])
        .filter("previous.trans_id <> trans_id")
        .withColumn("opening", F.col("previous.balance"))
    )
    expected_cents = whole_cents("opening") + F.col("movement")
    return with_previous_df.filter(expected_cents != whole_cents("balance")).select(
        "trans_id",
        "account_id",
        F.col("previous.trans_id").alias("previous_trans_id"),
        "balance",
        (expected_cents / 100).alias("expected_balance"),
    )
