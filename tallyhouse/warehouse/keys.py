"""Dimension keys that transactions and loans inherit from their account.

The keys are resolved on the account-level tables first, so each fact table needs only one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import join_children

HOLDER_KEYS = ("account_id", "district_id", "client_id", "disp_id")
# Foreign keys added to each source row to build a fact row.
ENRICHMENT_KEYS = ("district_id", "client_id", "disp_id", "card_id")


def primary_dispositions(disp: DataFrame) -> DataFrame:
    """Return the first disposition (lowest ``disp_id``) for each account, regardless of type.

    Joining every holder would count each amount once per holder.
    """
    return (
        disp.filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(
            F.min("disp_id").alias("disp_id"),
            F.min_by("client_id", "disp_id").alias("client_id"),
        )
    )


def account_holders(account: DataFrame, disp: DataFrame) -> DataFrame:
    """Return one row with the district and primary holder for each account that has a disposition."""
    return account.join(primary_dispositions(disp), "account_id").select(*HOLDER_KEYS)


def with_cards(holders: DataFrame, card: DataFrame) -> DataFrame:
    """Left join cards on ``disp_id``, giving each holder one row per card or one row with a null ``card_id``."""
    cards = card.select("disp_id", "card_id")
    return join_children(holders, cards, ["disp_id"], "left").select(
        *holders.columns, "card_id"
    )


def with_card_count(holders: DataFrame, card: DataFrame) -> DataFrame:
    """Add ``has_card`` and ``copies``, the number of rows :func:`with_cards` would produce per holder."""
    card_counts = card.groupBy("disp_id").agg(F.count("*").alias("cards"))
    return holders.join(card_counts, "disp_id", "left").selectExpr(
        *holders.columns,
        "cards IS NOT NULL AS has_card",
        "coalesce(cards, 1L) AS copies",
    )
