"""Warehouse tables computed from a folder of Parquet source tables.

Queries that persist their result write it under ``output``, which defaults to the shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime import new_scratch_folder
from tallyhouse.sources.bank import BankTables
from tallyhouse.warehouse import details
from tallyhouse.warehouse.dimensions import with_age
from tallyhouse.warehouse.keys import primary_dispositions
from tallyhouse.warehouse.star import open_star
from tallyhouse.warehouse.stored import StoredStar


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date dimension: one row per day from the earliest to the latest valid source date."""
    return open_star(spark, folder).dimension("date")


def client_age(spark: SparkSession, folder: str) -> DataFrame:
    """Return the client dimension with the age column used by all data mining tasks."""
    return with_age(open_star(spark, folder).dimension("client"))


def primary_disp(spark: SparkSession, folder: str) -> DataFrame:
    """Return one disposition per account, so that joins do not double-count amounts."""
    return primary_dispositions(BankTables.from_parquet(spark, folder)["disp"])


def fact_trans(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the transaction fact table, with district, primary client and card keys."""
    return _publish_fact(spark, folder, "trans", output)


def fact_loan(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write and return the loan fact table, with district, primary client and card keys."""
    return _publish_fact(spark, folder, "loan", output)


def fact_trans_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic preview of the first five transaction fact rows."""
    return details.get_first_facts(open_star(spark, folder), "trans")


def star_join_district(spark: SparkSession, folder: str) -> DataFrame:
    """Return the detail rows for the district pivots, from both fact tables."""
    return details.district_details(open_star(spark, folder))


def star_join_card(spark: SparkSession, folder: str) -> DataFrame:
    """Return the detail rows for the card pivot."""
    return details.card_details(open_star(spark, folder))


def trans_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions enriched with client, account, district and date attributes."""
    return details.enriched_transactions(open_star(spark, folder))


def client_card_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the client-card pairs that appear in either fact table."""
    return details.cards_in_use(open_star(spark, folder))


def _publish_fact(
    spark: SparkSession, folder: str, fact: str, output: str | None
) -> DataFrame:
    warehouse = StoredStar(spark, output or new_scratch_folder(spark, "warehouse"))
    warehouse.write_table(f"fact_{fact}", open_star(spark, folder).fact(fact))
    return warehouse.fact(fact)
