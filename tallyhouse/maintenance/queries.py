"""Warehouse maintenance queries over a folder of Parquet source tables and change logs.

Each query writes its initial state under ``output`` (the shared scratch space by default),
brings it up to date, and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.maintenance import history, merges
from tallyhouse.maintenance.backfill import YearlyBackfill, yearly_totals
from tallyhouse.maintenance.changes import monthly_batches
from tallyhouse.maintenance.totals import CdcDistrictYearTotals
from tallyhouse.runtime import new_scratch_folder
from tallyhouse.sinks.versions import publish
from tallyhouse.sources.bank import BankTables
from tallyhouse.warehouse.star import open_star
from tallyhouse.warehouse.stored import StoredStar


def fact_trans_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the transaction fact table and return the result."""
    star = open_star(spark, folder)
    warehouse = StoredStar(spark, output or new_scratch_folder(spark, "warehouse"))
    warehouse.write_table("fact_trans", star.fact("trans"))
    quarantine_path = f"{warehouse.folder}/quarantine/trans_changes"
    merges.merge_trans_changes(
        warehouse, star.accounts, star.bank["trans_changes"], quarantine_path
    )
    return warehouse.fact("trans")


def dim_account_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the account change log into the account dimension and return the result."""
    bank = BankTables.from_parquet(spark, folder)
    warehouse = StoredStar(spark, output or new_scratch_folder(spark, "warehouse"))
    warehouse.write_table("dim_account", bank["account"])
    quarantine_path = f"{warehouse.folder}/quarantine/account_changes"
    merges.upsert_accounts(warehouse, bank["account_changes"], quarantine_path)
    return warehouse.tracked_accounts().read()


def pivot_incremental_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh totals per district and year from monthly batches of transaction changes."""
    star = open_star(spark, folder)
    totals = CdcDistrictYearTotals(star, output or new_scratch_folder(spark, "totals"))
    totals.initialize()
    for batch in monthly_batches(star.bank["trans_changes"]):
        totals.apply(batch)
    return totals.read()


def fact_year_backfill(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill the transaction fact table in batches; return row count, transaction count and amount per year.

    The first run loads the older half of the years and the second resumes with the rest. The latest
    year is then reloaded, since it may have received new rows in the meantime.
    """
    backfill = YearlyBackfill(
        open_star(spark, folder), output or new_scratch_folder(spark, "backfill")
    )
    backfill.resume(max_years=len(backfill.years) // 2)
    backfill.resume()
    backfill.load(backfill.years[-1:])
    return yearly_totals(backfill.read())


def dim_account_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build and publish the SCD Type 2 history of each account's district and statement frequency."""
    bank = BankTables.from_parquet(spark, folder)
    versions = history.build_account_history(bank["account"], bank["account_changes"])
    return publish(versions, output or new_scratch_folder(spark, "account-history"))


def pivot_trans_as_of_district(spark: SparkSession, folder: str) -> DataFrame:
    """Return transaction totals by year and by the account's district as of the transaction date."""
    star = open_star(spark, folder)
    return history.totals_by_historical_district(star, star.bank["account_changes"])
