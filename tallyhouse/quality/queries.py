"""Data-quality checks over a folder of Parquet source tables.

Queries that persist their result write it to ``output``, which defaults to the shared scratch space.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.quality import audits, profiles
from tallyhouse.quality.cleansing import cleanse_transactions
from tallyhouse.runtime import new_scratch_folder
from tallyhouse.sources.bank import BankTables
from tallyhouse.sources.schemas import BANK_TABLES, full_table_name
from tallyhouse.warehouse.star import open_star


def source_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and column names of every source table."""
    return profiles.profile_tables(
        _load_tables_by_full_name(spark, folder, BANK_TABLES)
    )


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, null and distinct counts for every source column."""
    return profiles.profile_columns(
        _load_tables_by_full_name(spark, folder, BANK_TABLES)
    )


def source_date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date range and valid, invalid and null key counts of each source with a ``date`` column."""
    tables_with_date = [
        name for name, schema in BANK_TABLES.items() if "date" in schema.names
    ]
    return profiles.profile_date_coverage(
        _load_tables_by_full_name(spark, folder, tables_with_date)
    )


def source_orphan_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every foreign key for null and orphaned values, which joins would silently drop."""
    return audits.audit_foreign_keys(BankTables.from_parquet(spark, folder))


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile source totals with reported totals, breaking down the difference by cause."""
    return audits.reconcile_facts(open_star(spark, folder))


def balance_continuity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find balance discontinuities, which indicate missing or incorrect transactions."""
    return audits.find_balance_mismatches(
        BankTables.from_parquet(spark, folder)["trans"]
    )


def trans_cleanse(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the valid transactions, and quarantine the rejected ones."""
    bank = BankTables.from_parquet(spark, folder)
    output_path = output or new_scratch_folder(spark, "clean-transactions")
    return cleanse_transactions(bank["trans"], bank["account"], output_path).accepted


def _load_tables_by_full_name(
    spark: SparkSession, folder: str, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    bank = BankTables.from_parquet(spark, folder)
    return {full_table_name(name): bank[name] for name in table_names}
