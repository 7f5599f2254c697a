"""Build the stored warehouse: five dimensions, two facts and four pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import cents
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.reports.pivots import YEARLY_PIVOTS, compute_shared_subtotals
from tallyhouse.runtime import map_concurrently, new_scratch_folder
from tallyhouse.sinks.versions import publish
from tallyhouse.sources.bank import BankTables
from tallyhouse.warehouse.star import FACTS, DerivedStar
from tallyhouse.warehouse.stored import StoredStar

# The warehouse does not use standing orders.
REQUIRED_TABLES = ("account", "card", "client", "disp", "district", "loan", "trans")


def load_star(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    multiline: bool = False,
) -> StoredStar:
    """Load dimensions and facts from a folder of delimited files, overwriting existing ones.

    No cleansing is applied. Every file is parsed once and staged as Parquet in the shared scratch folder
    before the warehouse is modified, so a missing or malformed table fails the job with an error that
    names it and leaves the warehouse unchanged.
    """
    bank = BankTables.from_csv(spark, input_folder, REQUIRED_TABLES, multiline)
    sources = {name: bank[name] for name in REQUIRED_TABLES}
    staging_folder = new_scratch_folder(spark, "landing")
    staged = map_concurrently(
        spark, lambda name: publish(sources[name], f"{staging_folder}/{name}"), sources
    )
    warehouse = StoredStar(spark, warehouse_folder)
    warehouse.write(DerivedStar(BankTables.from_frames(dict(zip(sources, staged)))))
    return warehouse


def refresh_pivots(warehouse: StoredStar) -> None:
    """Compute the four pivots in one pass over each stored fact, and write them in wide format."""
    subtotals = {fact: compute_shared_subtotals(warehouse, fact) for fact in FACTS}
    map_concurrently(
        warehouse.spark,
        lambda pivot: warehouse.write_table(
            pivot.table_name, pivot.wide(warehouse, subtotals[pivot.fact])
        ),
        YEARLY_PIVOTS,
    )


def build_warehouse(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    multiline: bool = False,
) -> StoredStar:
    """Write all eleven tables. A rerun overwrites them, including after an interrupted run."""
    warehouse = load_star(spark, input_folder, warehouse_folder, multiline)
    refresh_pivots(warehouse)
    return warehouse


def compute_control_totals(warehouse: StoredStar) -> DataFrame:
    """Return the row count of each stored table, with the sum of a fact's amounts or of a pivot's cells."""
    return union_by_name(
        _compute_control_total(name, df) for name, df in warehouse.tables().items()
    )


def _compute_control_total(name: str, df: DataFrame) -> DataFrame:
    total = F.lit(None).cast("double")
    if not name.startswith("dim_"):
        sum_cols = ["amount"] if name.startswith("fact_") else df.columns[1:]
        zero = F.lit(0.0)
        total = (
            sum((F.coalesce(F.sum(cents(column)), zero) for column in sum_cols), zero)
            / 100
        )
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        total.alias("total"),
    )
