"""Pipelines that read a folder of Parquet source tables and change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.update import update_warehouse
from tallyhouse.plans.warehouse import compute_control_totals
from tallyhouse.runtime import new_scratch_folder
from tallyhouse.warehouse.star import open_star
from tallyhouse.warehouse.stored import StoredStar


def warehouse_update(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Apply both change logs to the warehouse at ``output_folder``; return its control totals.

    If no complete star schema is stored there yet, it is first built from the source tables.
    """
    star = open_star(spark, input_folder)
    warehouse = StoredStar(
        spark, output_folder or new_scratch_folder(spark, "warehouse")
    )
    if not warehouse.is_complete():
        warehouse.write(star)
    update_warehouse(warehouse, star.bank)
    return compute_control_totals(warehouse)
