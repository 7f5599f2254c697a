"""Reporting pipeline: read the source files and export the four yearly pivots as records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import preview
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.plans.warehouse import build_warehouse
from tallyhouse.reports.pivots import YEARLY_PIVOTS, YearlyPivot
from tallyhouse.runtime import map_concurrently, small_table
from tallyhouse.sinks.records import publish_records
from tallyhouse.warehouse.details import get_first_facts

log = logging.getLogger(__name__)


def export_dashboard(
    spark: SparkSession, input_folder: str, report_folder: str, multiline: bool = False
) -> DataFrame:
    """Build a warehouse and export its pivots; return the exported values, one row per pivot cell.

    Writes to ``report_folder`` the ``warehouse``, the records of each pivot under the pivot's name, and
    an ``overview`` with the row count and first rows of every table. A rerun overwrites them.
    """
    warehouse = build_warehouse(
        spark, input_folder, f"{report_folder}/warehouse", multiline
    )
    tables = warehouse.tables()

    def summarize_table(name: str) -> tuple:
        table_type, _, fact = name.partition("_")
        if table_type == "fact":
            # Finding the lowest ids scans every row, so count the rows in the same pass.
            observation = Observation()
            ids_df = (
                tables[name]
                .select(f"{fact}_id")
                .observe(observation, F.count("*").alias("row_count"))
            )
            preview_df = get_first_facts(warehouse, fact, ids=ids_df)
            row_count = observation.get["row_count"]
        else:
            preview_df = preview(tables[name])
            row_count = tables[name].count()
        json_df = preview_df.select(
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        )
        summary = (name, row_count, [row[0] for row in json_df.collect()])
        log.info("%s has %d rows and starts with %s", *summary)
        return summary

    def export_pivot(pivot: YearlyPivot) -> DataFrame:
        wide_df = tables[pivot.table_name].orderBy(pivot.label)
        return pivot.cells(
            publish_records(wide_df, f"{report_folder}/{pivot.name}")
        ).selectExpr(
            f"'{pivot.name}' AS report",
            f"{pivot.label} AS label",
            "year",
            f"double({pivot.value}) AS value",
        )

    overview_df = small_table(
        spark,
        map_concurrently(spark, summarize_table, tables),
        "table_name string, row_count bigint, first_rows array<string>",
    )
    publish_records(overview_df, f"{report_folder}/overview")
    return union_by_name(map_concurrently(spark, export_pivot, YEARLY_PIVOTS))
