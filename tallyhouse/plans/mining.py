"""Data mining pipeline: read the source files and score all four tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.mining.scorecard import run_tasks, build_scorecard
from tallyhouse.plans.warehouse import load_star
from tallyhouse.quality.profiles import profile_tables
from tallyhouse.runtime import map_concurrently
from tallyhouse.sinks.records import publish_records


def run_mining(
    spark: SparkSession, input_folder: str, output_folder: str, multiline: bool = False
) -> DataFrame:
    """Build a warehouse and run the tasks on it; return one row per task, model and metric.

    Writes to ``output_folder`` the ``warehouse``, each task's predictions under ``tasks``, and the
    score tables and a warehouse ``overview`` as records under ``reports``.
    """
    warehouse = load_star(spark, input_folder, f"{output_folder}/warehouse", multiline)
    scores = run_tasks(warehouse, f"{output_folder}/tasks")
    reports = {"overview": profile_tables(warehouse.tables()), **scores}
    map_concurrently(
        spark,
        lambda name: publish_records(reports[name], f"{output_folder}/reports/{name}"),
        reports,
    )
    return build_scorecard(scores)
