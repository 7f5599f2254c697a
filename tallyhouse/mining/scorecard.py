"""Run all four mining tasks and combine their metrics into a scorecard."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.mining.classification import CREDIT_RELIABILITY, LOAN_STATUS
from tallyhouse.mining.forecasting import VOLUME_FORECAST
from tallyhouse.mining.segmentation import CLIENT_SEGMENTS
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.runtime import map_concurrently
from tallyhouse.warehouse.star import StarSchema

TASKS = {
    task.name: task
    for task in (LOAN_STATUS, CLIENT_SEGMENTS, VOLUME_FORECAST, CREDIT_RELIABILITY)
}


def readiness(star: StarSchema) -> DataFrame:
    """Report which tasks have enough data to run, without fitting a model."""
    readiness_df = union_by_name(
        task.readiness(star).withColumn("task", F.lit(name))
        for name, task in TASKS.items()
    )
    return readiness_df.select(
        "task", "row_count", "class_count", "train_rows", "test_rows", "ready"
    )


def run_tasks(star: StarSchema, output: str) -> dict[str, DataFrame]:
    """Run the tasks concurrently, writing to ``<output>/<task name>``, and return their score tables."""
    scores = map_concurrently(
        star.spark, lambda name: TASKS[name].run(star, f"{output}/{name}"), TASKS
    )
    return dict(zip(TASKS, scores))


def build_scorecard(scores: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union the score tables into one row per task, model and metric."""
    return union_by_name(
        scores_df.unpivot("model", list(TASKS[name].metrics), "metric", "value").select(
            F.lit(name).alias("task"), "model", "metric", "value"
        )
        for name, scores_df in scores.items()
    )
