"""Base class for the four mining tasks."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.functions.money import round_half_even
from tallyhouse.runtime import small_table
from tallyhouse.sinks.versions import (
    publish,
    read_table,
    list_stored_tables,
    write_version,
)
from tallyhouse.warehouse.star import StarSchema

SCORE_DECIMALS = 4
# Placeholder model name in the single score row written when a task has insufficient data.
NO_DATA = "NoData"


class MiningTask(ABC):
    """Compare two models on one problem. Each task reads the star schema and runs independently."""

    name: str
    score_schema: str
    metrics: tuple[str, ...]

    def run(self, star: StarSchema, output: str) -> DataFrame:
        """Write the model results and ``scores`` under ``output``, and return the scores."""
        schema = StructType.fromDDL(self.score_schema)
        scores = self._compare_models(star, output)
        if scores is None:
            # Write empty versions so stale results are not mistaken for this run's output.
            for name in list_stored_tables(star.spark, output):
                write_version(
                    read_table(star.spark, f"{output}/{name}").limit(0),
                    f"{output}/{name}",
                )
            scores = small_table(
                star.spark, [(NO_DATA, *[0] * (len(schema) - 1))], schema
            )
        double_cols = [name for name, dtype in scores.dtypes if dtype == "double"]
        rounded_df = scores.withColumns(
            {name: round_half_even(name, SCORE_DECIMALS) for name in double_cols}
        )
        return publish(rounded_df.to(schema), f"{output}/scores")

    @abstractmethod
    def readiness(self, star: StarSchema) -> DataFrame:
        """Return one row reporting the data size and whether it is sufficient, without fitting a model.

        The row has ``row_count`` and ``ready``, plus ``class_count``, ``train_rows`` and
        ``test_rows`` where applicable.
        """

    @abstractmethod
    def _compare_models(self, star: StarSchema, output: str) -> DataFrame | None:
        """Fit the models, write their results and return their scores, or None if data is insufficient."""
