"""Incremental tables with idempotent writes keyed by batch ID."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.runtime import small_table
from tallyhouse.sinks.versions import (
    read_folders,
    read_table,
    list_stored_tables,
    table_exists,
    write_version,
)


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table with one directory per batch ID."""

    spark: SparkSession
    location: str
    schema: StructType

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``."""
        batches = list_stored_tables(self.spark, self.location)
        folders = [
            folder
            for batch_id, folder in batches.items()
            if before is None or int(batch_id) < before
        ]
        if not folders:
            return small_table(self.spark, [], self.schema)
        return read_folders(self.spark, folders, self.schema)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, replacing any previous attempt with the same ID."""
        write_version(df.select(self.schema.names), f"{self.location}/{batch_id}")


@dataclass(frozen=True)
class RunningTotals:
    """Running sums of the non-key columns in ``schema``, grouped by ``keys`` and stored under the latest batch ID."""

    spark: SparkSession
    location: str
    keys: Sequence[str]
    schema: str

    def read(self) -> DataFrame:
        """Return the totals across all committed batches."""
        return self._after(self.last_batch())

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max(map(int, list_stored_tables(self.spark, self.location)), default=-1)

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Add ``df`` to the totals unless the batch was already applied. Batch IDs must increase."""
        # The previous batch usually exists; checking it first avoids listing a long-running stream's history.
        previous_id = batch_id - 1 if self._has(batch_id - 1) else self.last_batch()
        if previous_id >= batch_id or self._has(batch_id):
            return
        sums = [F.sum(name).alias(name) for name in df.columns if name not in self.keys]
        totals = self._after(previous_id).unionByName(df).groupBy(*self.keys).agg(*sums)
        write_version(totals, f"{self.location}/{batch_id}")

    def _has(self, batch_id: int) -> bool:
        return table_exists(self.spark, f"{self.location}/{batch_id}")

    def _after(self, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return small_table(self.spark, [], self.schema)
        return read_table(
            self.spark, f"{self.location}/{batch_id}", StructType.fromDDL(self.schema)
        )
