"""Backfill the transaction fact table in batches of whole years."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import YEAR_SPAN, key_in_years, key_year
from tallyhouse.functions.money import cents
from tallyhouse.operators.copies import collapse_heavy_copies
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.operators.skew import choose_partition_count
from tallyhouse.runtime import collect_bounded, small_table
from tallyhouse.sinks.versions import (
    read_folders,
    read_table,
    table_exists,
    write_next_version,
    write_version,
)
from tallyhouse.warehouse.star import DerivedStar
from tallyhouse.warehouse.stored import FACT_YEAR_COLUMN, fact_schema, with_fact_year

# The year is None for facts with a null or invalid date.
Year = int | None

_MANIFEST_SCHEMA = (
    StructType().add(FACT_YEAR_COLUMN, "integer").add("instalment", "string")
)


class YearlyBackfill:
    """A resumable backfill of the transaction fact table that loads or replaces years independently.

    Each batch reads the source once and writes its years as partitions of a new folder. Only
    then is the ``completed`` manifest updated to point to it, so a failure between the two
    steps leaves every year unchanged.
    """

    def __init__(self, star: DerivedStar, folder: str):
        self._star = star
        self._folder = folder
        self._record = f"{folder}/completed"

    @cached_property
    def years(self) -> list[Year]:
        """The years of the source transactions in ascending order, with None first if any are undated."""
        years_df = self._star.bank["trans"].select(key_year("date")).distinct()
        years = [row[0] for row in collect_bounded(years_df, YEAR_SPAN + 1, "years")]
        return sorted(years, key=lambda year: year or 0)

    def completed(self) -> dict[Year, str]:
        """Return a mapping from each loaded year to the name of its batch folder."""
        if not table_exists(self._star.spark, self._record):
            return {}
        manifest = read_table(self._star.spark, self._record, _MANIFEST_SCHEMA)
        return dict(collect_bounded(manifest, YEAR_SPAN + 1, "years"))

    def resume(self, max_years: int | None = None) -> list[Year]:
        """Load up to ``max_years`` missing years (all by default), oldest first, and return them."""
        completed_years = self.completed()
        missing_years = [year for year in self.years if year not in completed_years][
            :max_years
        ]
        self.load(missing_years)
        return missing_years

    def load(self, years: Sequence[Year]) -> None:
        """Load or replace ``years``, and leave all others untouched."""
        if not years:
            return
        transactions = self._star.bank["trans"].filter(key_in_years("date", years))
        facts = with_fact_year(self._star.accounts.attach(transactions))
        folder = write_next_version(
            facts, self._folder, "instalment", partition_by=[FACT_YEAR_COLUMN]
        )
        manifest = self.completed() | dict.fromkeys(years, folder.rsplit("/", 1)[-1])
        write_version(
            small_table(self._star.spark, manifest.items(), _MANIFEST_SCHEMA),
            self._record,
        )

    def read(self) -> DataFrame:
        """Read the facts for all completed years, including the ``fact_year`` column."""
        spark = self._star.spark
        schema = fact_schema("trans").add(FACT_YEAR_COLUMN, "integer")
        years_by_batch = defaultdict(list)
        for year, batch in self.completed().items():
            years_by_batch[batch].append(year)
        batch_dfs = [
            read_folders(spark, [f"{self._folder}/{batch}"], schema).filter(
                _in_partitions(years)
            )
            for batch, years in years_by_batch.items()
        ]
        return union_by_name(batch_dfs) if batch_dfs else small_table(spark, [], schema)


def yearly_totals(facts: DataFrame) -> DataFrame:
    """Return the row count, distinct transaction count and total amount per ``fact_year``.

    Nearly all ids are distinct, so map-side aggregation would hold a task's whole input without reducing
    the shuffle. The ids are repartitioned first instead, with a partition count based on the row count.
    """
    ids = collapse_heavy_copies(facts.select(FACT_YEAR_COLUMN, "trans_id"), "trans_id")
    repartitioned_ids = ids.repartition(
        choose_partition_count(facts.sparkSession, facts.count()), "trans_id"
    )
    aggregates = [
        facts.groupBy(FACT_YEAR_COLUMN).agg(
            F.count("*").alias("row_count"), F.sum(cents("amount")).alias("cents")
        ),
        repartitioned_ids.groupBy(FACT_YEAR_COLUMN).agg(
            F.count_distinct("trans_id").alias("trans_ids")
        ),
    ]
    counts = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("row_count", "trans_ids")
    ]
    amount = F.coalesce(F.sum("cents"), F.lit(0.0)) / 100
    return (
        union_by_name(aggregates)
        .groupBy(FACT_YEAR_COLUMN)
        .agg(*counts, amount.alias("amount"))
    )


def _in_partitions(years: Sequence[Year]) -> Column:
    return reduce(or_, (F.col(FACT_YEAR_COLUMN).eqNullSafe(year) for year in years))
