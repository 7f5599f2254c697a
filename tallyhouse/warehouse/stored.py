"""The star schema persisted as Parquet tables in a warehouse folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import key_year
from tallyhouse.operators.skew import join_lookup
from tallyhouse.runtime import map_concurrently
from tallyhouse.sinks.tracked import CdcTable
from tallyhouse.sinks.versions import read_table, list_stored_tables, write_version
from tallyhouse.sources.schemas import ACCOUNT, BANK_TABLES
from tallyhouse.warehouse.keys import ENRICHMENT_KEYS, HOLDER_KEYS
from tallyhouse.warehouse.star import (
    DIMENSIONS,
    FACTS,
    AggregateFn,
    EnrichFn,
    StarSchema,
    Years,
    with_has_card,
)

# Fact tables are partitioned by year. The partition value is null for invalid dates.
FACT_YEAR_COLUMN = "fact_year"


def fact_schema(fact: str) -> StructType:
    """Return a fact table's schema: its source columns followed by the enrichment keys."""
    key_schema = StructType.fromDDL(
        ", ".join(f"{key} bigint" for key in ENRICHMENT_KEYS)
    )
    return StructType([*BANK_TABLES[fact], *key_schema])


def with_fact_year(fact_df: DataFrame) -> DataFrame:
    """Add the year partition column used by stored fact tables."""
    return fact_df.withColumn(FACT_YEAR_COLUMN, key_year("date"))


class StoredStar(StarSchema):
    """A persisted star schema. Facts already include their dimension keys, so subtotals need no join."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def write(self, star: StarSchema) -> None:
        """Overwrite all dimension and fact tables with those from ``star``."""
        tables = {f"fact_{name}": star.fact(name) for name in FACTS}
        tables |= {f"dim_{name}": star.dimension(name) for name in DIMENSIONS}
        map_concurrently(
            self.spark, lambda name: self.write_table(name, tables[name]), tables
        )

    def write_table(self, name: str, df: DataFrame) -> None:
        """Overwrite one table, such as ``fact_loan`` or ``dim_card``."""
        if name.startswith("fact_"):
            self.tracked_fact(name.removeprefix("fact_")).reset(with_fact_year(df))
        elif name == "dim_account":
            self.tracked_accounts().reset(df)
        else:
            write_version(df, f"{self.folder}/{name}")

    def is_complete(self) -> bool:
        """Return whether all dimension and fact tables exist."""
        required_tables = {f"dim_{name}" for name in DIMENSIONS} | {
            f"fact_{name}" for name in FACTS
        }
        return required_tables <= set(self.table_names())

    def table_names(self) -> list[str]:
        """List the names of all stored tables."""
        return list(list_stored_tables(self.spark, self.folder))

    def table(self, name: str) -> DataFrame:
        """Read a stored table by name."""
        prefix, _, base_name = name.partition("_")
        match prefix:
            case "fact":
                return self.fact(base_name)
            case "dim":
                return self.dimension(base_name)
        return read_table(self.spark, f"{self.folder}/{name}")

    def tables(self) -> dict[str, DataFrame]:
        """Return all stored tables, keyed by name."""
        names = self.table_names()
        return dict(zip(names, map_concurrently(self.spark, self.table, names)))

    def tracked_fact(self, name: str) -> CdcTable:
        """Return a fact table as a CDC target for applying change logs."""
        schema = fact_schema(name).add(FACT_YEAR_COLUMN, "integer")
        location = f"{self.folder}/fact_{name}"
        return CdcTable(self.spark, location, f"{name}_id", schema, [FACT_YEAR_COLUMN])

    def tracked_accounts(self) -> CdcTable:
        """Return the account dimension as a CDC target for applying change logs."""
        return CdcTable(self.spark, f"{self.folder}/dim_account", "account_id", ACCOUNT)

    def dimension(self, name: str) -> DataFrame:
        if name == "account":
            return self.tracked_accounts().read().select(ACCOUNT.names)
        return read_table(self.spark, f"{self.folder}/dim_{name}")

    def fact(self, name: str) -> DataFrame:
        return (
            self.tracked_fact(name)
            .read()
            .select(*BANK_TABLES[name].names, *ENRICHMENT_KEYS)
        )

    def details(self, fact: str, enrich: EnrichFn) -> DataFrame:
        # Facts merged later may have different keys for the same account. A struct join key is null-safe.
        fact_df = self.fact(fact)
        join_key = F.struct(*HOLDER_KEYS)
        lookup_df = enrich(fact_df.select(*HOLDER_KEYS).distinct()).withColumn(
            "_holder", join_key
        )
        joined_df = join_lookup(
            fact_df.withColumn("_holder", join_key),
            lookup_df.drop(*HOLDER_KEYS),
            ["_holder"],
        )
        return joined_df.drop("_holder")

    def _subtotals(
        self,
        fact: str,
        keys: Sequence[str],
        sums: list[str],
        aggregate: AggregateFn,
        years: Years,
    ) -> DataFrame:
        fact_df = self.tracked_fact(fact).read()
        year_col = F.col(FACT_YEAR_COLUMN)
        if years is not None:
            fact_df = fact_df.filter(
                year_col.isin([y for y in years if y is not None])
                | year_col.isNull() & (None in years)
            )
        return aggregate(with_has_card(fact_df), keys)
