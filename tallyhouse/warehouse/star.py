"""The star schema interface used by reports and features, and its implementation over source tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_valid_key, key_in_years, key_year
from tallyhouse.operators.skew import (
    LookupTable,
    is_broadcastable_scan,
    join_dimension,
    join_salted,
)
from tallyhouse.runtime import materialize
from tallyhouse.sources.bank import BankTables
from tallyhouse.warehouse.dimensions import (
    build_client_dimension,
    build_date_dimension,
    build_district_dimension,
)
from tallyhouse.warehouse.keys import (
    ENRICHMENT_KEYS,
    account_holders,
    with_card_count,
    with_cards,
)

DIMENSIONS = ("date", "district", "client", "card", "account")
FACTS = ("trans", "loan")

Columns = Mapping[str, Column]
Years = Sequence[int | None] | None
EnrichFn = Callable[[DataFrame], DataFrame]
AggregateFn = Callable[[DataFrame, Sequence[str]], DataFrame]


class StarSchema(ABC):
    """Dimension and fact interface that lets reports run on source tables or a stored warehouse."""

    spark: SparkSession

    @abstractmethod
    def dimension(self, name: str) -> DataFrame:
        """Return a dimension table. ``name`` must be one of ``DIMENSIONS``."""

    @abstractmethod
    def fact(self, name: str) -> DataFrame:
        """Return one of ``FACTS``: source rows with district, primary client, disposition and card keys.

        Rows whose account is unknown or has no disposition are dropped. Each row appears once per
        card of the primary holder, or once if the holder has no card.
        """

    @abstractmethod
    def details(self, fact: str, enrich: EnrichFn) -> DataFrame:
        """Return fact rows enriched with account-level attributes.

        ``enrich`` receives one row of ``HOLDER_KEYS`` per account and joins dimensions to it. The
        fact table is then joined to that result once, regardless of the number of dimensions.
        """

    def with_district(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``region`` and ``district_name`` by joining on ``district_id``."""
        return join_dimension(df, self.dimension("district"), ["district_id"], how)

    def in_named_districts(
        self, df: DataFrame, name_column: str = "region"
    ) -> DataFrame:
        """Apply :meth:`with_district`, keeping matched rows where ``name_column`` is not null."""
        return self.with_district(df).filter(f"{name_column} IS NOT NULL")

    def subtotals(
        self,
        fact: str,
        keys: Sequence[str],
        sums: Columns | None = None,
        *,
        by: Columns | None = None,
        where: Column | None = None,
        years: Years = None,
        extremes: Columns | None = None,
    ) -> DataFrame:
        """Compute partial aggregates of a fact table for the caller to join to dimensions and roll up.

        ``keys`` are the dimension keys to retain, or ``has_card``. ``by`` and ``where`` group and
        filter on source columns. ``years`` filters to the given years (a None entry selects invalid
        dates) and enables partition pruning on stored facts. ``sums`` are additive aggregates (sums
        and counts) and always include ``fact_count``. ``extremes`` are duplicate-insensitive
        aggregates, such as a maximum. The result may contain multiple rows per group.
        """
        sums = {"fact_count": F.count("*"), **(sums or {})}
        by, extremes = by or {}, extremes or {}

        def aggregate(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
            filtered_df = df if where is None else df.filter(where)
            return filtered_df.groupBy(*group_keys, *_alias_columns(by)).agg(
                *_alias_columns(sums), *_alias_columns(extremes)
            )

        return self._subtotals(fact, keys, list(sums), aggregate, years).select(
            *keys, *by, *sums, *extremes
        )

    def yearly_subtotals(
        self,
        fact: str,
        keys: Sequence[str],
        sums: Columns | None = None,
        *,
        by: Columns | None = None,
        extremes: Columns | None = None,
    ) -> DataFrame:
        """Compute :meth:`subtotals` by ``year`` for rows with a valid date.

        The date dimension covers every valid date, so decoding the date key is equivalent to joining it.
        """
        by = {"year": key_year("date"), **(by or {})}
        return self.subtotals(
            fact, keys, sums, by=by, where=is_valid_key("date"), extremes=extremes
        )

    @abstractmethod
    def _subtotals(
        self,
        fact: str,
        keys: Sequence[str],
        sums: list[str],
        aggregate: AggregateFn,
        years: Years,
    ) -> DataFrame:
        """Apply ``aggregate`` at the cheapest point in the plan and include ``keys`` in the result."""


class AccountKeyLookup:
    """Lookup tables that map accounts to dimension keys, for joining to facts and subtotals."""

    def __init__(self, bank: BankTables, reused: bool = False):
        """Set ``reused`` to materialize the lookups when joining them to multiple batches."""
        self._bank = bank
        self._reused = reused

    @cached_property
    def holders(self) -> DataFrame:
        """One row of ``HOLDER_KEYS`` per account."""
        holders_df = account_holders(self._bank["account"], self._bank["disp"])
        return materialize(holders_df) if self._reused else holders_df

    @cached_property
    def counted(self) -> DataFrame:
        """Account holders with the ``has_card`` and ``copies`` columns."""
        card_counts_df = with_card_count(self.holders, self._bank["card"])
        return materialize(card_counts_df) if self._reused else card_counts_df

    @cached_property
    def per_card(self) -> DataFrame:
        """Account holders expanded to one row per card."""
        return with_cards(self.holders, self._bank["card"])

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Build fact rows by looking up ``ENRICHMENT_KEYS`` on ``account_id``."""
        return self._lookup.join(df, how).select(*df.columns, *ENRICHMENT_KEYS)

    def once_per_card(self, per_account_df: DataFrame) -> DataFrame:
        """Join :attr:`per_card` to a table with few rows per account, so only the card side can be skewed."""
        if is_broadcastable_scan(self._bank["card"]):
            return per_account_df.join(self.per_card, "account_id")
        return join_salted(self._lookup.table, per_account_df, ["account_id"])

    def described(self, enrich: EnrichFn) -> LookupTable:
        """Build an ``account_id`` lookup of the dimension keys and the columns ``enrich`` adds to the holders."""
        return LookupTable(
            with_cards(enrich(self.holders), self._bank["card"]), ["account_id"]
        )

    @cached_property
    def _lookup(self) -> LookupTable:
        return LookupTable(self.per_card, ["account_id"])


class DerivedStar(StarSchema):
    """A star schema defined as views over the source tables.

    Subtotals are pre-aggregated by account before any join. This reduces the shuffle, mitigates hot-key
    skew through the map-side combine, and replaces the per-card fan-out with a multiplication.
    """

    def __init__(
        self, bank: BankTables, account_lookup: AccountKeyLookup | None = None
    ):
        self.spark = bank["account"].sparkSession
        self.bank = bank
        self.accounts = account_lookup or AccountKeyLookup(bank)

    def for_batches(self) -> DerivedStar:
        """Return a copy that resolves account keys once and reuses them across batches."""
        return DerivedStar(self.bank, AccountKeyLookup(self.bank, reused=True))

    def with_source(self, fact: str, source_df: DataFrame) -> DerivedStar:
        """Return a copy that reads ``fact`` from ``source_df``, such as one batch, and shares the account lookup."""
        return DerivedStar(self.bank.replacing(fact, source_df), self.accounts)

    def dimension(self, name: str) -> DataFrame:
        match name:
            case "date":
                return build_date_dimension(
                    self.bank[table] for table in ("account", *FACTS)
                )
            case "district":
                return build_district_dimension(self.bank["district"])
            case "client":
                return build_client_dimension(self.bank["client"])
            case "card" | "account":
                return self.bank[name]
        raise ValueError(f"Unknown dimension {name!r}; choose from {DIMENSIONS}.")

    def fact(self, name: str) -> DataFrame:
        return self.accounts.attach(self.bank[name])

    def details(self, fact: str, enrich: EnrichFn) -> DataFrame:
        return self.accounts.described(enrich).join(self.bank[fact])

    def _subtotals(
        self,
        fact: str,
        keys: Sequence[str],
        sums: list[str],
        aggregate: AggregateFn,
        years: Years,
    ) -> DataFrame:
        source_df = (
            self.bank[fact]
            if years is None
            else self.bank[fact].filter(key_in_years("date", years))
        )
        per_account_df = aggregate(source_df, ["account_id"])
        if "card_id" in keys:
            return with_has_card(self.accounts.once_per_card(per_account_df))
        joined_df = per_account_df.join(self.accounts.counted, "account_id")
        return joined_df.withColumns(
            {name: F.expr(f"{name} * copies") for name in sums}
        )


def open_star(spark: SparkSession, folder: str) -> DerivedStar:
    """Create a star schema over a folder of Parquet source tables."""
    return DerivedStar(BankTables.from_parquet(spark, folder))


def with_has_card(fact_df: DataFrame) -> DataFrame:
    """Add a ``has_card`` flag that is true where ``card_id`` is not null."""
    return fact_df.withColumn("has_card", F.expr("card_id IS NOT NULL"))


def _alias_columns(columns: Columns) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
