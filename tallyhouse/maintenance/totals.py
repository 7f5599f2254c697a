"""Incrementally maintained totals per district and year for the main report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.money import cents, whole_cents
from tallyhouse.maintenance.changes import validate_trans_changes
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.sinks.batches import RunningTotals
from tallyhouse.sinks.tracked import CdcTable
from tallyhouse.sinks.versions import publish, read_table, table_exists
from tallyhouse.sources.schemas import TRANS
from tallyhouse.warehouse.star import DerivedStar

# The subset of transaction columns needed to compute the totals.
POSTING_SCHEMA = StructType(
    [TRANS[name] for name in ("trans_id", "account_id", "date", "amount")]
)
# Running sums persist across batches, so use a decimal: a double would lose precision as they grow.
_CENTS_TYPE = "decimal(38, 6)"


class DistrictYearTotals:
    """Count and total amount of transaction facts per district and year."""

    def __init__(self, star: DerivedStar, location: str):
        self._star = star.for_batches()
        self.sums = RunningTotals(
            star.spark,
            location,
            ["region", "year"],
            f"region string, year int, facts bigint, cents {_CENTS_TYPE}",
        )

    def add(self, batch_id: int, transactions: DataFrame) -> None:
        """Add a batch of transactions, scaled by an optional ``weight`` column; negative weights subtract."""
        weight = F.col("weight") if "weight" in transactions.columns else F.lit(1)
        aggs = {
            "facts": F.sum(weight),
            "cents": F.sum(weight * cents("amount").cast(_CENTS_TYPE)),
        }
        subtotals = self._star.with_source("trans", transactions).yearly_subtotals(
            "trans", ["district_id"], aggs
        )
        self.sums.add(
            batch_id,
            self._star.in_named_districts(subtotals).select("region", "year", *aggs),
        )

    def read(self) -> DataFrame:
        """Return the totals for each district and year with at least one transaction."""
        return (
            self.sums.read()
            .filter("facts > 0")
            .selectExpr(
                "region",
                "year",
                "facts AS trans_count",
                "coalesce(double(cents / 100), 0D) AS amount",
            )
        )


class CdcDistrictYearTotals:
    """Maintains :class:`DistrictYearTotals` from CDC inserts, updates and deletes.

    Change events have no before image, so a narrow ledger of the current transactions is also stored.
    Each batch's changes to both tables are first recorded in a write-ahead journal, and the batch is
    committed once the totals are updated. A pending journal entry is replayed after a restart, so
    every batch is applied exactly once.
    """

    def __init__(self, star: DerivedStar, folder: str):
        self._star = star
        self._folder = folder
        self._totals = DistrictYearTotals(star, f"{folder}/totals")
        self._ledger = CdcTable(
            star.spark, f"{folder}/ledger", "trans_id", POSTING_SCHEMA, looked_up=True
        )

    def initialize(self) -> None:
        """Bootstrap the ledger and totals from the star schema's transactions, unless already initialized."""
        if self._totals.sums.last_batch() < 0:
            self._ledger.reset(_round_to_cents(self._star.bank["trans"]))
            self._totals.add(0, self._ledger.read())

    def apply(self, changes: DataFrame) -> None:
        """Apply a batch from the transaction change log, ignoring changes that were already applied."""
        self.initialize()
        if table_exists(self._star.spark, self._next_entry()):
            self._post(read_table(self._star.spark, self._next_entry()))

        valid_df = validate_trans_changes(changes).accepted
        valid_df = _round_to_cents(
            valid_df.select(*POSTING_SCHEMA.names, "changed_at", "change_id", "deleted")
        )
        new_changes, replaced_df = self._ledger.news_and_replaced(valid_df)
        if not new_changes.isEmpty():
            retractions = replaced_df.selectExpr(
                *POSTING_SCHEMA.names, "-count AS weight"
            )
            journal_entry = union_by_name(
                [new_changes.withColumn("weight", F.lit(1)), retractions]
            )
            self._post(publish(journal_entry, self._next_entry()))

    def read(self) -> DataFrame:
        """Return the totals as of the last committed batch."""
        return self._totals.read()

    def _post(self, journal_entry: DataFrame) -> None:
        self._ledger.apply(journal_entry.filter("weight > 0"))
        self._totals.add(
            self._totals.sums.last_batch() + 1,
            journal_entry.filter("weight < 0 OR NOT deleted"),
        )

    def _next_entry(self) -> str:
        return f"{self._folder}/journal/{self._totals.sums.last_batch() + 1}"


def _round_to_cents(transactions: DataFrame) -> DataFrame:
    # Whole cents can later be subtracted from a sum without leaving a rounding error.
    return transactions.withColumn("amount", whole_cents("amount") / 100)
