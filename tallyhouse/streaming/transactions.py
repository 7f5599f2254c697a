"""Streaming jobs for transactions. Accounts, holders and cards are static as of job startup.

Dimension keys are joined within each micro-batch, where skewed accounts can be pre-aggregated or salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import key_date
from tallyhouse.maintenance.totals import DistrictYearTotals
from tallyhouse.operators.skew import LookupTable
from tallyhouse.runtime import cached, materialize, small_table
from tallyhouse.sinks.keyed import MergeOnReadTable
from tallyhouse.sinks.seen import SeenIdStore
from tallyhouse.sources.schemas import TRANS
from tallyhouse.streaming.job import StreamJob
from tallyhouse.warehouse.dimensions import build_date_dimension
from tallyhouse.warehouse.measures import merge_partial_sums, money_sums
from tallyhouse.warehouse.star import DerivedStar
from tallyhouse.warehouse.stored import FACT_YEAR_COLUMN, StoredStar, with_fact_year


class FactLoad(StreamJob):
    """Appends each transaction to the fact table exactly once, however late a duplicate arrives.

    ``output`` holds a ``warehouse`` that any report can read. If it does not exist, the first run writes
    the star schema with no transactions. Processed IDs are tracked in ``output/seen`` for deduplication.
    """

    input_schema = TRANS

    def __init__(self, star: DerivedStar, output: str):
        super().__init__(star.spark, output)
        self.warehouse = StoredStar(star.spark, output)
        self._at_start = star.with_source("trans", small_table(star.spark, [], TRANS))
        self._seen = SeenIdStore(star.spark, f"{output}/seen", TRANS["trans_id"])

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        if not self.warehouse.is_complete():
            self.warehouse.write(self._at_start)
        return super().start(stream_df, **trigger)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        # The micro-batch is read several times, so cache it to parse its files only once.
        with cached(rows):
            new_transactions = self._seen.admit(batch_id, rows)
            facts = with_fact_year(self._at_start.accounts.attach(new_transactions))
            self.warehouse.tracked_fact("trans").append(
                batch_id, facts.sortWithinPartitions(FACT_YEAR_COLUMN)
            )
            date_dim = self.warehouse.dimension("date")
            extended_date_dim = materialize(
                build_date_dimension([date_dim, new_transactions])
            )
            if extended_date_dim.count() > date_dim.count():
                self.warehouse.write_table("dim_date", extended_date_dim)

    def read(self) -> DataFrame:
        return (
            self.warehouse if self.warehouse.is_complete() else self._at_start
        ).fact("trans")


class LiveDistrictTotals(StreamJob):
    """Incrementally updates the main report: transaction totals per district and year."""

    input_schema = TRANS

    def __init__(self, star: DerivedStar, output: str):
        super().__init__(star.spark, output)
        self._totals = DistrictYearTotals(star, f"{output}/totals")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("account_id", "date", "amount")

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self._totals.add(batch_id, rows)

    def read(self) -> DataFrame:
        return self._totals.read()


class ClientActivity(StreamJob):
    """Incrementally updates each client's activity features and latest balance.

    Each client's state holds running sums and the latest transaction, both of which merge in any order.
    Only clients in the micro-batch are upserted, and each row records its last batch ID to skip replays.
    """

    input_schema = TRANS

    _SUMS = ("amount_sum", "amount_count", "balance_sum", "balance_count")
    _STATE = (
        "client_id bigint, amount_sum double, amount_count bigint, balance_sum double, "
        "balance_count bigint, latest struct<day: date, trans_id: bigint, balance: double>, "
        "batch bigint"
    )

    def __init__(self, star: DerivedStar, output: str):
        super().__init__(star.spark, output)
        self._star = star.for_batches()
        self._clients = MergeOnReadTable(
            star.spark,
            f"{output}/clients",
            "client_id",
            StructType.fromDDL(self._STATE),
            looked_up=True,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "trans_id", "account_id", key_date("date").alias("day"), "amount", "balance"
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        latest_expr = "max((day, trans_id, balance)) FILTER (WHERE day IS NOT NULL AND balance IS NOT NULL)"
        batch_aggregates = (
            self._star.with_source("trans", rows)
            .subtotals(
                "trans",
                ["client_id"],
                money_sums("amount") | money_sums("balance"),
                extremes={"latest": F.expr(latest_expr)},
            )
            .filter("client_id IS NOT NULL")
            .groupBy("client_id")
            .agg(*merge_partial_sums(self._SUMS), F.max("latest").alias("latest"))
        )
        client_updates = LookupTable(batch_aggregates, ["client_id"])
        merged_state = (
            client_updates.table.alias("new")
            .join(
                self._clients.look_up(client_updates).alias("old"), "client_id", "left"
            )
            .filter(f"old.batch IS NULL OR old.batch < {batch_id}")
            .selectExpr(
                "client_id",
                *(
                    f"coalesce(old.{name}, 0) + coalesce(new.{name}, 0) AS {name}"
                    for name in self._SUMS
                ),
                "greatest(old.latest, new.latest) AS latest",
                f"{batch_id}L AS batch",
            )
        )
        self._clients.upsert(merged_state)

    def read(self) -> DataFrame:
        clients = (
            self._clients.read()
            if self._clients.exists()
            else small_table(self.spark, [], self._STATE)
        )
        return clients.selectExpr(
            "client_id",
            "amount_count AS total_transactions",
            "try_divide(amount_sum, amount_count * 100D) AS avg_transaction_amount",
            "try_divide(balance_sum, balance_count * 100D) AS avg_balance",
            "latest.day AS last_date",
            "latest.balance AS last_balance",
        )
