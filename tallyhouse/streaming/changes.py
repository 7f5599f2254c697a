"""Streaming jobs for transaction CDC events, which may be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import key_date
from tallyhouse.maintenance.changes import validate_trans_changes
from tallyhouse.operators.copies import deduplicate_into_buckets, drop_nearby_copies
from tallyhouse.runtime import small_table
from tallyhouse.sinks.batches import AppendOnlyTable
from tallyhouse.sinks.tracked import CdcTable
from tallyhouse.sinks.versions import read_table, table_exists, write_version
from tallyhouse.sources.schemas import TRANS, TRANS_CHANGES
from tallyhouse.streaming.job import StreamJob


class TransactionCdcJob(StreamJob):
    """Applies CDC events to a replica of the transactions table; invalid changes go to ``quarantine``."""

    input_schema = TRANS_CHANGES

    def __init__(self, trans: DataFrame, output: str):
        super().__init__(trans.sparkSession, output)
        self._copy = CdcTable(self.spark, f"{output}/transactions", "trans_id", TRANS)
        self._initial = trans
        quarantine_schema = StructType([*TRANS_CHANGES]).add("reason", "string")
        self.quarantine = AppendOnlyTable(
            self.spark, f"{output}/quarantine", quarantine_schema
        )

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query, writing a deduplicated initial snapshot of the transactions on the first run.

        The deduplication shuffle also buckets the rows, so applying changes never reshuffles them.
        """
        if not self._copy.storage.exists():
            transactions, buckets = deduplicate_into_buckets(self._initial, "trans_id")
            self._copy.reset(transactions, buckets)
        return super().start(stream_df, **trigger)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = validate_trans_changes(rows)
        self.quarantine.append(batch_id, invalid_df)
        self._copy.apply(self._copy.news(valid_df))

    def read(self) -> DataFrame:
        return self._copy.read()


class DailyChangeCountsJob(StreamJob):
    """Counts deduplicated changes by event date and operation, along with backdated inserts."""

    input_schema = TRANS_CHANGES
    # The result has only one row per day, so each micro-batch can rewrite it in full.
    output_mode = "complete"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        dated_changes = stream_df.filter("changed_at IS NOT NULL").select(
            "change_id", F.to_date("changed_at").alias("change_day"), "op", "date"
        )
        return (
            drop_nearby_copies(dated_changes, "change_id")
            .dropDuplicates(["change_id"])
            .withColumn("day", key_date("date"))
            .groupBy("change_day")
            .agg(
                F.expr("count_if(op = 'I') AS inserts"),
                F.expr("count_if(op = 'U') AS updates"),
                F.expr("count_if(op = 'D') AS deletes"),
                F.expr(
                    "count_if(op IS NULL OR op NOT IN ('I', 'U', 'D')) AS other_ops"
                ),
                F.expr("count_if(op = 'I' AND day < change_day) AS backdated"),
            )
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        write_version(rows, f"{self.output}/days")

    def read(self) -> DataFrame:
        if not table_exists(self.spark, f"{self.output}/days"):
            return self.prepare(small_table(self.spark, [], TRANS_CHANGES))
        return read_table(self.spark, f"{self.output}/days")
