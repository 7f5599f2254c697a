"""Deduplicate rows across batches using a persistent store of seen IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.operators.reshape import union_by_name
from tallyhouse.operators.skew import (
    get_broadcast_threshold,
    broadcast_rows,
    join_lookup,
)
from tallyhouse.runtime import materialize
from tallyhouse.sinks.batches import AppendOnlyTable

_ID_BYTES = 8


class SeenIdStore:
    """A store of the integer IDs from every batch. IDs never expire, and null is treated as a regular ID.

    Duplicates are detected on the ID column alone, so full rows are grouped only for duplicated IDs.
    Each batch scans the previously stored IDs within its own min/max range.
    """

    def __init__(self, spark: SparkSession, location: str, key: StructField):
        self._key = key.name
        self._ids = AppendOnlyTable(spark, location, StructType([key]))

    def admit(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Record the batch's IDs and return one row per ID not seen in an earlier batch.

        Replaying a batch returns the same result. ``df`` is evaluated several times here, and again
        for each action on the result.
        """
        stats = self._note(batch_id, df)
        # Wrap the ID in a struct to make the join null-safe.
        join_key = F.struct(self._key).alias("_id")
        ids = df.select(self._key)
        duplicate_ids = (
            union_by_name(
                [
                    ids,
                    self._earlier(batch_id, ids, **stats).withColumn(
                        "_seen", F.lit(True)
                    ),
                ]
            )
            .groupBy(self._key)
            .agg(F.count("*").alias("_copies"), F.count("_seen").alias("_earlier"))
            .filter("_copies > 1 AND _copies > _earlier")
            .select(join_key, F.expr("_earlier > 0 AS _seen"))
        )
        flagged_df = join_lookup(
            df.select("*", join_key), duplicate_ids, ["_id"], "left"
        )
        deduplicated_df = materialize(
            flagged_df.filter("NOT _seen").dropDuplicates([self._key])
        )
        return union_by_name(
            [flagged_df.filter("_seen IS NULL"), deduplicated_df]
        ).select(df.columns)

    def _note(self, batch_id: int, df: DataFrame) -> dict[str, int | None]:
        """Write the batch's IDs and return the statistics observed during the write."""
        observation = Observation()
        ids = df.select(self._key).observe(
            observation,
            F.count("*").alias("row_count"),
            F.count(self._key).alias("filled"),
            F.min(self._key).alias("lowest"),
            F.max(self._key).alias("highest"),
        )
        self._ids.append(batch_id, ids)
        return observation.get

    def _earlier(
        self,
        batch_id: int,
        ids: DataFrame,
        row_count: int,
        filled: int,
        lowest: int | None,
        highest: int | None,
    ) -> DataFrame:
        """Return the IDs from earlier batches that may match ``ids``."""
        spark = ids.sparkSession
        key = F.col(self._key)
        stored_ids = self._ids.read(before=batch_id)
        candidate_ids = stored_ids.filter(key.between(lowest, highest))
        if row_count <= min(
            broadcast_rows(spark), get_broadcast_threshold(spark) // _ID_BYTES
        ):
            # Broadcast small batches to avoid shuffling the ID history.
            candidate_ids = candidate_ids.join(F.broadcast(ids), self._key, "left_semi")
        return (
            candidate_ids
            if filled == row_count
            else union_by_name([candidate_ids, stored_ids.filter(key.isNull())])
        )
