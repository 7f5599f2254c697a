"""Merge-on-read upserts whose cost scales with batch size rather than table size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.reshape import union_by_name
from tallyhouse.operators.skew import (
    LookupTable,
    get_broadcast_threshold,
    broadcast_rows,
    join_lookup,
    choose_partition_count,
)
from tallyhouse.runtime import materialize, small_table
from tallyhouse.sinks.batches import AppendOnlyTable
from tallyhouse.sinks.versions import (
    parse_bucket_count,
    get_current_version,
    list_committed_versions,
    read_bucketed_table,
    read_folders,
    list_stored_tables,
    table_exists,
    write_bucketed_table,
    write_next_version,
    write_version,
)

_BATCH_PREFIX = "batch"
_KEY_BYTES = 8
# Maximum number of key ranges pushed down to a single scan.
_RANGES_PER_SCAN = 16


@dataclass(frozen=True)
class MergeOnReadTable:
    """A base table plus delta batches of upserts that are merged at read time.

    Updates span the entire history, so copy-on-write would rewrite every file. Each batch is
    stored as a delta alongside the base table instead. Deltas are compacted into a new version
    once there are ``max_amendments`` of them, or once their integer keys exceed the broadcast
    threshold, after which every read would have to shuffle the table.

    Set ``looked_up`` for lookup-heavy tables. These are sorted by key to enable data skipping, and
    delta size does not trigger compaction because lookups are not sensitive to it.

    Update-heavy tables can be bucketed by key. Keys too large to broadcast are then shuffled to their buckets
    without shuffling the base table, so the compaction size threshold is multiplied by the bucket count.
    """

    spark: SparkSession
    location: str
    key: str
    schema: StructType
    partition_by: Sequence[str] = ()
    max_amendments: int = 16
    looked_up: bool = False

    def read(self) -> DataFrame:
        """Return the current snapshot with all deltas merged."""
        table, *deltas = self._layers(in_buckets=True)
        if deltas:
            updates_df = union_by_name(deltas)
            buckets = self._buckets()
            unchanged_df = self._without(table, updates_df.select(self.key), buckets)
            if buckets:
                updates_df = updates_df.repartition(buckets, self.key)
            table = union_by_name(
                [
                    unchanged_df,
                    self._newest(updates_df) if len(deltas) > 1 else updates_df,
                ]
            )
        return table.select(self.schema.names)

    def look_up(self, keys: LookupTable) -> DataFrame:
        """Return the distinct current rows for ``keys``, each with its ``count``.

        Scans only the matching key ranges, without shuffling the table. Large key sets are broadcast in chunks.
        """
        stored_df = self.with_replaced_rows()
        keys_df = keys.table.select(self.key)
        max_keys = self._keys_per_broadcast()
        # Chunk boundaries come from sampling, so target half the broadcast limit to leave headroom.
        num_chunks = (
            math.ceil(2 * keys.row_count / max_keys)
            if 0 < max_keys < keys.row_count
            else 1
        )
        matched_df = union_by_name(
            materialize(
                join_lookup(
                    stored_df.filter(predicate),
                    keys_df.filter(predicate),
                    [self.key],
                    "left_semi",
                )
            )
            for predicate in _build_key_range_filters(keys_df, self.key, num_chunks)
        )
        return self._newest(matched_df.groupBy(*matched_df.columns).count()).select(
            *self.schema.names, "count"
        )

    def with_replaced_rows(self) -> DataFrame:
        """Scan current and superseded rows without merging. The result is empty if the table does not exist."""
        if not self.exists():
            return small_table(self.spark, [], self.schema).withColumn(
                "_layer", F.lit(0)
            )
        return union_by_name(self._layers())

    def replace(self, rows: DataFrame, buckets: int | None = None) -> None:
        """Overwrite the table with ``rows``, bucketed by key if a ``buckets`` count is given."""
        rows = rows.select(self.schema.names)
        if buckets:
            write_bucketed_table(rows, self.location, self.key, buckets)
            return
        write_version(
            rows.orderBy(self.key) if self.looked_up else rows,
            self.location,
            partition_by=self.partition_by,
        )

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch of new keys, replacing any previous attempt. Appended rows need no join on read."""
        # A previous attempt may already be compacted into a later version; appending there would duplicate it.
        attempts = list_committed_versions(
            self.spark, self.location, f"appended-v*/{batch_id}/v"
        )
        folder = (
            attempts[0].rsplit("/", 2)[0]
            if attempts
            else self._beside_version("appended")
        )
        AppendOnlyTable(self.spark, folder, self.schema).append(batch_id, rows)

    def upsert(self, rows: DataFrame) -> None:
        """Atomically upsert ``rows``, replacing all rows for matching keys and inserting new keys."""
        if not self.exists():
            self.replace(rows)
            return
        delta_location = self._beside_version("amendments")
        write_next_version(
            rows.select(self.schema.names), delta_location, _BATCH_PREFIX
        )
        delta_paths = list_committed_versions(self.spark, delta_location, _BATCH_PREFIX)
        if len(delta_paths) >= self.max_amendments or not (
            self.looked_up or self._fit_broadcast(delta_paths)
        ):
            self.compact()

    def compact(self) -> None:
        """Merge all batches into a new base version so that reads become a plain scan."""
        buckets = self._buckets()
        if buckets:
            # Rebucketing requires a full shuffle, so defer it until twice as many buckets are needed.
            target_buckets = choose_partition_count(
                self.spark, self.with_replaced_rows().count()
            )
            buckets = target_buckets if target_buckets >= 2 * buckets else buckets
        self.replace(self.read(), buckets)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return table_exists(self.spark, self.location)

    def _buckets(self) -> int | None:
        return parse_bucket_count(get_current_version(self.spark, self.location))

    def _without(
        self, table: DataFrame, keys_df: DataFrame, buckets: int | None
    ) -> DataFrame:
        if buckets and keys_df.count() > self._keys_per_broadcast():
            # A shuffle hash join avoids sorting the rows in each bucket.
            return table.join(keys_df.hint("shuffle_hash"), self.key, "left_anti")
        return join_lookup(table, keys_df, [self.key], "left_anti")

    def _fit_broadcast(self, delta_paths: Sequence[str]) -> bool:
        max_keys = self._keys_per_broadcast() * (self._buckets() or 1)
        return read_folders(self.spark, delta_paths, self.schema).count() <= max_keys

    def _keys_per_broadcast(self) -> int:
        return min(
            get_broadcast_threshold(self.spark) // _KEY_BYTES,
            broadcast_rows(self.spark),
        )

    def _beside_version(self, prefix: str, version: str | None = None) -> str:
        location, name = (
            version or get_current_version(self.spark, self.location)
        ).rsplit("/", 1)
        return f"{location}/{prefix}-{name}"

    def _layers(self, in_buckets: bool = False) -> list[DataFrame]:
        version = get_current_version(self.spark, self.location)
        append_paths = list(
            list_stored_tables(
                self.spark, self._beside_version("appended", version)
            ).values()
        )
        delta_paths = list_committed_versions(
            self.spark, self._beside_version("amendments", version), _BATCH_PREFIX
        )
        if in_buckets and parse_bucket_count(version):
            table = read_bucketed_table(self.spark, version, self.schema, self.key)
        else:
            table = read_folders(self.spark, [version], self.schema)
        if append_paths:
            table = table.unionByName(
                read_folders(self.spark, append_paths, self.schema)
            )
        layers = [
            table,
            *(read_folders(self.spark, [path], self.schema) for path in delta_paths),
        ]
        return [
            layer.withColumn("_layer", F.lit(index))
            for index, layer in enumerate(layers)
        ]

    def _newest(self, rows: DataFrame) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(self.key).orderBy(F.desc("_layer")))
        return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def _build_key_range_filters(
    keys_df: DataFrame, key: str, num_chunks: int
) -> list[Column]:
    """Split the keys into at most ``num_chunks`` filters, each a few ranges for Parquet predicate pushdown."""
    grouped = keys_df.repartitionByRange(num_chunks * _RANGES_PER_SCAN, key).groupBy(
        F.spark_partition_id()
    )
    ranges = [
        F.col(key).between(low, high)
        for _, low, high in sorted(grouped.agg(F.min(key), F.max(key)).collect())
    ]
    offsets = range(0, len(ranges), _RANGES_PER_SCAN)
    return [
        reduce(or_, ranges[offset : offset + _RANGES_PER_SCAN]) for offset in offsets
    ] or [F.lit(False)]
