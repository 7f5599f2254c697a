"""Detect skewed keys, and join a large, skewed table to a lookup table of unknown size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from tallyhouse.runtime import materialize, get_shuffle_partitions
from tallyhouse.sources.files import files_fit_size_limit

BROADCAST_BYTES_SETTING = "spark.tallyhouse.maxBroadcastBytes"
BROADCAST_ROWS_SETTING = "spark.tallyhouse.maxBroadcastRows"
SKEWED_KEY_ROWS_SETTING = "spark.tallyhouse.heavyKeyRows"
TASK_ROWS_SETTING = "spark.tallyhouse.rowsPerTask"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# A broadcast is a hash table, in which even a bare 8-byte key takes 56 to 112 bytes.
DEFAULT_BROADCAST_ROWS = 1_500_000
DEFAULT_SKEWED_KEY_ROWS = 100_000
DEFAULT_TASK_ROWS = 1_000_000

# Skewed keys are stored as hashes truncated to this many bits, which caps their table at 4 million rows.
_SKEW_HASH_BITS = 22
# Expected number of sampled rows for a key at the skew threshold.
_SAMPLE_HITS = 50
# Ratio of in-memory size to file size, allowing for Parquet compression.
_MEMORY_PER_FILE_BYTE = 16


def heavy_key_rows(spark: SparkSession) -> int:
    """Return the row count at which a key is considered skewed and spread over several tasks."""
    return int(spark.conf.get(SKEWED_KEY_ROWS_SETTING, str(DEFAULT_SKEWED_KEY_ROWS)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes for broadcasting a measured table."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a measured table, regardless of row width."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def choose_partition_count(spark: SparkSession, row_count: float) -> int:
    """Return the session's shuffle partition count, raised as needed to respect ``spark.tallyhouse.rowsPerTask``."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(get_shuffle_partitions(spark), math.ceil(row_count / rows_per_task))


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets: several per shuffle partition, so hashing distributes them evenly."""
    return 4 * get_shuffle_partitions(spark)


@dataclass(frozen=True)
class SkewedKeys:
    """The keys with too many rows for one task. Any number of such keys is supported.

    They affect only partitioning. A key that the sample misclassifies, or whose hash collides
    with that of a skewed key, costs time but never changes a result.
    """

    keys: Sequence[str]
    hashes: DataFrame

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> SkewedKeys | None:
        """Detect skewed keys in a sample of the key columns; return None if there are none."""
        return cls.find_and_count(rows, keys)[0]

    @classmethod
    def find_and_count(
        cls, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[SkewedKeys | None, float]:
        """Return the result of :meth:`find` and the total row count estimated from the same sample."""
        threshold = heavy_key_rows(rows.sparkSession)
        min_hits = min(_SAMPLE_HITS, threshold)
        estimated_counts = (
            rows.select(*keys)
            .sample(fraction=min_hits / threshold, seed=0)
            .groupBy(F.xxhash64(*keys).alias("hash"))
            .count()
            .groupBy(
                F.when(F.col("count") >= min_hits, _truncate_hash(F.col("hash"))).alias(
                    "_heavy_hash"
                )
            )
            .agg((F.sum("count") * threshold / min_hits).alias("_key_rows"))
            .toArrow()
        )
        hashes = estimated_counts.drop_null()
        skewed_keys = (
            cls(keys, rows.sparkSession.createDataFrame(hashes))
            if len(hashes)
            else None
        )
        return skewed_keys, pc.sum(estimated_counts["_key_rows"], min_count=0).as_py()

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add a ``_heavy`` flag that is true for rows with a skewed key, without a shuffle."""
        return (
            self._with_key_rows(rows)
            .withColumn("_heavy", F.isnotnull("_key_rows"))
            .drop("_key_rows")
        )

    def with_pieces(self, rows: DataFrame) -> DataFrame:
        """Add ``_pieces``: a salt bucket count that keeps buckets within the skew threshold; 1 for non-skewed keys."""
        spark = rows.sparkSession
        key_row_count = F.col("_key_rows")
        skewed_buckets = F.greatest(
            F.ceil(key_row_count / heavy_key_rows(spark)),
            F.lit(get_salt_bucket_count(spark)),
        )
        num_buckets = (
            F.when(key_row_count.isNotNull(), skewed_buckets).otherwise(1).cast("int")
        )
        return (
            self._with_key_rows(rows)
            .withColumn("_pieces", num_buckets)
            .drop("_key_rows")
        )

    def _with_key_rows(self, rows: DataFrame) -> DataFrame:
        hash_matches = _truncate_hash(F.xxhash64(*self.keys)) == F.col("_heavy_hash")
        return rows.join(F.broadcast(self.hashes), hash_matches, "left").drop(
            "_heavy_hash"
        )


def join_salted(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts skewed keys to spread their rows over all tasks.

    Only the lookup rows of those keys are replicated. The salt depends on a row's first non-key
    column and its input partition, so even exact duplicates are spread, and a retried task sends
    every row to the same partition. The partition count scales with the total row count, and a
    key's salt bucket count with the row count of that key.
    ``how`` may be any join type that does not keep unmatched lookup rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join cannot be of type {how!r}.")
    skewed_keys, row_count = SkewedKeys.find_and_count(rows, on)
    if skewed_keys is None:
        return _shuffle_join(rows, lookup, on, how, row_count)
    salt_hash = F.hash(
        F.spark_partition_id(), *[name for name in rows.columns if name not in on][:1]
    )
    salt = F.pmod(salt_hash, F.col("_pieces"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    # Align the join key types: equal numbers of different widths hash differently.
    aligned_lookup_df = lookup.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in on}
    )
    salted_df = skewed_keys.with_pieces(rows).withColumn("_salt", salt).drop("_pieces")
    replicated_df = (
        skewed_keys.with_pieces(aligned_lookup_df)
        .withColumn("_salt", all_salts)
        .drop("_pieces")
    )
    return _shuffle_join(salted_df, replicated_df, [*on, "_salt"], how, row_count).drop(
        "_salt"
    )


class LookupTable:
    """A lookup table that is materialized and measured once for joins with larger tables.

    It is broadcast if it is within ``spark.tallyhouse.maxBroadcastBytes`` and ``maxBroadcastRows``,
    so the large side is not shuffled at all. If it exceeds either limit, the join is salted.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self.table = materialize(table)
        self._on = list(on)
        row_size_sql = " + ".join(
            _value_size_sql(f"`{field.name}`", field.dataType) for field in table.schema
        )
        self.row_count, size_bytes = self.table.selectExpr(
            "count(*)", f"sum({row_size_sql})"
        ).first()
        spark = table.sparkSession
        self._fits = (size_bytes or 0) <= get_broadcast_threshold(
            spark
        ) and self.row_count <= broadcast_rows(spark)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table."""
        if self._fits:
            return rows.join(F.broadcast(self.table), self._on, how)
        return join_salted(rows, self.table, self._on, how)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a single-use :class:`LookupTable`."""
    return LookupTable(lookup, on).join(rows, how)


def join_dimension(
    rows: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a plain table scan: broadcast it if its files are small, otherwise use :func:`join_lookup`."""
    if is_broadcastable_scan(dimension):
        return rows.join(F.broadcast(dimension), list(on), how)
    return join_lookup(rows, dimension, on, how)


def join_children(
    parents: DataFrame, children: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join to a plain scan of a child table in which one parent may have very many rows.

    The children are broadcast if their files are small. Otherwise skewed keys are salted across all tasks.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A join to children cannot be of type {how!r}.")
    if is_broadcastable_scan(children):
        return parents.join(F.broadcast(children), list(on), how)
    joined_df = join_salted(children, parents, on).select(
        parents.join(children, list(on)).columns
    )
    if how == "inner":
        return joined_df
    unmatched_parents_df = parents.join(
        children.select(*on).distinct(), list(on), "left_anti"
    )
    return joined_df.unionByName(unmatched_parents_df, allowMissingColumns=True)


def is_broadcastable_scan(scan_df: DataFrame) -> bool:
    """Return whether the input files of a plain scan are small enough to broadcast."""
    spark = scan_df.sparkSession
    files = scan_df.inputFiles()
    return bool(files) and files_fit_size_limit(
        spark, files, get_broadcast_threshold(spark) // _MEMORY_PER_FILE_BYTE
    )


def _shuffle_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, row_count: float
) -> DataFrame:
    num_partitions = choose_partition_count(rows.sparkSession, row_count)
    if num_partitions > get_shuffle_partitions(rows.sparkSession):
        rows = rows.repartition(num_partitions, *on)
        lookup = lookup.repartition(num_partitions, *on)
    return rows.join(lookup, list(on), how)


def _truncate_hash(key_hash: Column) -> Column:
    return F.shiftright(key_hash, 64 - _SKEW_HASH_BITS).cast("int")


def _value_size_sql(column: str, kind: DataType) -> str:
    """Return a SQL expression that estimates the in-memory size of one value in bytes."""
    if isinstance(kind, StringType):
        return f"16L + coalesce(octet_length({column}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16L",
                *(_value_size_sql(f"{column}.`{f.name}`", f.dataType) for f in kind),
            ]
        )
    if kind.typeName() in ("array", "map", "binary", "variant"):
        raise TypeError(
            f"Cannot measure the size of {column}, which is {kind.simpleString()}."
        )
    return "8L"
