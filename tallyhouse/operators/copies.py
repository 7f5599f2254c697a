"""Reduce exact duplicates ahead of a shuffle that has no map-side combine.

Windows and streaming deduplication send all rows of an id to one task, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import (
    SkewedKeys,
    get_salt_bucket_count,
    choose_partition_count,
)


def collapse_heavy_copies(rows: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicates for skewed keys only, leaving all other rows unshuffled."""
    return _deduplicate_skewed_keys(rows, SkewedKeys.find(rows, [key]))


def deduplicate_into_buckets(rows: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Deduplicate and partition by ``key`` in one shuffle; also return the bucket count, which scales with the rows."""
    skewed_keys, row_count = SkewedKeys.find_and_count(rows, [key])
    # Partial and final aggregation both run after the shuffle, so a task holds its rows twice and gets half as many.
    num_buckets = 2 * choose_partition_count(rows.sparkSession, row_count)
    return (
        _deduplicate_skewed_keys(rows, skewed_keys)
        .repartition(num_buckets, key)
        .distinct(),
        num_buckets,
    )


def drop_nearby_copies(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` within each group of input partitions. Works on streams, which cannot be sampled first."""
    salt = F.spark_partition_id() % get_salt_bucket_count(rows.sparkSession)
    return rows.withColumn("_salt", salt).dropDuplicates([key, "_salt"]).drop("_salt")


def _deduplicate_skewed_keys(
    rows: DataFrame, skewed_keys: SkewedKeys | None
) -> DataFrame:
    if skewed_keys is None:
        return rows
    flagged_df = skewed_keys.mark(rows)
    return (
        flagged_df.filter("NOT _heavy")
        .unionByName(flagged_df.filter("_heavy").distinct())
        .drop("_heavy")
    )
