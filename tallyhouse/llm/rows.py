"""Helpers for assigning unique row keys and persisting large intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import with_position
from tallyhouse.operators.skew import LookupTable
from tallyhouse.runtime import new_scratch_folder
from tallyhouse.sinks.versions import read_folders

ROW_KEY = ["key", "twin"]

_MAX_KEY = 2**63 - 1
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: the executor and its Python worker hold several copies of each text batch in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def with_row_key(docs: DataFrame, id_column: str, **columns: Column) -> DataFrame:
    """Select ``columns``, preceded by a unique ``ROW_KEY`` that preserves the order of the integer ids.

    Null ids sort last. ``twin`` breaks ties between rows with duplicate ids, in an order that depends only
    on ``columns``. Only those rows are shuffled and stored; unique ids cost a single scan of the id column.
    """
    keyed = docs.select(
        F.coalesce(F.col(id_column).cast("bigint"), F.lit(_MAX_KEY)).alias("key"),
        F.lit(0).cast("bigint").alias("twin"),
        *(column.alias(name) for name, column in columns.items()),
    )
    duplicate_keys = LookupTable(
        keyed.groupBy("key").count().filter("count > 1").select("key"), ["key"]
    )
    if not duplicate_keys.row_count:
        return keyed
    content_hash = F.xxhash64(*(F.col(name).cast("string") for name in columns))
    # Include the input partition id in the sort key so identical rows can be spread across tasks.
    duplicates = duplicate_keys.join(keyed, "left_semi").withColumn(
        "twin", F.spark_partition_id()
    )
    duplicates, _ = with_position(duplicates, ["key", content_hash, "twin"])
    numbered = duplicates.withColumn("twin", F.col("position")).drop("position")
    return duplicate_keys.join(keyed, "left_anti").unionByName(numbered)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared scratch folder and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning. Spark cleans up the
    upstream shuffle files as soon as the write completes.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, purpose)
    with _temporary_conf_defaults(spark, _MATERIALIZE_CONF):
        df.write.parquet(folder, compression="zstd")
    return read_folders(spark, [folder], df.schema)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
