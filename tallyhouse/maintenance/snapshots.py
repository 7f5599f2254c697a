"""Derive a change log from two full snapshots, for sources without change data capture (CDC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sinks.versions import publish, read_table


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the changes from ``old_df`` to ``new_df``, treating rows with the same ``key`` as duplicates.

    ``op`` is I for an insert, D for a delete (with null non-key columns) and U for an update, where
    ``changed_columns`` lists the columns that differ. Comparisons are null-safe, and strings must match exactly.
    Each side is partially deduplicated before its single shuffle, which the join then reuses.
    """
    value_columns = [name for name in old_df.columns if name != key]
    before_df, after_df = (
        df.dropDuplicates([key]).select(key, F.struct(*value_columns).alias(side))
        for side, df in (("before", old_df), ("after", new_df))
    )
    changed_columns = [
        F.when(~F.col("before")[name].eqNullSafe(F.col("after")[name]), name)
        for name in value_columns
    ]
    return (
        before_df.join(after_df, key, "full")
        .withColumn(
            "op",
            F.when(F.isnull("before"), "I").when(F.isnull("after"), "D").otherwise("U"),
        )
        .withColumn(
            "changed_columns",
            F.when(F.col("op") == "U", F.concat_ws(",", *changed_columns)),
        )
        .filter("NOT changed_columns <=> ''")
        .select("op", key, "after.*", "changed_columns")
    )


def derive_trans_changes(
    spark: SparkSession, old_location: str, new_location: str, output: str
) -> DataFrame:
    """Diff two stored transaction snapshots and publish the inserts, updates and deletes to ``output``."""
    return publish(
        diff_snapshots(
            read_table(spark, old_location), read_table(spark, new_location), "trans_id"
        ),
        output,
    )
