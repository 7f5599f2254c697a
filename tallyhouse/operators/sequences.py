"""Lag, lead and row number per key, for keys too large for an ordinary window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.skew import SkewedKeys, join_lookup, get_salt_bucket_count


class SkewAwareWindow:
    """A window partitioned by a key and ordered by a numeric column in which only duplicates tie.

    An ordinary window would send all rows of a key to one task. Instead, skewed keys are split into
    consecutive blocks at quantiles of the order column, and the window runs per block. Values across
    block boundaries come from a summary with one row per block. Other keys form a single block each.
    """

    def __init__(self, rows: DataFrame, key: str, order: str):
        """Fit the block boundaries on ``rows``, which need only resemble the rows annotated later."""
        self._key = key
        self._order = order
        self._heavy = SkewedKeys.find(rows, [key])
        if self._heavy is not None:
            num_blocks = get_salt_bucket_count(rows.sparkSession)
            self._cuts = QuantileDiscretizer(
                numBuckets=num_blocks,
                relativeError=0.25 / num_blocks,
                inputCol=order,
                outputCol="_block",
            ).fit(self._heavy.mark(rows).filter("_heavy").select(order))

    def annotate(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``previous`` and ``following``, the lag and lead of ``columns``, and a one-based ``position``.

        Spark computes only those of the three that are used downstream.
        """
        row_struct = F.struct(self._order, *columns)
        if self._heavy is None:
            return self._within(rows, [self._key], row_struct)

        blocked_df = self._cuts.transform(self._heavy.mark(rows))
        boundaries_df = self._block_edges(blocked_df.filter("_heavy"), row_struct)
        blocked_df = blocked_df.withColumn("_block", F.expr("if(_heavy, _block, 0)"))
        block_keys = [self._key, "_block"]
        return join_lookup(
            self._within(blocked_df, block_keys, row_struct),
            boundaries_df,
            block_keys,
            "left",
        ).select(
            *rows.columns,
            F.coalesce("previous", "_before").alias("previous"),
            F.coalesce("following", "_after").alias("following"),
            F.expr("position + coalesce(_rows_before, 0)").alias("position"),
        )

    def _within(
        self, rows: DataFrame, partition_cols: Sequence[str], row_struct: Column
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(self._order)
        return rows.select(
            "*",
            F.lag(row_struct).over(window).alias("previous"),
            F.lead(row_struct).over(window).alias("following"),
            F.row_number().over(window).cast("long").alias("position"),
        )

    def _block_edges(self, skewed_df: DataFrame, row_struct: Column) -> DataFrame:
        block_stats_df = skewed_df.groupBy(self._key, "_block").agg(
            F.min(row_struct).alias("first"),
            F.max(row_struct).alias("last"),
            F.count("*").alias("rows"),
        )
        window = Window.partitionBy(self._key).orderBy("_block")
        return block_stats_df.select(
            self._key,
            "_block",
            F.lag("last").over(window).alias("_before"),
            F.lead("first").over(window).alias("_after"),
            (F.sum("rows").over(window) - F.col("rows")).alias("_rows_before"),
        )
