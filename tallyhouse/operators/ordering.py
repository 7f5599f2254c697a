"""Order-based operators: latest row per key, top-N previews, global row positions and prefix sums."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.runtime import materialize, small_table

PREVIEW_ROWS = 5


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Uses an aggregate rather than a window, so hot keys are reduced map-side before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def preview(
    df: DataFrame, order_by: Sequence[str] = (), count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows by ``order_by`` (default: all columns). No task keeps more than ``count`` rows."""
    return df.orderBy(*(order_by or df.columns)).limit(count)


def with_position(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add a zero-based ``position`` in the global sort order; also return the row count.

    The rows are globally sorted and materialized, which fixes the partition boundaries.
    A row's position is its index in its partition plus the row counts of all preceding partitions.
    """
    sorted_df = _materialize_sorted_partitions(df, order_by)
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = total_rows - first_row_id
        total_rows += row_count
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return (
        sorted_df.select(
            *df.columns, F.expr(f"_serial + {offset_sql}").alias("position")
        ),
        total_rows,
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], sum_col: str, **extra: str
) -> DataFrame:
    """Add ``total_before``: the sum of the integer column ``sum_col`` over all preceding rows by ``order_by``.

    ``extra`` maps the names of additional prefix sums to their input columns. Each task sums only its own
    partition of the sorted rows and adds the broadcast totals of the preceding partitions.
    """
    sorted_df = _materialize_sorted_partitions(df, order_by)
    columns = {"total_before": sum_col, **extra}
    totals = sorted(
        sorted_df.groupBy("_range")
        .agg(*map(F.sum, columns.values()))
        .fillna(0)
        .collect()
    )
    offsets = accumulate(
        (row[1:] for row in totals),
        lambda *pair: [*map(sum, zip(*pair))],
        initial=[0] * len(columns),
    )
    offsets_df = small_table(
        df.sparkSession,
        zip((row[0] for row in totals), offsets),
        "_range int, _shift array<bigint>",
    )
    window = (
        Window.partitionBy("_range")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = [
        (
            F.col("_shift")[index] + F.coalesce(F.sum(column).over(window), F.lit(0))
        ).alias(name)
        for index, (name, column) in enumerate(columns.items())
    ]
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, *prefix_sums
    )


def _materialize_sorted_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    return materialize(
        df.orderBy(*order_by).select(
            "*",
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )
