"""As-of (point-in-time) joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.reshape import union_by_name


def join_as_of(
    df: DataFrame, states_df: DataFrame, join_key: str, date_col: str
) -> DataFrame:
    """Add ``state``: the key's latest row in ``states_df`` on or before the row's date, or null.

    Unions both inputs and forward-fills the state per key, which avoids comparing each row with
    every state. Reduce both inputs to one row per key and day first, so each window partition is
    bounded by the number of days regardless of event volume.
    """
    value_cols = [
        name for name in states_df.columns if name not in (join_key, date_col)
    ]
    timeline_df = union_by_name(
        [
            states_df.select(
                join_key,
                date_col,
                F.lit(False).alias("_asks"),
                F.struct(*value_cols).alias("state"),
            ),
            df.withColumn("_asks", F.lit(True)),
        ]
    )
    fill_window = (
        Window.partitionBy(join_key)
        .orderBy(date_col, "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = timeline_df.withColumn(
        "state", F.last("state", ignorenulls=True).over(fill_window)
    )
    return filled_df.filter("_asks").select(*df.columns, "state")
