"""Union tables, and pivot or unpivot yearly values between long and wide format."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.codes import UNDEFINED
from tallyhouse.runtime import collect_bounded, materialize

MAX_PIVOT_COLUMNS = 2000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def pivot_wide(
    df: DataFrame, group_cols: list[str], pivot_col: str, value_col: str
) -> DataFrame:
    """Pivot to one row per group and one column per distinct value of ``pivot_col``, both ascending.

    ``df`` has at most one row per group and pivot value. Missing cells are filled with 0. The input
    is materialized first, because collecting the pivot values would otherwise compute it twice.
    """
    header = F.coalesce(F.col(pivot_col).cast("string"), F.lit(UNDEFINED))
    df = materialize(df.withColumn("_heading", header))
    pivot_values = collect_bounded(
        df.groupBy("_heading").agg(F.min(pivot_col).alias("value")),
        MAX_PIVOT_COLUMNS,
        f"values of {pivot_col}",
    )
    headers = [
        row[0]
        for row in sorted(pivot_values, key=lambda row: (row.value is None, row.value))
    ]
    if not headers:
        return df.select(*group_cols)
    # Pivot on ordinals and rename at the end: Spark cannot distinguish names that differ only in case.
    ordinals = range(1, len(headers) + 1)
    wide_df = (
        df.withColumn("_column", F.array_position(F.lit(headers), F.col("_heading")))
        .groupBy(*group_cols)
        .pivot("_column", list(ordinals))
        .sum(value_col)
        .fillna(0, [str(ordinal) for ordinal in ordinals])
    )
    return (wide_df.orderBy(*group_cols) if group_cols else wide_df).toDF(
        *group_cols, *headers
    )


def unpivot_years(wide_df: DataFrame, value_col: str, value_type: str) -> DataFrame:
    """Unpivot a table with a label column and one column per year into one row per label and year."""
    label_col, *year_cols = wide_df.columns
    if not year_cols:
        return wide_df.selectExpr(
            label_col, "int(null) AS year", f"{value_type}(null) AS {value_col}"
        )
    long_df = wide_df.unpivot(label_col, year_cols, "year", value_col)
    return long_df.selectExpr(
        label_col, "int(year) AS year", f"{value_type}({value_col}) AS {value_col}"
    )
