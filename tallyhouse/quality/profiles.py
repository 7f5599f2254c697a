"""Table profiling: row counts, null counts, distinct counts and date ranges."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import key_date
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.runtime import small_table


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, column count and column names of each table."""
    return union_by_name(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
        )
        for name, df in tables.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts for every column of every table.

    Columns of the same type are unpivoted into (column, value) pairs and counted in one shuffle of
    narrow rows. Multiple ``count_distinct`` calls in one aggregate would copy whole rows once per column.
    """
    column_metadata = []
    unpivoted_by_type = defaultdict(list)
    for name, df in tables.items():
        column_ids = [
            str(len(column_metadata) + offset) for offset in range(len(df.columns))
        ]
        column_metadata += [
            (int(column_id), name, column, position)
            for position, (column_id, column) in enumerate(
                zip(column_ids, df.columns), start=1
            )
        ]
        indexed_df = df.toDF(*column_ids)
        for dtype in {dtype for _, dtype in indexed_df.dtypes}:
            same_type_ids = [
                column_id
                for column_id, column_type in indexed_df.dtypes
                if column_type == dtype
            ]
            unpivoted_df = indexed_df.unpivot([], same_type_ids, "slot", "value")
            unpivoted_by_type[dtype].append(
                unpivoted_df.selectExpr("int(slot) AS slot", "value")
            )

    counts_df = union_by_name(
        union_by_name(unpivoted_dfs)
        .groupBy("slot", "value")
        .count()
        .groupBy("slot")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.count("value").alias("distinct_count"),
        )
        for unpivoted_dfs in unpivoted_by_type.values()
    )
    metadata_df = small_table(
        counts_df.sparkSession,
        column_metadata,
        "slot int, table_name string, column_name string, column_position int",
    )
    return metadata_df.join(counts_df, "slot", "left").drop("slot").fillna(0)


def profile_date_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return valid, invalid and null ``date`` key counts and the date range per table, plus an ``all`` total row."""
    per_table_df = union_by_name(
        df.select("date", key_date("date").alias("day")).agg(
            F.lit(name).alias("table_name"),
            F.count("day").alias("valid_dates"),
            F.expr("count(date) - count(day) AS invalid_dates"),
            F.expr("count(*) - count(date) AS null_dates"),
            F.min("day").alias("min_date"),
            F.max("day").alias("max_date"),
        )
        for name, df in tables.items()
    )
    rollup_df = per_table_df.rollup("table_name").agg(
        *(
            F.sum(name).alias(name)
            for name in ("valid_dates", "invalid_dates", "null_dates")
        ),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
    )
    return rollup_df.fillna({"table_name": "all"})
