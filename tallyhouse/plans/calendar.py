"""Build a calendar from the tables in an input folder that have a date column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key, key_date
from tallyhouse.runtime import materialize
from tallyhouse.sinks.versions import publish
from tallyhouse.sources.delimited import parse_number
from tallyhouse.sources.folder import load_folder
from tallyhouse.warehouse.dimensions import build_date_dimension


def build_calendar(spark: SparkSession, input_folder: str, location: str) -> DataFrame:
    """Publish one row per day from the first to the last valid key in any loaded table's ``date`` column.

    ``source_rows`` counts the rows with that date and ``source_tables`` the tables that contain it. Values
    that are not valid date keys are ignored, regardless of how they affect the column's inferred type.
    """
    raw_dates_df = load_folder(spark, input_folder).column_texts("date")
    coverage_df = materialize(
        raw_dates_df.withColumn("date", parse_number("text", "bigint"))
        .groupBy("file_name", key_date("date").alias("day"))
        .count()
        .groupBy(date_key("day").alias("date"))
        .agg(
            F.sum("count").alias("source_rows"),
            F.count("*").cast("int").alias("source_tables"),
        )
    )
    return publish(
        build_date_dimension([coverage_df]).join(coverage_df, "date", "left").fillna(0),
        location,
    )
