"""Builders for dimensions that differ from their source tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.codes import AGE_REFERENCE_YEAR, age_from_birth_number
from tallyhouse.functions.dates import date_key, date_parts, key_date
from tallyhouse.operators.reshape import union_by_name


def build_district_dimension(district: DataFrame) -> DataFrame:
    """Build the district dimension with each district's ID, name and province.

    To match existing reports, ``region`` holds the district's own name and
    ``district_name`` holds its province.
    """
    return district.selectExpr(
        "a1 AS district_id", "a2 AS region", "a3 AS district_name"
    )


def build_client_dimension(client: DataFrame) -> DataFrame:
    """Select each client's ID and birth number. The warehouse does not use the client's home district."""
    return client.select("client_id", "birth_number")


def with_age(clients: DataFrame, as_of_year: int = AGE_REFERENCE_YEAR) -> DataFrame:
    """Add an ``age`` column derived from ``birth_number``."""
    return clients.withColumn("age", age_from_birth_number("birth_number", as_of_year))


def with_age_band(clients: DataFrame) -> DataFrame:
    """Add ``age`` and ``age_band``, the age rounded down to a multiple of 10."""
    return with_age(clients).withColumn("age_band", F.expr("age - pmod(age, 10)"))


def date_bounds(tables: Iterable[DataFrame]) -> DataFrame:
    """Return one row with the earliest and latest valid dates across the tables' ``date`` columns."""
    date_keys = union_by_name(
        table.select("date") for table in tables if "date" in table.columns
    )
    dates = date_keys.select(key_date("date").alias("day"))
    return dates.agg(F.min("day").alias("min_date"), F.max("day").alias("max_date"))


def build_date_dimension(tables: Iterable[DataFrame]) -> DataFrame:
    """Build one row per day in the tables' date range. The date key format limits this to 100 years."""
    dates = date_bounds(tables).select(
        F.explode(F.sequence("min_date", "max_date")).alias("date_full")
    )
    dates_with_keys = dates.select(date_key("date_full").alias("date"), "date_full")
    return dates_with_keys.withColumns(date_parts("date_full"))
