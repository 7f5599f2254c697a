"""Write accepted and quarantined rows in a single pass."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sinks.versions import publish, read_table, table_exists, write_version


class ValidationResult(NamedTuple):
    """The accepted and quarantined rows of a validated table. Quarantined rows include a ``reason``."""

    accepted: DataFrame
    quarantined: DataFrame


def publish_validation_result(df: DataFrame, location: str) -> ValidationResult:
    """Write rows with a non-null ``reason`` to ``verdict=quarantined`` and the rest to ``verdict=accepted``.

    The input is evaluated once and both partitions are replaced atomically, so no row appears in both.
    """
    verdict = F.expr("if(reason IS NULL, 'accepted', 'quarantined')")
    return _split_by_verdict(
        publish(df.withColumn("verdict", verdict), location, ["verdict"])
    )


def read_validation_result(spark: SparkSession, location: str) -> ValidationResult:
    """Read the latest result written by :func:`publish_validation_result`."""
    return _split_by_verdict(read_table(spark, location))


def add_to_quarantine(df: DataFrame, location: str) -> None:
    """Merge ``df`` into the quarantine table at ``location``, removing duplicate rows."""
    if table_exists(df.sparkSession, location):
        df = df.unionByName(read_table(df.sparkSession, location, df.schema))
    write_version(df.distinct(), location)


def _split_by_verdict(df: DataFrame) -> ValidationResult:
    return ValidationResult(
        accepted=df.filter("verdict = 'accepted'").drop("verdict", "reason"),
        quarantined=df.filter("verdict = 'quarantined'").drop("verdict"),
    )
