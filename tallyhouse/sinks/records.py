"""Publish reports as JSON Lines for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.sinks.versions import write_version
from tallyhouse.sources.files import literal_path


def publish_records(report: DataFrame, location: str) -> DataFrame:
    """Write ``report`` as a new JSON version at ``location`` and read it back.

    Null fields are included in every record. Reading the files in name order preserves the row order.
    """
    folder = write_version(report, location, "json", ignoreNullFields=False)
    return report.sparkSession.read.json(
        literal_path(folder), report.schema, mode="FAILFAST"
    )
