"""Ingest transaction files with different column layouts into one table, quarantining malformed lines."""

from __future__ import annotations

import logging
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.skew import LookupTable
from tallyhouse.runtime import small_table
from tallyhouse.sinks.screening import ValidationResult, publish_validation_result
from tallyhouse.sinks.versions import publish
from tallyhouse.sources.delimited import (
    DelimitedFile,
    list_delimited_files,
    parse_field,
    parse_number,
    read_lines,
    split_fields,
)
from tallyhouse.sources.schemas import TRANS

log = logging.getLogger(__name__)

_NUMERIC_COLUMN_TYPES = {
    f.name: f.dataType.simpleString()
    for f in TRANS
    if f.dataType.typeName() != "string"
}


class TransactionFiles:
    """Reader for the ``trans*.csv`` files in a folder.

    Columns are matched by header name: missing columns are null and extra columns are ignored. Each
    file's layout is joined from a lookup table, so a single scan handles any number of layouts.
    """

    def __init__(self, spark: SparkSession, folder: str, prefix: str = "trans"):
        self._spark = spark
        self._files = []
        for entry in list_delimited_files(spark, folder, prefix):
            try:
                self._files.append(DelimitedFile.open(spark, entry))
            except ValueError as error:
                log.warning("Skipping %s: %s", entry.name, error)
        position_ddl = ", ".join(f"{name}_at int" for name in TRANS.names)
        schema = f"file_name string, header string, header_lines int, width int, {position_ddl}"
        self._layouts = LookupTable(
            small_table(spark, map(_build_layout_row, self._files), schema),
            ["file_name"],
        )

    def ingest(self, output: str) -> ValidationResult:
        """Write typed rows to ``output/transactions`` and malformed lines to ``output/quarantine``."""
        result = publish_validation_result(
            self._checked_lines(), f"{output}/transactions"
        )
        quarantine = publish(
            self._summarize(result.quarantined), f"{output}/quarantine"
        )
        return ValidationResult(result.accepted.drop("line_text"), quarantine)

    def bad_lines(self) -> DataFrame:
        """Return each distinct malformed line with its file, rejection reason and count (``copies``)."""
        # Use explode because a filter would be pushed below the parsing, re-parsing for every field reference.
        exploded_reason = F.explode(F.expr("if(reason IS NULL, null, array(reason))"))
        return self._summarize(
            self._checked_lines().withColumn("reason", exploded_reason)
        )

    def _checked_lines(self) -> DataFrame:
        """Parse and validate every line. Invalid lines include their raw text and first validation error."""
        lines = self._layouts.join(read_lines(self._spark, self._files))
        raw_df = lines.withColumn("fields", split_fields("line_text")).withColumns(
            {
                f"{name}_text": parse_field(f"get(fields, {name}_at)")
                for name in TRANS.names
            }
        )
        typed_df = raw_df.withColumns(
            {name: F.col(f"{name}_text") for name in TRANS.names}
            | {
                name: parse_number(f"{name}_text", data_type)
                for name, data_type in _NUMERIC_COLUMN_TYPES.items()
            }
        )
        parse_failures = [
            F.expr(f"{name}_text IS NOT NULL AND {name} IS NULL")
            for name in _NUMERIC_COLUMN_TYPES
        ]
        reason = (
            F.when(F.expr("size(fields) > width"), "too_many_fields")
            .when(F.expr("size(fields) < width"), "too_few_fields")
            .when(reduce(or_, parse_failures), "bad_number")
            .when(F.isnull("trans_id"), "missing_id")
        )
        return typed_df.withColumn("reason", reason).selectExpr(
            "file_name",
            *TRANS.names,
            "if(reason IS NULL, null, line_text) AS line_text",
            "reason",
        )

    def _summarize(self, rejected_df: DataFrame) -> DataFrame:
        # Headers always fail validation, but only repeated headers should be reported as errors.
        line_counts = rejected_df.groupBy("file_name", "line_text", "reason").count()
        error_count = F.expr("count - if(line_text <=> header, header_lines, 0)")
        return (
            self._layouts.join(line_counts)
            .select("file_name", "line_text", "reason", error_count.alias("copies"))
            .filter("copies > 0")
        )


def _build_layout_row(file: DelimitedFile) -> tuple:
    columns = file.columns
    positions = [
        columns.index(name) if name in columns else None for name in TRANS.names
    ]
    return file.name, file.header, file.header_lines, len(columns), *positions
