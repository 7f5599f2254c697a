"""Load a folder of delimited files as one table per file, with inferred schemas."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.skew import join_lookup
from tallyhouse.runtime import collect_bounded, small_table
from tallyhouse.sources.delimited import (
    COMPRESSED_EXTENSIONS,
    EXTENSION,
    DelimitedFile,
    list_delimited_files,
    deduplicate_column_names,
    parse_field,
    parse_number,
    read_lines,
    split_fields,
)
from tallyhouse.sources.files import FileInfo, get_file_info

log = logging.getLogger(__name__)

# Ordered narrowest to widest. A column is inferred as the widest type any of its values requires.
_TYPES = ("bigint", "double", "string")


@dataclass(frozen=True)
class InferredColumn:
    """A column's name, inferred type and null count, based on a full scan of the file."""

    name: str
    data_type: str
    null_count: int


@dataclass(frozen=True)
class FileLoadResult:
    """The result of loading one file. A failed load has an ``error`` and no rows or columns."""

    file: DelimitedFile | None = None
    columns: tuple[InferredColumn, ...] = ()
    row_count: int = 0
    repeated_headers: int = 0
    error: str | None = None


class CsvTables:
    """A collection of delimited files, each exposed as a table named after the file.

    Empty lines are skipped and short lines are padded with nulls. A file fails to load if it has no
    header or if a line has more fields than the header. Failed files are logged and exposed as empty
    tables without affecting the others. Status, types and counts come from a single scan of all files.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Sequence[FileInfo],
        skip_blank_lines: bool = False,
    ):
        """Scan ``files`` and infer their schemas. Set ``skip_blank_lines`` to also skip space-only lines."""
        self._spark = spark
        self._skip_blank_lines = skip_blank_lines
        load_results: dict[str, FileLoadResult] = {}
        readable_files = []
        for entry in files:
            try:
                readable_files.append(DelimitedFile.open(spark, entry))
            except (ValueError, OSError) as error:
                load_results[entry.name] = FileLoadResult(error=str(error))
        statistics = _collect_field_statistics(
            self._lines(readable_files), readable_files
        )
        load_results |= {
            file.name: _build_load_result(file, statistics[file.name])
            for file in readable_files
        }

        table_names = deduplicate_column_names(
            [_table_name(name) for name in sorted(load_results)]
        )
        self._tables = {
            table: load_results[name]
            for table, name in zip(table_names, sorted(load_results))
        }
        for name, cause in self.failures().items():
            log.warning("Table %s could not be loaded: %s", name, cause)

    def names(self) -> list[str]:
        """Return all table names, including tables that failed to load."""
        return list(self._tables)

    def failures(self) -> dict[str, str]:
        """Return the error message for each table that failed to load."""
        return {
            name: table.error for name, table in self._tables.items() if table.error
        }

    def get(self, name: str) -> DataFrame | None:
        """Return the table with inferred types and deduplicated column names, or None if it is unknown."""
        table = self._tables.get(name)
        if table is None:
            return None
        if table.error:
            return self._spark.range(0).select()
        header = F.lit(table.file.header)
        lines = self._lines([table.file]).select("line_text")
        repeated_headers = self._spark.range(table.repeated_headers).select(header)
        data_lines = lines.filter(F.col("line_text") != header).union(repeated_headers)
        raw_df = data_lines.select(split_fields("line_text").alias("fields")).select(
            *(
                parse_field(f"get(fields, {i})").alias(f"_{i}")
                for i in range(len(table.columns))
            )
        )
        typed_df = raw_df.select(
            *(
                (
                    f"_{i}"
                    if column.data_type == "string"
                    else parse_number(f"_{i}", column.data_type)
                )
                for i, column in enumerate(table.columns)
            )
        )
        ignore_case = self._spark.conf.get("spark.sql.caseSensitive").lower() == "false"
        return typed_df.toDF(
            *deduplicate_column_names(
                deduplicate_column_names(table.file.columns), ignore_case
            )
        )

    def column_texts(self, column: str) -> DataFrame:
        """Return ``file_name`` and raw ``text`` of ``column`` from all loaded tables that have it, excluding headers."""
        files = [
            table.file
            for table in self._tables.values()
            if table.file and column in table.file.columns
        ]
        layout_rows = [
            (file.name, file.header, file.columns.index(column)) for file in files
        ]
        layouts = small_table(
            self._spark, layout_rows, "file_name string, header string, place int"
        )
        lines = join_lookup(self._lines(files), layouts, ["file_name"]).filter(
            "line_text <> header"
        )
        fields = lines.withColumn("field", F.get(split_fields("line_text"), "place"))
        return fields.select("file_name", parse_field("field").alias("text"))

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name in self._tables:
            self.get(name).createOrReplaceTempView("`" + name.replace("`", "``") + "`")

    def load_report(self) -> DataFrame:
        """Return each table's load status, row and column counts, and column names."""
        rows = [
            (
                name,
                "failed" if table.error else "loaded",
                table.row_count,
                len(table.columns),
                ",".join(column.name for column in table.columns),
            )
            for name, table in self._tables.items()
        ]
        return small_table(
            self._spark,
            rows,
            "table_name string, status string, row_count bigint, column_count int, "
            "column_names string",
        )

    def schema_report(self) -> DataFrame:
        """Return the inferred type and null count of each column in the loaded tables."""
        rows = [
            (name, position, column.name, column.data_type, column.null_count)
            for name, table in self._tables.items()
            for position, column in enumerate(table.columns, start=1)
        ]
        return small_table(
            self._spark,
            rows,
            "table_name string, column_position int, column_name string, inferred_type string, "
            "null_count bigint",
        )

    def file_report(self) -> DataFrame:
        """Return the deduplicated name, type, row count and null count of each column in the loaded files."""
        rows = [
            (
                table.file.name,
                index + 1,
                name,
                column.data_type,
                table.row_count,
                column.null_count,
            )
            for table in self._tables.values()
            if table.file
            for index, (name, column) in enumerate(
                zip(deduplicate_column_names(table.file.columns), table.columns)
            )
        ]
        return small_table(
            self._spark,
            rows,
            "file_name string, column_position int, column_name string, inferred_type string, "
            "row_count bigint, null_count bigint",
        )

    def _lines(self, files: Sequence[DelimitedFile]) -> DataFrame:
        lines = read_lines(self._spark, files)
        return (
            lines.filter("trim(line_text) <> ''") if self._skip_blank_lines else lines
        )


def load_folder(spark: SparkSession, folder: str) -> CsvTables:
    """Load every ``.csv`` file in ``folder``, non-recursively."""
    return CsvTables(spark, list_delimited_files(spark, folder))


def load_compressed(spark: SparkSession, folder: str) -> CsvTables:
    """Load every ``.csv.gz`` and ``.csv.bz2`` export in ``folder``, non-recursively.

    Byte order marks and CRLF endings are stripped, and space-only lines are skipped. Gzip is not
    splittable, so large exports should be delivered as multiple files.
    """
    return CsvTables(
        spark,
        list_delimited_files(spark, folder, endings=COMPRESSED_EXTENSIONS),
        skip_blank_lines=True,
    )


def load_file(spark: SparkSession, path: str) -> DataFrame:
    """Load one plain or compressed file with inferred types. On failure, warn and return an empty DataFrame."""
    tables = CsvTables(spark, [get_file_info(spark, path)])
    return tables.get(tables.names()[0])


def _table_name(file_name: str) -> str:
    return min(
        (
            file_name.removesuffix(suffix)
            for suffix in (EXTENSION, *COMPRESSED_EXTENSIONS)
        ),
        key=len,
    )


def _collect_field_statistics(
    lines: DataFrame, files: Sequence[DelimitedFile]
) -> dict[str, list[Row]]:
    """Collect the line count, non-null count and widest type per file and field position.

    Lines matching the header are counted separately. All positions beyond the header are grouped
    together, so the result size is bounded by the header widths.
    """
    layouts = small_table(
        lines.sparkSession,
        [(file.name, file.header, len(file.columns)) for file in files],
        "file_name string, header string, width int",
    )
    fields = (
        join_lookup(lines, layouts, ["file_name"])
        .withColumn("is_header", F.expr("line_text = header"))
        .select(
            "file_name", "width", "is_header", F.posexplode(split_fields("line_text"))
        )
        .withColumn("text", parse_field("col"))
    )
    type_index = (
        F.when(F.isnull("text") | parse_number("text", "bigint").isNotNull(), 0)
        .when(parse_number("text", "double").isNotNull(), 1)
        .otherwise(2)
    )
    summary = fields.groupBy(
        "file_name", "is_header", F.least("pos", "width").alias("position")
    ).agg(
        F.count("*").alias("lines"),
        F.count("text").alias("filled"),
        F.max(type_index).alias("type"),
    )
    statistics: dict[str, list[Row]] = {file.name: [] for file in files}
    position_count = sum(len(file.columns) + 1 for file in files)
    for row in collect_bounded(summary, 2 * position_count, "summaries of fields"):
        statistics[row.file_name].append(row)
    return statistics


def _build_load_result(file: DelimitedFile, statistics: list[Row]) -> FileLoadResult:
    column_names = file.columns
    if any(row.position == len(column_names) for row in statistics):
        return FileLoadResult(
            error=f"a line has more fields than the {len(column_names)} of the header"
        )

    def subtract_header_lines(row: Row, count: int) -> int:
        return count - file.header_lines if row.is_header else count

    # Repeated header lines count as data rows.
    data_stats = [row for row in statistics if subtract_header_lines(row, row.lines)]
    line_counts = {
        row.is_header: subtract_header_lines(row, row.lines)
        for row in data_stats
        if row.position == 0
    }
    row_count = sum(line_counts.values())
    columns = []
    for position, name in enumerate(column_names):
        non_null_stats = [
            row for row in data_stats if row.position == position and row.filled
        ]
        data_type = (
            _TYPES[max(row.type for row in non_null_stats)]
            if non_null_stats
            else "string"
        )
        null_count = row_count - sum(
            subtract_header_lines(row, row.filled) for row in non_null_stats
        )
        columns.append(InferredColumn(name, data_type, null_count))
    return FileLoadResult(
        file, tuple(columns), row_count, repeated_headers=line_counts.get(True, 0)
    )
