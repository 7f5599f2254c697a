"""Parse the bank's text format: a header line followed by semicolon-delimited records.

Fields may be double-quoted, in which case they can contain semicolons. Quotes are escaped by doubling.

A file too large for one writer may arrive as a Spark-style directory of the same name, with ``part-*``
files and a ``_SUCCESS`` marker. Without the marker, it is treated as an ordinary subdirectory.
Each ``.csv`` part, compressed or not, starts with the header; any other part continues the previous one.

There are two read paths. Trusted files use Spark's CSV reader with ``READ_OPTIONS``.
Files that need line-level validation are read as text and split with the expressions in this module,
because the CSV reader does not expose a line's field count.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.reshape import union_by_name
from tallyhouse.runtime import new_scratch_folder, small_table
from tallyhouse.sources.files import (
    FileInfo,
    copy,
    find,
    read_first_line,
    list_folder,
    literal_path,
)

EXTENSION = ".csv"
COMPRESSED_EXTENSIONS = (".csv.gz", ".csv.bz2")
_PART_FILE_GLOB = "part-*"
SUCCESS_MARKER = "_SUCCESS"
# Sentinel for a missing value, equivalent to an empty field.
NULL_MARKER = "?"

_DIALECT = {"sep": ";", "header": True, "escape": '"'}
WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Unquoted empty fields are always null. A Unicode noncharacter as nullValue preserves "" as an empty string.
READ_OPTIONS = {**_DIALECT, "nullValue": chr(0xFFFF), "enforceSchema": False}

# Matches one field and its delimiter, capturing the content without the enclosing quotes.
_FIELD_PATTERN = r'"?((?<=")[^"]*+(?:""[^"]*+)*+(?=";)|(?<!")[^;]*+)"?;'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_NUMBER_PATTERNS = {"bigint": _INTEGER_PATTERN, "double": _DECIMAL_PATTERN}


@dataclass(frozen=True)
class DelimitedFile:
    """A delimited file and its header. ``header_lines`` is the number of header lines across all parts."""

    name: str
    source: FileInfo
    header: str
    header_lines: int

    @classmethod
    def open(cls, spark: SparkSession, file: FileInfo) -> DelimitedFile:
        """Read a file's header. Raises OSError if the file is unreadable, and ValueError if it has no header.

        Files with names that Spark skips or rejects are read from a renamed copy in the shared directory.
        """
        name = file.name
        if name.startswith(("_", ".")) or ":" in name:
            file = copy(
                spark,
                file,
                f"{new_scratch_folder(spark, 'renamed')}/file-{name.replace(':', '-')}",
            )
        parts = (
            [part for part in find(spark, file.path, _PART_FILE_GLOB) if part.size]
            if file.is_folder
            else [file]
        )
        header = read_first_line(spark, parts[0].path) if parts else None
        if not header:
            raise ValueError("the file has no header line")
        return cls(
            name, file, header, 1 + sum(EXTENSION in part.name for part in parts[1:])
        )

    @property
    def columns(self) -> list[str]:
        """The unquoted column names, in header order."""
        return next(csv.reader([self.header], delimiter=";"))


def list_delimited_files(
    spark: SparkSession,
    folder: str,
    prefix: str = "",
    endings: tuple[str, ...] = (EXTENSION,),
) -> list[FileInfo]:
    """List single and multipart files directly in ``folder`` matching ``prefix`` and ``endings`` (case-sensitive)."""
    return [
        file
        for file in list_folder(spark, folder)
        if file.name.startswith(prefix) and file.name.endswith(endings)
        if not file.is_folder
        or any(part.name == SUCCESS_MARKER for part in list_folder(spark, file.path))
    ]


def read_lines(spark: SparkSession, files: Sequence[DelimitedFile]) -> DataFrame:
    """Read the non-empty lines of files in one directory as ``file_name`` and ``line_text``.

    Large files are split across tasks, so line numbers are unavailable. Headers are therefore
    included, and callers must subtract each file's ``header_lines``.
    """
    scans = [small_table(spark, [], "file_name string, line_text string")]
    original_sources = [file.source for file in files if file.name == file.source.name]
    for is_multipart, segment_index in ((False, -1), (True, -2)):
        if sources := [
            source for source in original_sources if source.is_folder == is_multipart
        ]:
            name_sql = f"substring_index(substring_index(_metadata.file_path, '/', {segment_index}), '/', 1)"
            scans.append(
                _scan_lines(
                    spark,
                    sources,
                    F.expr(f"url_decode(replace({name_sql}, '+', '%2B'))"),
                )
            )
    scans += [
        _scan_lines(spark, [file.source], F.lit(file.name))
        for file in files
        if file.name != file.source.name
    ]
    return union_by_name(scans)


def deduplicate_column_names(
    names: Sequence[str], ignore_case: bool = False
) -> list[str]:
    """Make column names unique by appending the lowest unused suffix (``.1``, ``.2``, ...) to duplicates."""
    normalize = str.lower if ignore_case else str
    header_names = set(map(normalize, names))
    assigned = {}
    for name in names:
        if normalize(name) in assigned:
            candidates = (f"{name}.{suffix}" for suffix in count(1))
            name = next(
                candidate
                for candidate in candidates
                if normalize(candidate) not in header_names | assigned.keys()
            )
        assigned[normalize(name)] = name
    return list(assigned.values())


def split_fields(line_column: str) -> Column:
    """Split a line into an array of raw fields. Pass each one to :func:`parse_field`."""
    return F.regexp_extract_all(
        F.concat(line_column, F.lit(";")), F.lit(_FIELD_PATTERN)
    )


def parse_field(field_sql: str) -> Column:
    """Unescape quotes in a field given as a SQL expression. Empty fields and ``NULL_MARKER`` become null."""
    return F.expr(
        f"""if({field_sql} in ('', '{NULL_MARKER}'), null, replace({field_sql}, '""', '"'))"""
    )


def parse_number(column: str, number_type: str) -> Column:
    """Strictly parse a string column as ``bigint`` or ``double``, returning null for invalid values.

    Spark's built-in cast is more lenient: it accepts spaces, ``NaN`` and type suffixes.
    """
    pattern = _NUMBER_PATTERNS[number_type]
    return F.expr(
        f"if(`{column}` rlike r'{pattern}', try_cast(`{column}` as {number_type}), null)"
    )


def _scan_lines(
    spark: SparkSession, sources: Sequence[FileInfo], file_name: Column
) -> DataFrame:
    paths = [literal_path(source.path) for source in sources]
    pattern = _PART_FILE_GLOB if sources[0].is_folder else "*"
    lines = spark.read.text(paths, pathGlobFilter=pattern).filter("value <> ''")
    return lines.select(file_name.alias("file_name"), F.col("value").alias("line_text"))
