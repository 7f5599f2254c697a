"""Access the bank's source tables by name, independent of storage format."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.errors import MalformedSourceError, MissingTableError
from tallyhouse.sources.delimited import (
    EXTENSION,
    NULL_MARKER,
    READ_OPTIONS,
    DelimitedFile,
    list_delimited_files,
    deduplicate_column_names,
    split_fields,
)
from tallyhouse.sources.files import FileInfo, literal_path
from tallyhouse.sources.schemas import BANK_TABLES, CHANGE_LOGS, full_table_name

_CORRUPT_RECORD_COLUMN = "_odd_line"


class BankTables:
    """Lazily loaded source tables, accessed by short name, such as ``bank["trans"]``."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open_table = cache(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def replacing(self, name: str, df: DataFrame) -> BankTables:
        """Return a copy with the table ``name`` replaced by ``df``."""
        return BankTables(
            lambda requested_name: (
                df if requested_name == name else self[requested_name]
            )
        )

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> BankTables:
        """Wrap existing DataFrames, such as tables loaded from a catalog."""

        def load_table(name: str) -> DataFrame:
            if name not in frames:
                raise MissingTableError(f"Missing source table: {name}")
            return frames[name]

        return cls(load_table)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> BankTables:
        """Load from a directory containing ``bank_<name>.parquet`` for each table, plus the two change logs."""
        schemas = BANK_TABLES | CHANGE_LOGS

        def load_table(name: str) -> DataFrame:
            path = literal_path(f"{folder}/{full_table_name(name)}.parquet")
            return spark.read.schema(schemas[name]).parquet(path)

        return cls(load_table)

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        folder: str,
        required: tuple[str, ...] = (),
        multiline: bool = False,
    ) -> BankTables:
        """Load each table from ``<name>.csv`` in ``folder``, either a single file or a directory of part files.

        Fails fast with an error listing all missing ``required`` tables.
        """
        entries = {
            entry.name.removesuffix(EXTENSION): entry
            for entry in list_delimited_files(spark, folder)
        }

        def require_tables(*names: str) -> None:
            if missing := [name for name in names if name not in entries]:
                raise MissingTableError(
                    f"Missing source tables in {folder}: {', '.join(missing)}"
                )

        def load_table(name: str) -> DataFrame:
            require_tables(name)
            return read_typed_csv(spark, entries[name], BANK_TABLES[name], multiline)

        require_tables(*required)
        return cls(load_table)


def read_typed_csv(
    spark: SparkSession, source: FileInfo, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read a delimited file, or part files with identical headers, and cast the columns to ``schema``.

    Columns are matched by header name, regardless of order or case. Missing columns are null and
    extra columns are ignored. Strings are unchanged, and short lines are padded with nulls. Fails fast
    if the header is missing or lacks the schema's first column. A malformed number or a line with
    too many fields fails the job at execution time, because it would corrupt totals.
    ``multiline`` allows line breaks in quoted fields, but makes files non-splittable.
    """
    try:
        file = DelimitedFile.open(spark, source)
    except ValueError as error:
        raise MalformedSourceError(f"Cannot load {source.name}: {error}") from None
    header = deduplicate_column_names(file.columns, ignore_case=True)
    if schema.names[0] not in map(str.lower, header):
        raise MalformedSourceError(
            f"Cannot load {source.name}: its header has no column {schema.names[0]}"
        )
    string_schema = StructType(
        [StructField(name, StringType()) for name in [*header, _CORRUPT_RECORD_COLUMN]]
    )
    options = {
        **READ_OPTIONS,
        "multiLine": multiline,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    raw_df = spark.read.csv(literal_path(file.source.path), string_schema, **options)
    # The CSV reader checks the field count only if no columns are pruned, so the message references them all.
    error_msg = F.concat(
        F.lit(f"A line of {source.name} has more fields than the header: "),
        F.to_json(F.struct("*")),
    )
    has_extra_fields = F.isnotnull(_CORRUPT_RECORD_COLUMN) & (
        F.size(split_fields(_CORRUPT_RECORD_COLUMN)) > len(header)
    )
    raw_df = raw_df.filter(
        F.when(has_extra_fields, F.raise_error(error_msg)).otherwise(True)
    )
    column_mapping = {name.lower(): name for name in header}
    return raw_df.selectExpr(
        *(
            f"{_strict_cast_sql(column_mapping.get(field.name.lower()), field)} AS `{field.name}`"
            for field in schema
        )
    )


def _strict_cast_sql(column: str | None, field: StructField) -> str:
    data_type = field.dataType.simpleString()
    if column is None:
        return f"cast(null as {data_type})"
    if data_type == "string":
        return f"`{column}`"
    error_sql = (
        f"raise_error(concat('Column {field.name} holds no {data_type}: ', `{column}`))"
    )
    return f"""
        case when `{column}` not in ('', '{NULL_MARKER}')
             then coalesce(try_cast(`{column}` as {data_type}), {error_sql}) end"""
