"""Recurring ingestion: every delivered folder is fully validated before it may replace the warehouse.

Each accepted delivery is written as a separate, complete warehouse, called a release. The ``deliveries``
table is written last and identifies the current release, so readers never see a mix of two deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import MalformedSourceError
from tallyhouse.functions.money import cents
from tallyhouse.plans.warehouse import REQUIRED_TABLES, refresh_pivots
from tallyhouse.runtime import map_concurrently, new_scratch_folder, small_table
from tallyhouse.sinks.versions import publish, read_table, table_exists
from tallyhouse.sources.bank import BankTables
from tallyhouse.sources.delimited import (
    EXTENSION,
    DelimitedFile,
    list_delimited_files,
    parse_field,
    parse_number,
    read_lines,
    split_fields,
)
from tallyhouse.sources.files import FileInfo
from tallyhouse.sources.schemas import BANK_TABLES
from tallyhouse.warehouse.star import DerivedStar
from tallyhouse.warehouse.stored import StoredStar

_DELIVERY_LOG_SCHEMA = "delivery int, status string, failed_table string, reason string, fact_rows bigint, fact_amount double"


class _DeliveryRejectedError(MalformedSourceError):
    """Raised when a delivery fails validation. Its arguments are the failed table and the reason."""


def ingest_delivery(spark: SparkSession, input_folder: str, location: str) -> DataFrame:
    """Publish the folder as the warehouse at ``location``, or reject it; return the updated delivery log.

    A delivery is rejected for its first invalid table, because of a ``missing_file``, ``no_header``, a
    ``missing_key`` column or a line with ``too_many_fields``. Short lines are padded, and empty fields,
    ``?`` and unparsable numbers become null. After a rejection or an interrupted run, the previous
    warehouse stays current.
    """
    log_df = read_delivery_log(spark, location)
    warehouse = get_current_warehouse(spark, location)
    number = log_df.count() + 1
    try:
        bank = _load_validated_tables(spark, input_folder)
    except _DeliveryRejectedError as error:
        outcome = ("refused", *error.args)
    else:
        outcome, warehouse = ("published", None, None), _open_release(
            spark, location, number
        )
        warehouse.write(DerivedStar(bank))
        refresh_pivots(warehouse)
    row_count, total_cents = (
        warehouse.fact("trans").agg(F.count("*"), F.sum(cents("amount"))).first()
        if warehouse
        else (0, 0)
    )
    entry_df = small_table(
        spark,
        [(number, *outcome, row_count, (total_cents or 0) / 100)],
        _DELIVERY_LOG_SCHEMA,
    )
    return publish(log_df.union(entry_df).coalesce(1), f"{location}/deliveries")


def read_delivery_log(spark: SparkSession, location: str) -> DataFrame:
    """Return each delivery's status, with the transaction fact's row count and total amount right after it."""
    log_path = f"{location}/deliveries"
    return (
        read_table(spark, log_path)
        if table_exists(spark, log_path)
        else small_table(spark, [], _DELIVERY_LOG_SCHEMA)
    )


def get_current_warehouse(spark: SparkSession, location: str) -> StoredStar | None:
    """Return the warehouse of the latest published delivery, or None if there is none yet."""
    (number,) = (
        read_delivery_log(spark, location)
        .filter("status = 'published'")
        .agg(F.max("delivery"))
        .first()
    )
    return number and _open_release(spark, location, number)


def _open_release(spark: SparkSession, location: str, number: int) -> StoredStar:
    return StoredStar(spark, f"{location}/release-{number:06d}")


def _load_validated_tables(spark: SparkSession, folder: str) -> BankTables:
    files = {
        file.name.removesuffix(EXTENSION): file
        for file in list_delimited_files(spark, folder)
    }
    staged = map_concurrently(
        spark,
        lambda name: _stage_and_validate(spark, name, files.get(name)),
        REQUIRED_TABLES,
    )
    return BankTables.from_frames(dict(zip(REQUIRED_TABLES, staged)))


def _stage_and_validate(
    spark: SparkSession, name: str, source: FileInfo | None
) -> DataFrame:
    """Parse a file once, stage it as Parquet in the shared scratch folder, and validate the staged data."""
    if source is None:
        raise _DeliveryRejectedError(name, "missing_file")
    try:
        file = DelimitedFile.open(spark, source)
    except ValueError:
        raise _DeliveryRejectedError(name, "no_header") from None
    schema = BANK_TABLES[name]
    header = [column.lower() for column in file.columns]
    if schema.names[0] not in header:
        raise _DeliveryRejectedError(name, "missing_key")

    field_indexes = {
        column: header.index(column) if column in header else len(header)
        for column in schema.names
    }
    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    parsed_df = (
        read_lines(spark, [file])
        .withColumn("fields", split_fields("line_text"))
        .withColumns(
            {
                column: parse_field(f"get(fields, {index})")
                for column, index in field_indexes.items()
            }
        )
        .withColumns(
            {
                column: parse_number(column, dtype)
                for column, dtype in dtypes.items()
                if dtype != "string"
            }
        )
        .withColumns(
            {
                "is_header": F.col("line_text") == file.header,
                "too_long": F.size("fields") > len(header),
            }
        )
    )
    staged_df = publish(
        parsed_df.select(*schema.names, "is_header", "too_long"),
        new_scratch_folder(spark, "landing"),
    )
    too_long_count, header_count = staged_df.selectExpr(
        "count_if(too_long)", "count_if(is_header)"
    ).first()
    if too_long_count:
        raise _DeliveryRejectedError(name, "too_many_fields")
    df = staged_df.filter("NOT is_header").select(schema.names)
    if header_count > file.header_lines:
        # Any additional line identical to the header is treated as data.
        header_row = staged_df.filter("is_header").first()
        repeats_df = spark.range(header_count - file.header_lines)
        df = df.union(
            repeats_df.select(
                *(
                    F.lit(header_row[column]).cast(dtype)
                    for column, dtype in dtypes.items()
                )
            )
        )
    return df
