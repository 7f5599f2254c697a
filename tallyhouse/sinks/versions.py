"""Atomic table overwrites using versioned directories.

Each write creates a new directory, such as ``<location>/v000001``. The current version is the
highest-numbered one with Spark's ``_SUCCESS`` marker. A job can therefore read the table it is
overwriting, partial writes are never visible, and nothing is deleted. Assumes a single writer per table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.errors import MissingTableError
from tallyhouse.runtime import default_setting
from tallyhouse.sources.files import find_paths, literal_path, qualified_path

_VERSION_PREFIX = "v"
_SUCCESS_MARKER = "_SUCCESS"
# Spark treats a catalog table's location as a glob pattern unless this option is disabled.
_GLOB_PATHS_OPTION = "__globPaths__"

# Concurrent writers keep one file open per partition, which avoids sorting rows before the write.
# A task that exceeds this limit falls back to sorting its remaining rows.
MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_FILE_WRITERS = 32


def write_next_version(
    rows: DataFrame,
    location: str,
    prefix: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options,
) -> str:
    """Write ``rows`` to the next ``<prefix><number>`` directory in ``location`` and return its path."""
    spark = rows.sparkSession
    existing_versions = [
        _parse_version_number(path)
        for path in find_paths(spark, location, f"{prefix}[0-9]*")
    ]
    folder = f"{location}/{prefix}{max(existing_versions, default=0) + 1:06d}"
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    with (
        default_setting(spark, MAX_FILE_WRITERS_SETTING, str(_MAX_FILE_WRITERS))
        if partition_by
        else nullcontext()
    ):
        writer.save(
            folder, file_format, partitionBy=list(partition_by) or None, **options
        )
    if partition_by and not find_paths(spark, folder, "*=*"):
        # An empty partitioned write produces no data files, so write unpartitioned to preserve the schema.
        return write_next_version(
            rows.limit(0), location, prefix, file_format, **options
        )
    return folder


def list_committed_versions(
    spark: SparkSession, location: str, prefix: str
) -> list[str]:
    """List the directories committed by :func:`write_next_version`, oldest first."""
    markers = find_paths(spark, location, f"{prefix}[0-9]*/{_SUCCESS_MARKER}")
    return sorted(
        (marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers),
        key=_parse_version_number,
    )


def write_version(
    rows: DataFrame,
    location: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options,
) -> str:
    """Write ``rows`` as a new version of the table at ``location`` and return the version's path."""
    return write_next_version(
        rows, location, _VERSION_PREFIX, file_format, partition_by, **options
    )


def write_bucketed_table(
    rows: DataFrame, location: str, key: str, buckets: int
) -> None:
    """Write ``rows`` as a new version of the Parquet table at ``location``, bucketed by ``key``.

    The bucket count is encoded in the directory name, as in ``v000001-200-buckets``.
    """
    spark = rows.sparkSession
    version = (
        max(
            map(
                _parse_version_number,
                find_paths(spark, location, f"{_VERSION_PREFIX}[0-9]*"),
            ),
            default=0,
        )
        + 1
    )
    folder = qualified_path(
        spark, f"{location}/{_VERSION_PREFIX}{version:06d}-{buckets}-buckets"
    )
    # Spark skips this shuffle if the input already has the same partitioning.
    writer = rows.repartition(buckets, key).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    with _temporary_table_name(spark) as name, default_setting(
        spark, MAX_FILE_WRITERS_SETTING, str(_MAX_FILE_WRITERS)
    ):
        writer.option(_GLOB_PATHS_OPTION, False).bucketBy(buckets, key).saveAsTable(
            name, "parquet", path=folder
        )


def publish(
    rows: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as a new version of the Parquet table at ``location`` and read it back."""
    folder = write_version(rows, location, partition_by=partition_by)
    return read_folders(rows.sparkSession, [folder], rows.schema)


def read_table(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read the current version of the Parquet table at ``location``."""
    return read_folders(spark, [get_current_version(spark, location)], schema)


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Read Parquet directories. Pass ``schema`` to skip schema inference."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*map(literal_path, folders))


def read_bucketed_table(
    spark: SparkSession, version_path: str, schema: StructType, key: str
) -> DataFrame:
    """Read a version written by :func:`write_bucketed_table` so that joins on ``key`` need not shuffle it."""
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"""CREATE TABLE {name} ({schema.toDDL()}) USING parquet OPTIONS ('{_GLOB_PATHS_OPTION}' = false)
                CLUSTERED BY (`{key}`) INTO {parse_bucket_count(version_path)} BUCKETS LOCATION :folder""",
            {"folder": version_path},
        )
        return spark.table(name)


def parse_bucket_count(version_path: str) -> int | None:
    """Return the bucket count encoded in a version path, or None if the version is not bucketed."""
    match = re.search(r"-([0-9]+)-buckets$", version_path)
    return int(match[1]) if match else None


def table_exists(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` contains a committed table version."""
    return bool(list_committed_versions(spark, location, _VERSION_PREFIX))


def get_current_version(spark: SparkSession, location: str) -> str:
    """Return the path of the latest committed version. Earlier versions are obsolete."""
    versions = list_committed_versions(spark, location, _VERSION_PREFIX)
    if not versions:
        raise MissingTableError(f"No table is stored at {location}")
    return versions[-1]


def list_stored_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map the name of each table directly under ``folder`` to the path of its current version."""
    versions = list_committed_versions(spark, folder, f"*/{_VERSION_PREFIX}")
    return dict(
        sorted({version.split("/")[-2]: version for version in versions}.items())
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, as bucketing requires the catalog. Data files survive the drop."""
    name = f"spark_catalog.default.tallyhouse_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _parse_version_number(folder: str) -> int:
    return int(re.search(r"[0-9]+", folder.rsplit("/", 1)[-1])[0])
