"""File utilities for any file system Spark can read. Existing files are never modified or deleted."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    """Metadata for a file or folder."""

    path: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def literal_path(path: str) -> str:
    """Escape glob characters so that readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualified_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path that resolves the same way on every node."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def find(spark: SparkSession, folder: str, pattern: str = "*") -> list[FileInfo]:
    """Return entries in ``folder`` matching the glob ``pattern``, sorted by path; empty if the folder is missing."""
    file_system, path = _get_filesystem_and_path(
        spark, f"{literal_path(folder)}/{pattern}"
    )
    return sorted(
        map(_to_file_info, file_system.globStatus(path) or []),
        key=lambda info: info.path,
    )


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Like :func:`find`, but return only paths, fetched as one string to avoid per-file Py4J calls."""
    file_system, path = _get_filesystem_and_path(
        spark, f"{literal_path(folder)}/{pattern}"
    )
    statuses = file_system.globStatus(path)
    if not statuses:
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
    )


def list_folder(spark: SparkSession, folder: str) -> list[FileInfo]:
    """List the direct children of ``folder``, sorted by path; empty if the folder is missing.

    Unlike globbing, this works with any file name.
    """
    file_system, path = _get_filesystem_and_path(spark, folder)
    statuses = file_system.listStatus(path) if file_system.isDirectory(path) else []
    return sorted(map(_to_file_info, statuses), key=lambda info: info.path)


def get_file_info(spark: SparkSession, location: str) -> FileInfo:
    """Return metadata for ``location``. A missing path is reported as an empty file and fails when opened."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.exists(path):
        return FileInfo(location, is_folder=False, size=0)
    return _to_file_info(file_system.getFileStatus(path))


def files_fit_size_limit(
    spark: SparkSession, uris: Iterable[str], max_bytes: int
) -> bool:
    """Return whether the total size of the files at ``uris`` is at most ``max_bytes``."""
    resolved_paths = (_get_filesystem_and_path(spark, unquote(uri)) for uri in uris)
    sizes = (
        file_system.getFileStatus(path).getLen() for file_system, path in resolved_paths
    )
    return all(total <= max_bytes for total in accumulate(sizes))


def read_first_line(spark: SparkSession, file_path: str) -> str | None:
    """Return the first line of a UTF-8 file without its byte order mark, or None if the file is empty.

    As in Spark's readers, the compression codec is inferred from the extension, such as ``.gz``.
    """
    file_system, path = _get_filesystem_and_path(spark, file_path)
    java_io = spark._jvm.java.io
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
    codec = codec_factory(spark._jsc.hadoopConfiguration()).getCodec(path)
    with _as_os_error(), closing(file_system.open(path)) as stream:
        with closing(codec.createInputStream(stream) if codec else stream) as content:
            line = java_io.BufferedReader(
                java_io.InputStreamReader(content, "UTF-8")
            ).readLine()
    return line and line.removeprefix("\N{BYTE ORDER MARK}")


def copy(spark: SparkSession, source: FileInfo, destination: str) -> FileInfo:
    """Copy a file or folder to ``destination``, which must not already exist."""
    file_system, path = _get_filesystem_and_path(spark, source.path)
    # Bypass local checksum files: they are looked up by name, which fails if the name contains a colon.
    if "getRawFileSystem" in dir(file_system):
        file_system = file_system.getRawFileSystem()
    remove_source = overwrite = False
    with _as_os_error():
        spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
            file_system,
            path,
            *_get_filesystem_and_path(spark, destination),
            remove_source,
            overwrite,
            spark._jsc.hadoopConfiguration(),
        )
    return get_file_info(spark, destination)


@contextmanager
def _as_os_error() -> Iterator[None]:
    try:
        yield
    except Py4JJavaError as error:
        raise OSError(str(error.java_exception)) from None
    except PySparkException as error:
        raise OSError(str(error)) from None


def _to_file_info(status) -> FileInfo:
    return FileInfo(status.getPath().toString(), status.isDirectory(), status.getLen())


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
