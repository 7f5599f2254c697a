"""Helpers for running queries and comparing their results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.skew import BROADCAST_BYTES_SETTING, SKEWED_KEY_ROWS_SETTING

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


class Stopped(Exception):
    """Raised to simulate a job failing mid-run."""


def stop(*_arguments, **_options) -> None:
    """Raise ``Stopped``. Patch this over any function to inject a failure."""
    raise Stopped


def data_folder(name: str) -> str:
    """Return the path to a shared test dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = actual_row == expected_row or all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the result of running ``sql`` in DuckDB over ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(
            zip(expected.columns, expected_types)
        ), result_df.dtypes
        assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def force_large_table_plans(
    spark: SparkSession, heavy_key_rows: int = 20, tasks: int = 3
):
    """Force large-table plans on small inputs by disabling broadcasts and lowering the salting threshold."""
    return settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": tasks,
            BROADCAST_BYTES_SETTING: -1,
            SKEWED_KEY_ROWS_SETTING: heavy_key_rows,
        },
    )


def run_selected_jobs(
    request: pytest.FixtureRequest, job: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``job`` concurrently for each ``name`` parameter of the module's selected tests.

    Query planning dominates the runtime on small tables, so this is much faster than running
    serially. Each exception is stored in its future and re-raised by the corresponding test.
    """
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(job, name) for name in names}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Map each file under ``directory``, recursively, to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-9)
    return actual == expected
