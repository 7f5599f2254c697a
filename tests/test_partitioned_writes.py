"""Test that partitioned writes use concurrent file writers, so tasks need not buffer their rows."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tallyhouse.runtime import default_setting
from tallyhouse.sinks.versions import MAX_FILE_WRITERS_SETTING, publish
from tests.support import collect_sorted_rows, settings


@pytest.fixture
def open_files(spark, monkeypatch) -> list[int]:
    """Record the per-task open file limit of each partitioned write; 0 makes a task sort all its rows."""
    writer_class = type(spark.range(0).write)
    limits = []
    original_save = writer_class.save

    def record_limit_and_save(self, *args, **kwargs) -> None:
        if kwargs.get("partitionBy"):
            limits.append(int(spark.conf.get(MAX_FILE_WRITERS_SETTING)))
        original_save(self, *args, **kwargs)

    monkeypatch.setattr(writer_class, "save", record_limit_and_save)
    return limits


def test_partitioned_write_uses_concurrent_writers_and_restores_session_config(
    spark, tmp_path, open_files
):
    df = spark.range(1000).selectExpr("id", "nullif(id % 50, 0) AS part").coalesce(1)
    assert collect_sorted_rows(
        publish(df, str(tmp_path), ["part"])
    ) == collect_sorted_rows(df)
    assert min(open_files) > 1
    assert spark.conf.get(MAX_FILE_WRITERS_SETTING, None) is None


def test_partitioned_write_respects_session_writer_limit(spark, tmp_path, open_files):
    with settings(spark, {MAX_FILE_WRITERS_SETTING: 2}):
        publish(
            spark.range(9).selectExpr("id", "id % 3 AS part"), str(tmp_path), ["part"]
        )
        assert open_files == [2] and spark.conf.get(MAX_FILE_WRITERS_SETTING) == "2"


def test_writer_limit_stays_set_until_last_write_ends_even_if_one_fails(
    spark, tmp_path
):
    with default_setting(spark, MAX_FILE_WRITERS_SETTING, "32"):
        with pytest.raises(PySparkException):
            publish(spark.range(9), str(tmp_path), ["absent"])
        assert spark.conf.get(MAX_FILE_WRITERS_SETTING) == "32"
    assert spark.conf.get(MAX_FILE_WRITERS_SETTING, None) is None
