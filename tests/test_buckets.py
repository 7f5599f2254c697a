"""Tests that a table bucketed by key handles large upserts without being shuffled or rewritten."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.copies import deduplicate_into_buckets
from tallyhouse.operators.skew import (
    BROADCAST_ROWS_SETTING,
    SKEWED_KEY_ROWS_SETTING,
    TASK_ROWS_SETTING,
)
from tallyhouse.runtime import small_table
from tallyhouse.sinks.keyed import MergeOnReadTable
from tallyhouse.sinks.versions import get_current_version
from tallyhouse.sources.schemas import TRANS, TRANS_CHANGES
from tallyhouse.streaming.changes import TransactionCdcJob
from tallyhouse.streaming.job import read_file_stream
from tests.banks import write_table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

SCHEMA = StructType().add("id", "long").add("value", "integer")


def make_constant_df(spark, num_keys: int, value: int) -> DataFrame:
    return spark.range(num_keys).withColumn("value", F.lit(value))


def posting(trans_id: int | None, amount: float | None = 1.0) -> tuple:
    return trans_id, 10, 970101, None, "", amount, None, " ", None, None


@pytest.mark.parametrize("initial", [range(40), []], ids=["filled", "empty"])
def test_cdc_base_table_is_written_once_when_changes_exceed_broadcast_threshold(
    spark, tmp_path, initial
):
    edge_case_rows = (
        [posting(None), posting(None, None), posting(99), posting(99, 2.0)]
        if initial
        else []
    )
    cdc_job = TransactionCdcJob(
        small_table(spark, [*map(posting, initial), *edge_case_rows] * 2, TRANS),
        f"{tmp_path}/out",
    )
    changed_at = datetime.datetime(1999, 1, 1)
    (tmp_path / "inbox").mkdir()
    for batch_id, (op, ids) in enumerate([("U", range(20)), ("D", range(10, 30))]):
        changes = [
            (100 * batch_id + key, changed_at, op, *posting(key, 5.0)) for key in ids
        ]
        write_table(tmp_path / "inbox" / f"{batch_id}.parquet", TRANS_CHANGES, changes)

    with settings(
        spark, {BROADCAST_ROWS_SETTING: 10, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        cdc_job.catch_up(
            read_file_stream(
                spark, f"{tmp_path}/inbox", TRANS_CHANGES, files_per_batch=1
            )
        )
        replica_df = cdc_job.read()
        plan = get_physical_plan(replica_df)
    assert len(list(tmp_path.glob("out/transactions/v*"))) == 1
    assert (
        "Bucketed: true" in plan
        and "Broadcast" not in plan
        and "SortMergeJoin" not in plan
    )
    unchanged_rows = [
        (*row, None) for row in [*map(posting, initial[30:]), *edge_case_rows]
    ]
    assert_same_rows(
        collect_sorted_rows(replica_df),
        [*((*posting(key, 5.0), key) for key in range(10)), *unchanged_rows],
    )


@pytest.mark.parametrize("broadcast_rows", [20, 1000])
def test_compaction_preserves_bucketing(spark, tmp_path, broadcast_rows):
    location = f"{tmp_path}/it's odd [name] * %20"
    table = MergeOnReadTable(spark, location, "id", SCHEMA)
    table.replace(make_constant_df(spark, 200, 0), buckets=5)
    with settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        for num_keys, value in ((50, 1), (30, 2)):
            table.upsert(make_constant_df(spark, num_keys, value))
        df = table.read()
        assert get_physical_plan(df.repartition(5, "id")).count(
            "hashpartitioning"
        ) == get_physical_plan(df).count("hashpartitioning")
        table.compact()
        assert get_current_version(spark, location).endswith("v000002-5-buckets")
        table.upsert(make_constant_df(spark, 25, 3))
        assert collect_sorted_rows(table.read()) == [
            (key, (key < 50) + (key < 30) + (key < 25)) for key in range(200)
        ]
    assert not spark.catalog.listTables(pattern="tallyhouse*")


def test_bucket_count_increases_as_table_grows(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), "id", SCHEMA)
    table.replace(make_constant_df(spark, 0, 0), buckets=5)
    with settings(spark, {BROADCAST_ROWS_SETTING: 20, TASK_ROWS_SETTING: 10}):
        table.upsert(make_constant_df(spark, 120, 0))
        table.upsert(make_constant_df(spark, 60, 1))
        assert get_current_version(spark, str(tmp_path)).endswith("v000002-12-buckets")
        assert collect_sorted_rows(table.read()) == [
            (key, int(key < 60)) for key in range(120)
        ]


def test_deduplicate_into_buckets_shuffles_once_and_scales_buckets_with_row_count(
    spark,
):
    with settings(spark, {SKEWED_KEY_ROWS_SETTING: 50, TASK_ROWS_SETTING: 100}):
        deduped_df, num_buckets = deduplicate_into_buckets(
            spark.range(2000).selectExpr("id % 1000 AS id", "0 AS value"), "id"
        )
    assert num_buckets == 40
    assert (
        get_physical_plan(deduped_df.repartition(num_buckets, "id")).count(
            "hashpartitioning"
        )
        == 1
    )
    assert collect_sorted_rows(deduped_df) == [(key, 0) for key in range(1000)]


def test_skewed_key_is_deduplicated_before_bucketing(spark):
    with settings(spark, {SKEWED_KEY_ROWS_SETTING: 50}):
        deduped_df, _ = deduplicate_into_buckets(
            spark.range(1000).selectExpr("least(id, 9) AS id", "0 AS value"), "id"
        )
    assert "_heavy_hash" in get_physical_plan(deduped_df)
    assert collect_sorted_rows(deduped_df) == [(key, 0) for key in range(10)]
