"""Test that stored tables tolerate interrupted and repeated writes without losing any files."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import MissingTableError
from tallyhouse.operators import skew
from tallyhouse.operators.skew import (
    BROADCAST_BYTES_SETTING,
    BROADCAST_ROWS_SETTING,
    LookupTable,
)
from tallyhouse.runtime import (
    materialize,
    new_scratch_folder,
    get_shared_folder,
    small_table,
)
from tallyhouse.sinks.batches import AppendOnlyTable, RunningTotals
from tallyhouse.sinks.keyed import MergeOnReadTable
from tallyhouse.sinks.records import publish_records
from tallyhouse.sinks.screening import publish_validation_result, read_validation_result
from tallyhouse.sinks.versions import (
    get_current_version,
    publish,
    read_table,
    list_stored_tables,
)
from tests.support import (
    force_large_table_plans,
    get_file_mtimes,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    stop,
)


def test_table_can_be_replaced_by_query_on_itself(spark, tmp_path):
    table_dir = f"{tmp_path}/odd [name] *"
    original_df = publish(spark.range(3), table_dir)
    mtimes_before = get_file_mtimes(tmp_path)
    publish(original_df.selectExpr("id + 10 AS id"), table_dir)
    assert collect_sorted_rows(read_table(spark, table_dir)) == [(10,), (11,), (12,)]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("stop"))
    )
    publish(spark.range(1), f"{tmp_path}/kept")
    for name in ("kept", "new"):
        with pytest.raises(Exception, match="stop"):
            publish(failing_df.toDF("id"), f"{tmp_path}/{name}")
    assert list(list_stored_tables(spark, str(tmp_path))) == ["kept"]
    assert collect_sorted_rows(read_table(spark, f"{tmp_path}/kept")) == [(0,)]
    with pytest.raises(MissingTableError):
        read_table(spark, f"{tmp_path}/new")
    assert publish(spark.range(2), f"{tmp_path}/kept").count() == 2


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    publish(small_table(spark, [], "a string, part int"), str(tmp_path), ["part"])
    assert read_table(spark, str(tmp_path)).dtypes == [("a", "string"), ("part", "int")]


@pytest.mark.parametrize("max_amendments", [2, 16])
def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path, max_amendments):
    schema = StructType.fromDDL("value string, key int")
    table = MergeOnReadTable(
        spark, str(tmp_path), "key", schema, max_amendments=max_amendments
    )
    initial_rows = [("a", 1), ("a", 1), ("b", 2), ("b", 2)]
    batches = [initial_rows, [("c", 2), ("d", 3)], [("e", 3), ("f", 3)], [], [("g", 4)]]
    for batch in batches:
        table.upsert(small_table(spark, batch, schema))
    assert collect_sorted_rows(table.read()) == [
        ("a", 1),
        ("a", 1),
        ("c", 2),
        ("e", 3),
        ("f", 3),
        ("g", 4),
    ]


def test_read_avoids_shuffle_regardless_of_upsert_size(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), "id", StructType.fromDDL("id bigint, value int")
    )
    table.replace(spark.range(1000).withColumn("value", F.lit(0)))
    with force_large_table_plans(spark), settings(
        spark, {BROADCAST_BYTES_SETTING: 800}
    ):
        for upsert_count, expected_version in ((90, "v000001"), (500, "v000002")):
            table.upsert(spark.range(upsert_count).withColumn("value", F.lit(1)))
            assert get_current_version(spark, str(tmp_path)).endswith(expected_version)
            assert "hashpartitioning" not in get_physical_plan(table.read())
            assert collect_sorted_rows(table.read()) == [
                (key, int(key < upsert_count)) for key in range(1000)
            ]


def test_lookup_reads_only_matching_key_ranges(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), "id", StructType.fromDDL("id bigint"), looked_up=True
    )
    with force_large_table_plans(spark, tasks=4):
        table.replace(spark.range(40_000).repartition(4))
    # Corrupt the data in the middle files so that only their Parquet footers are readable.
    for part_file in sorted(tmp_path.glob("v*/part-*"))[1:3]:
        part_file.with_name(f".{part_file.name}.crc").write_bytes(b"")
        part_file.write_bytes(b"PAR1" + bytes(1000) + part_file.read_bytes()[1004:])
    keys = LookupTable(
        small_table(spark, [(5,), (39_999,), (40_000,)], "id bigint"), ["id"]
    )
    assert collect_sorted_rows(table.look_up(keys)) == [(5, 1), (39_999, 1)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        collect_sorted_rows(table.read())


def test_lookup_batches_keys_that_exceed_broadcast_limit(spark, tmp_path, monkeypatch):
    table = MergeOnReadTable(
        spark, str(tmp_path), "id", StructType.fromDDL("id bigint"), looked_up=True
    )
    table.replace(spark.range(5000))
    monkeypatch.setattr(skew, "join_salted", stop)
    with force_large_table_plans(spark), settings(
        spark, {BROADCAST_BYTES_SETTING: 8000}
    ):
        matched_df = table.look_up(LookupTable(spark.range(0, 6000, 4), ["id"]))
        assert collect_sorted_rows(matched_df) == [
            (key, 1) for key in range(0, 5000, 4)
        ]


def test_upsert_compacts_when_keys_exceed_broadcast_row_limit(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), "id", StructType.fromDDL("id bigint")
    )
    table.replace(spark.range(100))
    with settings(spark, {BROADCAST_ROWS_SETTING: 20}):
        table.upsert(spark.range(90, 120))
    assert "Join" not in get_physical_plan(table.read())
    assert collect_sorted_rows(table.read()) == [(key,) for key in range(120)]


def test_append_is_idempotent_after_compaction(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), "id", StructType.fromDDL("id bigint")
    )
    table.replace(spark.range(1))
    table.append(0, spark.range(1, 2))
    table.compact()
    for batch_id in (0, 1, 1):
        table.append(batch_id, spark.range(batch_id + 1, batch_id + 2))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
    assert "Join" not in get_physical_plan(table.read())


def test_batch_writes_are_idempotent(spark, tmp_path):
    schema = "key string, n bigint"
    totals = RunningTotals(spark, f"{tmp_path}/totals", ["key"], schema)
    log = AppendOnlyTable(spark, f"{tmp_path}/log", StructType.fromDDL(schema))
    assert collect_sorted_rows(totals.read()) == collect_sorted_rows(log.read()) == []
    for batch_id in (9, 9, 10, 9):
        totals.add(batch_id, small_table(spark, [("a", batch_id)], schema))
        log.append(batch_id, small_table(spark, [("a", batch_id)], schema))
    assert collect_sorted_rows(totals.read()) == [("a", 19)]
    assert collect_sorted_rows(log.read()) == [("a", 9), ("a", 10)]


def test_validated_rows_are_either_accepted_or_quarantined(spark, tmp_path):
    publish_validation_result(
        small_table(spark, [(1, None), (2, "bad")], "id int, reason string"),
        str(tmp_path),
    )
    accepted_df, quarantined_df = read_validation_result(spark, str(tmp_path))
    assert (collect_sorted_rows(accepted_df), collect_sorted_rows(quarantined_df)) == (
        [(1,)],
        [(2, "bad")],
    )


def test_json_records_preserve_order_nulls_and_special_characters(spark, tmp_path):
    rows = [("", 1.5), (' É"; ', None)]
    report_df = small_table(spark, rows[::-1], "label string, `1997` double").sort(
        "label"
    )
    stored_df = publish_records(report_df, str(tmp_path))
    part_files = sorted(
        Path(get_current_version(spark, str(tmp_path)).removeprefix("file:")).glob(
            "part-*"
        )
    )
    records = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert records == [{"label": label, "1997": value} for label, value in rows]
    assert collect_sorted_rows(stored_df) == rows


def test_scratch_folders_are_unique_and_under_session_checkpoint_dir(spark, tmp_path):
    get_shared_folder(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": tmp_path}):
            assert new_scratch_folder(spark, "x").startswith(f"{tmp_path}/")
            assert new_scratch_folder(spark, "x") != new_scratch_folder(spark, "x")


def test_materialize_checkpoints_to_shared_storage(spark):
    get_shared_folder(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    checkpoints_before = set(Path(checkpoint_dir).iterdir())
    df = materialize(spark.range(5))
    assert len(set(Path(checkpoint_dir).iterdir()) - checkpoints_before) == 1
    assert df.count() == 5


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
