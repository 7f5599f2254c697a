"""Tests that each streaming job matches its batch result after a restart and micro-batch replay."""

from __future__ import annotations

import re
from collections import Counter
from contextlib import nullcontext
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tallyhouse.definitions import inline_dependencies, get_sql_definition
from tallyhouse.features.loans import loan_table
from tallyhouse.mining.linear import LinearClassifier
from tallyhouse.mining.scoring import score_loans, train_status_model
from tallyhouse.operators.skew import BROADCAST_ROWS_SETTING
from tallyhouse.reports.pivots import TRANS_BY_DISTRICT
from tallyhouse.runtime import small_table
from tallyhouse.session import STATE_STORE_SETTING
from tallyhouse.sinks.seen import SeenIdStore
from tallyhouse.streaming import transactions
from tallyhouse.streaming.changes import DailyChangeCountsJob, TransactionCdcJob
from tallyhouse.streaming.job import StreamJob, read_file_stream
from tallyhouse.streaming.loans import LoanScoringJob
from tallyhouse.streaming.transactions import (
    ClientActivity,
    FactLoad,
    LiveDistrictTotals,
)
from tallyhouse.warehouse.star import open_star
from tallyhouse.warehouse.stored import StoredStar
from tests.banks import generate_dirty_bank, write_delimited, write_table
from tests.support import (
    force_large_table_plans,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    stop,
)

BANK = generate_dirty_bank()


@dataclass
class StreamRestartHarness:
    """Run a job on three input files, forcing a failure and restart after it writes the second micro-batch."""

    inbox: Path
    output: str

    def through(
        self, job: StreamJob, rows: list[tuple], file_format: str = "parquet"
    ) -> DataFrame:
        write_file = write_delimited if file_format == "csv" else write_table
        stream_df = read_file_stream(
            job.spark, str(self.inbox), job.input_schema, file_format, files_per_batch=1
        )
        original_store = job.store

        def store_then_fail(batch_df: DataFrame, batch_id: int) -> None:
            original_store(batch_df, batch_id)
            if batch_id == 1:
                stop()

        job.store = store_then_fail
        for file_index in (0, 1):
            write_file(
                self.inbox / f"{file_index}.{file_format}",
                job.input_schema,
                rows[file_index::3],
            )
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job.catch_up(stream_df)

        job.store = original_store
        write_file(self.inbox / f"2.{file_format}", job.input_schema, rows[2::3])
        job.catch_up(stream_df)
        return job.read()


@pytest.fixture
def feed(tmp_path) -> StreamRestartHarness:
    (tmp_path / "inbox").mkdir()
    return StreamRestartHarness(tmp_path / "inbox", f"{tmp_path}/output")


@pytest.fixture
def star(spark, messy):
    return open_star(spark, messy)


def test_results_are_empty_before_first_input_file(spark, star, feed):
    jobs = [
        job_class(star, feed.output)
        for job_class in (FactLoad, LiveDistrictTotals, ClientActivity)
    ]
    assert all(
        job.read().isEmpty()
        for job in [*jobs, DailyChangeCountsJob(spark, feed.output)]
    )


def test_transactions_are_loaded_exactly_once(spark, messy, star, feed):
    with force_large_table_plans(spark):
        facts_df = feed.through(FactLoad(star, feed.output), BANK["trans"], "csv")
    assert_matches_sql(
        facts_df, f"SELECT DISTINCT * FROM ({get_sql_definition('fact_trans')})", messy
    )
    warehouse = StoredStar(spark, feed.output)
    deduplicated_star = star.with_source("trans", star.bank["trans"].distinct())
    assert collect_sorted_rows(
        TRANS_BY_DISTRICT.wide(warehouse)
    ) == collect_sorted_rows(TRANS_BY_DISTRICT.wide(deduplicated_star))
    assert_matches_sql(
        warehouse.dimension("date"), get_sql_definition("dim_date"), messy
    )


def test_transactions_are_deduplicated_without_state_store(spark, messy, star, feed):
    job = FactLoad(star, feed.output)
    for file_index in (0, 1):
        write_table(
            feed.inbox / f"{file_index}.parquet", job.input_schema, BANK["trans"]
        )
    query = job.start(
        read_file_stream(spark, str(feed.inbox), job.input_schema, files_per_batch=1),
        availableNow=True,
    )
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    assert_matches_sql(
        job.read(),
        f"SELECT DISTINCT * FROM ({get_sql_definition('fact_trans')})",
        messy,
    )


def postings(*rows: tuple) -> list[tuple]:
    """Build transaction rows from (trans_id, account_id, date) tuples, with all other columns null."""
    return [(*row, *[None] * 7) for row in rows]


def test_micro_batch_is_scanned_at_most_six_times(spark, tiny, tmp_path, monkeypatch):
    job = FactLoad(open_star(spark, tiny), str(tmp_path))
    scan_count = spark.sparkContext.accumulator(0)
    job.warehouse.write(open_star(spark, tiny))
    # Disable caching so that every scan increments the accumulator.
    monkeypatch.setattr(transactions, "cached", nullcontext)
    for batch_id, max_scans in enumerate([5, 6]):
        rows = postings(
            (100, 10, 990101), *[(101 + batch_id, 10, 990102 + batch_id)] * 2
        )
        instrumented_rdd = spark.sparkContext.parallelize(rows, 1).mapPartitions(
            lambda partition: scan_count.add(1) or partition
        )
        scan_count.value = 0
        job.store(spark.createDataFrame(instrumented_rdd, job.input_schema), batch_id)
        assert scan_count.value <= max_scans


def test_date_dimension_covers_new_transactions_and_ignores_duplicates(
    spark, empty, tmp_path
):
    job = FactLoad(open_star(spark, empty), str(tmp_path))
    job.warehouse.write(open_star(spark, empty))
    batches = [
        ([], []),
        (
            [(1, None, 970102), (None, 5, 970103), (2, 5, 970231), (3, 5, None)],
            [970102, 970103],
        ),
        (
            [(1, 5, 980101), (None, 5, 960101), *[(4, 5, 970101)] * 2],
            [970101, 970102, 970103],
        ),
    ]
    for batch_id, (rows, expected_dates) in enumerate(batches):
        job.store(small_table(spark, postings(*rows), job.input_schema), batch_id)
        assert collect_sorted_rows(job.warehouse.dimension("date").select("date")) == [
            (date,) for date in expected_dates
        ]
    assert job.read().isEmpty()


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_seen_id_store_deduplicates_and_is_idempotent_on_replay(
    spark, tmp_path, broadcast_rows
):
    id_store = SeenIdStore(spark, str(tmp_path), FactLoad.input_schema["trans_id"])
    batches = [
        (8, [1, 1, 5, 5, 9], [1, 5, 9]),
        (9, [], []),
        (10, [1, 2, 2, 9, None, None], [2, None]),
        (10, [1, 2, 2, 9, None, None], [2, None]),
        (11, [3, 5, 5, None], [3]),
    ]
    with settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        for batch_id, ids, expected_ids in batches:
            new_rows_df = id_store.admit(
                batch_id,
                small_table(spark, enumerate(ids), "place int, trans_id bigint"),
            )
            assert [
                trans_id for _, trans_id in collect_sorted_rows(new_rows_df)
            ] == expected_ids


def test_deduplication_defaults_to_rocksdb_state_and_avoids_python_udfs(spark, feed):
    job = DailyChangeCountsJob(spark, feed.output)
    write_table(feed.inbox / "0.parquet", job.input_schema, BANK["trans_changes"])
    spark.conf.unset(STATE_STORE_SETTING)
    stream_df = read_file_stream(spark, str(feed.inbox), job.input_schema)
    query = job.start(stream_df, availableNow=True)
    query.awaitTermination()
    state_operators = query.lastProgress.stateOperators
    assert state_operators and all(
        "rocksdbPutCount" in operator.customMetrics for operator in state_operators
    )
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(job.prepare(stream_df))
    )


def test_district_totals_match_batch_result(messy, star, feed):
    expected_sql = """-- uses: dated_trans, dim_district
        SELECT region, year, count(*) AS trans_count, CAST(coalesce(sum(money), 0) AS DOUBLE) AS amount
        FROM dated_trans JOIN dim_district USING (district_id) WHERE region IS NOT NULL GROUP BY ALL"""
    totals_df = feed.through(LiveDistrictTotals(star, feed.output), BANK["trans"])
    assert_matches_sql(totals_df, inline_dependencies(expected_sql), messy)


def test_late_transaction_is_counted_without_overwriting_newer_balance(
    messy, star, feed
):
    expected_sql = """-- uses: client_trans_stats, dated_trans
        SELECT * FROM client_trans_stats LEFT JOIN (
          SELECT client_id, max(date_full) AS last_date,
                 last(balance ORDER BY date_full, trans_id) AS last_balance
          FROM dated_trans WHERE balance IS NOT NULL GROUP BY client_id) USING (client_id)"""
    activity_df = feed.through(ClientActivity(star, feed.output), BANK["trans"])
    assert_matches_sql(activity_df, inline_dependencies(expected_sql), messy)


def test_late_cdc_event_does_not_overwrite_newer_rows_or_undo_deletes(
    messy, star, feed
):
    cdc_job = TransactionCdcJob(star.bank["trans"], feed.output)
    replica_df = feed.through(cdc_job, BANK["trans_changes"])
    assert_matches_sql(
        replica_df,
        f"SELECT DISTINCT * FROM ({get_sql_definition('corrected_postings')})",
        messy,
    )
    invalid_rows = [
        row
        for row in BANK["trans_changes"]
        if row[2] not in ("I", "U", "D") or None in (row[1], row[3])
    ]
    assert Counter(
        collect_sorted_rows(cdc_job.quarantine.read().drop("reason"))
    ) == Counter(invalid_rows)


def test_daily_change_counts_match_batch_result(spark, messy, feed):
    expected_sql = """-- uses: valid_days
        SELECT CAST(changed_at AS DATE) AS change_day, count(*) FILTER (op = 'I') AS inserts,
               count(*) FILTER (op = 'U') AS updates, count(*) FILTER (op = 'D') AS deletes,
               count(*) - inserts - updates - deletes AS other_ops,
               count(*) FILTER (op = 'I' AND date_full < CAST(changed_at AS DATE)) AS backdated
        FROM (SELECT DISTINCT * FROM trans_changes WHERE changed_at IS NOT NULL)
        LEFT JOIN valid_days USING (date) GROUP BY change_day"""
    daily_counts_df = feed.through(
        DailyChangeCountsJob(spark, feed.output), BANK["trans_changes"]
    )
    assert_matches_sql(daily_counts_df, inline_dependencies(expected_sql), messy)


def test_streaming_scores_match_batch_scores(spark, star, feed):
    model_path = f"{feed.output}/model"
    loans_df = loan_table(star)
    assert train_status_model(loans_df, model_path)
    scores_df = feed.through(
        LoanScoringJob(star, model_path, feed.output), BANK["loan"]
    )
    expected = collect_sorted_rows(
        score_loans(LinearClassifier.load(spark, model_path), loans_df)
    )
    assert len(expected) > 50
    assert_same_rows(collect_sorted_rows(scores_df), expected)
