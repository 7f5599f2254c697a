"""Tests that stored tables reach the same state regardless of update batching, retries or failures."""

from __future__ import annotations

import datetime
import re

import pytest

from tallyhouse.definitions import get_sql_definition
from tallyhouse.maintenance import backfill as backfill_module
from tallyhouse.maintenance.backfill import YearlyBackfill, yearly_totals
from tallyhouse.maintenance.merges import merge_trans_changes, upsert_accounts
from tallyhouse.maintenance.queries import pivot_incremental_refresh
from tallyhouse.maintenance.snapshots import diff_snapshots
from tallyhouse.maintenance.totals import CdcDistrictYearTotals
from tallyhouse.operators.skew import TASK_ROWS_SETTING
from tallyhouse.runtime import small_table
from tallyhouse.sinks.batches import RunningTotals
from tallyhouse.sinks.keyed import MergeOnReadTable
from tallyhouse.sinks.versions import read_table
from tallyhouse.warehouse.details import enriched_transactions
from tallyhouse.warehouse.star import open_star
from tallyhouse.warehouse.stored import StoredStar
from tests.banks import TINY_BANK, write_bank_parquet
from tests.support import (
    Stopped,
    force_large_table_plans,
    assert_matches_sql,
    get_file_mtimes,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    stop,
)


def test_merge_handles_out_of_order_batches_overlap_and_compaction(
    spark, messy, tmp_path
):
    star = open_star(spark, messy)
    warehouse = StoredStar(spark, str(tmp_path))
    warehouse.write_table("fact_trans", star.fact("trans"))
    initial_mtimes = get_file_mtimes(tmp_path)

    def merge_batch(condition: str) -> None:
        changes_df = star.bank["trans_changes"].filter(condition)
        merge_trans_changes(
            warehouse, star.accounts, changes_df, f"{tmp_path}/quarantine"
        )

    merge_batch("month(changed_at) = 3")
    warehouse.tracked_fact("trans").storage.compact()
    merge_batch("change_id < 200")
    merge_batch("true")
    assert_matches_sql(
        warehouse.fact("trans"), get_sql_definition("fact_trans_merge"), messy
    )
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    reasons_df = read_table(spark, f"{tmp_path}/quarantine").select("reason").distinct()
    assert collect_sorted_rows(reasons_df) == [
        ("missing_id",),
        ("missing_time",),
        ("unknown_op",),
    ]


def test_merge_after_account_district_change_does_not_duplicate_enriched_rows(
    spark, tiny, tmp_path
):
    warehouse = StoredStar(spark, f"{tmp_path}/warehouse")
    warehouse.write(open_star(spark, tiny))
    updated_tables = {
        "account": [(10, 3, "M", 970101)],
        "trans_changes": [(1, datetime.datetime(1999, 1, 1), "I", 7, 10, 990101)],
    }
    updated_star = open_star(
        spark, write_bank_parquet(tmp_path / "later", TINY_BANK | updated_tables)
    )
    merge_trans_changes(
        warehouse,
        updated_star.accounts,
        updated_star.bank["trans_changes"],
        f"{tmp_path}/quarantine",
    )
    enriched_df = enriched_transactions(warehouse).select("trans_id", "region")
    assert collect_sorted_rows(enriched_df) == [
        (1, "Ash"),
        (2, "Ash"),
        (3, "Birch"),
        (7, "Cedar"),
    ]


def test_upsert_is_idempotent_after_failure_or_success(
    spark, messy, tmp_path, monkeypatch
):
    bank = open_star(spark, messy).bank
    warehouse = StoredStar(spark, str(tmp_path))
    warehouse.write_table("dim_account", bank["account"])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(MergeOnReadTable, "upsert", stop)
        upsert_accounts(warehouse, bank["account_changes"], f"{tmp_path}/quarantine")
    assert collect_sorted_rows(warehouse.dimension("account")) == collect_sorted_rows(
        bank["account"]
    )
    for _ in range(2):
        upsert_accounts(warehouse, bank["account_changes"], f"{tmp_path}/quarantine")
        assert_matches_sql(
            warehouse.tracked_accounts().read(),
            get_sql_definition("dim_account_upsert"),
            messy,
        )


@pytest.mark.parametrize(
    "step",
    [(MergeOnReadTable, "upsert"), (RunningTotals, "add")],
    ids=["ledger", "totals"],
)
def test_totals_recover_from_failure_before_either_write(
    spark, messy, tmp_path, monkeypatch, step
):
    star = open_star(spark, messy)
    changes_df = star.bank["trans_changes"]
    totals = CdcDistrictYearTotals(star, str(tmp_path))
    totals.initialize()
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(*step, stop)
        totals.apply(changes_df.filter("change_id >= 150"))

    restarted_totals = CdcDistrictYearTotals(star, str(tmp_path))
    restarted_totals.apply(changes_df.filter("change_id < 150"))
    mtimes_before_replay = get_file_mtimes(tmp_path)
    restarted_totals.apply(changes_df)
    assert get_file_mtimes(tmp_path) == mtimes_before_replay
    assert_matches_sql(
        restarted_totals.read(), get_sql_definition("pivot_incremental_refresh"), messy
    )


def test_deleting_large_transaction_preserves_cent_precision(spark, tmp_path):
    changes = [
        (1, datetime.datetime(1999, 1, 1), "I", 2, 10, 970301, "", "", 1e15),
        (2, datetime.datetime(1999, 2, 1), "D", 2),
    ]
    tables = TINY_BANK | {
        "trans": [(1, 10, 970201, "", "", 100.07)],
        "trans_changes": changes,
    }
    assert collect_sorted_rows(
        pivot_incremental_refresh(spark, write_bank_parquet(tmp_path, tables))
    ) == [("Ash", 1997, 1, 100.07)]


def test_quarantine_accumulates_invalid_changes_without_duplicates(
    spark, messy, tmp_path
):
    bank = open_star(spark, messy).bank
    warehouse = StoredStar(spark, str(tmp_path))
    warehouse.write_table("dim_account", bank["account"])
    for condition in ("change_id < 150", "change_id > 100", "false"):
        upsert_accounts(
            warehouse,
            bank["account_changes"].filter(condition),
            f"{tmp_path}/quarantine",
        )
    invalid_df = (
        bank["account_changes"]
        .filter("account_id IS NULL OR changed_at IS NULL")
        .distinct()
    )
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/quarantine").drop("reason")
    ) == collect_sorted_rows(invalid_df)


def test_snapshot_diff_by_key_is_exact_and_null_safe(spark):
    schema = "id int, text string, amount double"
    old_rows = [
        (1, None, 1.0),
        (1, None, 1.0),
        (2, "a", 1.0),
        (3, None, 2.0),
        (4, "a", None),
    ]
    new_rows = [
        (1, None, 1.0),
        (2, "A", 1.0),
        (2, "A", 1.0),
        (3, "", None),
        (5, None, None),
    ]
    assert collect_sorted_rows(
        diff_snapshots(
            small_table(spark, old_rows, schema),
            small_table(spark, new_rows, schema),
            "id",
        )
    ) == [
        ("D", 4, None, None, None),
        ("I", 5, None, None, None),
        ("U", 2, "A", 1.0, "text"),
        ("U", 3, "", None, "text,amount"),
    ]


def test_backfill_resumes_without_rewriting_completed_years(
    spark, tiny, tmp_path, monkeypatch
):
    star = open_star(spark, tiny)
    assert YearlyBackfill(star, str(tmp_path)).resume(max_years=2) == [None, 1997]
    completed_mtimes = get_file_mtimes(tmp_path)

    backfill = YearlyBackfill(star, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        # Fail after the year's rows are written but before the year is marked complete.
        patch.setattr(backfill_module, "small_table", stop)
        backfill.resume()
    assert collect_sorted_rows(backfill.read().select("trans_id")) == [(1,), (6,)]

    assert backfill.resume() == [1998]
    assert backfill.resume() == []
    stored_df = backfill.read().select("trans_id", "fact_year")
    assert collect_sorted_rows(stored_df) == [
        (1, 1997),
        (2, 1998),
        (3, 1998),
        (6, None),
    ]
    assert completed_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_yearly_distinct_id_count_scales_partitions_with_row_count(spark):
    facts_df = spark.range(1000).selectExpr(
        "least(id, 599) AS trans_id", "nullif(id % 2, 0) AS fact_year"
    )
    facts_df = facts_df.selectExpr("*", "fact_year * 0.1D AS amount")
    with force_large_table_plans(spark), settings(spark, {TASK_ROWS_SETTING: 100}):
        totals_df = yearly_totals(facts_df)
        assert re.search(
            r"hashpartitioning\(trans_id#\d+L, 10\)", get_physical_plan(totals_df)
        )
        assert collect_sorted_rows(totals_df) == [
            (1, 500, 300, 50.0),
            (None, 500, 301, 0.0),
        ]


def test_reload_overwrites_only_target_year_even_when_empty(spark, tiny, tmp_path):
    star = open_star(spark, tiny)
    YearlyBackfill(star, str(tmp_path)).resume()
    remaining_df = star.bank["trans"].filter("trans_id = 2")
    backfill = YearlyBackfill(star.with_source("trans", remaining_df), str(tmp_path))
    backfill.load([1998])
    assert collect_sorted_rows(backfill.read().select("trans_id")) == [(1,), (2,), (6,)]
    backfill.load([None])
    assert collect_sorted_rows(backfill.read().select("trans_id")) == [(1,), (2,)]
