"""Test large-table query plans for column pruning, few transaction shuffles and no Python UDFs."""

from __future__ import annotations

import re

import pytest

from tallyhouse.cli import get_named_queries
from tallyhouse.reports.slicing import CubeView
from tallyhouse.sources.ingest import TransactionFiles
from tallyhouse.warehouse.star import open_star
from tests.support import force_large_table_plans, get_physical_plan, settings

# Transaction columns that each query needs to read.
TRANSACTION_COLUMNS = {
    "dim_date": "date",
    "source_orphan_audit": "account_id",
    "trans_count_by_region": "account_id",
    "client_card_pairs": "account_id",
    "pivot_trans_by_month": "account_id date amount",
    "trans_hierarchy_rollup": "account_id date amount",
    "top_clients_by_district": "account_id date amount",
    "pivot_trans_as_of_district": "account_id date amount",
    "volume_baseline_r2": "trans_id account_id date amount",
    "client_features": "account_id amount balance",
    "approx_frequent_counterparties": "bank account",
    "approx_amount_quantiles": "trans_id account_id date amount",
    "star_join_card": "trans_id account_id date amount",
    "trans_enriched": "trans_id account_id date amount balance",
    "account_month_end_balance": "trans_id account_id date balance",
}


def find_transaction_scans(plan: str) -> list[str]:
    return [node for node in plan.split("\n\n") if "bank_trans.parquet" in node]


@pytest.mark.parametrize("name", TRANSACTION_COLUMNS)
def test_transactions_are_scanned_once_with_column_pruning(spark, messy, name):
    with force_large_table_plans(spark):
        plan = get_physical_plan(get_named_queries()[name](spark, messy))
    [scan] = find_transaction_scans(plan)
    assert (
        re.findall(r"(\w+):", scan.split("ReadSchema:")[1])
        == TRANSACTION_COLUMNS[name].split()
    )
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", plan)


def test_year_filter_is_pushed_down_to_scan(spark, messy):
    [scan] = find_transaction_scans(
        get_physical_plan(
            CubeView("trans").slice(year=1997).table(open_star(spark, messy))
        )
    )
    assert "GreaterThanOrEqual(date,970000), LessThan(date,980000)" in scan


def test_top_clients_applies_partial_limit_before_shuffle(spark, messy):
    assert "row_number(), 10, Partial" in get_physical_plan(
        get_named_queries()["top_clients_by_district"](spark, messy)
    )


def test_transactions_are_not_shuffled_when_accounts_can_be_broadcast(spark, messy):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for name in ("trans_enriched", "star_join_district", "fact_trans_preview"):
            assert "hashpartitioning" not in get_physical_plan(
                get_named_queries()[name](spark, messy)
            )


def test_bad_line_detection_splits_each_line_once(spark, tmp_path):
    (tmp_path / "trans.csv").write_text("trans_id\n1\n")
    assert (
        get_physical_plan(TransactionFiles(spark, str(tmp_path)).bad_lines()).count(
            "regexp_extract_all"
        )
        == 1
    )
