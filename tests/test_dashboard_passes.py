"""Tests that the dashboard shares fact table scans and matches the results of separate queries."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from tallyhouse.operators.ordering import preview
from tallyhouse.plans.dashboard import export_dashboard
from tallyhouse.reports.pivots import YEARLY_PIVOTS
from tallyhouse.warehouse.details import get_first_facts
from tallyhouse.warehouse.star import open_star
from tallyhouse.warehouse.stored import StoredStar
from tests.banks import TINY_BANK, write_bank_parquet, write_bank_csv
from tests.support import collect_sorted_rows

# Synthetic edge cases: duplicate and null IDs, dates in both centuries, and invalid dates.
EDGE_CASE_BANK = TINY_BANK | {
    "trans": [
        *TINY_BANK["trans"] * 2,
        (7, None, 229),
        (8, 10, 230, "", "", 1.0),
        (9, 10, None),
    ],
    "loan": [*TINY_BANK["loan"], (None, 10, 960101, 500, None)],
}


@pytest.mark.parametrize(
    "bank", [EDGE_CASE_BANK, dict.fromkeys(TINY_BANK, [])], ids=["odd", "empty"]
)
def test_shared_scans_match_separate_queries(spark, tmp_path, monkeypatch, bank):
    call_counts = Counter()
    original_subtotals = StoredStar.subtotals

    def subtotals_spy(star, fact, *args, **kwargs):
        call_counts[fact] += 1
        return original_subtotals(star, fact, *args, **kwargs)

    monkeypatch.setattr(StoredStar, "subtotals", subtotals_spy)
    export_dashboard(spark, write_bank_csv(tmp_path / "in", bank), str(tmp_path))
    assert call_counts["trans"] == 1

    warehouse = StoredStar(spark, f"{tmp_path}/warehouse")
    tables = warehouse.tables()
    records = [
        json.loads(line)
        for part_file in tmp_path.glob("overview/v*/part-*")
        for line in part_file.open()
    ]
    assert {record["table_name"]: record["row_count"] for record in records} == {
        name: df.count() for name, df in tables.items()
    }
    first_rows = {
        record["table_name"]: [*map(json.loads, record["first_rows"])]
        for record in records
    }
    expected = {
        f"fact_{fact}": get_first_facts(warehouse, fact) for fact in ("trans", "loan")
    }
    for name, preview_df in (
        expected | {"dim_card": preview(tables["dim_card"])}
    ).items():
        assert first_rows[name] == [row.asDict() for row in preview_df.collect()]
    for pivot in YEARLY_PIVOTS:
        assert collect_sorted_rows(tables[pivot.table_name]) == collect_sorted_rows(
            pivot.wide(warehouse)
        )
    source_star = open_star(spark, write_bank_parquet(tmp_path / "tables", bank))
    assert collect_sorted_rows(tables["dim_date"]) == collect_sorted_rows(
        source_star.dimension("date")
    )
