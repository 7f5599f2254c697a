"""Test reports without a fixed SQL definition: ad hoc cube views and approximate aggregates."""

from __future__ import annotations

import math

import pytest

from tallyhouse.definitions import inline_dependencies
from tallyhouse.quality.cleansing import cleanse_transactions
from tallyhouse.reports import estimates, queries
from tallyhouse.reports.slicing import CubeView
from tallyhouse.sources.bank import BankTables
from tallyhouse.warehouse.star import open_star
from tests.support import (
    force_large_table_plans,
    assert_same_rows,
    connect,
    collect_sorted_rows,
)

ENRICHED_FACTS_SQL = """
-- uses: fact_{fact}, valid_days, dim_district, client_age
WITH facts AS (
  SELECT f.*, d.year, d.quarter, d.month, d.day, g.region, g.district_name, a.frequency,
         opened.year AS opening_year, k.type AS card_type, c.age, c.age // 10 * 10 AS age_band
  FROM fact_{fact} f
  JOIN bank_account a ON a.account_id = f.account_id
  LEFT JOIN valid_days d ON d.date = f.date
  LEFT JOIN valid_days opened ON opened.date = a.date
  LEFT JOIN dim_district g ON g.district_id = f.district_id
  LEFT JOIN bank_card k ON k.card_id = f.card_id
  LEFT JOIN client_age c ON c.client_id = f.client_id
)
"""

VIEWS = [
    (CubeView("trans"), "SELECT count(*), sum(amount) FROM facts"),
    (CubeView("loan").slice(region="Nowhere"), "SELECT 0, 0"),
    (
        CubeView(
            "trans", ("card_type", "age_band", "frequency"), ("count", "avg_balance")
        ).slice(year=1997),
        """SELECT card_type, age_band, frequency, count(*), avg(balance) FROM facts
           WHERE year = 1997 GROUP BY ALL""",
    ),
    (
        CubeView("loan", ("status",), ("avg_duration", "amount")).dice(
            card_type=[None, "youth"], quarter=[1, 2]
        ),
        """SELECT status, avg(duration), coalesce(sum(amount), 0) FROM facts
           WHERE coalesce(card_type, 'youth') = 'youth' AND quarter <= 2 GROUP BY ALL""",
    ),
    (
        CubeView("trans", ("opening_year", "day"), ("count",))
        .drill_down("geography")
        .drill_down("geography")
        .drill_down("age")
        .roll_up("time"),
        "SELECT opening_year, district_name, region, age_band, count(*) FROM facts GROUP BY ALL",
    ),
]


def query_facts(input_dir: str, fact: str, select_sql: str) -> list[tuple]:
    with connect(input_dir) as connection:
        return connection.sql(
            inline_dependencies(ENRICHED_FACTS_SQL.format(fact=fact) + select_sql)
        ).fetchall()


@pytest.mark.parametrize(
    ("view", "select"), VIEWS, ids=["all", "nothing", "slice", "dice", "drill"]
)
def test_cube_view_matches_plain_star_join(spark, messy, view, select):
    assert_same_rows(
        collect_sorted_rows(view.table(open_star(spark, messy))),
        query_facts(messy, view.fact, select),
    )


def test_cube_view_can_be_pivoted(spark, tiny):
    wide_df = CubeView("trans", ("region",), ("amount",)).pivot(
        open_star(spark, tiny), "card_type"
    )
    assert wide_df.columns == ["region", "gold", "Undefined"]
    assert wide_df.collect() == [("Ash", 180, 0), ("Birch", 0, 70)]


def test_cube_view_rejects_invalid_attributes_measures_and_hierarchy_levels():
    with pytest.raises(ValueError, match="attribute status"):
        CubeView("trans").slice(status="A")
    with pytest.raises(ValueError, match="measure avg_balance"):
        CubeView("loan", measures=("avg_balance",))
    with pytest.raises(ValueError, match="finest"):
        CubeView("loan", ("age_band", "age")).drill_down("age")
    with pytest.raises(ValueError, match="not grouped"):
        CubeView("loan").roll_up("time")


def test_sample_requests_preserve_fact_count_on_drill_down(spark, messy, empty):
    cells = queries.cube_adhoc_slicing(spark, messy).collect()
    drill_down_count = sum(
        row.value
        for row in cells
        if row.request.startswith("drill") and row.measure == "count"
    )
    assert [(drill_down_count,)] == query_facts(
        messy, "trans", "SELECT count(*) FROM facts"
    )
    assert len({row.request for row in cells}) == 4
    assert queries.cube_adhoc_slicing(spark, empty).isEmpty()


@pytest.mark.parametrize("tables", ["generated", "messy", "empty"])
def test_approx_active_clients_is_within_five_percent(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    exact_rows = query_facts(
        input_dir,
        "trans",
        """SELECT district_name, year, count(*), count(DISTINCT client_id) FROM facts
           WHERE year IS NOT NULL AND client_id IS NOT NULL AND district_name IS NOT NULL
           GROUP BY CUBE (district_name, year) HAVING count(*) > 0""",
    )
    actual = {
        row[:3]: row[3]
        for row in collect_sorted_rows(queries.approx_active_clients(spark, input_dir))
    }
    assert actual == {row[:3]: pytest.approx(row[3], rel=0.05) for row in exact_rows}


@pytest.mark.parametrize("tables", ["generated", "messy", "empty"])
def test_approx_quantiles_are_observed_amounts_within_rank_error_bound(
    request, spark, tables
):
    input_dir = request.getfixturevalue(tables)
    exact_rows = query_facts(
        input_dir,
        "trans",
        """SELECT district_name, year, list(amount ORDER BY amount) FROM facts
           WHERE year IS NOT NULL AND amount IS NOT NULL AND district_name IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            queries.approx_amount_quantiles(spark, input_dir)
        )
    }
    assert len(actual) == len(exact_rows)
    for district, year, amounts in exact_rows:
        count, *quantiles = actual[district, year]
        assert count == len(amounts)
        for probability, quantile in zip(estimates.QUANTILES.values(), quantiles):
            min_rank = math.ceil((probability - 0.001) * count - 1)
            max_rank = math.floor((probability + 0.001) * count + 1)
            assert quantile in amounts[max(min_rank - 1, 0) : max_rank]


@pytest.mark.parametrize("order", ["id", "-id", "account"])
def test_frequent_counterparties_are_detected_regardless_of_input_order(spark, order):
    # Of 200,000 transfers, account -1 has a third, -2 exactly 0.2% and -3 just under 0.1%.
    transfers_df = spark.range(200_000).selectExpr(
        "id",
        "'A:B' AS bank",
        "case when id < 66000 then -1 when id < 66400 then -2 when id < 66599 then -3 else id end AS account",
    )
    with force_large_table_plans(spark):
        ordered_df = transfers_df.selectExpr("*", f"{order} AS place").orderBy("place")
        actual = collect_sorted_rows(estimates.frequent_counterparties(ordered_df))
    assert actual == [
        ("A:B", -2, pytest.approx(400, abs=200), 200_000),
        ("A:B", -1, pytest.approx(66_000, abs=200), 200_000),
    ]


def test_frequent_counterparties_is_empty_without_transfers(spark, tiny):
    assert queries.approx_frequent_counterparties(spark, tiny).isEmpty()


def test_cleansing_quarantine_lists_all_rejection_reasons(spark, tiny, tmp_path):
    bank = BankTables.from_parquet(spark, tiny)
    trans_df = bank["trans"].replace(9.0, None, "amount")
    valid_df, rejected_df = cleanse_transactions(
        trans_df.union(trans_df), bank["account"], str(tmp_path)
    )
    assert collect_sorted_rows(valid_df.select("trans_id")) == [(1,), (2,), (3,), (4,)]
    assert collect_sorted_rows(rejected_df.select("trans_id", "date", "reason")) == [
        (5, 980301, "unknown_account,missing_amount"),
        (6, 980230, "invalid_date"),
    ]
