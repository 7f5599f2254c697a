"""Tests against hand-calculated expected results for the tiny bank dataset."""

from __future__ import annotations

import datetime

import pytest

from tallyhouse.features import queries as features
from tallyhouse.reports import pivots
from tallyhouse.reports.queries import pivot_trans_by_district
from tallyhouse.sinks.versions import read_table
from tallyhouse.warehouse.star import open_star
from tests.banks import TINY_BANK, write_bank_parquet
from tests.support import collect_sorted_rows


def test_date_dimension_ignores_card_issue_dates(spark, tiny):
    dates = sorted(
        row.date_full for row in open_star(spark, tiny).dimension("date").collect()
    )
    assert (len(dates), dates[0], dates[-1]) == (
        456,
        datetime.date(1997, 1, 1),
        datetime.date(1998, 4, 1),
    )


def test_fact_table_excludes_transactions_without_account_or_holder(spark, tiny):
    facts_df = (
        open_star(spark, tiny).fact("trans").select("trans_id", "client_id", "card_id")
    )
    assert collect_sorted_rows(facts_df) == [
        (1, 100, 7),
        (2, 100, 7),
        (3, 200, None),
        (6, 100, 7),
    ]


def test_yearly_pivots_match_expected_values(spark, tiny):
    assert [
        pivot.wide(open_star(spark, tiny)).collect() for pivot in pivots.YEARLY_PIVOTS
    ] == [
        [("Ash", 100, 50), ("Birch", 0, 70)],
        [("gold", 100, 50)],
        [("Ash", 1200, 0), ("Birch", 0, 4800)],
        [("North", 12, 24)],
    ]


def test_pivot_is_written_in_wide_format(spark, tiny, tmp_path):
    pivot_trans_by_district(spark, tiny, str(tmp_path))
    pivot_df = read_table(spark, str(tmp_path))
    assert pivot_df.columns == ["region", "1997", "1998"]
    assert pivot_df.collect() == [("Ash", 100, 50), ("Birch", 0, 70)]


def test_two_card_join_fanout_doubles_fact_rows_and_quadruples_card_pivot(
    spark, tmp_path
):
    star = open_star(
        spark,
        write_bank_parquet(
            tmp_path, TINY_BANK | {"card": [(7, 1, "gold"), (9, 1, "gold")]}
        ),
    )
    assert star.fact("trans").filter("trans_id = 1").count() == 2
    assert pivots.TRANS_BY_CARD.wide(star).collect() == [("gold", 400, 200)]


def test_client_features_count_undated_transactions_and_set_only_age_for_secondary_holders(
    spark, tiny
):
    assert collect_sorted_rows(features.client_features(spark, tiny)) == [
        (100, 55, 3, 60, 120, 1, 1200, 1),
        (101, 50, 0, 0, 0, 0, 0, 0),
        (200, 5, 1, 70, 70, 1, 4800, 0),
    ]


def test_client_without_loan_gets_same_label_as_repaid_loan(spark, tiny):
    labels_df = features.reliability_features(spark, tiny).select(
        "client_id", "loan_status"
    )
    assert collect_sorted_rows(labels_df) == [(100, 0), (101, 0), (200, 3)]


@pytest.mark.parametrize(
    ("lower", "higher"), [(1, 2), (-1, 0), (2**52 - 1, 2**52), (-(2**63), 2**63 - 1)]
)
def test_first_and_last_account_per_year_are_ordered_by_date_then_trans_id(
    spark, tmp_path, lower, higher
):
    single_client_tables = {
        "disp": [(1, 100, 10), (2, 100, 20)],
        "trans": [
            (lower, 20, 970505),
            (higher, 10, 970505),
            (2**62, 10, 980101),
            (-7, 20, 981231),
        ],
    }
    activity_df = features.client_year_activity(
        spark, write_bank_parquet(tmp_path, TINY_BANK | single_client_tables)
    )
    assert collect_sorted_rows(activity_df.select("year", "region", "frequency")) == [
        (1997, "Birch", "M"),
        (1998, "Ash", "W"),
    ]


def test_forecast_features_copy_test_year_into_future_split(spark, tiny):
    assert collect_sorted_rows(features.forecast_features(spark, tiny)) == [
        (100, 1997, "train", 1, 100, 55, 0, 0, 100),
        (100, 1998, "test", 1, 150, 55, 0, 0, 50),
        (100, 1999, "future", 1, 150, 55, 0, 0, 50),
        (200, 1998, "test", 1, 70, 5, 1, 1, 70),
        (200, 1999, "future", 1, 70, 5, 1, 1, 70),
    ]
