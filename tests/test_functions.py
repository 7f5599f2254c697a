"""Tests for the date key, age, code and money column functions."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.codes import (
    age_from_birth_number,
    loan_status_code,
    normalized_code,
    trimmed,
)
from tallyhouse.functions.dates import (
    FIRST_DAY,
    LAST_DAY,
    date_key,
    is_valid_key,
    key_date,
    key_in_years,
    key_month,
    key_year,
)
from tallyhouse.functions.money import cents, round_half_even, whole_cents
from tallyhouse.runtime import small_table
from tests.support import collect_sorted_rows


def assert_maps(spark, column_fn, expected: dict, input_type: str = "bigint") -> None:
    input_df = small_table(spark, [(value,) for value in expected], f"x {input_type}")
    assert dict(input_df.select("x", column_fn("x")).collect()) == expected


def test_valid_date_keys_match_calendar_dates_in_100_year_range(spark):
    days = [
        FIRST_DAY + datetime.timedelta(offset)
        for offset in range((LAST_DAY - FIRST_DAY).days + 1)
    ]
    decoded_df = spark.range(-20_000, 1_020_000).select(
        "id",
        key_date("id").alias("day"),
        key_year("id").alias("year"),
        key_month("id").alias("month"),
        is_valid_key("id").alias("valid"),
    )
    accepted_df = decoded_df.filter(
        "valid OR day IS NOT NULL OR year IS NOT NULL OR month IS NOT NULL"
    )
    assert collect_sorted_rows(accepted_df) == sorted(
        (int(f"{day:%y%m%d}"), day, day.year, day.month, True) for day in days
    )
    assert accepted_df.filter(date_key("day") != F.col("id")).isEmpty()


def test_null_and_out_of_range_keys_are_invalid_without_raising(spark):
    invalid_keys = [None, 19970105, 2**63 - 1, -(2**63)]
    assert_maps(spark, is_valid_key, dict.fromkeys(invalid_keys, False))
    assert_maps(spark, key_date, dict.fromkeys(invalid_keys))


@pytest.mark.parametrize(
    "years", [[], [1997], [2000, 1999], [None], [None, 2000], [1897]]
)
def test_key_range_filter_matches_decoded_year_filter(spark, years):
    keys_df = small_table(
        spark,
        [(key,) for key in (None, 0, 229, 970229, 971231, 990101, 10101)],
        "x bigint",
    )
    expected = [
        (key,)
        for key, year in collect_sorted_rows(keys_df.select("x", key_year("x")))
        if year in years
    ]
    assert collect_sorted_rows(keys_df.filter(key_in_years("x", years))) == expected


def test_age_uses_first_two_characters_of_birth_number(spark):
    ages = {
        706213: 55,
        260101: 99,
        250101: 0,
        200505: 5,
        50101: 75,
        7558305: 50,
        -451: 29,
        7: 0,
        None: 0,
    }
    assert_maps(spark, age_from_birth_number, ages)
    assert_maps(spark, age_from_birth_number, {"abc": 0, "706213": 55}, "string")
    assert_maps(
        spark,
        lambda x: age_from_birth_number(x, as_of_year=1999, cutoff=-1),
        {200505: 79},
    )


def test_loan_status_code_requires_exact_match(spark):
    codes = {"A": 0, "B": 1, "C": 2, "D": 3, "c": None, "A ": None, None: None}
    assert_maps(spark, loan_status_code, codes, "string")


def test_trim_strips_only_spaces_and_uppercasing_is_unicode_aware(spark):
    assert_maps(
        spark, trimmed, {" a b ": "a b", "  ": None, "": None, "\ta": "\ta"}, "string"
    )
    assert_maps(
        spark,
        normalized_code,
        {" credit": "CREDIT", "straße": "STRASSE", " ": None},
        "string",
    )


def test_round_half_even_uses_binary_float_value(spark):
    expected = {0.125: 0.12, 0.575: 0.57, 1.015: 1.01, 2.675: 2.68, None: None}
    assert_maps(spark, lambda x: round_half_even(x, 2), expected, "double")


def test_cents_removes_float_error_but_keeps_fractional_cents(spark):
    assert_maps(
        spark, cents, {0.07: 7.0, 1.15: 115.0, 0.125: 12.5, 1e30: 1e32}, "double"
    )
    assert_maps(spark, whole_cents, {0.07: 7.0, 0.126: 13.0}, "double")


def test_sum_of_cents_is_exact(spark):
    amounts_df = spark.range(1_000_000).select(F.lit(0.07).alias("x"))
    assert amounts_df.agg(F.sum(cents("x")) / 100).first()[0] == 70_000.0
