"""Test train/test splits, cross-validation folds, label encoding and feature scaling."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.features.encoding import Scaling, label_encode
from tallyhouse.mining.splits import (
    allocate_test_counts,
    assign_stratified_folds,
    stratified_split,
)
from tallyhouse.runtime import small_table
from tests.support import force_large_table_plans, collect_sorted_rows


@pytest.fixture
def labelled(spark):
    """Return labelled rows with class sizes 1, 31, 203 and 447 and some nulls in the second key column."""
    return spark.range(682).selectExpr(
        "id",
        "nullif(id % 2, 0) AS copy",
        "case when id = 0 then '' when id < 32 then 'b' when id < 235 then 'A' else 'C' end AS label",
    )


def test_allocation_uses_largest_remainder_and_breaks_ties_by_lowest_label():
    assert allocate_test_counts({"A": 203, "B": 31, "C": 403, "D": 45}) == {
        "A": 61,
        "B": 9,
        "C": 121,
        "D": 14,
    }
    assert allocate_test_counts({"a": 1, "B": 1, "C": 1}) == {"a": 0, "B": 1, "C": 0}
    assert allocate_test_counts({}) == {}


@settings(database=None)
@given(st.lists(st.integers(1, 10**13), min_size=1, max_size=8))
def test_allocation_sums_to_test_size_and_is_proportional_within_one_row(class_sizes):
    test_counts = allocate_test_counts(dict(enumerate(class_sizes)))
    total = sum(class_sizes)
    test_size = (3 * total + 9) // 10
    assert sum(test_counts.values()) == test_size
    assert all(
        abs(test_counts[label] * total - test_size * size) < total
        for label, size in enumerate(class_sizes)
    )


def test_stratified_split_is_exact_randomized_and_independent_of_partitioning(
    spark, labelled
):
    rows = collect_sorted_rows(stratified_split(labelled, ["id", "copy"], "label").rows)
    assert [row[:3] for row in rows] == collect_sorted_rows(labelled)
    assert Counter(label for _, _, label, split in rows if split == "test") == {
        "b": 9,
        "A": 61,
        "C": 135,
    }
    assert all(
        15 < sum(row[3] == "test" for row in rows[start : start + 100]) < 45
        for start in range(0, 600, 100)
    )

    with force_large_table_plans(spark, tasks=5):
        assert (
            collect_sorted_rows(
                stratified_split(labelled.repartition(7), ["id", "copy"], "label").rows
            )
            == rows
        )
    assert (
        collect_sorted_rows(
            stratified_split(labelled, ["id", "copy"], "label", seed=1).rows
        )
        != rows
    )


def test_fold_sizes_differ_by_at_most_one_row_overall_and_per_class(spark, labelled):
    with force_large_table_plans(spark):
        rows = collect_sorted_rows(
            assign_stratified_folds(labelled, ["id", "copy"], "label", 5)
        )
    assert Counter(row[3] for row in rows) == {1: 137, 2: 137, 3: 136, 4: 136, 5: 136}
    label_fold_counts = Counter(row[2:] for row in rows)
    for label in ("", "b", "A", "C"):
        fold_sizes = [label_fold_counts[label, fold] for fold in range(1, 6)]
        assert max(fold_sizes) - min(fold_sizes) <= 1


@pytest.mark.parametrize("max_local", [2, 100])
def test_label_encoding_orders_by_code_point_with_nulls_last(spark, max_local):
    texts = ["", "P", "b", "b ", "\N{FULLWIDTH TILDE}", "\U0001f3e6", None]
    df = small_table(
        spark, [(text, None) for text in texts[::-1] * 2], "text string, unset string"
    )
    encoded_df = label_encode(df, ["text", "unset"], max_local)
    assert collect_sorted_rows(encoded_df) == [
        (text, None, code, 0) for code, text in enumerate(texts) for _ in range(2)
    ]


def test_scaling_uses_population_stddev_of_training_set(spark):
    df = spark.range(1, 5).selectExpr("id", "if(id < 4, 0.1D, 2.1D) AS constant")
    scaling = Scaling.fit(df.filter("id < 4"), ["id", "constant"])
    z_id, z_constant = zip(
        *collect_sorted_rows(df.select(*scaling.z_scores().values()))
    )
    assert z_id == pytest.approx([-1.2247, 0, 1.2247, 2.4495], abs=1e-4)
    assert z_constant == pytest.approx([0, 0, 0, 2])
