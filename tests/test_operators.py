"""Test the generic operators against plain Spark windows, joins and Python reference results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.asof import join_as_of
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.copies import collapse_heavy_copies, drop_nearby_copies
from tallyhouse.operators.cube import cube_with_distinct
from tallyhouse.operators.ordering import (
    get_latest_per_key,
    with_position,
    with_exclusive_prefix_sum,
)
from tallyhouse.operators.reshape import pivot_wide
from tallyhouse.operators.sequences import SkewAwareWindow
from tallyhouse.operators.skew import (
    BROADCAST_BYTES_SETTING,
    TASK_ROWS_SETTING,
    join_children,
    join_dimension,
    join_lookup,
    join_salted,
)
from tallyhouse.runtime import collect_bounded, small_table
from tallyhouse.sinks.versions import publish
from tests.support import (
    force_large_table_plans,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Return 30,000 skewed rows: half have key 0 and a sixth have a null key."""
    return spark.range(30_000).selectExpr(
        "xxhash64(id) AS id",
        "case when id % 2 = 0 then 0 when id % 3 > 0 then id % 3000 end AS key",
    )


def max_partition_fraction(df) -> float:
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = small_table(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (-1, "e")],
        "key int, tag string",
    )
    with force_large_table_plans(spark, heavy_key_rows=1000):
        assert collect_sorted_rows(
            join_salted(skewed, lookup_df, ["key"], how)
        ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key(spark, skewed):
    lookup_df = spark.range(3000).toDF("key")
    with force_large_table_plans(spark, heavy_key_rows=1000, tasks=16):
        assert max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.5
        assert (
            max_partition_fraction(join_salted(skewed, lookup_df, ["key"], "left"))
            < 0.15
        )


def test_salted_join_partitioning_is_independent_of_input_order(spark, skewed):
    lookup_df = spark.range(3000).toDF("key")
    with force_large_table_plans(spark, heavy_key_rows=1000):
        runs = [
            collect_sorted_rows(
                join_salted(df, lookup_df, ["key"]).select("id", F.spark_partition_id())
            )
            for df in (skewed, skewed.sortWithinPartitions("id"))
        ]
    assert runs[0] == runs[1]


def test_salted_join_distributes_thousands_of_hot_keys(spark):
    df = spark.range(150_000).selectExpr("id", "id % 3000 AS key")
    with force_large_table_plans(spark, heavy_key_rows=40, tasks=16):
        joined_df = join_salted(df, spark.range(3000).toDF("key"), ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        partitions_per_key = [
            count
            for _, count in joined_df.groupBy("key")
            .agg(F.count_distinct("task"))
            .collect()
        ]
    assert len(partitions_per_key) == 3000 and min(partitions_per_key) > 5


def test_salted_join_distributes_exact_duplicates(spark):
    duplicates_df = spark.range(30_000, numPartitions=32).selectExpr(
        "0L AS key", "'same' AS text"
    )
    with force_large_table_plans(spark, heavy_key_rows=1000, tasks=16):
        assert (
            max_partition_fraction(
                join_salted(duplicates_df, spark.range(3).toDF("key"), ["key"])
            )
            < 0.25
        )


@pytest.mark.parametrize("thin_out", [collapse_heavy_copies, drop_nearby_copies])
def test_partial_deduplication_preserves_all_keys(spark, skewed, thin_out):
    keys_df = skewed.select("key")
    with force_large_table_plans(spark, heavy_key_rows=1000):
        counts = dict(thin_out(keys_df, "key").groupBy("key").count().collect())
    assert len(counts) == keys_df.distinct().count()
    assert max(counts.values()) < 500


def test_dimension_is_broadcast_only_if_file_or_row_size_is_within_limit(
    spark, skewed, tmp_path
):
    dimension_df = publish(spark.range(3000).toDF("key"), f"{tmp_path}/a b%20")
    with force_large_table_plans(spark):
        for limit, expect_broadcast in ((10**6, True), (10**5, True), (10**4, False)):
            with settings(spark, {BROADCAST_BYTES_SETTING: limit}):
                assert (
                    "BroadcastHashJoin Inner"
                    in get_physical_plan(join_dimension(skewed, dimension_df, ["key"]))
                ) == expect_broadcast


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_children_matches_plain_join_and_distributes_hot_key(
    spark, skewed, tmp_path, how
):
    parents_df = spark.range(-5, 3000).selectExpr(
        "-id AS name", "nullif(id, -1) AS key"
    )
    children_df = publish(skewed, str(tmp_path))
    expected = collect_sorted_rows(parents_df.join(children_df, "key", how))
    assert (
        collect_sorted_rows(join_children(parents_df, children_df, ["key"], how))
        == expected
    )
    with force_large_table_plans(spark, heavy_key_rows=1000, tasks=16):
        joined_df = join_children(parents_df, children_df, ["key"], how)
        assert collect_sorted_rows(joined_df) == expected
        assert max_partition_fraction(joined_df) < 0.15


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        join_salted(skewed, skewed, ["key"], "full")


def test_lookup_is_broadcast_only_if_measured_size_is_within_limit(spark, skewed):
    small_df = spark.range(10).selectExpr("id AS key", "'x' AS text")
    large_df = small_df.withColumn("text", F.repeat("text", 1000))
    with force_large_table_plans(spark), settings(
        spark, {BROADCAST_BYTES_SETTING: 5000}
    ):
        assert "BroadcastHashJoin Inner" in get_physical_plan(
            join_lookup(skewed, small_df, ["key"])
        )
        assert "BroadcastHashJoin Inner" not in get_physical_plan(
            join_lookup(skewed, large_df, ["key"])
        )


def test_key_only_lookup_with_millions_of_rows_is_not_broadcast(spark, skewed):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" not in get_physical_plan(
            join_lookup(
                skewed, spark.range(2_000_000).toDF("key"), ["key"], "left_anti"
            )
        )


@pytest.mark.parametrize("row_count", [10_000, 60_000])
def test_salted_join_partition_size_stays_bounded_as_hot_key_grows(spark, row_count):
    df = spark.range(row_count).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    with force_large_table_plans(spark, heavy_key_rows=100, tasks=2), settings(
        spark, {TASK_ROWS_SETTING: 1000}
    ):
        joined_df = join_salted(df, spark.range(row_count).toDF("key"), ["key"])
        assert collect_sorted_rows(joined_df.select(df.columns)) == collect_sorted_rows(
            df
        )
        assert max_partition_fraction(joined_df) * row_count < 2000


@pytest.mark.parametrize("heavy_key_rows", [1000, 30_000])
def test_salted_join_scales_partition_count_with_row_count(
    spark, skewed, heavy_key_rows
):
    lookup_df = spark.range(3000).toDF("key")
    with force_large_table_plans(spark, heavy_key_rows), settings(
        spark, {TASK_ROWS_SETTING: 2000}
    ):
        joined_df = join_salted(skewed, lookup_df, ["key"], "left")
        assert 10 <= joined_df.rdd.getNumPartitions() <= 20
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed.join(lookup_df, "key", "left")
        )


@pytest.mark.parametrize("heavy_key_rows", [5, 1000, 10**9])
def test_skew_aware_window_matches_plain_window(spark, skewed, heavy_key_rows):
    df = skewed.dropna().withColumn("value", F.expr("nullif(id % 3, 0)"))
    window = Window.partitionBy("key").orderBy("id")
    row_struct = F.struct("id", "value")
    expected_df = df.select(
        "id",
        F.lag(row_struct).over(window),
        F.lead(row_struct).over(window),
        F.row_number().over(window),
    )
    with force_large_table_plans(spark, heavy_key_rows):
        annotated_df = SkewAwareWindow(df, "key", "id").annotate(df, ["value"])
        actual_df = annotated_df.select("id", "previous", "following", "position")
        assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_skew_aware_window_distributes_hot_key(spark, skewed):
    df = skewed.dropna()
    with force_large_table_plans(spark, 1000, tasks=16), settings(
        spark, {BROADCAST_BYTES_SETTING: 10**6}
    ):
        annotated_df = SkewAwareWindow(df, "key", "id").annotate(df, [])
        assert max_partition_fraction(annotated_df.filter("previous IS NOT NULL")) < 0.2


def test_positions_follow_sort_order_across_partitions(spark, skewed):
    df = skewed.dropna()
    with force_large_table_plans(spark, tasks=7):
        indexed_df, total = with_position(df, ["key", "id"])
    expected = [
        (*row, position)
        for position, row in enumerate(collect_sorted_rows(df.select("key", "id")))
    ]
    assert collect_sorted_rows(indexed_df.select("key", "id", "position")) == expected
    assert total == len(expected)
    assert max_partition_fraction(indexed_df) < 0.25


def test_prefix_sum_accumulates_across_partitions(spark):
    df = spark.range(1000).selectExpr("id", "nullif(id % 7, 0) AS size").repartition(4)
    with force_large_table_plans(spark, tasks=7):
        prefix_sums = collect_sorted_rows(
            with_exclusive_prefix_sum(df, ["id"], "size").drop("size")
        )
    assert prefix_sums == [
        (row_id, sum(prior_id % 7 for prior_id in range(row_id)))
        for row_id in range(1000)
    ]


def test_latest_per_key_preserves_null_values(spark):
    records = [(1, 5, 1, "old"), (1, 5, 2, None), (1, 4, 9, "late"), (2, 1, 1, "x")]
    df = small_table(spark, records, "k int, t int, n int, v string")
    assert collect_sorted_rows(get_latest_per_key(df, ["k"], ["t", "n"])) == [
        (1, 5, 2, None),
        (2, 1, 1, "x"),
    ]


def test_as_of_join_includes_effective_date_and_preserves_null_values(spark):
    df = small_table(
        spark, [(1, 1), (1, 2), (1, 3), (1, 9), (2, 9)], "key int, day int"
    )
    states_df = small_table(
        spark,
        [(1, 2, "a"), (1, 5, None), (3, 1, "b")],
        "key int, day int, value string",
    )
    actual_df = join_as_of(df, states_df, "key", "day").selectExpr(
        "key", "day", "state IS NULL", "state.value"
    )
    assert collect_sorted_rows(actual_df) == [
        (1, 1, True, None),
        (1, 2, False, "a"),
        (1, 3, False, "a"),
        (1, 9, False, None),
        (2, 9, True, None),
    ]


def test_connected_components_handles_long_chains_hub_and_cycle(spark):
    shuffled_nodes = random.Random(3).sample(range(2000, 2500), 500)
    expected_components = [
        list(range(1500)),
        shuffled_nodes,
        [-1, -2, -3],
        list(range(5000, 7000)),
    ]
    edges = [
        pair for chain in expected_components[:3] for pair in zip(chain, chain[1:])
    ]
    edges += [(6999, leaf) for leaf in expected_components[3]] + [
        (-3, -1),
        (-1, -3),
        (9999, 9999),
    ]
    with force_large_table_plans(spark, heavy_key_rows=1000):
        actual = collect_sorted_rows(
            connected_components(small_table(spark, edges, "a bigint, b bigint"))
        )
    nodes_by_component: dict[int, list[int]] = {}
    for node, component_id in actual:
        nodes_by_component.setdefault(component_id, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, expected_components)
    )
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )


def test_cube_with_distinct_matches_native_cube(spark):
    counts_df = (
        spark.range(3000)
        .selectExpr(
            "nullif(id % 211, 0) who",
            "nullif(id % 5, 0) a",
            "who % 3 b",
            "hash(id) % 4 c",
        )
        .groupBy("who", "a", "b", "c")
        .count()
    )
    expected_df = counts_df.cube("a", "b", "c").agg(
        F.grouping_id(), F.sum("count"), F.count_distinct("who")
    )
    cube_df = cube_with_distinct(
        counts_df, ["a", "b", "c"], ["count"], "who", fixed=["b"]
    )
    assert collect_sorted_rows(
        cube_df.select("a", "b", "c", "level_mask", "count", "distinct_count")
    ) == collect_sorted_rows(expected_df)


def test_pivot_sorts_columns_by_value_and_labels_null_as_undefined(spark):
    long_df = small_table(
        spark,
        [("b", 10, 1), ("a", 9, 2), ("a", None, 3)],
        "label string, n int, v bigint",
    )
    wide_df = pivot_wide(long_df, ["label"], "n", "v")
    assert wide_df.columns == ["label", "9", "10", "Undefined"]
    assert wide_df.collect() == [("a", 2, 0, 3), ("b", 0, 1, 0)]


def test_pivot_supports_arbitrary_column_names(spark):
    pivot_values = ["", "A", "a", "a.b", "label", "x`y"]
    records = [("r", text, n) for n, text in enumerate(pivot_values)]
    long_df = small_table(spark, records, "label string, t string, v int")
    wide_df = pivot_wide(long_df, ["label"], "t", "v")
    assert wide_df.columns == ["label", *pivot_values]
    assert wide_df.collect() == [("r", 0, 1, 2, 3, 4, 5)]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")
