"""Test source target sizes, shard quota allocation and the mixed output shards. All texts are synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import SourceMix, compute_shard_quota, compute_target_sizes
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_row_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import force_large_table_plans

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {"large": 1, "medium": 2, "small": 5, None: 1, "blank": 3, "unwanted": 0}


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(0, 5)), max_size=8),
    st.sampled_from([0.5, 1.5, 3]),
)
def test_target_sizes_match_iterative_redistribution(sources, share):
    sizes, weights = (
        {source_id: source[i] for source_id, source in enumerate(sources)}
        for i in (0, 1)
    )
    targets = compute_target_sizes(
        list(sizes.values()), list(weights.values()), share, 2
    )
    assert [*map(float, targets)] == pytest.approx(
        [*brute_force.capped_targets(sizes, weights, share, 2).values()]
    )


@pytest.mark.parametrize("shards", [1, 7, 300])
def test_shard_quotas_are_balanced_and_assign_each_block_once(shards):
    quotas = np.array([1000, 0, 250, 3])
    offsets, counts = np.array(
        [compute_shard_quota(quotas, shard, shards, 5) for shard in range(shards)]
    ).swapaxes(0, 1)
    assert (counts.sum(axis=0) == quotas).all()
    assert (offsets == np.cumsum(counts, axis=0) - counts).all()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_quota_has_hypergeometric_mean_and_variance():
    counts = [
        compute_shard_quota(np.array([300, 700]), 2, 5, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(200 * 0.3, rel=0.01)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_mix_meets_targets_with_deterministically_shuffled_shards(spark):
    sources = (
        ["large"] * 900
        + ["medium"] * 500
        + ["small"] * 60
        + [None] * 300
        + ["unwanted"] * 20
    )
    rows = [
        (i, generate_text(i, 5 + i % 30), source) for i, source in enumerate(sources)
    ] + [(-1, "", "blank")]
    docs = documents(spark, rows, SCHEMA)
    mix = SourceMix(docs, WEIGHTS, share=0.9, max_passes=2, shards=4)
    mixed_rows = (
        mix.documents()
        .select("doc_id", "source", F.spark_partition_id().alias("shard"))
        .collect()
    )
    report_rows = mix.account().collect()

    sizes = Counter()
    sampled_sizes = Counter()
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    for row in report_rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        assert row.taken == copy_counts[row.doc_id] * row.size <= 2 * row.size
    targets = brute_force.capped_targets(sizes, WEIGHTS, 0.9, 2)
    assert {row.source: row.target for row in report_rows} == pytest.approx(targets)
    assert all(
        abs(sampled_sizes[source] - target) <= 34 / 2
        for source, target in targets.items()
    )

    shards = defaultdict(list)
    for row in mixed_rows:
        shards[row.shard].append(row.source == "medium")
    assert len(shards) == 4
    for shard in shards.values():
        assert len(shard) == pytest.approx(len(mixed_rows) / 4, rel=0.2)
        assert np.mean(shard[: len(shard) // 2]) == pytest.approx(
            targets["medium"] / sampled_sizes.total(), abs=0.12
        )

    with force_large_table_plans(spark):
        rerun_df = SourceMix(
            docs.repartition(5), WEIGHTS, share=0.9, max_passes=2, shards=4
        ).documents()
        assert [row.doc_id for row in rerun_df.collect()] == [
            row.doc_id for row in mixed_rows
        ]


def test_treats_edge_case_and_duplicate_rows_as_separate_documents(spark):
    rows = [(*row, None) for row in make_edge_case_rows()] + [
        (9, "three equal words", "copies")
    ] * 400
    docs = documents(spark, rows, SCHEMA)
    mix = SourceMix(docs, {"copies": 1, None: 99}, share=1.5, max_passes=2)
    report_df = mix.account()
    sizes = Counter((i, len((text or "").encode().split())) for i, text, _ in rows)
    assert collect_row_multiset(report_df.select("doc_id", "size")) == sizes
    target, sampled_size = (
        report_df.filter("source = 'copies'")
        .agg(F.max("target"), F.sum("taken"))
        .first()
    )
    assert target < 1200 and abs(sampled_size - target) <= 1.5
    assert mix.documents().columns == docs.columns
    assert set(collect_row_multiset(mix.documents())) <= set(collect_row_multiset(docs))
