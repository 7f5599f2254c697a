"""Test top-k inner product search against brute-force scoring of all pairs."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.top_k import quantize, top_inner_products
from tests.llm import brute_force
from tests.llm.corpus import collect_row_multiset, documents
from tests.support import get_physical_plan

SCHEMA = "vec_id bigint, vector array<bigint>"


@pytest.mark.parametrize(
    ("magnitude", "slices"), [(2, 2), (60, 3), (10**5, 1), (10**8, 2)]
)
def test_tiled_search_matches_brute_force(spark, magnitude, slices):
    vectors = np.random.default_rng(slices).integers(-magnitude, magnitude, (300, 7))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), start=-20))
    queries = documents(spark, rows[::10], SCHEMA)
    candidates = documents(spark, rows, SCHEMA)
    result_df = top_inner_products(
        queries, candidates, 5, slices=slices, query_block=16, row_block=64
    )
    assert collect_row_multiset(result_df) == Counter(
        brute_force.top_inner_products(rows[::10], rows, 5)
    )
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)


@pytest.mark.parametrize("k", [2, 50])
def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark, k):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [-5, -5]),
        (2, [0, 9]),
        (3, []),
        (4, [3]),
        (5, [1, 1, 900]),
    ]
    rows += [(6, None), (7, [1, None]), (None, [9, 9]), (8, [0, 0]), (9, [-300, -300])]
    df = documents(spark, rows, SCHEMA)
    result_df = top_inner_products(df, df, k, query_block=4, row_block=2)
    assert collect_row_multiset(result_df) == Counter(
        brute_force.top_inner_products(rows, rows, k)
    )


def test_allows_self_matches_when_skip_own_is_false(spark):
    df = documents(spark, [(1, [3]), (2, [2]), (3, [-1])], SCHEMA)
    result_df = top_inner_products(df, df, 1, skip_own=False)
    assert collect_row_multiset(result_df) == Counter(
        [(1, 1, 1, 9), (2, 1, 1, 6), (3, 1, 3, 1)]
    )


def test_raises_when_scores_could_overflow(spark):
    df = documents(spark, [(1, [2**40]), (2, [2**40])], SCHEMA)
    with pytest.raises(Exception, match="may not fit"):
        top_inner_products(df, df, 1).collect()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.999],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    df = documents(
        spark, enumerate(vectors), "vec_id bigint, embedding array<float>"
    ).orderBy("vec_id")
    assert [row[0] for row in df.select(quantize("embedding", 64)).collect()] == [
        [32, -1, 63],
        [],
        *[None] * 5,
    ]
