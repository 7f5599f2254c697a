"""Test SimHash fingerprints and connected components against an all-pairs comparison. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    near_duplicates,
)
from tallyhouse.runtime import small_table
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_row_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import force_large_table_plans, settings

ROWS = [
    *make_edge_case_rows(10_000),
    *((100 + i, generate_text(50, 600) + f" edit {i}") for i in range(12)),
    *((200 + i, generate_text(200 + i, i)) for i in range(12)),
    (300, generate_text(50, 600).replace("ka", "KA").replace(" ", " \t ")),
]


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    fingerprints = [(i, brute_force.simhash(text)) for i, text in ROWS]
    components = brute_force.hamming_components({fp for _, fp in fingerprints}, 4)
    rows_with_id = [(i, fp) for i, fp in fingerprints if i is not None]
    return [
        (
            i,
            fp,
            min(
                (j for j, other_fp in rows_with_id if other_fp in components[fp]),
                default=None,
            ),
        )
        for i, fp in fingerprints
    ]


def test_fingerprints_and_components_match_brute_force(spark, expected):
    results = near_duplicates(documents(spark, ROWS)).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in results
    ) == Counter(expected)
    assert len({row.fingerprint for row in results if row.component_id == 100}) > 3


def test_deduplication_keeps_one_unmodified_row_per_component(spark, expected):
    docs = documents(spark, ROWS)
    with force_large_table_plans(spark, heavy_key_rows=3):
        deduped = collect_row_multiset(drop_near_duplicates(docs))
    assert set(deduped) <= set(collect_row_multiset(docs))
    representatives = {
        (component_id, fp) for i, fp, component_id in expected if i == component_id
    }
    assert Counter(row[0] for row in deduped.elements()) == Counter(
        component_id for component_id, _ in representatives
    )


@pytest.mark.parametrize(
    ("max_distance", "shared_blocks", "tile_size"),
    [(4, 1, 1024), (4, 2, 40), (7, 1, 60), (1, 3, 50)],
)
def test_edges_yield_same_components_as_brute_force(
    spark, max_distance, shared_blocks, tile_size
):
    rng = random.Random(max_distance)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(flip_random_bits(chain[-1], max_distance + (rng.random() < 0.1)))
    unsigned = {
        *chain,
        *(flip_random_bits(center, rng.randint(0, 9)) for _ in range(400)),
        0,
        2**64 - 1,
    }
    fingerprints = {value - 2**64 * (value >> 63) for value in unsigned}
    fingerprints_df = small_table(spark, zip(fingerprints), "fingerprint bigint")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        edges, repartitioned_edges = (
            find_fingerprint_edges(
                df, max_distance, tile_size=tile_size, shared_blocks=shared_blocks
            ).collect()
            for df in (fingerprints_df, fingerprints_df.repartition(5))
        )
    assert set(edges) == set(repartitioned_edges)
    assert brute_force.components(
        fingerprints, edges
    ) == brute_force.hamming_components(fingerprints, max_distance)
