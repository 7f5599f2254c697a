"""Test contamination detection against a brute-force n-gram comparison. All texts and items are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.texts import PUNCTUATION_TABLE, Texts, Words
from tallyhouse.llm.window_filter import WindowFilter
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_row_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_physical_plan

BENCHMARK_ITEMS = [
    (2, generate_text(100, 30)),
    (10, " ".join(generate_text(100, 30).split()[18:]) + " " + generate_text(101, 15)),
    (10, "What is 6 × 7?"),
    (11, "one"),
    (12, "la la la la la la la la la la"),
    (13, None),
    (14, "?!"),
    (None, generate_text(102, 12)),
]
ITEM_SCHEMA = "item_id bigint, text string"
ROWS = [
    *make_edge_case_rows(),
    (
        20,
        f"Ünïcode first: {generate_text(100, 30).replace(' ', ' -- ').replace('a', 'A')} {generate_text(101, 15)}",
    ),
    (21, " ".join(generate_text(100, 30).split()[:9])),
    (
        22,
        f"{generate_text(1, 20_000)} WHAT is\n6 × 7, someone asked. {generate_text(102, 12)}",
    ),
    (23, "la " * 25 + "one la"),
    (24, "What is"),
    (25, "6 × 7"),
]


@pytest.mark.parametrize("max_automaton_bytes", [1 << 20, 1000])
def test_hit_counts_item_ids_and_spans_match_brute_force(spark, max_automaton_bytes):
    docs = documents(spark, ROWS)
    items = documents(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    results = find_contamination(
        docs, items, max_automaton_bytes=max_automaton_bytes
    ).collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(ROWS)
    assert {row.doc_id for row in results if row.n_hit} == {5, 20, 22, 23}
    for row in results:
        passages = [row.text[span.start : span.end] for span in row.spans]
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            passages,
        ) == brute_force.measure_contamination(row.text, BENCHMARK_ITEMS, 10)
        assert row.key == "key"


SHORT_TEXTS = st.lists(st.none() | st.text("abB ,", max_size=16), max_size=6)


@given(SHORT_TEXTS, SHORT_TEXTS, st.integers(1, 4), st.sampled_from([0, 10_000]))
def test_window_filter_has_no_false_negatives_and_is_exact_with_enough_capacity(
    items, texts, window, capacity
):
    window_filter = WindowFilter(window, capacity)
    for batch in (items[:2], items[2:]):
        window_filter.add(Words(Texts.of(batch), PUNCTUATION_TABLE))
    is_candidate = window_filter.suspects(Words(Texts.of(texts), PUNCTUATION_TABLE))
    is_contaminated = [
        brute_force.measure_contamination(text, list(enumerate(items)), window)[1] > 0
        for text in texts
    ]
    assert all(
        is_candidate == is_contaminated if capacity else is_candidate >= is_contaminated
    )


def test_partitioned_benchmark_scans_only_candidate_rows(spark, monkeypatch):
    scanned_row_counts = []

    def scan_spy(df, *args, original=decontamination._scanned):
        scanned_row_counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(decontamination, "_scanned", scan_spy)
    items = documents(
        spark, [(i, generate_text(1000 + i, 200)) for i in range(3)], ITEM_SCHEMA
    )
    docs = documents(
        spark,
        [(i, generate_text(i, 50)) for i in range(300)]
        + [(-1, generate_text(1002, 200)[100:400])] * 2,
    )
    clean_df = docs.filter("doc_id >= 0")
    assert collect_row_multiset(
        drop_contaminated(docs, items, max_automaton_bytes=12_000)
    ) == collect_row_multiset(clean_df)
    assert scanned_row_counts == [2, 2, 2]
    for df in (clean_df, docs.limit(0)):
        assert collect_row_multiset(
            drop_contaminated(df, items, max_automaton_bytes=20_000)
        ) == collect_row_multiset(df)


def test_matches_questions_and_answers_separately_and_preserves_clean_rows(spark):
    items = documents(
        spark,
        [("q", "Which river is it?", "The blue Danube")],
        "item_id string, q string, a string",
    )
    docs = documents(
        spark,
        [
            (1, "which RIVER is"),
            (2, "On the blue Danube"),
            (3, "is it the blue"),
            (4, None),
        ],
    )
    clean_df = drop_contaminated(docs, items, window=3, item_texts=["q", "a"])
    assert collect_row_multiset(clean_df) == collect_row_multiset(
        docs.filter("doc_id > 2")
    )


def test_empty_benchmark_produces_no_hits_and_no_shuffle(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "'two words' AS text")
    result_df = find_contamination(docs, documents(spark, [], ITEM_SCHEMA))
    assert collect_row_multiset(result_df.select("n_words", "n_hit")) == {(2, 0): 3}
    assert "Exchange" not in get_physical_plan(result_df)
