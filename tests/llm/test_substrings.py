"""Test substring deduplication against brute-force sliding-window counts. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import substrings
from tallyhouse.llm.substrings import remove_repeated_substrings
from tallyhouse.llm.suffixes import longest_previous_factors, build_suffix_array
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import force_large_table_plans, settings


def assert_equals_brute_force(spark, rows, length, keep_first, **options):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    texts = [(text or "").encode() for _, text in rows]
    expected = Counter()
    for (i, _), text, spans in zip(
        rows, texts, brute_force.find_duplicate_spans(texts, length, keep_first)
    ):
        removed = {offset for span in spans for offset in range(*span)}
        expected[
            i,
            len(text),
            tuple(spans),
            bytes(byte for offset, byte in enumerate(text) if offset not in removed),
        ] += 1
    results = remove_repeated_substrings(
        documents(spark, rows), length, keep_first=keep_first, **options
    ).collect()
    assert (
        Counter(
            (row.doc_id, row.n_bytes, tuple(row.spans), bytes(row.kept))
            for row in results
        )
        == expected
    )


@given(st.text("ab\x00", min_size=8, max_size=80), st.integers(1, 8))
def test_longest_previous_factors_match_brute_force(text, depth):
    windows = [text[i : i + depth] for i in range(len(text) - depth + 1)]
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(text.encode(), np.uint8), np.arange(len(windows)), depth
    )
    assert [windows[i] for i in suffix_array] == sorted(windows)
    for i, (length, source) in enumerate(
        zip(*longest_previous_factors(suffix_array, lcp))
    ):
        assert length == max(
            (len(os.path.commonprefix([windows[i], other])) for other in windows[:i]),
            default=0,
        )
        assert (
            0 <= source < i and windows[source][:length] == windows[i][:length]
            if length
            else source == -1
        )


@pytest.mark.parametrize("keep_first", [True, False])
def test_removes_repeats_at_min_length_and_keeps_shorter_ones(spark, keep_first):
    shared = "".join(random.Random(0).choices("abcdefgh ", k=900))
    long_text = generate_text(6, 30_000)
    rows = [
        *make_edge_case_rows(),
        (20, f"<{shared[:200]}> [{shared[300:499]}]"),
        (21, f"({shared[:200]}) {{{shared[300:499]}}}"),
        (22, "a" * 200),
        (23, "b" * 201),
        (24, "spam and eggs " * 6000),
        (25, shared[600:750]),
        (26, shared[750:900]),
        (27, shared[600:900]),
        (28, long_text.encode()[65_400:65_700].decode(errors="ignore")),
    ]
    assert_equals_brute_force(spark, rows, 200, keep_first)


@pytest.mark.parametrize(("length", "keep_first"), [(1, True), (12, False), (40, True)])
def test_splits_skewed_anchor_groups_without_missing_repeats(
    spark, monkeypatch, length, keep_first
):
    attempts = []

    def anchors_spy(strings, length, choices, seed, original=substrings._anchors):
        attempts.append(choices)
        return original(strings, length, choices, seed)

    monkeypatch.setattr(substrings, "_anchors", anchors_spy)
    rng = random.Random(length)
    passage = generate_text(3, 9)
    rows = [
        (i, "".join([*rng.choices("ab", k=50), passage, *rng.choices("abé", k=30)]))
        for i in range(60)
    ]
    with force_large_table_plans(spark), settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}
    ):
        assert_equals_brute_force(
            spark, rows, length, keep_first, max_group_bytes=60 + 10 * length
        )
    assert len(attempts) > 1


def test_split_utf8_character_decodes_to_replacement_character(spark):
    results = (
        remove_repeated_substrings(documents(spark, [(1, "abcdé"), (2, "abcdè!")]), 4)
        .orderBy("doc_id")
        .collect()
    )
    assert [(bytes(row.kept), row.kept_text) for row in results] == [
        ("abcdé".encode(), "abcdé"),
        (b"\xa8!", "\ufffd!"),
    ]
