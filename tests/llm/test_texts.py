"""Test batched word splitting and hashing against plain Python equivalents."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.arrays import merge_spans
from tallyhouse.llm.texts import WHITESPACE_TABLE, Texts, Words, rolling_hashes

TEXT_BATCHES = st.lists(
    st.none()
    | st.lists(st.sampled_from(["a", "B", "\x00", "é", "abcdefgh", " ", "\n"])).map(
        "".join
    )
)


@given(TEXT_BATCHES, st.integers(1, 20))
def test_splitting_batch_preserves_texts_and_order(batch, max_bytes):
    parts = list(Texts.of(batch).parts(max_bytes))
    assert [text for part in parts for text in part] == [
        (text or "").encode() for text in batch
    ]
    assert all(len(part) == 1 or len(part.data) <= max_bytes for part in parts)


@given(TEXT_BATCHES)
def test_word_hashes_match_iff_words_are_equal(batch):
    expected = [(text or "").encode().lower().split() for text in batch]
    words = Words(Texts.of(batch), WHITESPACE_TABLE)
    flat_words = [word for text in expected for word in text]
    assert words.counts.tolist() == [len(text) for text in expected]
    assert words.joined()[0].split(b" ")[1:-1] == flat_words
    hashes = words.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


@given(st.text("ab", max_size=60), st.integers(1, 9))
def test_rolling_hashes_match_iff_substrings_are_equal(text, size):
    substrings = [text[start : start + size] for start in range(len(text) - size + 1)]
    hashes = rolling_hashes(Texts.of([text]).data, size, seed=1).tolist()
    assert (
        len(set(zip(substrings, hashes, strict=True)))
        == len(set(substrings))
        == len(set(hashes))
    )


def test_merges_adjacent_and_nested_spans():
    starts, ends = merge_spans(np.array([9, 0, 2, 5]), np.array([10, 5, 3, 7]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [7, 10])
