"""Test token counts and token files against the reference tokenizer libraries. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers, processors

from tallyhouse.llm import dac, token_counts, token_files
from tallyhouse.llm.encoders import broadcast_encoder
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.token_files import TokenFiles, open_segment, write_token_files
from tallyhouse.llm.word_cache import Tokens, WordCache
from tallyhouse.runtime import small_table
from tests.llm.corpus import (
    collect_row_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    tokenizer_file,
)
from tests.support import Stopped, force_large_table_plans, stop

# Fragments that pre-tokenizer split patterns treat specially.
EDGE_CASE_CHARACTERS = [*" \n\t.,'\u00a0\u0085\u1680\u2003\u205f\u3000\x1c7é漢😀"]
EDGE_CASE_CHARACTERS += ["  ", "'ll", "'s", "ab", " the", "e\u0301", "<|endoftext|>"]


@cache
def library(name: str = "byte_bpe_50k.json"):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_file(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(spark):
    return broadcast_encoder(spark, tokenizer_file())()


@settings(max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_CHARACTERS) | st.text(max_size=3), max_size=25
        ).map("".join),
        max_size=5,
    )
)
def test_cached_word_encoding_matches_reference_tokenizer(encoder, texts):
    ids, bounds = encoder.encode(Texts.of(texts))
    assert [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])] == [
        *map(library(), texts)
    ]


def test_replaces_invalid_utf8_bytes(encoder):
    ids, _ = encoder.encode(Texts.of([b"a\xff b\xc3", b"\xa9"]))
    assert ids.tolist() == library()("a\ufffd b\ufffd") + library()("\ufffd")


@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 26), st.sampled_from(["", "\x00", "b"])),
            max_size=20,
        ),
        max_size=6,
    )
)
def test_word_cache_handles_slot_collisions(batches):
    cache = WordCache(slot_bits=3, max_ids=300)
    for batch in batches:
        words = Texts.of("a" * length + suffix for length, suffix in batch)
        ids, bounds = cache.look_up(
            words, lambda misses: Tokens(misses.data.astype(np.uint32), misses.bounds)
        )
        assert (ids.tolist(), bounds.tolist()) == (
            words.data.tolist(),
            words.bounds.tolist(),
        )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rng = np.random.default_rng(0)
    rows = make_edge_case_rows(3000) + [
        (100 + i, "".join(rng.choice(EDGE_CASE_CHARACTERS, 600))) for i in range(40)
    ]
    rows.append(
        (200, generate_text(1, 60) + "漢字、かな。" * 100 + generate_text(2, 60))
    )
    counts = count_tokens(
        documents(spark, rows), tokenizer_file(name), chunk_size=100, overlap=30
    )
    assert collect_row_multiset(counts) == Counter(
        (i, len((text or "").encode()), len(library(name)(text or "")))
        for i, text in rows
    )


def test_overlap_increases_only_for_misaligned_texts(spark, monkeypatch):
    attempts = []

    def cut_spy(df, size, overlap, original=token_counts._cut):
        attempts.append((overlap, sorted(row.id for row in df.collect())))
        return original(df, size, overlap)

    monkeypatch.setattr(token_counts, "_cut", cut_spy)
    rows = [
        (1, generate_text(1, 500)),
        (2, generate_text(2, 200) + "=" * 300 + generate_text(3, 200)),
        (3, "a" * 5000),
        (4, " " * 3000),
    ]
    counts = count_tokens(
        documents(spark, rows), tokenizer_file(), chunk_size=100, overlap=40
    )
    assert collect_row_multiset(counts.drop("n_bytes")) == Counter(
        (i, len(library()(text))) for i, text in rows
    )
    assert attempts == [(40, [1, 2, 3, 4]), (640, [2, 3, 4]), (10240, [3, 4])]


def test_reencodes_only_chunks_adjacent_to_misaligned_overlap(spark, monkeypatch):
    char_counts = []

    def encode_spy(chunks, encoder, original=token_counts._encode):
        char_counts.append(sum(len(row.chunk) for row in chunks.collect()))
        return original(chunks, encoder)

    monkeypatch.setattr(token_counts, "_encode", encode_spy)
    text = generate_text(1, 20_000)[:99_850] + "=" * 200 + generate_text(2, 20_000)
    counts = count_tokens(
        documents(spark, [(1, text)]), tokenizer_file(), chunk_size=2000, overlap=40
    )
    assert counts.first().n_tokens == len(library()(text))
    assert char_counts[0] > len(text) and char_counts[1:] == [2 * 2000 + 80 + 1280]


def test_counts_are_correct_when_chunks_share_the_same_misalignment(spark, tmp_path):
    # Digits are grouped in threes from the start of a run, so all chunks inside this run are equally misaligned.
    tokenizer = Tokenizer.from_file(tokenizer_file())
    digit_splitter = pre_tokenizers.Split(Regex(r"\d{1,3}"), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [digit_splitter, tokenizer.pre_tokenizer]
    )
    tokenizer.save(f"{tmp_path}/threes.json")
    digits = "".join(map(str, np.random.default_rng(0).integers(0, 10, 4000)))
    rows = [(i, "a " * (20 + i) + digits + generate_text(i, 2000)) for i in range(3)]
    counts = count_tokens(
        documents(spark, rows), f"{tmp_path}/threes.json", chunk_size=300, overlap=45
    )
    assert collect_row_multiset(counts.drop("n_bytes")) == Counter(
        (i, len(tokenizer.encode(text).ids)) for i, text in rows
    )


def test_ignores_truncation_padding_and_trimming_in_tokenizer_file(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=9)
    tokenizer.normalizer, tokenizer.post_processor = (
        normalizers.NFC(),
        processors.ByteLevel(trim_offsets=True),
    )
    tokenizer.save(f"{tmp_path}/trimming.json")
    ids, offsets, _ = broadcast_encoder(spark, f"{tmp_path}/trimming.json")().locate(
        "one two three"
    )
    assert (ids.tolist(), offsets.tolist()) == (library()("one two three"), [0, 3, 7])


@given(st.integers(0, 2000), st.integers(1, 32), st.integers(0, 99))
def test_dac_round_trips_with_full_decode_and_random_access(length, bits, seed):
    rng = np.random.default_rng(seed)
    values = (
        rng.integers(0, 1 << bits, length) >> rng.integers(0, bits, length)
    ).astype(np.uint32)
    encoded = dac.DacArray(dac.encode(values))
    positions = rng.permutation(length)
    assert len(encoded) == length
    assert encoded.decode().tolist() == values.tolist()
    assert encoded.take(positions).tolist() == values[positions].tolist()


def test_dac_uses_multiple_levels_and_under_16_bits_per_token():
    ids = np.array(library()(generate_text(0, 5000)), np.uint32)
    assert len(dac.optimal_widths(ids)) > 1
    assert len(dac.encode(ids)) < 2 * len(ids)


def test_dac_rejects_truncated_data_and_out_of_range_positions():
    encoded = dac.encode(np.arange(100))
    with pytest.raises(ValueError):
        dac.DacArray(encoded[:-8])
    with pytest.raises(IndexError):
        dac.DacArray(encoded).take([100])


def test_token_files_store_all_documents_in_id_order_and_support_random_access(
    spark, tmp_path
):
    rows = make_edge_case_rows(300_000) + [
        (100 + i, generate_text(i, 40)) for i in range(60)
    ]
    with force_large_table_plans(spark):
        files = write_token_files(
            documents(spark, rows),
            str(tmp_path / "a corpus"),
            tokenizer_file(),
            end_id=50256,
        )
    stored_rows = sorted(
        files.documents().toArrow().to_pylist(), key=lambda row: row["start"]
    )
    expected = Counter((i, (*library()(text or ""), 50256)) for i, text in rows)
    assert (
        Counter((row["doc_id"], tuple(row["ids"])) for row in stored_rows) == expected
    )
    assert [row["doc_id"] for row in stored_rows] == sorted(
        (i for i, _ in rows), key=lambda i: (i is None, i)
    )
    assert [row["start"] for row in stored_rows] == np.cumsum(
        [0, *(len(row["ids"]) for row in stored_rows)]
    )[:-1].tolist()
    assert len(list(Path(tmp_path, "a corpus", "tokens").iterdir())) > 1

    corpus = [token for row in stored_rows for token in row["ids"]]
    valid_positions = [
        0,
        len(corpus) - 1,
        *np.random.default_rng(0).integers(0, len(corpus), 200).tolist(),
    ]
    positions_df = small_table(
        spark,
        [(position,) for position in [*valid_positions, -1, len(corpus), None]],
        "position bigint",
    )
    assert collect_row_multiset(files.tokens_at(positions_df)) == Counter(
        (position, corpus[position]) for position in valid_positions
    )
    last_entry = files.index().orderBy("start").collect()[-1]
    assert (
        open_segment(
            files.location, last_entry.file, last_entry.offset, last_entry.n_bytes
        ).take([0])
        == corpus[last_entry.start]
    )


def test_unsorted_files_preserve_input_order_and_survive_interrupted_write(
    spark, tmp_path, monkeypatch
):
    docs = small_table(
        spark,
        [(i, generate_text(i, 5)) for i in (5, 3, 9, 3, 1)],
        "doc_id bigint, text string",
    )
    write_token_files(docs, str(tmp_path), tokenizer_file(), sort=False)
    monkeypatch.setattr(token_files, "write_version", stop)
    with pytest.raises(Stopped):
        write_token_files(docs.limit(2), str(tmp_path), tokenizer_file())
    stored_df = TokenFiles(spark, str(tmp_path)).documents().orderBy("start")
    assert [row.doc_id for row in stored_df.collect()] == [5, 3, 9, 3, 1]
