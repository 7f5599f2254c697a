"""A common interface for tokenizers: ``tokenizers`` for .json files, ``sentencepiece`` for .model files.

No BOS, EOS or padding tokens are added and nothing is truncated. Special tokens inside a text get the
library's default handling. Invalid UTF-8 bytes are replaced with U+FFFD.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import chain, pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.tasks import CHUNK_BYTES, cache_per_worker
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.word_cache import Tokens, WordCache

# Bytes of text encoded per batch. Each batch becomes one segment of a token file.
ENCODE_BATCH_BYTES = 1 << 21

_MAX_FILE_BYTES = 64 << 20
_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


class TokensWithOffsets(NamedTuple):
    """A text's token ids, their starting character offsets, and whether each is a boundary no token can span."""

    ids: np.ndarray
    offsets: np.ndarray
    starts_word: np.ndarray


class Encoder(Protocol):
    """The tokenizer interface required by the operators."""

    # Number of context characters that can affect whether a position is a word boundary.
    reach: int

    def encode(self, texts: Texts) -> Tokens:
        """Encode complete texts into token ids."""

    def locate(self, text: str) -> TokensWithOffsets:
        """Encode a text into token ids with their character offsets."""


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer and return a getter for use in tasks. Only the driver needs the file."""
    if os.path.getsize(tokenizer_file) > _MAX_FILE_BYTES:
        raise ValueError(
            f"{tokenizer_file} has over {_MAX_FILE_BYTES} bytes, too many for a vocabulary."
        )
    loaders = {".json": _load_json_encoder, ".model": _SentencePieceEncoder}
    extension = os.path.splitext(tokenizer_file)[1]
    if extension not in loaders:
        raise ValueError(
            f"A tokenizer file ends in {' or '.join(loaders)}, unlike {tokenizer_file}."
        )
    with open(tokenizer_file, "rb") as file:
        return cache_per_worker(spark, loaders[extension], file.read())


def _load_json_encoder(content: bytes) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder_cls = (
        _CachingEncoder
        if _is_plain_byte_level_bpe(json.loads(content))
        else _JsonEncoder
    )
    return encoder_cls(content)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for plain byte-level BPE, where splitting with :func:`_find_word_boundaries` preserves the tokens."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            symbol in model["vocab"] for symbol in pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            re.search(r"[^!-~]|[.,]", token["content"])
            or any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config.get("added_tokens", [])
        )
    )


class _SentencePieceEncoder:
    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = [
            self._model.id_to_piece(piece_id)
            for piece_id in range(self._model.vocab_size())
        ]
        spans_words = any(_WORD_START in piece.lstrip(_WORD_START) for piece in pieces)
        self._starts_word = np.array(
            [piece.startswith(_WORD_START) and not spans_words for piece in pieces]
        )
        self.reach = max(map(len, pieces))

    def encode(self, texts: Texts) -> Tokens:
        return _flatten_tokens(
            [self._model.encode(_decode_utf8(text)) for text in texts]
        )

    def locate(self, text: str) -> TokensWithOffsets:
        encoded = self._model.encode(text, out_type="offset_mapping")
        ids = np.array(encoded["ids"], np.int64)
        return TokensWithOffsets(
            ids, _start_offsets(encoded["offsets"]), self._starts_word[ids]
        )


class _JsonEncoder:
    # Length of the longest literal in common pre-tokenizer regexes ('ll), plus one character of lookahead.
    _PATTERN_REACH = 4

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable the post-processor: it adds no tokens here, but might trim whitespace from the offsets.
        self._tokenizer.post_processor = None
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.reach = self._PATTERN_REACH + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def encode(self, texts: Texts) -> Tokens:
        return self._encode([_decode_utf8(text) for text in texts])

    def locate(self, text: str) -> TokensWithOffsets:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        starts_word = np.diff(np.array(encoded.word_ids, np.int64), prepend=-1) != 0
        return TokensWithOffsets(
            np.array(encoded.ids, np.int64),
            _start_offsets(encoded.offsets),
            starts_word,
        )

    def _encode(self, texts: list[str]) -> Tokens:
        encode = self._tokenizer.encode_batch_fast
        return _flatten_tokens(
            [encode([text], add_special_tokens=False)[0].ids for text in texts]
        )


class _CachingEncoder(_JsonEncoder):
    """A byte-level BPE encoder that caches the tokens of each distinct word, making it many times faster."""

    _WORDS_PER_CALL = 64
    # When boundaries are further apart, as in Chinese text, fall back to the library to find word starts.
    _MAX_CUT_DISTANCE = 200

    def __init__(self, content: bytes):
        super().__init__(content)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._cache = WordCache()

    def encode(self, texts: Texts) -> Tokens:
        try:
            texts.to_arrow().cast(pa.large_string())
        except pa.ArrowInvalid:
            texts = Texts.of(map(_decode_utf8, texts))
        word_bounds = _find_word_boundaries(texts)
        chunks = Texts(texts.data, word_bounds).parts(CHUNK_BYTES)
        ids, token_bounds = Tokens.joined(
            [self._cache.look_up(words, self._encode_words) for words in chunks]
        )
        return Tokens(ids, token_bounds[np.searchsorted(word_bounds, texts.bounds)])

    def locate(self, text: str) -> TokensWithOffsets:
        texts = Texts.of([text])
        word_bounds = _find_word_boundaries(texts)
        if np.diff(word_bounds).max(initial=0) > self._MAX_CUT_DISTANCE:
            return super().locate(text)
        ids, token_bounds = self._cache.look_up(
            Texts(texts.data, word_bounds), self._encode_words
        )
        starts_word = np.zeros(len(ids), bool)
        starts_word[token_bounds[:-1]] = True
        return TokensWithOffsets(
            ids,
            texts.character_offsets(0, lengths_to_offsets(self._token_bytes[ids])[:-1]),
            starts_word,
        )

    def _encode_words(self, words: Texts) -> Tokens:
        # Batch words whose boundaries survive concatenation, then split the tokens back out by byte length.
        joinable = (
            _is_space_or_newline(words.data[words.bounds[:-1]])
            & _ends_non_whitespace(words.data)[words.bounds[1:] - 1]
        )
        order = np.argsort(~joinable, kind="stable")
        num_joinable = np.count_nonzero(joinable)
        words = Texts.of(words.to_arrow().take(order))
        batch_bounds = words.bounds[
            np.r_[: num_joinable : self._WORDS_PER_CALL, num_joinable : len(words) + 1]
        ]
        ids = self._encode(
            [
                words.data[start:end].tobytes().decode()
                for start, end in pairwise(batch_bounds)
            ]
        ).ids
        return Tokens(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), words.bounds),
        ).take(np.argsort(order))


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return the offsets where the byte-level pre-tokenizer splits regardless of context, plus the text bounds.

    It always splits where whitespace begins, and between a letter and a full stop or comma.
    """
    prev_byte = texts.data[:-1]
    next_byte = texts.data[1:]
    is_letter = (prev_byte | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:-1] = _ends_non_whitespace(prev_byte) & _is_space_or_newline(
        next_byte
    ) | is_letter & ((next_byte == ord(".")) | (next_byte == ord(",")))
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _ends_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, whether a character ending there is guaranteed not to be whitespace."""
    is_non_whitespace = data > ord(" ")
    # In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
    maybe_unicode_space = np.logical_or.reduce(
        [data[:-1] == byte for byte in (0x80, 0x81, 0x9A, 0xC2)]
    )
    is_non_whitespace[1:] &= ~(maybe_unicode_space & (data[1:] >= 0x80))
    return is_non_whitespace


def _decode_utf8(text: bytes) -> str:
    return text.decode("utf-8", "replace")


def _flatten_tokens(encoded: list[list[int]]) -> Tokens:
    bounds = lengths_to_offsets([len(ids) for ids in encoded])
    return Tokens(
        np.fromiter(chain.from_iterable(encoded), np.uint32, bounds[-1]), bounds
    )


def _start_offsets(offsets: list[tuple[int, int]]) -> np.ndarray:
    return np.array([start for start, _ in offsets], np.int64)
