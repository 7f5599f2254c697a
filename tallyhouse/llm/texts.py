"""Text batches stored in a contiguous byte array, with vectorized word splitting and hashing."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    iter_chunk_ranges,
    concat_ranges,
    sums,
)

# Bit masks that select the first 0 to 8 bytes of a little-endian uint64.
BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)

_SPACE = ord(" ")
# Odd 64-bit multipliers: the golden ratio constant and a constant from the SplitMix64 finalizer.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``. Nulls are treated as empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Iterable[bytes | str | None]) -> Texts:
        """Create a batch from an Arrow array (zero-copy) or an iterable."""
        array = (
            texts
            if isinstance(texts, pa.Array)
            else pa.array(list(texts), pa.large_binary())
        )
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.bounds[index] : self.bounds[index + 1]].tobytes()

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.bounds.tolist())
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def part(self, first: int, end: int) -> Texts:
        """Return the texts in the index range ``[first, end)``."""
        bounds = self.bounds[first : end + 1]
        return Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def parts(self, max_bytes: int) -> Iterator[Texts]:
        """Yield consecutive batches of up to ``max_bytes``. A longer text gets its own batch."""
        return (
            self.part(first, end)
            for first, end in iter_chunk_ranges(self.bounds, max_bytes)
        )

    def character_offsets(self, index: int, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the text at ``index`` to character offsets."""
        continuations = np.flatnonzero(self.part(index, index + 1).data >> 6 == 0b10)
        return byte_offsets - np.searchsorted(continuations, byte_offsets)


def _build_translation_table(separators: bytes) -> bytes:
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


# Translation tables for splitting words on ASCII whitespace or on any non-alphanumeric ASCII character.
WHITESPACE_TABLE = _build_translation_table(string.whitespace.encode())
PUNCTUATION_TABLE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


class Words:
    """The words of a text batch, ASCII-lowercased and indexed consecutively across all texts.

    Word ``j`` is ``data[starts[j]:ends[j]]``, and text ``i`` contains the words in the range
    ``[bounds[i], bounds[i + 1])``. In ``data``, text ``i`` starts at ``origins[i]`` and each separator
    is replaced with a space, so offsets within a text are preserved.
    """

    def __init__(self, texts: Texts, translation_table: bytes):
        self.data = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(translation_table), np.uint8
        )
        self.origins = texts.bounds + np.arange(1, len(texts) + 2)
        in_word = self.data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(boundaries, self.origins) // 2

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def joined(self) -> tuple[bytes, np.ndarray]:
        """Return all words separated and surrounded by single spaces, and the offsets of those spaces."""
        keep_mask = self.data != _SPACE
        keep_mask[0] = keep_mask[self.ends] = True
        return self.data[keep_mask].tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte blocks."""
        blocks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = pair_hashes(
            blocks[self.starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)],
            lengths.view(np.uint64),
        )
        long_idx = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_extra)
        offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
        chunks = (
            blocks[self.starts[word_idx] + offsets]
            & BYTE_PREFIX_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_idx] += sums(
            pair_hashes(chunks, ~offsets.view(np.uint64)),
            lengths_to_offsets(n_extra),
            np.uint64,
        )
        return hashes

    def stem_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ``size``-byte prefix hashes of words longer than ``size`` bytes (``size <= 8``)."""
        word_idx = np.flatnonzero(self.ends - self.starts > size)
        return word_idx, pair_hashes(
            sliding_uint64_view(self.data)[self.starts[word_idx]]
            & BYTE_PREFIX_MASKS[size],
            np.uint64(0),
        )


def sliding_uint64_view(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """Return the uint64 at each byte offset and at ``beyond`` extra offsets, zero-padding past the end."""
    return np.ndarray(
        len(data) + beyond, "<u8", np.pad(data, (0, beyond + 8)), strides=(1,)
    )


def rolling_hashes(data: np.ndarray, window_size: int, seed: int) -> np.ndarray:
    """Hash every substring of ``window_size`` bytes using differences of polynomial prefix sums."""
    base = _GOLDEN_RATIO_64 * (8 * seed + 1) % 2**64
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_powers(base, len(data)) * data, out=prefix_sums[1:])
    window_sums = prefix_sums[window_size:] - prefix_sums[:-window_size]
    return _mix_hashes(window_sums * _powers(pow(base, -1, 2**64), len(window_sums)))


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    return _mix_hashes(_mix_hashes(first * np.uint64(_GOLDEN_RATIO_64)) + second)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(31)
    values *= np.uint64(_MIX_MULTIPLIER)
    return values
