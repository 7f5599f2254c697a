"""A cache of token ids per word, to avoid tokenizing the same word repeatedly."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tallyhouse.llm.texts import (
    BYTE_PREFIX_MASKS,
    Texts,
    sliding_uint64_view,
    pair_hashes,
)

# A key is three 64-bit integers holding the word's zero-padded bytes and one length byte.
_KEY_PARTS = 3
_KEY_BYTES = 8 * _KEY_PARTS
_KEY_MASKS = BYTE_PREFIX_MASKS[
    np.clip(np.arange(_KEY_BYTES + 1) - 8 * np.arange(_KEY_PARTS)[:, None], 0, 8)
]


class Tokens(NamedTuple):
    """Token ids for a batch of texts: text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def joined(cls, batches: Sequence[Tokens]) -> Tokens:
        """Concatenate ``batches`` in order."""
        starts = lengths_to_offsets([len(batch.ids) for batch in batches])
        ids = np.concatenate(
            [np.empty(0, np.uint32), *(batch.ids for batch in batches)]
        )
        return cls(
            ids,
            np.concatenate(
                [
                    [0],
                    *(
                        start + batch.bounds[1:]
                        for start, batch in zip(starts, batches)
                    ),
                ]
            ),
        )

    def take(self, indices: np.ndarray) -> Tokens:
        """Return the token ids of the texts at ``indices``."""
        starts = self.bounds[indices]
        lengths = self.bounds[1:][indices] - starts
        return Tokens(
            self.ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )


class WordCache:
    """An array-backed hash table whose vectorized batch lookups are much faster than a dict.

    On a collision, the new word overwrites the slot. Hits are verified against the word's bytes, and words
    too long for a key are always encoded. The cache is cleared once it holds more than ``max_ids`` token ids.
    """

    def __init__(self, slot_bits: int = 22, max_ids: int = 8_000_000):
        self._slot_bits = slot_bits
        self._max_ids = max_ids
        self._clear()

    def look_up(self, words: Texts, encode: Callable[[Texts], Tokens]) -> Tokens:
        """Return the token ids of each word, calling ``encode`` on the deduplicated cache misses."""
        if self._tokens.bounds[self._size] > self._max_ids:
            self._clear()
        keys = _keys(words)
        slots = (reduce(pair_hashes, keys) >> np.uint64(64 - self._slot_bits)).view(
            np.int64
        )
        entries = self._entry_of_slot[slots].astype(np.int64)
        misses = np.flatnonzero(
            np.logical_or.reduce(
                [cached[entries] != key for cached, key in zip(self._keys, keys)]
            )
        )

        dict_array = words.to_arrow().take(misses).dictionary_encode()
        new_words = Texts.of(dict_array.dictionary)
        dict_indices = dict_array.indices.to_numpy()
        word_indices = np.empty(len(new_words), np.int64)
        word_indices[dict_indices] = misses
        entries[misses] = self._size + dict_indices
        cacheable_indices = word_indices[np.diff(new_words.bounds) < _KEY_BYTES]
        self._entry_of_slot[slots[cacheable_indices]] = entries[cacheable_indices]
        self._add([key[word_indices] for key in keys], encode(new_words))
        return self._tokens.take(entries)

    def _add(self, keys: list[np.ndarray], tokens: Tokens) -> None:
        ids, offsets = self._tokens
        num_ids = offsets[self._size]
        self._keys = [
            _write_with_resize(cached, self._size, key)
            for cached, key in zip(self._keys, keys)
        ]
        self._tokens = Tokens(
            _write_with_resize(ids, num_ids, tokens.ids),
            _write_with_resize(offsets, self._size, num_ids + tokens.bounds),
        )
        self._size += len(tokens.bounds) - 1

    def _clear(self) -> None:
        # Entry 0 is the empty word, which all free slots point to.
        self._entry_of_slot = np.zeros(1 << self._slot_bits, np.int32)
        self._size = 1
        self._keys = list(np.zeros((_KEY_PARTS, 1), np.uint64))
        self._tokens = Tokens(np.empty(0, np.uint32), np.zeros(2, np.int64))


def _write_with_resize(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at ``start`` and return the array, growing it by doubling to amortize small appends."""
    end = start + len(values)
    if end > len(array):
        array, prefix = np.empty(2 * end, array.dtype), array[:start]
        array[:start] = prefix
    array[start:end] = values
    return array


def _keys(words: Texts) -> list[np.ndarray]:
    uint64_view = sliding_uint64_view(words.data, beyond=_KEY_BYTES)
    starts = words.bounds[:-1]
    lengths = np.minimum(np.diff(words.bounds), _KEY_BYTES)
    keys = [
        uint64_view[8 * part :][starts] & masks[lengths]
        for part, masks in enumerate(_KEY_MASKS)
    ]
    keys[-1] = keys[-1] << np.uint64(8) | lengths.view(np.uint64)
    return keys
