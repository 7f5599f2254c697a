"""A Bloom filter over word n-grams that rules out non-matching texts in bounded memory."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.texts import Words, pair_hashes, rolling_hashes

MAX_FILTER_BYTES = 64 << 20

# Sized for a false positive rate below one in a million per n-gram.
_BYTES_PER_ITEM_BYTE = 3
_PROBES = 8


class WindowFilter:
    """A Bloom filter over n-grams of ``window`` words, sized for items totalling about ``item_bytes``.

    An item shorter than ``window`` is treated as a single n-gram. Memory is capped at ``MAX_FILTER_BYTES``;
    exceeding the capacity increases false positives but never causes false negatives.
    """

    def __init__(self, window: int, item_bytes: int):
        self._window = window
        self._lengths: set[int] = set()
        self._table = np.zeros(
            min(_BYTES_PER_ITEM_BYTE * item_bytes + 1, MAX_FILTER_BYTES), np.uint8
        )

    def add(self, items: Words) -> None:
        """Add all n-grams of ``items`` to the filter."""
        word_hashes = items.hashes()
        item_indices = items.owners()
        lengths = np.minimum(items.counts, self._window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            self._lengths.add(length)
            window_hashes, window_item_indices = _hash_windows(
                word_hashes, item_indices, length
            )
            window_hashes = window_hashes[lengths[window_item_indices] == length]
            for probe in range(_PROBES):
                np.bitwise_or.at(self._table, *self._slots(window_hashes, probe))

    def suspects(self, texts: Words) -> np.ndarray:
        """Return a boolean mask of the texts that may contain an n-gram in the filter."""
        word_hashes = texts.hashes()
        text_indices = texts.owners()
        may_match = np.zeros(len(texts.counts), bool)
        for length in self._lengths:
            window_hashes, window_text_indices = _hash_windows(
                word_hashes, text_indices, length
            )
            for probe in range(_PROBES):
                byte_offsets, bit_masks = self._slots(window_hashes, probe)
                hits = np.flatnonzero(self._table[byte_offsets] & bit_masks)
                window_hashes = window_hashes[hits]
                window_text_indices = window_text_indices[hits]
            may_match[window_text_indices] = True
        return may_match

    def _slots(
        self, window_hashes: np.ndarray, probe: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's byte offset and bit mask in the table for the given probe."""
        slots = (pair_hashes(window_hashes + probe, window_hashes) >> 32) * (
            8 * len(self._table)
        ) >> 32
        return (slots >> 3).view(np.int64), 1 << (slots & 7).astype(np.uint8)


def _hash_windows(
    word_hashes: np.ndarray, text_indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every n-gram of ``length`` words that does not cross a text boundary."""
    window_hashes = rolling_hashes(word_hashes, length, seed=0)
    window_text_indices = text_indices[: len(window_hashes)]
    within_text = window_text_indices == text_indices[length - 1 :]
    return window_hashes[within_text], window_text_indices[within_text]
