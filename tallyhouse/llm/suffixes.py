"""Depth-limited suffix arrays and longest previous factors (LPF) for selected positions in a text.

Based on Crochemore and Ilie, "Computing longest previous factor in linear time and applications" (2008):
a suffix's longest earlier match is one of its nearest neighbours in suffix order that start before it,
and the match length is the minimum longest common prefix (LCP) value between the two.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


class PreviousFactors(NamedTuple):
    """The length of each suffix's longest earlier match, and the index of the matching suffix (-1 if none)."""

    lengths: np.ndarray
    sources: np.ndarray


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Each must be at least that long.

    Returns the sorted indices into ``starts`` and the LCP length of each suffix with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"V{depth}").ravel(), kind="stable")
    prefixes = prefixes[suffix_array]
    mismatches = np.ones((len(suffix_array), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return suffix_array, mismatches.argmax(axis=1)


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, shortest: int = 1
) -> PreviousFactors:
    """Compute the LPF array for suffixes indexed in text order, ignoring matches shorter than ``shortest``."""
    left = _find_previous_smaller(suffix_array, lcp, shortest)
    right = _find_previous_smaller(suffix_array[::-1], np.roll(lcp, -1)[::-1], shortest)
    lengths, sources = np.empty((2, len(suffix_array)), np.int64)
    lengths[suffix_array] = np.maximum(left.lengths, right.lengths[::-1])
    sources[suffix_array] = np.where(
        left.lengths >= right.lengths[::-1], left.sources, right.sources[::-1]
    )
    return PreviousFactors(lengths, sources)


def _find_previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, shortest: int
) -> PreviousFactors:
    """Find each suffix array entry's previous smaller value and its match length, using pointer jumping."""
    prev = np.arange(len(suffix_array)) - 1
    lengths = lcp.copy()
    active = np.arange(len(suffix_array))
    while len(
        active := active[
            (lengths[active] >= shortest)
            & (suffix_array[prev[active]] > suffix_array[active])
        ]
    ):
        skipped = prev[active]
        lengths[active], prev[active] = (
            np.minimum(lengths[active], lengths[skipped]),
            prev[skipped],
        )
    has_match = lengths >= shortest
    return PreviousFactors(
        np.where(has_match, lengths, 0), np.where(has_match, suffix_array[prev], -1)
    )
