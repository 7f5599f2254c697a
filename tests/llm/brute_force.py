"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import xxhash


def to_lowercase_bytes(text: str | None) -> bytes:
    """Encode text as UTF-8, lowercasing ASCII letters only."""
    return (text or "").encode().lower()


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint."""
    words = to_lowercase_bytes(text).split()
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    """Map each node to its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def hamming_components(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset[int]]:
    """Compute :func:`components`, linking fingerprints within Hamming distance ``max_distance``."""
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return components(fingerprints, edges)


def find_duplicate_spans(
    texts: list[bytes], min_length: int, keep_first: bool
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by duplicate substrings. Texts must be in corpus order."""
    counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    seen, spans = set(), []
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            window = text[i : i + min_length]
            if window in seen if keep_first else counts[window] > 1:
                duplicate_mask[i : i + min_length] = b"\x01" * min_length
            seen.add(window)
        spans.append([run.span() for run in re.finditer(b"\x01+", duplicate_mask)])
    return spans


def measure_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple[int, int, list[str], list[str]]:
    """Return the word count, contaminated word count, matched item IDs and verbatim matched passages."""

    def tokenize(text: str | None) -> list[re.Match]:
        return list(
            re.finditer(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", to_lowercase_bytes(text).decode()
            )
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        words = [token[0] for token in tokenize(item_text)]
        for i in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[i : i + ngram_size])].add(item_id)
    tokens = tokenize(text)
    words, matched_positions, matched_ids = [token[0] for token in tokens], set(), set()
    for size in set(map(len, item_ids_by_ngram)):
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in item_ids_by_ngram:
                matched_positions.update(range(i, i + size))
                matched_ids |= item_ids_by_ngram[tuple(words[i : i + size])]
    runs = [
        list(run)
        for is_match, run in groupby(range(len(words)), matched_positions.__contains__)
        if is_match
    ]
    passages = [text[tokens[run[0]].start() : tokens[run[-1]].end()] for run in runs]
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        passages,
    )


def top_inner_products(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    """Return each query's top k non-self matches as (query ID, rank, candidate ID, score). Queries must be candidates."""

    def drop_nulls(rows: list[tuple]) -> list[tuple]:
        return [
            (i, vector)
            for i, vector in rows
            if i is not None and vector is not None and None not in vector
        ]

    results = []
    for query_id, query_vector in drop_nulls(queries):
        other_candidates = drop_nulls(candidates)
        other_candidates.remove((query_id, query_vector))
        scores = [
            (-sum(a * b for a, b in zip(query_vector, vector)), i)
            for i, vector in other_candidates
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], start=1)
        ]
    return results


def capped_targets(
    sizes: dict, weights: dict, budget_fraction: float, max_passes: float
) -> dict:
    """Allocate per-source targets by weight, redistributing the excess until no source exceeds its cap."""
    allocated: dict = {}
    while active_weights := {
        source: weights[source]
        for source in sizes
        if source not in allocated and weights[source]
    }:
        remaining = budget_fraction * sum(sizes.values()) - sum(allocated.values())
        targets = {
            source: remaining * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        capped = {
            source: max_passes * sizes[source]
            for source in active_weights
            if targets[source] > max_passes * sizes[source]
        }
        allocated |= capped or targets
    return {source: allocated.get(source, 0) for source in sizes}
