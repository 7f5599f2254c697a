"""Near-duplicate detection using SimHash fingerprints and pivot-based filtering.

Each fingerprint gets a vector of Hamming distances to fixed reference fingerprints (pivots). By the
triangle inequality, the largest elementwise difference between two vectors is a lower bound on the
fingerprints' distance. Pairs whose bound exceeds the threshold are pruned, and the rest are verified.

To distribute the work, fingerprints are compared only within buckets that share some bit blocks, as in
Manku, Jain and Das Sarma (WWW 2007); every near-duplicate pair shares a bucket. Identical fingerprints are
deduplicated, oversized buckets are split into tiles, and tasks emit one edge per fingerprint, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import concat_ranges, find_run_offsets
from tallyhouse.llm.rows import ROW_KEY, with_row_key, store
from tallyhouse.llm.tasks import Columns, annotate, map_batches
from tallyhouse.llm.texts import WHITESPACE_TABLE, Texts, Words
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import join_lookup, join_salted
from tallyhouse.runtime import materialize, get_shuffle_partitions

_HASH_SEED = 42
_TILE_KEY = ["mask", "bits", "low", "high"]
# Approximate size limit for buckets of unrelated fingerprints.
_BUCKET_SIZE = 64
_MAX_SHARED_BLOCKS = 4


def with_fingerprint(
    docs: DataFrame, shingle_words: int = 4, text_column: str = "text"
) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bits set in more than half of the XXH64 hashes of a text's shingles.

    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words is a single shingle; one with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    return annotate(
        docs,
        text_column,
        "fingerprint bigint",
        lambda texts: [_compute_simhashes(texts, shingle_words)],
    )


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return each row's id, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id``
    is the minimum id in the connected component.

    Null and empty texts have fingerprint 0 and are matched as usual. Texts are never truncated. Duplicate
    rows and rows with a null or duplicate id each get their own result; a component with only null ids has
    a null id. Empty input returns no rows. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    clustered = _with_component_min(texts, "id", shingle_words, max_distance)
    return clustered.select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.col("least").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`near_duplicates` component, choosing one with the minimum id."""
    keyed = with_row_key(docs, id_column, text=F.col(text_column), row=F.struct("*"))
    texts = keyed.select(F.struct(*ROW_KEY).alias("place"), "text")
    duplicates = _with_component_min(
        texts, "place", shingle_words, max_distance
    ).filter("place <> least")
    return join_lookup(
        keyed.drop("text"), duplicates.select("place.*"), ROW_KEY, "left_anti"
    ).select("row.*")


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    n_pivots: int = 32,
    tile_size: int = 1024,
    shared_blocks: int | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) over distinct fingerprints with the same connectivity as all near-duplicate pairs.

    A task compares about ``tile_size`` fingerprints from a bucket at a time. Fingerprints in a bucket match on
    ``shared_blocks`` bit blocks, which by default grows with the input. Neither setting affects the components.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie in 0..63.")
    masks = _bucket_masks(
        max_distance,
        shared_blocks or _choose_shared_blocks(fingerprints.count(), max_distance),
    )
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<bigint>")).alias("mask")
    )
    bucketed = bucketed.withColumn("bits", F.expr("fingerprint & mask"))
    oversized_buckets = (
        bucketed.groupBy("mask", "bits").count().filter(F.col("count") > tile_size)
    )
    # Split oversized buckets into parts to limit skew. Each pair of parts forms a tile.
    tiles = (
        join_lookup(bucketed, oversized_buckets, ["mask", "bits"], "left")
        .withColumn(
            "parts", F.coalesce(F.ceil(2 * F.col("count") / tile_size), F.lit(1))
        )
        .withColumn("part", F.expr("pmod(xxhash64(fingerprint), parts)"))
        .withColumn("other", F.expr("explode(sequence(0, parts - 1))"))
        .filter("other <> part OR parts = 1")
        .selectExpr(
            "mask",
            "bits",
            "least(part, other) AS low",
            "greatest(part, other) AS high",
            "fingerprint",
        )
        .repartition(get_shuffle_partitions(fingerprints.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
    )
    pivots = np.random.default_rng(_HASH_SEED).integers(0, 1 << 64, n_pivots, np.uint64)

    def find_batch_edges(batch: pa.RecordBatch) -> Iterator[Columns]:
        sizes = np.diff(
            find_run_offsets(*(batch[name].to_numpy() for name in _TILE_KEY))
        )
        hashes = batch["fingerprint"].to_numpy().view(np.uint64)
        yield _find_spanning_edges(
            hashes, np.repeat(np.arange(len(sizes)), sizes), pivots, max_distance
        )

    return map_batches(
        tiles, "a bigint, b bigint", find_batch_edges, together=_TILE_KEY
    )


def _with_component_min(
    df: DataFrame, column: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``column`` and ``fingerprint``, with its component's minimum ``column`` as ``least``."""
    hashed = store(
        with_fingerprint(df, shingle_words).select(column, "fingerprint"),
        "fingerprints",
    )
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min(column).alias("own"), F.count("*").alias("copies")
        )
    )
    components = connected_components(find_fingerprint_edges(distinct, max_distance))
    # Most fingerprints have no duplicates or edges, so they can be left out of the lookup table.
    clustered = materialize(
        distinct.join(components, F.expr("fingerprint = node"), "left")
        .filter("copies > 1 OR node IS NOT NULL")
        .selectExpr(
            "fingerprint", "own", "coalesce(component, fingerprint) AS component"
        )
    )
    component_mins = clustered.groupBy("component").agg(F.min("own").alias("least"))
    lookup = join_salted(clustered, component_mins, ["component"]).select(
        "fingerprint", "least"
    )
    return join_lookup(hashed, lookup, ["fingerprint"], "left").withColumn(
        "least", F.coalesce("least", column)
    )


def _compute_simhashes(texts: Texts, shingle_words: int) -> np.ndarray:
    words = Words(texts, WHITESPACE_TABLE)
    joined, spaces = words.joined()
    lengths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    slices = map(
        slice,
        memoryview(spaces[starts] + 1),
        memoryview(spaces[starts + np.repeat(lengths, n_shingles)]),
    )
    shingle_hashes = map(
        xxhash.xxh64_intdigest, map(joined.__getitem__, slices), repeat(_HASH_SEED)
    )
    hash_bytes = (
        np.fromiter(shingle_hashes, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)
    )

    nonempty = np.flatnonzero(n_shingles)
    text_offsets = np.cumsum(n_shingles)[nonempty] - n_shingles[nonempty]
    fingerprints = np.zeros(len(texts), np.uint64)
    for byte_index, byte_values in enumerate(hash_bytes.T.copy()):
        for bit in range(8):
            bit_counts = np.add.reduceat(
                byte_values >> bit & 1, text_offsets, dtype=np.uint32
            )
            fingerprints[nonempty[bit_counts > n_shingles[nonempty] // 2]] |= np.uint64(
                1 << 8 * byte_index + bit
            )
    return fingerprints.view(np.int64)


def _choose_shared_blocks(n_fingerprints: int, max_distance: int) -> int:
    required_bits = math.log2(max(n_fingerprints / _BUCKET_SIZE, 1))
    candidates = (
        n
        for n in range(1, _MAX_SHARED_BLOCKS)
        if 64 * n / (max_distance + n) >= required_bits
    )
    return next(candidates, _MAX_SHARED_BLOCKS)


def _bucket_masks(max_distance: int, shared_blocks: int) -> list[int]:
    """Build masks of ``shared_blocks`` bit blocks so that any pair within ``max_distance`` matches on at least one."""
    n_blocks = max_distance + shared_blocks
    blocks = [
        sum(1 << bit for bit in range(offset, 64, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, shared_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_spanning_edges(
    hashes: np.ndarray, tile_ids: np.ndarray, pivots: np.ndarray, max_distance: int
) -> Columns:
    """Return an edge from each non-root fingerprint to the root of its connected component within the tile."""
    pivot_distances = np.bitwise_count(hashes[:, None] ^ pivots).astype(np.int8)
    # Sorting by tile and distance to the first pivot limits each fingerprint's candidates to a short window after it.
    sort_keys = tile_ids * 128 + pivot_distances[:, 0]
    # Break ties by fingerprint so that a retried task emits identical edges.
    order = np.lexsort([hashes, sort_keys])
    sort_keys = sort_keys[order]
    hashes = hashes[order]
    pivot_distances = pivot_distances[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")
    roots = np.arange(len(hashes))
    active = np.arange(len(hashes))
    for lag in count(1):
        active = active[active + lag < window_ends[active]]
        if not len(active):
            break
        left = active[roots[active] != roots[active + lag]]
        left = left[
            np.abs(pivot_distances[left] - pivot_distances[left + lag]).max(axis=1)
            <= max_distance
        ]
        left = left[np.bitwise_count(hashes[left] ^ hashes[left + lag]) <= max_distance]
        roots = _union_components(roots, left, left + lag)
    has_edge = hashes != hashes[roots]
    return [hashes[has_edge].view(np.int64), hashes[roots[has_edge]].view(np.int64)]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
