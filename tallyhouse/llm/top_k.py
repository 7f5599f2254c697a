"""Exact top-k search by integer inner product, using the three-phase uniform threshold (TPUT) algorithm.

Based on Cao and Wang, "Efficient top-k query calculation in distributed networks" (PODC 2004). Vector
components are split into m slices, so a score is the sum of m partial scores. For each query, every block
of candidate rows has one list of partial scores per slice.

1. Take the top k rows of each list. The k-th highest full score among them is a safe cutoff, since k
   rows are known to reach it.
2. Send the cutoff to all lists. A row that reaches it has at least one partial score >= cutoff / m, so only
   those entries are collected. Missing entries are below that threshold, which bounds the row's score.
3. Look up the remaining partial scores of rows whose upper bound reaches the cutoff, and rank those rows.

Each task holds one query block and all lists of one row block, so the many phase 2 entries are never
shuffled; only rows whose full score reaches the cutoff are.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.rows import ROW_KEY, with_row_key
from tallyhouse.llm.tasks import Columns, map_batches
from tallyhouse.runtime import materialize, get_shuffle_partitions

_QUERY_KEY = ["query_block", "query"]
_MAX_SCORES_PER_BATCH = 1 << 20


def quantize(vector_column: str, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null or non-finite."""
    vector = F.col(vector_column).cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(vector, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    slices: int = 2,
    query_block: int = 2048,
    row_block: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, id and ``score``.

    Vectors are integer arrays, and ties are broken by ascending id. With ``skip_own``, a query that is also
    a candidate does not match its own row, but still matches duplicates of it. Scores that could exceed
    62 bits raise an error.

    Rows with a null id, vector or component are excluded. Shorter or empty vectors are zero-padded.
    Duplicate candidates are ranked separately, and duplicate queries each get their own results. Empty
    input returns no rows. Other columns are ignored.
    """
    if min(k, slices, query_block, row_block) < 1:
        raise ValueError("k, slices and the block sizes must be positive.")
    query_blocks, num_query_blocks = _build_blocks(
        queries, "query", query_block, id_column, vector_column
    )
    row_blocks, num_row_blocks = _build_blocks(
        candidates, "row", row_block, id_column, vector_column
    )
    num_partitions = min(
        num_query_blocks * num_row_blocks, get_shuffle_partitions(queries.sparkSession)
    )
    search_k = k + skip_own

    def build_tiles(blocks: DataFrame) -> DataFrame:
        left = _replicate_blocks(blocks, "row_block", num_row_blocks, num_partitions)
        right = _replicate_blocks(
            row_blocks, "query_block", num_query_blocks, num_partitions
        )
        return left.join(right.hint("merge"), ["query_block", "row_block"])

    def find_initial_candidates(batch: pa.RecordBatch) -> Iterator[Columns]:
        return (
            scores.best_named(search_k)
            for scores in _iter_partial_scores(batch, slices)
        )

    def find_final_candidates(batch: pa.RecordBatch) -> Iterator[Columns]:
        return (
            scores.reaching_cutoff(search_k)
            for scores in _iter_partial_scores(batch, slices)
        )

    score_schema = "query_block bigint, query int, query_id bigint, id bigint, score bigint, own boolean"
    rank = F.row_number().over(
        Window.partitionBy(*_QUERY_KEY).orderBy(F.desc("score"), "id")
    )
    cutoffs = (
        map_batches(build_tiles(query_blocks), score_schema, find_initial_candidates)
        .withColumn("rank", rank)
        .filter(F.col("rank") == search_k)
        .groupBy("query_block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("query", "score"))).alias(
                "cutoffs"
            )
        )
    )
    self_match_rank = F.min(F.when(F.col("own") & skip_own, F.col("rank"))).over(
        Window.partitionBy(*_QUERY_KEY)
    )
    return (
        map_batches(
            build_tiles(query_blocks.join(materialize(cutoffs), "query_block", "left")),
            score_schema,
            find_final_candidates,
        )
        .withColumn("rank", rank)
        .filter(F.col("rank") <= search_k)
        .withColumn("skipped", F.coalesce(self_match_rank, F.lit(k + 1)))
        .filter("rank <> skipped")
        .select(
            "query_id",
            F.expr("rank - int(rank > skipped) AS rank"),
            F.col("id").alias(id_column),
            "score",
        )
    )


class _PartialScores(NamedTuple):
    """Partial scores of a batch of queries against one row block, indexed as ``partial[slice, query, row]``."""

    query_block: int
    queries: np.ndarray
    query_ids: np.ndarray
    own_scores: np.ndarray
    cutoffs: np.ndarray
    row_ids: np.ndarray
    partial: np.ndarray

    def best_named(self, k: int) -> Columns:
        """Phase 1: take the top ``k`` rows of each slice and return the best ``k`` per query by full score."""
        limit = min(k, len(self.row_ids))
        candidate_mask = np.zeros(self.partial.shape[1:], bool)
        for scores in self.partial:
            np.put_along_axis(
                candidate_mask,
                np.argpartition(scores, -limit)[:, -limit:],
                True,
                axis=1,
            )
        return self._resolved(candidate_mask, k)

    def reaching_cutoff(self, k: int) -> Columns:
        """Phases 2 and 3: prune rows by upper bound and return the top ``k`` per query that reach the cutoff."""
        threshold = -(-self.cutoffs // len(self.partial))
        max_missing_score = (threshold - 1).astype(self.partial.dtype)[:, None]
        upper_bound = np.maximum(self.partial, max_missing_score).sum(axis=0)
        return self._resolved(
            upper_bound >= self.cutoffs.astype(upper_bound.dtype)[:, None], k
        )

    def _resolved(self, candidate_mask: np.ndarray, k: int) -> Columns:
        query, row = np.divmod(np.flatnonzero(candidate_mask), len(self.row_ids))
        scores = self.partial[:, query, row].sum(axis=0).astype(np.int64)
        eligible = np.flatnonzero(scores >= self.cutoffs[query])
        # Rows are ordered by id and the sort is stable, so ties are broken by ascending id.
        eligible = eligible[np.lexsort([-scores[eligible], query[eligible]])]
        top_k = eligible[
            np.arange(len(eligible)) - np.searchsorted(query[eligible], query[eligible])
            < k
        ]
        query = query[top_k]
        ids = self.row_ids[row[top_k]]
        scores = scores[top_k]
        is_self_match = (ids == self.query_ids[query]) & (
            scores == self.own_scores[query]
        )
        return [
            np.full(len(top_k), self.query_block),
            self.queries[query],
            self.query_ids[query],
            ids,
            scores,
            is_self_match,
        ]


def _iter_partial_scores(
    tiles: pa.RecordBatch, slices: int
) -> Iterator[_PartialScores]:
    """Yield the partial scores of each tile, batching queries to bound memory use."""
    for tile_index in range(len(tiles)):
        (tile,) = tiles.slice(tile_index, 1).to_pylist()
        (query_ids, queries), (row_ids, rows) = _unpack(tile["query_vectors"]), _unpack(
            tile["row_vectors"]
        )
        num_dims = min(queries.shape[1], rows.shape[1])
        score_bound = num_dims * _max_abs(queries) * _max_abs(rows)
        dtype = _choose_exact_dtype(2 * (score_bound + slices))
        query_slices = np.array_split(
            queries[:, :num_dims].astype(dtype), slices, axis=1
        )
        row_slices = np.array_split(rows[:, :num_dims].astype(dtype), slices, axis=1)
        # A query without a cutoff accepts any score.
        cutoffs = np.full(len(queries), -score_bound)
        for query, cutoff in tile.get("cutoffs") or []:
            cutoffs[query] = max(min(cutoff, score_bound + 1), -score_bound)
        self_scores = np.square(queries, dtype=np.int64).sum(axis=1)
        batch_size = max(_MAX_SCORES_PER_BATCH // len(rows), 1)
        for indices in np.split(
            np.arange(len(queries)), range(batch_size, len(queries), batch_size)
        ):
            partial_scores = np.stack(
                [
                    left[indices] @ right.T
                    for left, right in zip(query_slices, row_slices)
                ]
            )
            query_fields = (
                indices,
                query_ids[indices],
                self_scores[indices],
                cutoffs[indices],
            )
            yield _PartialScores(
                tile["query_block"], *query_fields, row_ids, partial_scores
            )


def _max_abs(vectors: np.ndarray) -> int:
    return max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)))


def _choose_exact_dtype(max_value: int) -> type:
    """Return the fastest dtype that represents all integers up to ``max_value`` exactly."""
    for dtype, bits in ((np.float32, 24), (np.float64, 53), (np.int64, 63)):
        if max_value < 1 << bits:
            return dtype
    raise OverflowError(
        "Inner products of these vectors may not fit in 64 bits; use a smaller scale."
    )


def _build_blocks(
    vectors: DataFrame, side: str, block_size: int, id_column: str, vector_column: str
) -> tuple[DataFrame, int]:
    """Pack valid rows into numbered blocks of about ``block_size`` rows; return the blocks and their count."""
    vector = F.col(vector_column).cast("array<bigint>")
    valid_df = vectors.filter(
        F.col(id_column).isNotNull() & F.forall(vector, lambda x: x.isNotNull())
    )
    keyed_df = with_row_key(valid_df, id_column, vector=vector)
    num_blocks = max(math.ceil(keyed_df.count() / block_size), 1)
    schema = f"{side}_block bigint, {side}_vectors binary"

    def pack_block(block: pa.Table) -> pa.Table:
        return pa.table(
            {f"{side}_block": block["block"][:1], f"{side}_vectors": [_pack(block)]}
        )

    bucketed_df = keyed_df.withColumn(
        "block", F.pmod(F.xxhash64(*ROW_KEY), F.lit(num_blocks))
    )
    return (
        materialize(bucketed_df.groupBy("block").applyInArrow(pack_block, schema)),
        num_blocks,
    )


def _replicate_blocks(
    blocks: DataFrame,
    other_block_column: str,
    num_other_blocks: int,
    num_partitions: int,
) -> DataFrame:
    """Replicate each block once per block on the other side of the join, and repartition by block pair."""
    replicated_df = blocks.withColumn(
        other_block_column, F.expr(f"explode(sequence(0L, {num_other_blocks - 1}L))")
    )
    return replicated_df.repartition(num_partitions, "query_block", "row_block")


def _pack(block: pa.Table) -> bytes:
    block = block.sort_by([(name, "ascending") for name in ROW_KEY])
    vectors = block["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    min_dtype = np.min_scalar_type(max(-_max_abs(components) - 1, -(1 << 63)))
    matrix = np.zeros((len(block), lengths.max()), min_dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    buffer = io.BytesIO()
    np.savez(buffer, ids=block["key"].to_numpy(), matrix=matrix)
    return buffer.getvalue()


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    arrays = np.load(io.BytesIO(packed))
    return arrays["ids"], arrays["matrix"]
