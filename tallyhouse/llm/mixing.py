"""Weighted source mixing, sharded so that each shard is a representative sample of the mix.

1. Allocate each source a target size by weight, made up of zero or more full passes and a partial pass.
2. Assign every document a sampling key (``lot``) with a seeded hash. Key ranges partition a source into
   blocks, and the partial pass stops at the key where the target is reached.
3. Split the exact per-source block quotas across shards with a binary tree of multivariate hypergeometric
   draws, which gives the same distribution as a uniform shuffle of all blocks.
4. Assign each shard its own range of every source's permuted blocks, and shuffle documents within the shard.

Planning uses only ids and sizes. Full rows are shuffled only when routed to their shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import concat_ranges
from tallyhouse.llm.rows import ROW_KEY, with_row_key
from tallyhouse.llm.tasks import Columns, map_batches
from tallyhouse.operators.ordering import with_exclusive_prefix_sum
from tallyhouse.operators.skew import LookupTable
from tallyhouse.runtime import (
    collect_bounded,
    materialize,
    get_shuffle_partitions,
    small_table,
)

Weights = Mapping[str | None, float]

MAX_SOURCES = 100_000

_SAMPLING_RANGE = 1 << 62
_BLOCKS_PER_SHARD = 256
# NumPy's hypergeometric sampler requires a population below one billion.
_MAX_BLOCKS = 500_000_000
# Primes larger than any block count, so multiplying by one modulo the block count is a permutation.
_STRIDES = (1_000_000_007, 1_610_612_741, 2_147_483_647, 2_654_435_761, 4_294_967_291)


def word_count(text_column: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    )


def compute_target_sizes(
    sizes: Sequence[int], weights: Sequence[float], share: float, max_passes: float
) -> list[Fraction]:
    """Allocate ``share`` of the total size by weight, capping each source at ``max_passes`` times its size.

    A capped source's shortfall is redistributed to the others by weight. If all are capped, the mix is smaller.
    """
    weights = [Fraction(weight) for weight in weights]
    budget = Fraction(share) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    weighted_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = min(
            budget * weights[source] / remaining_weight,
            Fraction(max_passes) * sizes[source],
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def compute_shard_quota(
    quotas: np.ndarray, shard: int, shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source start offset and count of the sampled blocks assigned to ``shard``.

    Traverses the split tree from the root to the shard's leaf. Each node seeds its own draw, so all
    shards compute the same split without coordination.
    """
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = shards
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total * middle // shards - total * low // shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_size)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = middle
    return offsets, quotas


class SourceMix:
    """A seeded, weighted sample of whole documents. Each source is within half a document of its target.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the source names
    (in code point order, null last). Sources without a weight are excluded. ``size`` defaults to the word
    count of ``text``, and ``shards`` to the session's shuffle partitions. The same rows and seed produce
    the same mix regardless of partitioning. More than ``MAX_SOURCES`` sources raises an error.

    Null is a valid source. Null and empty texts have size 0, and sources of size 0 are excluded.
    Texts are never truncated. Duplicate rows and rows with a null or duplicate id are separate documents.
    Empty input produces an empty mix. Other columns pass through regardless of their names.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights | Callable[[list[str | None]], Weights],
        *,
        share: float = 1.0,
        max_passes: float = 1.0,
        size: Column | None = None,
        shards: int | None = None,
        seed: int = 0,
        id_column: str = "doc_id",
        source_column: str = "source",
    ):
        self._spark = docs.sparkSession
        self._seed = seed
        self._id_column = id_column
        self._shards = shards or get_shuffle_partitions(self._spark)
        self._rows = with_row_key(
            docs,
            id_column,
            id=F.col(id_column),
            source=F.col(source_column).cast("string"),
            size=F.coalesce(word_count() if size is None else size, F.lit(0)).cast(
                "bigint"
            ),
            row=F.struct("*"),
        ).withColumn(
            "lot", F.pmod(F.xxhash64(F.lit(seed), *ROW_KEY), F.lit(_SAMPLING_RANGE))
        )
        self._sizes = materialize(self._rows.drop("row"))

        totals = dict(
            collect_bounded(
                self._sizes.groupBy("source").sum("size"), MAX_SOURCES, "sources"
            )
        )
        names = sorted(totals, key=lambda name: (name is None, name))
        weights = weights(names) if callable(weights) else weights
        if min([share, max_passes, *weights.values()]) < 0:
            raise ValueError("Weights, share and max_passes cannot be negative.")
        sizes = [totals[name] for name in names]
        targets = compute_target_sizes(
            sizes, [weights.get(name, 0) for name in names], share, max_passes
        )
        self._sources, quotas = self._plan_blocks(names, sizes, targets)
        self._shard_of_draw = LookupTable(self._deal(quotas), ["number", "draw"])

    def documents(self) -> DataFrame:
        """Return the sampled rows, including repeats, with one partition per shard in shuffled order."""
        sharded = self._drawn(self._rows).repartitionById(self._shards, "shard")
        return sharded.sortWithinPartitions(F.xxhash64("lot", "pass")).select("row.*")

    def account(self) -> DataFrame:
        """Return each input row's id, ``size``, ``source_size``, ``target``, sampled size ``taken`` and ``source``."""
        sample_counts = self._drawn(self._sizes).groupBy(*ROW_KEY).count()
        joined = _join_sources(self._sizes, self._sources).join(
            sample_counts, ROW_KEY, "left"
        )
        sampled_size = F.expr("size * coalesce(count, 0)").alias("taken")
        return joined.select(
            F.col("id").alias(self._id_column),
            "size",
            "source_size",
            "target",
            sampled_size,
            "source",
        )

    def _plan_blocks(
        self, names: list[str | None], sizes: list[int], targets: list[Fraction]
    ) -> tuple[DataFrame, np.ndarray]:
        """Compute each source's block layout and its block quota across all passes."""
        block_size = max(
            sum(targets) / min(self._shards * _BLOCKS_PER_SHARD, _MAX_BLOCKS), 1
        )
        passes = [divmod(target, size or 1) for size, target in zip(sizes, targets)]
        cutoffs = self._last_lots(names, sizes, [remainder for _, remainder in passes])
        plans, quotas = [], []
        for source_index, (name, size, target, (full_passes, _)) in enumerate(
            zip(names, sizes, targets, passes)
        ):
            n_blocks = math.ceil(size / block_size) if target else 1
            width = -(-_SAMPLING_RANGE // n_blocks)
            cutoff = cutoffs.get(name, -1)
            n_last_blocks = cutoff // width + 1
            plans.append(
                (
                    name,
                    source_index,
                    size,
                    float(target),
                    full_passes,
                    width,
                    n_blocks,
                    cutoff,
                    n_last_blocks,
                )
            )
            quotas.append(full_passes * n_blocks + n_last_blocks)
        schema = (
            "name string, number int, source_size bigint, target double, whole_passes int,"
            " block_width bigint, blocks bigint, last_lot bigint, last_blocks bigint"
        )
        return small_table(self._spark, plans, schema), np.array(quotas, np.int64)

    def _last_lots(
        self, names: list[str | None], sizes: list[int], remainders: list[Fraction]
    ) -> dict:
        """Return each source's cutoff: the sampling key of the last document whose midpoint is in the partial pass."""
        pass_ends = [
            float(offset + remainder)
            for offset, remainder in zip(accumulate(sizes, initial=0), remainders)
        ]
        with_offsets = with_exclusive_prefix_sum(
            self._sizes.select("source", "lot", "size"),
            [F.asc_nulls_last("source"), "lot"],
            "size",
        )
        limits = small_table(
            self._spark, zip(names, pass_ends), "name string, pass_end double"
        )
        partial_pass_docs = _join_sources(with_offsets, limits).filter(
            "total_before + size / 2 < pass_end"
        )
        return dict(
            collect_bounded(
                partial_pass_docs.groupBy("source").max("lot"), len(names), "sources"
            )
        )

    def _deal(self, quotas: np.ndarray) -> DataFrame:
        """Assign a ``shard`` to each sampled block, keyed by source ``number`` and ``draw`` index."""
        shards, seed = self._shards, self._seed

        def assign_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
            for shard in batch["id"].to_pylist():
                offsets, counts = compute_shard_quota(quotas, shard, shards, seed)
                draws = concat_ranges(offsets, counts)
                yield [
                    np.repeat(np.arange(len(counts)), counts),
                    draws,
                    np.full(len(draws), shard),
                ]

        return map_batches(
            self._spark.range(shards),
            "number int, draw bigint, shard int",
            assign_blocks,
        )

    def _drawn(self, df: DataFrame) -> DataFrame:
        """Emit each row once per ``pass`` that samples it, with its block's ``shard`` for that pass."""
        pass_hash = F.xxhash64(F.lit(self._seed), "number", "pass")
        stride = F.lit(list(_STRIDES))[
            F.pmod(pass_hash, F.lit(len(_STRIDES))).cast("int")
        ]
        n_blocks = F.expr("if(pass < whole_passes, blocks, last_blocks)")
        permuted_block = (
            F.expr("lot div block_width") * stride + F.pmod(pass_hash, n_blocks)
        ) % n_blocks
        sampled = (
            _join_sources(df, self._sources)
            .withColumn("pass", F.expr("explode(sequence(0, whole_passes))"))
            .filter("pass < whole_passes OR lot <= last_lot")
            .withColumn("draw", F.expr("pass * blocks") + permuted_block)
        )
        return self._shard_of_draw.join(sampled)


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    return df.join(F.broadcast(sources), F.expr("source <=> name"))
