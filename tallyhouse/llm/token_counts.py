"""Exact token counts, with large documents distributed across tasks using overlap resynchronisation.

A long text is split into overlapping chunks that are encoded independently, with offsets. Tokens near
a chunk's edges may be wrong, so adjacent chunks are spliced at a position inside their overlap where

* both chunks start a pre-tokenized word with the same token, and
* the preceding character is not whitespace, and both chunk edges are beyond the tokenizer's lookaround.

The left chunk is correct up to that position, and both chunks continue from the same tokenizer state, so
the right chunk is correct from there on. By induction from the first chunk, the spliced tokens match those
of the whole text. An overlap with no splice point is widened, and only its adjacent chunks are re-encoded.

The text is divided into fixed-size cells with an overlap at the end of each. When overlaps outgrow the
cells, adjacent cells are merged, so a wider overlap replaces those in its cell and never intersects
another. This keeps the splice points in order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.encoders import ENCODE_BATCH_BYTES, Encoder, broadcast_encoder
from tallyhouse.llm.rows import ROW_KEY, with_row_key, store
from tallyhouse.llm.tasks import Columns, annotate_batches, as_bytes, map_batches
from tallyhouse.llm.texts import Texts
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.operators.skew import LookupTable
from tallyhouse.runtime import materialize, get_shuffle_partitions

_OVERLAP_GROWTH_FACTOR = 16
_DOCUMENT_COLUMNS = [*ROW_KEY, "id", "n_bytes"]
# A chunk's character offsets. Its head overlaps the previous chunk and its tail overlaps the next.
_SPAN_COLUMNS = ["start", "head_end", "tail_start", "stop"]
_CHUNK_COLUMNS = [*_DOCUMENT_COLUMNS, *_SPAN_COLUMNS]
_CHUNK_SCHEMA = ", ".join(f"{name} bigint" for name in _CHUNK_COLUMNS)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    chunk_size: int = 32_768,
    overlap: int = 128,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_bytes`` and ``n_tokens`` of each row, as if each text were encoded without chunking.

    Texts of up to ``chunk_size`` bytes are counted as a single chunk without a shuffle. Longer texts are
    split every ``chunk_size`` characters, and each chunk extends ``overlap`` characters past its split points.

    Null or empty texts have zero bytes and zero tokens. Duplicate rows and rows with a null or duplicate id
    each get their own result. Empty input returns no rows. Other columns are ignored.
    """
    if min(chunk_size, overlap) < 1:
        raise ValueError("chunk_size and overlap must be positive.")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    rows = with_row_key(
        docs, id_column, id=F.col(id_column).cast("bigint"), text=as_bytes(text_column)
    )
    rows = rows.withColumn("n_bytes", F.length("text").cast("bigint"))

    def count_unchunked(texts: Texts) -> Iterator[Columns]:
        return (
            [np.diff(encoder().encode(batch).bounds)]
            for batch in texts.parts(ENCODE_BATCH_BYTES)
        )

    is_long = F.col("n_bytes") > chunk_size
    counts = [
        annotate_batches(
            rows.filter(~is_long), "text", "n_tokens bigint", count_unchunked
        ).drop("text")
    ]
    long_docs = rows.filter(is_long)
    size = max(chunk_size, 2 * overlap)
    encoded = _encode(_cut(long_docs, size, overlap), encoder)
    while True:
        spliced = materialize(_splice_chunks(encoded))
        counts.append(
            spliced.filter("aligned")
            .groupBy(*_DOCUMENT_COLUMNS)
            .agg(F.sum("share").alias("n_tokens"))
        )
        pending = spliced.filter("NOT aligned")
        unaligned_keys = LookupTable(pending.select(*ROW_KEY).distinct(), ROW_KEY)
        if not unaligned_keys.row_count:
            return union_by_name(counts).select(
                F.col("id").alias(id_column), "n_bytes", "n_tokens"
            )

        long_docs = store(
            unaligned_keys.join(long_docs, "left_semi"), "unaligned-texts"
        )
        overlap *= _OVERLAP_GROWTH_FACTOR
        size *= math.ceil(2 * overlap / size)
        chunks = _widen_overlaps(pending, size, overlap)
        changed = chunks.join(pending, _CHUNK_COLUMNS, "left_anti")
        changed_spans = changed.groupBy(*ROW_KEY).agg(
            F.collect_list(F.array(*_SPAN_COLUMNS)).alias("spans")
        )
        reencoded = _encode(
            _cut(long_docs.join(changed_spans, ROW_KEY), size, overlap), encoder
        )
        encoded = reencoded.union(
            pending.join(chunks, _CHUNK_COLUMNS, "left_semi").select(reencoded.columns)
        )


def _cut(rows: DataFrame, size: int, overlap: int) -> DataFrame:
    """Split texts into chunks and repartition them. Uses ``spans`` if present, otherwise one chunk per cell."""
    has_spans = "spans" in rows.columns

    def split_texts(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row, data in enumerate(Texts.of(batch["text"])):
            text = data.decode("utf-8", "replace")
            spans = (
                batch["spans"][row].as_py()
                if has_spans
                else _compute_chunk_spans(len(text), size, overlap)
            )
            chunk_texts = [text[start:stop] for start, _, _, stop in spans]
            yield [
                *batch.select(_DOCUMENT_COLUMNS).take([row] * len(spans)).columns,
                *zip(*spans),
                chunk_texts,
            ]

    chunks = map_batches(rows, f"{_CHUNK_SCHEMA}, chunk string", split_texts)
    return chunks.repartition(
        get_shuffle_partitions(rows.sparkSession), *ROW_KEY, "stop"
    )


def _compute_chunk_spans(length: int, size: int, overlap: int) -> list[tuple[int, ...]]:
    overlaps = [
        (0, 0),
        *((end - 2 * overlap, end) for end in range(size, length, size)),
        (length, length),
    ]
    return [(*head, *tail) for head, tail in pairwise(overlaps)]


def _encode(chunks: DataFrame, encoder: Callable[[], Encoder]) -> DataFrame:
    """Encode each chunk and return its token count and the stable boundaries in its ``head`` and ``tail``."""

    def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        results = [
            _find_stable_boundaries(encoder(), *(value.as_py() for value in row))
            for row in zip(*batch.select(["chunk", *_SPAN_COLUMNS]).columns)
        ]
        yield [*batch.select(_CHUNK_COLUMNS).columns, *zip(*results)]

    result_schema = (
        "n_tokens bigint, head map<bigint, bigint>, tail map<bigint, bigint>"
    )
    return map_batches(chunks, f"{_CHUNK_SCHEMA}, {result_schema}", encode_batch)


def _find_stable_boundaries(
    encoder: Encoder, chunk: str, start: int, head_end: int, tail_start: int, stop: int
) -> tuple[int, list, list]:
    """Return the chunk's token count and the stable boundaries in its head and tail.

    Each boundary is keyed by its document offset and token id, and maps to the token's index in the chunk.
    """
    ids, offsets, starts_word = encoder.locate(chunk)
    doc_offsets = start + offsets

    def find_in_range(low: int, high: int) -> list[tuple[int, int]]:
        is_candidate = (
            starts_word
            & (doc_offsets >= low + encoder.reach)
            & (doc_offsets <= high - encoder.reach)
        )
        return [
            (int(doc_offsets[token_idx]) << 32 | int(ids[token_idx]), token_idx)
            for token_idx in np.flatnonzero(is_candidate).tolist()
            if not chunk[offsets[token_idx] - 1].isspace()
        ]

    return len(ids), find_in_range(start, head_end), find_in_range(tail_start, stop)


def _splice_chunks(chunks: DataFrame) -> DataFrame:
    """Splice adjacent chunks, adding the ``share`` and ``aligned`` columns.

    ``share`` is the chunk's contribution to the token count, or null if its tail cannot be spliced.
    ``aligned`` is true if every splice in the document succeeded.
    """
    doc_window = Window.partitionBy(*ROW_KEY)
    return (
        chunks.withColumn("next_head", F.lead("head").over(doc_window.orderBy("stop")))
        .withColumn(
            "splice",
            F.expr("array_min(array_intersect(map_keys(tail), map_keys(next_head)))"),
        )
        .withColumn(
            "share",
            F.expr("if(next_head IS NULL, n_tokens, tail[splice] - next_head[splice])"),
        )
        .drop("next_head", "splice")
        .withColumn("aligned", F.every(F.isnotnull("share")).over(doc_window))
    )


def _widen_overlaps(spliced: DataFrame, size: int, overlap: int) -> DataFrame:
    """Recompute all chunk spans, giving each cell with a failed splice a single overlap of the new width."""
    doc_window = Window.partitionBy(*ROW_KEY)
    cell_end = F.expr(f"(tail_start div {size} + 1) * {size}")
    length = F.max("stop").over(doc_window)
    has_failed_splice = F.some(F.isnull("share")).over(
        Window.partitionBy(*ROW_KEY, cell_end)
    )
    tail = (
        F.when(~has_failed_splice, F.array("tail_start", "stop"))
        .when(cell_end < length, F.array(cell_end - 2 * overlap, cell_end))
        .otherwise(F.array(length, length))
    )
    tails = spliced.select(*_DOCUMENT_COLUMNS, tail.alias("shared")).distinct()
    span = F.concat(
        F.coalesce(F.lag("shared").over(doc_window.orderBy("shared")), F.lit([0, 0])),
        "shared",
    )
    return tails.select(
        *_DOCUMENT_COLUMNS,
        *(span[i].alias(name) for i, name in enumerate(_SPAN_COLUMNS)),
    )
