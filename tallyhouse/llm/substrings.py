"""Exact substring deduplication using longest previous factor (LPF) arrays.

A suffix array over the whole corpus is many times larger than the corpus, but only suffixes that share
a prefix need to be sorted together, so the work is partitioned:

1. A window is the first ``length`` bytes of a suffix. Its anchor is its minimizer, the shorter substring
   with the minimum hash, so equal windows have equal anchors. Adjacent windows usually share an anchor
   and are shuffled together as one text segment.
2. Segments whose anchor occurs only once in the corpus cannot contain duplicates and are not shuffled.
3. The remaining segments are partitioned by anchor. Each task sorts their suffixes and computes the LPF
   array: a window with a full-length factor is a duplicate, and the factor's source is an earlier occurrence.
4. Skewed anchors are salted across many tasks. Each task resolves its local duplicates, and windows with
   no earlier occurrence in that task go through another round with longer anchors.

Hashes are only used for partitioning. Every match is verified by comparing bytes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    iter_chunk_ranges,
    concat_ranges,
    find_run_offsets,
    sums,
)
from tallyhouse.llm.rows import ROW_KEY, with_row_key, store
from tallyhouse.llm.suffixes import longest_previous_factors, build_suffix_array
from tallyhouse.llm.tasks import Columns, as_bytes, map_batches
from tallyhouse.llm.texts import Texts, rolling_hashes
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.operators.skew import join_salted
from tallyhouse.runtime import get_shuffle_partitions

# A string is a slice of a document, keyed by the row key and its starting byte offset.
_STRING_KEY = [*ROW_KEY, "start"]
_STRING_SCHEMA = "key bigint, twin bigint, start bigint"
# Window status: duplicates an earlier window, has only later duplicates locally, or needs another round.
_COPY, _ORIGINAL, _UNSETTLED = range(3)

_CHUNK_BYTES = 1 << 16
_WINDOWS_PER_SEGMENT = 1024
_SORT_BATCH_SIZE = 1 << 13
_NARROWING = 12


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 200,
    *,
    keep_first: bool = True,
    max_group_bytes: int = 1 << 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier.

    An earlier occurrence starts earlier in the same text or is in a text with a smaller id; matches never
    span texts. If ``keep_first`` is false, the first occurrence is removed too. Roughly ``max_group_bytes``
    of an anchor's segments are sorted together, which bounds per-task work and memory without affecting
    the result.

    Returns the id, ``n_bytes``, the maximal removed ``spans`` as half-open byte ranges, the ``kept``
    bytes, and ``kept_text``, in which any partially removed character is replaced with U+FFFD.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Long texts are
    searched in full across multiple tasks. Duplicate rows are handled like any other repeat. Null ids sort
    last, and rows with the same id are ordered deterministically based on their text. Empty input returns
    no rows. Other columns are ignored.
    """
    if not 0 < 4 * length <= max_group_bytes:
        raise ValueError(
            "length must be positive, and max_group_bytes at least four times as much."
        )
    rows = with_row_key(
        docs, id_column, id=F.col(id_column).cast("bigint"), data=as_bytes(text_column)
    )
    removed = _classify_windows(rows, length, max_group_bytes)
    removed = removed.filter(
        F.col("verdict").isin([_COPY] if keep_first else [_COPY, _ORIGINAL])
    )
    spans = removed.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    schema = "id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"
    return (
        map_batches(
            rows.join(spans, ROW_KEY, "left").select("id", "data", "spans"),
            schema,
            _remove_spans,
        )
        .withColumn("kept_text", F.make_valid_utf8(F.col("kept").cast("string")))
        .withColumnRenamed("id", id_column)
    )


def _classify_windows(rows: DataFrame, length: int, max_group_bytes: int) -> DataFrame:
    """Return the byte range (``start``, ``end``) and status (``verdict``) of each classified run of windows."""
    strings = (
        rows.filter(F.length("data") >= length)
        .withColumn(
            "start",
            F.expr(f"explode(sequence(0L, length(data) - {length}, {_CHUNK_BYTES}))"),
        )
        .select(
            *_STRING_KEY,
            F.expr(f"substring(data, start + 1, {_CHUNK_BYTES + length - 1})").alias(
                "data"
            ),
        )
    )
    results, choices = [], length - length // 4
    for seed in count():
        anchors = store(_anchors(strings, length, choices, seed), "anchors")
        segments = _find_candidate_segments(strings, anchors, length, max_group_bytes)
        results.append(store(_classify_segments(segments, length), "repeats"))
        strings = (
            results[-1]
            .filter(F.col("verdict") == _UNSETTLED)
            .select(*_STRING_KEY, "data")
        )
        if strings.isEmpty():
            return union_by_name(results)
        choices = max(choices // _NARROWING, 1)


def _anchors(strings: DataFrame, length: int, choices: int, seed: int) -> DataFrame:
    """Return one row per segment with its string key, first window, window count, anchor and anchor hit count."""

    def compute_anchors(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts = Texts.of(batch["data"])
        results = []
        for first, end in iter_chunk_ranges(texts.bounds, _CHUNK_BYTES):
            text_idx, *columns = _find_segments(
                texts.part(first, end), length, choices, seed
            )
            results.append([first + text_idx, *columns])
        text_idx, *columns = map(np.concatenate, zip(*results))
        yield [*batch.select(_STRING_KEY).take(text_idx).columns, *columns]

    return map_batches(
        strings,
        f"{_STRING_SCHEMA}, first int, windows int, anchor bigint, hits int",
        compute_anchors,
    )


def _find_segments(
    texts: Texts, length: int, choices: int, seed: int
) -> list[np.ndarray]:
    """Find runs of windows that share an anchor, selected from ``choices`` candidate substrings per window."""
    hashes = rolling_hashes(texts.data, length - choices + 1, seed)
    # Pack the position into the low bits so the minimum also gives the argmin; ties resolve to the leftmost.
    position_mask = np.uint64((1 << (2 * _CHUNK_BYTES + length).bit_length()) - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < choices:
        step = min(width, choices - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    window_ends = texts.bounds[1:] - length + 1
    run_bounds = np.unique(
        np.concatenate([find_run_offsets(minimizers), texts.bounds[:-1], window_ends])
    )
    text_idx = np.searchsorted(texts.bounds, run_bounds[:-1], "right") - 1
    in_bounds = run_bounds[:-1] < window_ends[text_idx]
    starts = run_bounds[:-1][in_bounds]
    n_windows = np.diff(run_bounds)[in_bounds]
    text_idx = text_idx[in_bounds]
    anchors = hashes[minimizers[starts] & position_mask].view(np.int64)
    offsets = starts - texts.bounds[text_idx]
    # Merge adjacent runs: periodic text repeats an anchor every few bytes and would produce tiny segments.
    segment_bounds = find_run_offsets(
        text_idx, anchors, offsets // _WINDOWS_PER_SEGMENT
    )
    heads = segment_bounds[:-1]
    return [
        text_idx[heads],
        offsets[heads],
        sums(n_windows, segment_bounds),
        anchors[heads],
        np.diff(segment_bounds),
    ]


def _find_candidate_segments(
    strings: DataFrame, anchors: DataFrame, length: int, max_bytes: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, as strings tagged with their sort ``group``."""
    n_groups = F.ceil(F.sum(F.col("windows") + length - 1) / max_bytes)
    repeated = (
        anchors.groupBy("anchor")
        .agg(F.sum("hits").alias("all_hits"), n_groups.alias("groups"))
        .filter("all_hits > 1")
    )
    salt = F.pmod(F.xxhash64("anchor", *_STRING_KEY, "first"), F.col("groups"))
    segment = F.struct(
        "first",
        "windows",
        F.xxhash64("anchor", salt).alias("group"),
        F.expr("groups > 1 AS crowded"),
    )
    candidates = (
        join_salted(anchors, repeated, ["anchor"])
        .groupBy(*_STRING_KEY)
        .agg(F.collect_list(segment).alias("pieces"))
    )
    # Materialize the candidates to release the anchor shuffle data before the text shuffles start.
    return (
        strings.join(store(candidates, "wanted-pieces"), _STRING_KEY)
        .select(*_STRING_KEY, "data", F.inline("pieces"))
        .withColumn(
            "data", F.expr(f"substring(data, first + 1, windows + {length - 1})")
        )
        .selectExpr(*ROW_KEY, "start + first AS start", "data", "group", "crowded")
    )


def _classify_segments(segments: DataFrame, length: int) -> DataFrame:
    """Classify windows by suffix-sorting batches of complete groups. Unresolved runs include their ``data``."""

    def classify_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        group_bounds = find_run_offsets(batch["group"].to_numpy())
        n_windows = np.diff(Texts.of(batch["data"]).bounds) - length + 1
        for first, end in iter_chunk_ranges(
            lengths_to_offsets(n_windows)[group_bounds], _SORT_BATCH_SIZE
        ):
            sub_batch = batch.slice(
                group_bounds[first], group_bounds[end] - group_bounds[first]
            )
            yield _classify_window_runs(
                sub_batch.sort_by([(name, "ascending") for name in _STRING_KEY]), length
            )

    grouped = segments.repartition(
        get_shuffle_partitions(segments.sparkSession), "group"
    ).sortWithinPartitions("group")
    return map_batches(
        grouped,
        f"{_STRING_SCHEMA}, end bigint, verdict int, data binary",
        classify_batch,
        ["group"],
    )


def _classify_window_runs(segments: pa.RecordBatch, length: int) -> Columns:
    """Return runs of windows with the same status. ``segments`` must be in corpus order."""
    # Identical segments have identical suffixes, so only the first occurrence needs sorting.
    encoded = segments["data"].dictionary_encode()
    texts = Texts.of(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    _, first_rows, counts = np.unique(codes, return_index=True, return_counts=True)
    n_windows = np.diff(texts.bounds) - length + 1
    starts = concat_ranges(texts.bounds[:-1], n_windows)
    text_idx = np.repeat(np.arange(len(texts)), n_windows)

    factors = longest_previous_factors(
        *build_suffix_array(texts.data, starts, length), shortest=length
    )
    is_copy = factors.lengths >= length
    is_source = counts[text_idx] > 1
    is_source[factors.sources[is_copy]] = True
    is_salted = segments["crowded"].to_numpy(zero_copy_only=False)[first_rows][text_idx]

    duplicates = np.flatnonzero(first_rows[codes] != np.arange(len(codes)))
    runs = [
        (
            duplicates,
            np.zeros_like(duplicates),
            n_windows[codes[duplicates]],
            np.full(len(duplicates), _COPY),
        )
    ]
    for status, mask in {
        _COPY: is_copy,
        _ORIGINAL: is_source & ~is_copy,
        _UNSETTLED: is_salted & ~is_copy,
    }.items():
        bounds = find_run_offsets(text_idx, mask)
        run_starts = bounds[:-1][mask[bounds[:-1]]]
        run_lengths = np.diff(bounds)[mask[bounds[:-1]]]
        offsets = starts[run_starts] - texts.bounds[text_idx[run_starts]]
        runs.append(
            (
                first_rows[text_idx[run_starts]],
                offsets,
                run_lengths,
                np.full(len(run_starts), status),
            )
        )

    rows, offsets, run_lengths, statuses = map(np.concatenate, zip(*runs))
    ends = offsets + run_lengths + length - 1
    base_offsets = segments["start"].to_numpy()[rows]
    data = np.full(len(rows), None)
    for run in np.flatnonzero(statuses == _UNSETTLED):
        data[run] = texts[codes[rows[run]]][offsets[run] : ends[run]]
    return [
        *segments.select(ROW_KEY).take(rows).columns,
        base_offsets + offsets,
        base_offsets + ends,
        statuses,
        data,
    ]


def _remove_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
    texts = Texts.of(batch["data"])
    raw_spans = batch["spans"]
    starts, ends = (field.to_numpy() for field in raw_spans.flatten().flatten())
    bounds = lengths_to_offsets(raw_spans.value_lengths().fill_null(0).to_numpy())
    spans, retained = [], []
    for text, first, end in zip(texts, bounds, bounds[1:]):
        span_starts, span_ends = (
            merge_spans(starts[first:end], ends[first:end]) if end > first else ((), ())
        )
        spans.append(list(zip(span_starts, span_ends)))
        retained.append(
            b"".join(
                text[start:stop]
                for start, stop in zip([0, *span_ends], [*span_starts, len(text)])
            )
        )
    yield [batch["id"], np.diff(texts.bounds), spans, retained]
