"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Both inputs are normalised by lowercasing A-Z and collapsing non-alphanumeric ASCII into single spaces.
The automaton holds every sliding window of words (n-gram) of every benchmark item, so a single scan of a
text finds all of them. Match offsets are mapped back to the original text.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import merge_spans
from tallyhouse.llm.tasks import Columns, annotate, as_bytes, cache_per_worker
from tallyhouse.llm.texts import PUNCTUATION_TABLE, Texts, Words
from tallyhouse.llm.window_filter import WindowFilter
from tallyhouse.operators.ordering import with_exclusive_prefix_sum
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.runtime import materialize, get_shuffle_partitions

_CONTAMINATION_SCHEMA = (
    "n_words bigint, item_ids array<string>,"
    " spans array<struct<first_word bigint, end_word bigint, start bigint, end bigint>>"
)
# With starts and ends sorted independently, a merged span begins wherever a start exceeds the previous end.
_MERGE_SPANS_SQL = """zip_with(
    filter(starts, (span, i) -> i = 0 OR span.first_word > get(ends, i - 1).end_word),
    filter(ends, (span, i) -> i = size(ends) - 1 OR get(starts, i + 1).first_word > span.end_word),
    (first, last) -> named_struct(
        'first_word', first.first_word, 'end_word', last.end_word, 'start', first.start, 'end', last.end))"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    max_automaton_bytes: int = 4 << 20,
    item_column: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    text_column: str = "text",
) -> DataFrame:
    """Annotate ``docs`` with each text's n-gram overlap with the ``item_texts`` columns of ``benchmark``.

    Adds ``n_words``; ``item_ids``, sorted as strings; ``spans``, the maximal runs of matched words as
    end-exclusive word indices and character offsets; and ``n_hit``, the number of matched words. An item
    shorter than ``window`` words is treated as a single window.

    If the benchmark's windows fit in ``max_automaton_bytes``, a single automaton is built, using about
    fifty times that much memory per worker, and no shuffle is needed. A larger benchmark is split into
    parts, with the same result. The corpus is then read twice, regardless of the number of parts: a
    :class:`WindowFilter` lets clean texts skip the shuffle, and only the remaining candidates are
    materialised and scanned by each part's automaton.

    Null and empty texts have no words: such documents are clean, and such items match nothing. An item
    with a null id still matches but is not listed, and duplicate ids are listed once. Texts are scanned
    in full, and duplicate rows are each annotated. Either input may be empty. Existing columns with the
    same names as the added ones are overwritten, and all others pass through.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    part_bytes = max(max_automaton_bytes // window, 1)
    parts = _split_benchmark(benchmark, item_column, item_texts, part_bytes)
    if len(parts) == 1:
        annotated_df = _scanned(docs, text_column, parts[0], window)
    else:
        rows = docs.select(F.col(text_column).alias("text"), F.struct("*").alias("row"))
        flagged_df = _flag_candidates(
            rows, parts, WindowFilter(window, len(parts) * part_bytes)
        )
        annotated_df = _scan_candidates(flagged_df, parts, window)
    return annotated_df.withColumn(
        "n_hit", F.expr("aggregate(spans, 0L, (n, s) -> n + s.end_word - s.first_word)")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text_column: str = "text", **options
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_contamination` finds no match."""
    rows = docs.select(F.col(text_column).alias("text"), F.struct("*").alias("row"))
    return (
        find_contamination(rows, benchmark, **options)
        .filter("n_hit = 0")
        .select("row.*")
    )


class _BenchmarkScanner:
    """An Aho-Corasick matcher for benchmark items. Bytes are decoded as Latin-1, so offsets are byte offsets."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        words = Words(Texts.of(text for _, text in items), PUNCTUATION_TABLE)
        joined, space_offsets = words.joined()
        ids_by_pattern: dict[bytes, set[str | None]] = {}
        for (item_id, _), start, end in zip(items, words.bounds, words.bounds[1:]):
            length = min(window, end - start)
            for i in range(start, end - length + 1) if length else ():
                ids_by_pattern.setdefault(
                    joined[space_offsets[i] : space_offsets[i + length] + 1], set()
                ).add(item_id)
        self._items = [ids - {None} for ids in ids_by_pattern.values()]
        self._lengths = np.array(
            [pattern.count(b" ") - 1 for pattern in ids_by_pattern]
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(ids_by_pattern):
            self._automaton.add_word(pattern.decode("latin-1"), pattern_id)
        self._automaton.make_automaton()

    def scan(self, texts: Texts) -> Columns:
        """Scan ``texts`` and return the columns of ``_CONTAMINATION_SCHEMA``."""
        words = Words(texts, PUNCTUATION_TABLE)
        joined, space_offsets = words.joined()
        normalised = joined.decode("latin-1")
        text_bounds = space_offsets[words.bounds].tolist()
        item_ids = [[]] * len(texts)
        spans = [[]] * len(texts)
        for text_idx, (start, end) in enumerate(
            zip(text_bounds, text_bounds[1:]) if self._items else ()
        ):
            matches = np.fromiter(
                chain.from_iterable(self._automaton.iter(normalised[start : end + 1])),
                np.int64,
            )
            if len(matches):
                end_words, pattern_ids = (
                    np.searchsorted(space_offsets, start + matches[::2]),
                    matches[1::2],
                )
                item_ids[text_idx] = sorted(
                    set().union(*(self._items[i] for i in np.unique(pattern_ids)))
                )
                merged_spans = merge_spans(
                    end_words - self._lengths[pattern_ids], end_words
                )
                spans[text_idx] = _to_original_spans(
                    texts, words, text_idx, *merged_spans
                )
        return [words.counts, item_ids, spans]


def _to_original_spans(
    texts: Texts, words: Words, text_idx: int, starts: np.ndarray, ends: np.ndarray
) -> list[tuple]:
    byte_offsets = (
        np.stack([words.starts[starts], words.ends[ends - 1]]) - words.origins[text_idx]
    )
    word_indices = np.stack([starts, ends]) - words.bounds[text_idx]
    return list(
        zip(
            *word_indices.tolist(),
            *texts.character_offsets(text_idx, byte_offsets).tolist(),
        )
    )


def _split_benchmark(
    benchmark: DataFrame, item_column: str, item_texts: Sequence[str], max_bytes: int
) -> list[DataFrame]:
    """Split the benchmark into one or more parts, each exceeding ``max_bytes`` by at most one item."""
    exploded_text = F.explode(F.array(*map(as_bytes, item_texts))).alias("text")
    items_df = benchmark.select(
        F.col(item_column).cast("string").alias("item"), exploded_text
    ).distinct()
    items_df = items_df.withColumn("size", F.length("text")).filter("size > 0")
    items_df = with_exclusive_prefix_sum(items_df, [F.xxhash64("item", "text")], "size")
    items_df = items_df.withColumn("part", F.expr(f"total_before div {max_bytes}"))
    last_part = items_df.agg(F.max("part")).first()[0] or 0
    return [items_df.filter(F.col("part") == part) for part in range(last_part + 1)]


def _items(part: DataFrame) -> list[tuple[str | None, bytes]]:
    return [(row.item, bytes(row.text)) for row in part.collect()]


def _scanned(
    rows: DataFrame, text_column: str, part: DataFrame, window: int
) -> DataFrame:
    """Scan ``rows`` against one benchmark part and add the ``_CONTAMINATION_SCHEMA`` columns."""
    get_scanner = cache_per_worker(
        rows.sparkSession, _BenchmarkScanner, _items(part), window
    )
    return annotate(
        rows,
        text_column,
        _CONTAMINATION_SCHEMA,
        lambda texts: get_scanner().scan(texts),
    )


def _flag_candidates(
    rows: DataFrame, parts: list[DataFrame], window_filter: WindowFilter
) -> DataFrame:
    """Add ``n_words`` and a ``suspect`` flag, which is false only if the text cannot match any benchmark part."""
    for part in parts:
        window_filter.add(
            Words(Texts.of(text for _, text in _items(part)), PUNCTUATION_TABLE)
        )
    broadcast_filter = rows.sparkSession.sparkContext.broadcast(window_filter)

    def flag_batch(texts: Texts) -> Columns:
        words = Words(texts, PUNCTUATION_TABLE)
        return [words.counts, broadcast_filter.value.suspects(words)]

    return annotate(rows, "text", "n_words bigint, suspect boolean", flag_batch)


def _scan_candidates(
    flagged_df: DataFrame, parts: list[DataFrame], window: int
) -> DataFrame:
    """Scan the candidates against every benchmark part and return all original rows with their matches."""
    # Repartition because candidates are sparse, and every task that reads any may have to build an automaton.
    candidates_df = materialize(
        flagged_df.filter("suspect")
        .repartition(
            get_shuffle_partitions(flagged_df.sparkSession),
            F.spark_partition_id(),
            "text",
        )
        .withColumn("number", F.monotonically_increasing_id())
    )
    texts_df = candidates_df.select("number", "text")
    matches_df = union_by_name(
        _scanned(texts_df, "text", part, window).filter("size(spans) > 0")
        for part in parts
    )
    result_df = candidates_df.join(_merge_matches(matches_df), "number", "left")
    result_df = result_df.unionByName(
        flagged_df.filter("NOT suspect"), allowMissingColumns=True
    )
    row_struct = F.col("row").withField("n_words", F.col("n_words"))
    for name in ("item_ids", "spans"):
        row_struct = row_struct.withField(name, F.coalesce(name, F.array()))
    return result_df.select(row_struct.alias("row")).select("row.*")


def _merge_matches(matches_df: DataFrame) -> DataFrame:
    """Merge the ``item_ids`` and ``spans`` from all benchmark parts for each text, keyed by ``number``."""
    grouped_df = matches_df.groupBy("number").agg(
        F.expr("sort_array(array_distinct(flatten(collect_list(item_ids))))").alias(
            "item_ids"
        ),
        F.expr("sort_array(flatten(collect_list(spans)))").alias("starts"),
    )
    ends = F.expr(
        "sort_array(transform(starts, span -> struct(span.end_word AS end_word, span.end AS end)))"
    )
    return grouped_df.withColumn("ends", ends).select(
        "number", "item_ids", F.expr(_MERGE_SPANS_SQL).alias("spans")
    )
