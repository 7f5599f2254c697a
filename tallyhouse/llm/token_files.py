"""Binary storage for a tokenized corpus, with random access to individual tokens.

Each task writes one file under ``tokens``. A file is a sequence of segments, each storing the token ids
of a batch of complete documents as directly addressable codes (see :mod:`tallyhouse.llm.dac`). The
``index`` Parquet table records each segment's location, documents and starting token offset.

Each task attempt writes to a unique file name, and a file is only committed once the index references it.
An executor failure or cancelled job therefore never exposes partial writes, and the previous corpus stays intact.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import dac
from tallyhouse.llm.arrays import find_run_offsets
from tallyhouse.llm.encoders import ENCODE_BATCH_BYTES, Encoder, broadcast_encoder
from tallyhouse.llm.rows import ROW_KEY, with_row_key, store
from tallyhouse.llm.tasks import Columns, as_bytes, map_batches
from tallyhouse.llm.texts import Texts
from tallyhouse.operators.ordering import with_exclusive_prefix_sum
from tallyhouse.operators.skew import join_lookup
from tallyhouse.runtime import get_shuffle_partitions
from tallyhouse.sinks.versions import read_table, write_version
from tallyhouse.sources.files import qualified_path

_SEGMENT_SCHEMA = (
    "task bigint, file string, offset bigint, n_bytes bigint, n_tokens bigint,"
    " doc_ids array<bigint>, doc_bounds array<bigint>"
)
# Page size, in tokens, for the binned range join between positions and segments.
_PAGE_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    *,
    end_id: int = 0,
    sort: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenFiles:
    """Tokenize each text, append ``end_id``, and commit the result as the corpus at ``location``.

    Documents are written in ascending id order. If ``sort`` is false, input order is preserved (e.g. for a
    pre-shuffled data mix) and no shuffle occurs. ``location`` must be accessible to both Spark and PyArrow.

    A null or empty text produces only ``end_id``. Duplicate rows are all written. Null ids sort last, and
    rows with the same id are ordered deterministically based on their text. Empty input produces an empty
    corpus. Other columns are ignored.
    """
    spark = docs.sparkSession
    location = qualified_path(spark, location)
    encoder = broadcast_encoder(spark, tokenizer_file)
    columns = {"id": F.col(id_column).cast("bigint"), "text": as_bytes(text_column)}
    if sort:
        rows = (
            with_row_key(docs, id_column, **columns).orderBy(*ROW_KEY).select(*columns)
        )
    else:
        rows = docs.select(*(column.alias(name) for name, column in columns.items()))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield from _write_file(
                chain([first_batch], batches), location, encoder, end_id
            )

    segments = store(
        rows.mapInArrow(write_partition, _SEGMENT_SCHEMA), "token-segments"
    )
    index = with_exclusive_prefix_sum(segments, ["task", "offset"], "n_tokens")
    write_version(
        index.withColumnRenamed("total_before", "start").drop("task"),
        f"{location}/index",
    )
    return TokenFiles(spark, location)


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a corpus written by :func:`write_token_files`."""

    spark: SparkSession
    location: str

    def index(self) -> DataFrame:
        """Return one row per segment. Pass its ``file``, ``offset`` and ``n_bytes`` to :func:`open_segment`."""
        return read_table(self.spark, f"{self.location}/index")

    def documents(self, packed: bool = False) -> DataFrame:
        """Read each document's ``doc_id``, corpus offset (``start``) and token ``ids`` from the files.

        The ids are returned as an array, or as little-endian uint32 bytes if ``packed`` is true.
        """
        location = qualified_path(self.spark, self.location)

        def decode_segments(segments: pa.RecordBatch) -> Iterator[Columns]:
            for i in range(len(segments)):
                (segment,) = segments.slice(i, 1).to_pylist()
                ids = open_segment(
                    location, segment["file"], segment["offset"], segment["n_bytes"]
                ).decode()
                bounds = np.array(segment["doc_bounds"])
                if packed:
                    doc_tokens = Texts(
                        ids.astype("<u4", copy=False).view(np.uint8), 4 * bounds
                    ).to_arrow()
                else:
                    doc_tokens = pa.LargeListArray.from_arrays(bounds, ids)
                yield [segment["doc_ids"], segment["start"] + bounds[:-1], doc_tokens]

        # Repartition for parallelism: index rows are small, but each references megabytes of data.
        segments = self.index().repartition(get_shuffle_partitions(self.spark), "start")
        ids_type = "binary" if packed else "array<int>"
        return map_batches(
            segments, f"doc_id bigint, start bigint, ids {ids_type}", decode_segments
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``position`` and ``token_id`` for each in-range ``position``, without decoding whole segments."""
        location = qualified_path(self.spark, self.location)

        def look_up_tokens(batch: pa.RecordBatch) -> Iterator[Columns]:
            starts = batch["start"].to_numpy()
            token_positions = batch["position"].to_numpy()
            bounds = find_run_offsets(starts)
            for first, end in zip(bounds, bounds[1:]):
                (segment,) = (
                    batch.select(["file", "offset", "n_bytes"])
                    .slice(first, 1)
                    .to_pylist()
                )
                ids = open_segment(location, **segment).take(
                    token_positions[first:end] - starts[first]
                )
                yield [token_positions[first:end], ids]

        pages_expr = f"explode(sequence(start div {_PAGE_TOKENS}, (start + n_tokens - 1) div {_PAGE_TOKENS}))"
        segments = (
            self.index()
            .drop("doc_ids", "doc_bounds")
            .withColumn("page", F.expr(pages_expr))
        )
        requested = positions.selectExpr(
            "bigint(position) AS position", f"position div {_PAGE_TOKENS} AS page"
        )
        matched = join_lookup(requested, segments, ["page"]).filter(
            "position BETWEEN start AND start + n_tokens - 1"
        )
        return map_batches(
            matched.sortWithinPartitions("position"),
            "position bigint, token_id int",
            look_up_tokens,
        )


def open_segment(location: str, file: str, offset: int, n_bytes: int) -> dac.DacArray:
    """Open a segment's token ids. Local files are memory-mapped; other file systems use a range read."""
    file_system, path = _resolve_filesystem(f"{location}/{file}")
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else file_system.open_input_file(path)
    ) as source:
        source.seek(offset)
        return dac.DacArray(source.read_buffer(n_bytes))


def _write_file(
    batches: Iterator[pa.RecordBatch],
    location: str,
    encoder: Callable[[], Encoder],
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to one file and yield a ``_SEGMENT_SCHEMA`` row per segment."""
    partition_id = TaskContext.get().partitionId()
    file = f"tokens/{partition_id:06d}-{uuid.uuid4().hex}.dac"
    file_system, base_dir = _resolve_filesystem(location)
    file_system.create_dir(f"{base_dir}/tokens")
    with file_system.open_output_stream(f"{base_dir}/{file}") as sink:
        for batch in batches:
            row_offset = 0
            for texts in Texts.of(batch["text"]).parts(ENCODE_BATCH_BYTES):
                ids, bounds = encoder().encode(texts)
                ids = np.insert(ids, bounds[1:], end_id)
                segment = {"task": partition_id, "file": file, "offset": sink.tell()}
                segment["n_bytes"] = sink.write(dac.encode(ids))
                segment["n_tokens"] = len(ids)
                segment["doc_ids"] = pa.scalar(
                    batch["id"].slice(row_offset, len(texts)), pa.list_(pa.int64())
                )
                segment["doc_bounds"] = bounds + np.arange(len(bounds))
                row_offset += len(texts)
                yield pa.RecordBatch.from_pylist([segment])


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow file system and path."""
    if "://" not in path or path.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:/*", "/", path))
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
