"""Helpers for running vectorized code on Arrow batches in Spark tasks with bounded memory."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import find_run_offsets
from tallyhouse.llm.texts import Texts

Built = TypeVar("Built")
# One list, NumPy array or Arrow array for each column of a schema.
Columns = Sequence[Sequence]

# Intermediate arrays are tens of times larger than the input text and should fit in the CPU cache.
CHUNK_BYTES = 1 << 18


def annotate(
    docs: DataFrame,
    text: str | Column,
    schema: str,
    annotator: Callable[[Texts], Columns],
) -> DataFrame:
    """Add the columns in ``schema`` to ``docs`` by applying ``annotator`` to small batches of texts.

    Existing columns with the same names are replaced and all others pass through. No shuffle is needed.
    """
    return annotate_batches(
        docs, text, schema, lambda texts: map(annotator, texts.parts(CHUNK_BYTES))
    )


def annotate_batches(
    docs: DataFrame,
    text: str | Column,
    schema: str,
    annotator: Callable[[Texts], Iterable[Columns]],
) -> DataFrame:
    """Like :func:`annotate`, but ``annotator`` takes a whole Arrow batch and yields results in chunks of any size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_annotations(texts: pa.Array) -> pa.Array:
        chunks = annotator(Texts.of(texts))
        return pa.concat_arrays(
            [
                _to_record_batch(columns, arrow_schema).to_struct_array()
                for columns in chunks
            ]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    annotate_udf = F.arrow_udf(compute_annotations, spark_schema).asNondeterministic()
    temp_column = f"_{uuid.uuid4().hex}"
    return (
        docs.withColumn(temp_column, annotate_udf(as_bytes(text)))
        .withColumns({name: F.col(temp_column)[name] for name in spark_schema.names})
        .drop(temp_column)
    )


def map_batches(
    df: DataFrame,
    schema: str,
    transform: Callable[[pa.RecordBatch], Iterable[Columns]],
    together: Sequence[str] = (),
) -> DataFrame:
    """Apply ``transform`` to each Arrow batch of ``df`` and return a DataFrame with the given ``schema``.

    Adjacent rows with equal values in the ``together`` columns share a batch; the caller must bound group size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, together) if together else batches:
            for columns in transform(batch):
                yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(transform_partition, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter for use in tasks that calls ``factory(*args)`` once per Python worker and caches the result.

    The arguments are broadcast, so the caller must bound their size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def as_bytes(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = find_run_offsets(*(batch[key].to_numpy() for key in keys))[
            -2
        ]
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending
