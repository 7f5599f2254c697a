"""File stream reader and the base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.session import ROCKSDB_STATE_STORE_PROVIDER, STATE_STORE_SETTING
from tallyhouse.sources.delimited import READ_OPTIONS
from tallyhouse.sources.files import literal_path

FILES_PER_BATCH = 1000


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
    multiline: bool = False,
) -> DataFrame:
    """Read files arriving in ``folder`` as a streaming DataFrame.

    ``csv`` refers to the bank's delimited format. If a file's header or lines do not match ``schema``,
    the query fails instead of loading nulls.
    """
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if file_format == "csv":
        reader = reader.options(mode="FAILFAST", multiLine=multiline, **READ_OPTIONS)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").load(literal_path(folder), file_format)


class StreamJob(ABC):
    """Base class for streaming jobs that keep their result and checkpoint under ``output``.

    After a restart, Spark may replay the last micro-batch with the same batch ID, so :meth:`store`
    must be idempotent. No job uses a watermark, so late data is never dropped.
    """

    input_schema: StructType
    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query, passing ``trigger`` to ``DataStreamWriter.trigger``.

        Sets the session's state store provider to RocksDB if none is configured.
        """
        if self.spark.conf.get(STATE_STORE_SETTING, None) is None:
            self.spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE_PROVIDER)
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/progress")
            .foreachBatch(self.store)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all currently available data in micro-batches, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows to the sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result."""
