"""Shared source reader and base class for streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyloom.feeds import Feed
from tallyloom.session import temporary_settings

# Without a watermark, state grows with key cardinality. RocksDB keeps it off the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed_stream(
    spark: SparkSession, folder: str, feed: Feed, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream a feed's Parquet files from a folder, at most `files_per_batch` per micro-batch."""
    reader = spark.readStream.schema(feed.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


class StreamJob(ABC):
    """Base class for a streaming query and the output table it maintains."""

    feed: ClassVar[Feed]

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        """Transform the raw stream and return a writer configured with the job's sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output as of the last committed micro-batch."""

    def start(
        self,
        raw_df: DataFrame,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query or resume it from its checkpoint.

        With a `trigger_interval` such as `"1 minute"`, the query runs until stopped; otherwise it
        processes the available input and terminates. `state_partitions` overrides the session's
        shuffle partition count and takes effect only on the first start.
        """
        settings = dict(STATE_SETTINGS)
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer(raw_df).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        # A query copies the session's settings when it starts.
        with temporary_settings(self.spark, settings):
            return writer.trigger(**trigger).start()

    def catch_up(self, raw_df: DataFrame, state_partitions: int | None = None) -> None:
        """Process all input that has arrived since the last run, blocking until done."""
        self.start(raw_df, state_partitions=state_partitions).awaitTermination()
