"""Live feeds that are neither files nor tables, read as streams and kept in durable tables.

A feed hands out rows by position.  Its client only says how far the feed reaches and fetches
the rows between two positions; Spark's Python data source does the rest: the position reached
is kept with the stream's checkpoint, and several tasks fetch a portion together.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tidewater.session import ship_package
from tidewater.streaming.runner import for_each_batch, write_batch

# Positions that one task fetches at least; a longer portion is dealt out to a few tasks for each core.
TASK_POSITIONS, TASKS_PER_CORE = 100_000, 4


class Feed(ABC):
    """Client of a feed.  It is sent to the executors, so it holds addresses, not open connections.

    The rows between two positions never change, or a stopped stream could not repeat its last portion.
    """

    schema: str  # columns of the feed, as in "seq bigint, name string"

    @abstractmethod
    def reached(self) -> int:
        """The position after the newest row."""

    @abstractmethod
    def fetch(self, start: int, end: int) -> Iterator[pa.RecordBatch]:
        """Rows from position ``start`` up to, but not including, ``end``."""


class Span(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


class FeedReader(DataSourceStreamReader):
    def __init__(self, feed: Feed, tasks: int):
        self.feed, self.tasks = feed, tasks

    def initialOffset(self) -> dict:
        return {"position": 0}

    def latestOffset(self) -> dict:
        return {"position": self.feed.reached()}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        first, last = start["position"], end["position"]
        width = max(TASK_POSITIONS, -(-(last - first) // self.tasks))
        return [Span(at, min(at + width, last)) for at in range(first, last, width)]

    def read(self, partition: Span) -> Iterator[pa.RecordBatch]:
        return self.feed.fetch(partition.start, partition.end)


def feed_stream(spark: SparkSession, feed: Feed) -> DataFrame:
    """The rows of ``feed`` as a stream."""
    ship_package(spark)
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return f"feed_{type(feed).__name__.lower()}"

        def schema(self) -> str:
            return feed.schema

        def streamReader(self, schema) -> DataSourceStreamReader:
            return FeedReader(feed, tasks)

    spark.dataSource.register(Source)
    return spark.readStream.format(Source.name()).load()


def ingest_feed(spark: SparkSession, feed: Feed, keys: Sequence[str], table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Append what ``feed`` holds by now to the table in ``table_dir``, and return the table.

    Run it again to go on from where it stopped.  Rows that repeat the same ``keys`` are one
    delivery, also if they come in different portions or on both sides of a stop; no row is
    ever too late.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_dir, batch_id)

    for_each_batch(feed_stream(spark, feed).dropDuplicates(list(keys)), append, checkpoint_dir)
    return spark.read.schema(feed.schema).parquet(table_dir).select(*StructType.fromDDL(feed.schema).names)
