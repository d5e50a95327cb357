"""Small sources and sinks: in-memory tables, views, printing, discarding, broker streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def memory_table(df: DataFrame, name: str) -> DataFrame:
    """A non-durable table: cached on the executors and visible as a temporary view.

    It lives as long as the session; losing an executor only costs recomputation.
    """
    cached = df.cache()
    cached.createOrReplaceTempView(name)
    return cached


def logical_view(df: DataFrame, name: str) -> None:
    """A stored query: the view re-runs ``df``'s plan on every read."""
    df.createOrReplaceTempView(name)


def print_rows(df: DataFrame, n: int = 20) -> None:
    """Show the first rows of a table (a peek; nothing else is collected)."""
    df.show(n, truncate=False)


def discard(df: DataFrame) -> None:
    """Run the whole plan and drop the result, as a null table would."""
    df.write.format("noop").mode("overwrite").save()


def console_stream(stream: DataFrame, checkpoint_dir: str, output_mode: str = "append"):
    """Print every micro-batch of a stream; returns the running query."""
    return (stream.writeStream.format("console").outputMode(output_mode)
            .option("checkpointLocation", checkpoint_dir).start())


def broker_stream(spark: SparkSession, servers: str, topics: Sequence[str], group: str,
                  max_offsets_per_batch: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """Consume topics from a message broker as a stream of (topic, partition, offset, key, value, time).

    Offsets are kept in the query's checkpoint, so a consumer group sees each message
    once across restarts.  Needs the broker connector on the classpath.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics)).option("kafka.group.id", group)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_batch:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_batch)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load().selectExpr(
        "topic", "partition AS kpartition", "offset AS msg_offset", "CAST(key AS STRING) AS msg_key",
        "CAST(value AS STRING) AS value", "timestamp AS broker_ts")
