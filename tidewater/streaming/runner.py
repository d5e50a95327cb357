"""Run streaming queries into durable tables, exactly once per micro-batch.

Every sink here is restart-safe: Spark's checkpoint records which micro-batches
were committed, and per-batch writes go to a folder named by the batch id, written
with overwrite, so a batch that is replayed after a failure replaces its own
output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None,
                 bytes_per_batch: int | None = None) -> DataFrame:
    """Read table ``name`` (Parquet files in ``data_dir``) as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # As a pattern, the path reads a table stored as one file and one stored as a folder of files alike.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def append_to_table(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Append a stream to a Parquet table until the available input is consumed."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir).option("path", table_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def for_each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    """Run ``handler(batch_df, batch_id)`` on every micro-batch of the available input."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's output to its own folder; a replay overwrites it."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
