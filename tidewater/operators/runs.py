"""Rising runs: stretches of readings in which every value is above the one before.

Runs are found inside time buckets first, so a busy key is spread over as many tasks as it
has buckets.  Only the first and the last run of a bucket can go on in another one; these few
are joined per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.scalars import epoch_micros, floor_micros

BUCKET = 3_600_000_000


def _numbered(df: DataFrame, keys: list[str], order: list[str], breaks: Column) -> DataFrame:
    """Add ``run``, which grows by one at each row where ``breaks`` holds."""
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("_breaks", F.coalesce(breaks, F.lit(True)).cast("int")).withColumn("run", F.sum("_breaks").over(so_far)).drop("_breaks")


def rising_runs(df: DataFrame, key: str, ts: str, order: str, value: str, bucket_us: int = BUCKET) -> DataFrame:
    """Longest possible runs of readings in (``ts``, ``order``), each strictly above the one before.

    ``value`` is not NULL.  Returns ``key``, ``first`` and ``last`` (structs of ts, order and
    value) and ``readings``.  A single reading is a run as well.
    """
    reading = F.struct(F.col(ts).alias("ts"), F.col(order).alias("order"), F.col(value).alias("value"))
    rows = df.select(key, floor_micros(epoch_micros(ts), bucket_us).alias("bucket"), reading.alias("at"))
    inside = [key, "bucket"]
    before = F.lag("at.value").over(Window.partitionBy(*inside).orderBy("at"))
    pieces = (_numbered(rows, inside, ["at"], F.col("at.value") <= before).groupBy(*inside, "run")
              .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("readings")))
    pieces = pieces.withColumn("edge", (F.col("run") == 1) | (F.col("run") == F.max("run").over(Window.partitionBy(*inside))))
    edges = pieces.where("edge").drop("run")
    earlier = Window.partitionBy(key).orderBy("first")
    goes_on = (F.lag("bucket").over(earlier) != F.col("bucket")) & (F.lag("last.value").over(earlier) < F.col("first.value"))
    joined = (_numbered(edges, [key], ["first"], ~goes_on).groupBy(key, "run")
              .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("readings").alias("readings")))
    columns = [key, "first", "last", "readings"]
    return pieces.where("not edge").select(*columns).unionByName(joined.select(*columns))
