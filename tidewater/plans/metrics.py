"""Jobs over ``metric_points``: monitoring points in a dotted-path hierarchy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.scalars import epoch_micros, from_micros
from tidewater.sources.tables import load

AS_OF = dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc)
SECOND = 1_000_000
DAY = 86_400 * SECOND

# Rollup precision by age: (age limit in seconds, bucket width in seconds); older points fall through.
RETENTION = [(86_400, 60), (7 * 86_400, 600)]
OLDEST_PRECISION = 3600


def newest_versions(points: DataFrame) -> DataFrame:
    """One point per (path, ts): the highest version; on equal versions the higher value, NULL lowest."""
    return (points.groupBy("path", "ts")
            .agg(F.max_by("value", F.struct("version", "value")).alias("value")))


def rollup(points: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Thin out points into buckets that coarsen with age, summing counters and averaging the rest.

    A path whose last segment is ``count`` is a counter and is summed; other paths are
    averaged.  ``points`` counts the points folded into each bucket.
    """
    age = F.lit(int(as_of.timestamp()) * SECOND) - epoch_micros("ts")
    precision = F.lit(OLDEST_PRECISION)
    for limit, width in reversed(RETENTION):
        precision = F.when(age < F.lit(limit * SECOND), F.lit(width)).otherwise(precision)
    rows = newest_versions(points).withColumn("precision_s", precision)
    m = epoch_micros("ts")
    bucket = from_micros(m - F.pmod(m, F.col("precision_s").cast("long") * F.lit(SECOND)))
    counter = F.substring_index("path", ".", -1) == F.lit("count")
    return (rows.withColumn("bucket_ts", bucket).withColumn("_counter", counter)
            .groupBy("path", "bucket_ts", "precision_s")
            .agg(F.when(F.first("_counter"), F.sum("value")).otherwise(F.avg("value")).alias("value"),
                 F.count(F.lit(1)).alias("points"))
            .select("path", "bucket_ts", F.col("precision_s").cast("int"), "value", "points"))


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version per point, then sums or means in age-dependent buckets."""
    return rollup(load(spark, data_dir, "metric_points"))


def path_tree(points: DataFrame) -> DataFrame:
    """Points and distinct paths under every dotted prefix of the metric paths.

    Points are counted per path first, so each distinct path (not each point) is
    expanded into its prefixes; the top-level prefix that every path shares is then
    summed with map-side partial aggregation.
    """
    per_path = points.groupBy("path").agg(F.count(F.lit(1)).alias("_points"))
    parts = F.split("path", r"\.", -1)
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts)),
                           lambda i: F.struct(F.array_join(F.slice(parts, 1, i), ".").alias("prefix"),
                                              i.alias("depth")))
    expanded = per_path.select(F.explode(prefixes).alias("_p"), "_points")
    return (expanded.groupBy("_p.prefix", "_p.depth")
            .agg(F.sum("_points").alias("points"), F.count(F.lit(1)).alias("paths"))
            .select("prefix", F.col("depth").cast("int"), "points", "paths"))


def metric_path_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix counts of the metric hierarchy."""
    return path_tree(load(spark, data_dir, "metric_points"))


# --- SQL statements of what the jobs above return (DuckDB dialect) -------------------------

_AS_OF_US = int(AS_OF.timestamp()) * SECOND

AGE_BUCKET_ROLLUP_SQL = f"""
WITH n AS (SELECT path, epoch_us(ts) AS t, value FROM metric_points
           QUALIFY row_number() OVER (PARTITION BY path, ts ORDER BY version DESC, value DESC NULLS LAST) = 1),
p AS (SELECT *, CASE WHEN {_AS_OF_US} - t < {DAY} THEN 60 WHEN {_AS_OF_US} - t < {7 * DAY} THEN 600
                     ELSE 3600 END AS precision_s FROM n)
SELECT path, make_timestamp(t - t % (precision_s::BIGINT * 1000000)) AS bucket_ts, precision_s::INTEGER AS precision_s,
       CASE WHEN string_split(path, '.')[-1] = 'count' THEN sum(value) ELSE avg(value) END AS value,
       count(*) AS points
FROM p GROUP BY path, t - t % (precision_s::BIGINT * 1000000), precision_s
"""

PREFIX_COUNTS_SQL = """
WITH p AS (SELECT path, count(*) AS n, string_split(path, '.') AS parts FROM metric_points GROUP BY path),
x AS (SELECT n, array_to_string(parts[1:k], '.') AS prefix, k AS depth
      FROM p, LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS k))
SELECT prefix, depth::INTEGER AS depth, sum(n)::BIGINT AS points, count(*) AS paths FROM x GROUP BY prefix, depth
"""
