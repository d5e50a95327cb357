"""Jobs over ``sensor_readings``: temperatures per sensor in event-time windows.

Faulty readings (999.9, -273.0) count like any other value: filtering them is a
separate, explicit choice (see :func:`tidewater.operators.evictors.evict_rows`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.common import distinct_deliveries
from tidewater.operators.evictors import evict_rows
from tidewater.operators.runs import rising_runs
from tidewater.operators.windows import tumbling_start
from tidewater.sources.tables import load

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE


def readings(spark: SparkSession, data_dir: str, unique: bool = True) -> DataFrame:
    df = load(spark, data_dir, "sensor_readings")
    return distinct_deliveries(df) if unique else df


def _by_window(df: DataFrame, size_us: int):
    return df.groupBy("sensor_id", tumbling_start("ts", size_us).alias("window_start"))


def sensor_window_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest temperature per sensor and fifteen-second window (copies cannot change a minimum)."""
    return _by_window(readings(spark, data_dir, unique=False), 15 * SECOND) \
        .agg(F.min("temperature").alias("min_temperature"))


def sensor_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per sensor and fifteen-second window."""
    return _by_window(readings(spark, data_dir), 15 * SECOND).agg(F.avg("temperature").alias("avg_temperature"))


def sensor_window_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest temperature per sensor and five-second window, labelled by window end."""
    size = 5 * SECOND
    df = readings(spark, data_dir, unique=False)
    end = F.timestamp_micros(F.unix_micros(tumbling_start("ts", size)) + F.lit(size))
    return (df.groupBy("sensor_id", end.alias("window_end"))
            .agg(F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"))
            .select("sensor_id", "min_temperature", "max_temperature", "window_end"))


def sensor_window_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median temperature per sensor and minute (mean of the middle two when even)."""
    return _by_window(readings(spark, data_dir), MINUTE).agg(F.median("temperature").alias("median_temperature"))


def window_mode(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Most frequent non-NULL ``value`` per group, lowest on ties, with its count.

    Values are counted per (group, value) first, a combinable aggregate, so no
    group's readings are ever buffered whole.  Groups with only NULLs give a NULL
    mode and a count of 0.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = counted.withColumn("_n", F.when(F.col(value).isNull(), F.lit(0)).otherwise(F.col("_n")))
    best = F.max_by(F.struct(F.col(value).alias("v"), F.col("_n").alias("n")),
                    F.struct(F.col("_n"), F.col(value).isNotNull(), -F.col(value)))
    return ranked.groupBy(*keys).agg(best.alias("_b")).select(
        *keys, F.col("_b.v").alias(f"mode_{value}"), F.col("_b.n").alias("mode_count"))


def sensor_window_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent temperature per sensor and hour, lowest on ties."""
    df = readings(spark, data_dir).withColumn("window_start", tumbling_start("ts", HOUR))
    return window_mode(df, ["sensor_id", "window_start"], "temperature")


def sensor_window_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile per sensor and hour.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so memory per
    window is bounded by ``accuracy``; each answer is a real reading whose rank is
    within ``n / accuracy`` of the exact rank.
    """
    df = readings(spark, data_dir).where(F.col("temperature").isNotNull())
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    return _by_window(df, HOUR).agg(q.alias("_q")).select(
        "sensor_id", "window_start", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def evict_delta(df: DataFrame, threshold: float = 2.0, size_us: int = MINUTE) -> DataFrame:
    """Per sensor and window, average only readings within ``threshold`` of the newest reading."""
    rows = df.where(F.col("temperature").isNotNull()).withColumn("window_start", tumbling_start("ts", size_us))
    reference = rows.groupBy("sensor_id", "window_start").agg(F.max_by("temperature", "seq").alias("_ref"))
    kept = rows.join(reference, on=["sensor_id", "window_start"]) \
        .where(F.abs(F.col("temperature") - F.col("_ref")) < threshold)
    return kept.groupBy("sensor_id", "window_start").agg(
        F.count(F.lit(1)).alias("kept"), F.avg("temperature").alias("avg_temperature"))


def sensor_evict_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and minute, the mean of readings within two degrees of the newest one."""
    return evict_delta(readings(spark, data_dir))


def plausible_reading(w: Window):
    """Example eviction rule: drop readings far outside the window's typical range.

    A reading is kept when it lies within three standard deviations of the window
    mean or when the window has too few readings to judge.
    """
    mean = F.avg("temperature").over(w)
    sd = F.stddev_samp("temperature").over(w)
    return sd.isNull() | (sd == 0) | (F.abs(F.col("temperature") - mean) <= 3 * sd)


def custom_window_evictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute windows whose outlying readings are evicted by a rule before averaging."""
    df = readings(spark, data_dir).where(F.col("temperature").isNotNull()) \
        .withColumn("window_start", tumbling_start("ts", MINUTE))
    kept = evict_rows(df, ["sensor_id", "window_start"], plausible_reading)
    return kept.groupBy("sensor_id", "window_start").agg(
        F.count(F.lit(1)).alias("kept"), F.avg("temperature").alias("avg_temperature"))


# --- SQL statements of what the jobs above return (DuckDB dialect) -------------------------

_UNIQUE = "u AS (SELECT DISTINCT * FROM sensor_readings)"

FIFTEEN_SECOND_MINIMA_SQL = """
SELECT sensor_id, make_timestamp(epoch_us(ts) - epoch_us(ts) % 15000000) AS window_start,
       min(temperature) AS min_temperature
FROM sensor_readings GROUP BY ALL
"""

FIFTEEN_SECOND_MEANS_SQL = f"""
WITH {_UNIQUE}
SELECT sensor_id, make_timestamp(epoch_us(ts) - epoch_us(ts) % 15000000) AS window_start,
       avg(temperature) AS avg_temperature
FROM u GROUP BY ALL
"""

FIVE_SECOND_EXTREMES_SQL = """
SELECT sensor_id, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       make_timestamp(epoch_us(ts) - epoch_us(ts) % 5000000 + 5000000) AS window_end
FROM sensor_readings GROUP BY sensor_id, epoch_us(ts) - epoch_us(ts) % 5000000
"""

MINUTE_MEDIANS_SQL = f"""
WITH {_UNIQUE}
SELECT sensor_id, make_timestamp(epoch_us(ts) - epoch_us(ts) % 60000000) AS window_start,
       median(temperature) AS median_temperature
FROM u GROUP BY ALL
"""

HOURLY_MODES_SQL = f"""
WITH {_UNIQUE},
w AS (SELECT sensor_id, epoch_us(ts) - epoch_us(ts) % 3600000000 AS ws, temperature FROM u),
c AS (SELECT sensor_id, ws, temperature, count(*) AS n FROM w WHERE temperature IS NOT NULL GROUP BY ALL),
best AS (SELECT sensor_id, ws, first(temperature ORDER BY n DESC, temperature) AS m, max(n) AS n
         FROM c GROUP BY sensor_id, ws),
allw AS (SELECT DISTINCT sensor_id, ws FROM w)
SELECT allw.sensor_id, make_timestamp(allw.ws) AS window_start, best.m AS mode_temperature,
       coalesce(best.n, 0) AS mode_count
FROM allw LEFT JOIN best ON best.sensor_id = allw.sensor_id AND best.ws = allw.ws
"""

NEAR_NEWEST_MEANS_SQL = f"""
WITH {_UNIQUE},
w AS (SELECT *, epoch_us(ts) - epoch_us(ts) % 60000000 AS ws FROM u WHERE temperature IS NOT NULL),
r AS (SELECT *, arg_max(temperature, seq) OVER (PARTITION BY sensor_id, ws) AS ref FROM w)
SELECT sensor_id, make_timestamp(ws) AS window_start, count(*) AS kept, avg(temperature) AS avg_temperature
FROM r WHERE abs(temperature - ref) < 2.0 GROUP BY sensor_id, ws
"""


FAULTY_VALUES = (999.9, -273.0)  # readings a broken sensor reports


def sensor_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and hour: readings, missing readings and faulty readings, to watch the feed."""
    df = readings(spark, data_dir)
    faulty = F.col("temperature").isin(*FAULTY_VALUES)
    return _by_window(df, HOUR).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("temperature").isNull().cast("long")).alias("missing"),
        F.sum(F.coalesce(faulty, F.lit(False)).cast("long")).alias("faulty"))


HOURLY_SENSOR_QUALITY_SQL = f"""
WITH {_UNIQUE}
SELECT sensor_id, make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS window_start, count(*) AS readings,
       count(*) FILTER (WHERE temperature IS NULL) AS missing,
       count(*) FILTER (WHERE temperature IN (999.9, -273.0)) AS faulty
FROM u GROUP BY ALL
"""


# --- warnings -------------------------------------------------------------------------------

def sensor_rise_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors whose temperature climbs from reading to reading for at least fifteen seconds.

    Missing temperatures break no rise.  One row per rise, with its bounds.
    """
    runs = rising_runs(readings(spark, data_dir).where("temperature is not null"), "sensor_id", "ts", "seq", "temperature")
    return runs.where(F.unix_micros("last.ts") - F.unix_micros("first.ts") >= 15 * SECOND).select(
        "sensor_id", F.col("first.ts").alias("rise_start"), F.col("last.ts").alias("rise_end"), "readings",
        F.col("first.value").alias("first_temperature"), F.col("last.value").alias("last_temperature"))


RISES_SQL = """
WITH u AS (SELECT seq, any_value(sensor_id) AS sensor_id, any_value(ts) AS ts, any_value(temperature) AS temperature
           FROM sensor_readings GROUP BY seq HAVING any_value(temperature) IS NOT NULL),
b AS (SELECT *, coalesce(temperature <= lag(temperature) OVER w, true) AS breaks FROM u WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq)),
r AS (SELECT *, sum(breaks::INT) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS run FROM b)
SELECT sensor_id, min(ts) AS rise_start, max(ts) AS rise_end, count(*) AS readings, min(temperature) AS first_temperature, max(temperature) AS last_temperature
FROM r GROUP BY sensor_id, run HAVING max(ts) >= min(ts) + INTERVAL 15 SECOND
"""


# --- series ---------------------------------------------------------------------------------

def minute_series(rows: DataFrame, longest_us: int = 10 * MINUTE, bucket_us: int = HOUR) -> DataFrame:
    """Temperature of each sensor at every full minute, on the straight line between the readings around it.

    ``rows`` has one usable reading for each sensor and ``ts``.  Gaps above ``longest_us`` stay
    empty.  Readings meet their successors inside time buckets, so a busy sensor is spread over
    tasks; only the first reading of each bucket is passed on to the one before.
    """
    at = F.struct(F.unix_micros("ts").alias("t"), F.col("temperature").alias("v"))
    rows = rows.select("sensor_id", at.alias("at")).withColumn("bucket", F.col("at.t") - F.pmod("at.t", F.lit(bucket_us)))
    firsts = rows.groupBy("sensor_id", "bucket").agg(F.min("at").alias("first"))
    following = firsts.select("sensor_id", "bucket", F.lead("first").over(Window.partitionBy("sensor_id").orderBy("bucket")).alias("next_first"))
    inside = F.lead("at").over(Window.partitionBy("sensor_id", "bucket").orderBy("at"))
    pairs = rows.join(following, ["sensor_id", "bucket"]).select("sensor_id", "at", F.coalesce(inside, "next_first").alias("next"))
    first_minute = F.col("at.t") + F.pmod(-F.col("at.t"), F.lit(MINUTE))
    last = F.when(F.col("next.t") - F.col("at.t") <= longest_us, F.col("next.t") - 1).otherwise(F.col("at.t"))
    minutes = F.when(first_minute <= last, F.sequence(first_minute, last, F.lit(MINUTE)))
    share = (F.col("minute") - F.col("at.t")) / (F.col("next.t") - F.col("at.t"))
    value = F.when(F.col("minute") == F.col("at.t"), F.col("at.v")).otherwise(F.col("at.v") + (F.col("next.v") - F.col("at.v")) * share)
    return pairs.withColumn("minute", F.explode(minutes)).select("sensor_id", F.timestamp_micros("minute").alias("minute"), value.alias("temperature"))


def sensor_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even temperature series for charts and forecasts, without missing and faulty readings."""
    usable = readings(spark, data_dir, unique=False).where("temperature is not null and not isnan(temperature) and temperature not in (999.9D, -273.0D)")
    return minute_series(usable.groupBy("sensor_id", "ts").agg(F.max_by("temperature", "seq").alias("temperature")))


MINUTE_SERIES_SQL = """
WITH r AS (SELECT sensor_id, epoch_us(ts) AS t, arg_max(temperature, seq) AS v FROM sensor_readings
           WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND temperature NOT IN (999.9, -273.0) GROUP BY ALL),
p AS (SELECT *, lead(t) OVER w AS next_t, lead(v) OVER w AS next_v FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY t)),
m AS (SELECT *, unnest(generate_series((t + 59999999) // 60000000 * 60000000, CASE WHEN next_t - t <= 600000000 THEN next_t - 1 ELSE t END, 60000000)) AS m FROM p)
SELECT sensor_id, make_timestamp(m) AS minute, CASE WHEN m = t THEN v ELSE v + (next_v - v) * ((m - t) / (next_t - t)) END AS temperature FROM m
"""
