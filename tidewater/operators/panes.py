"""Panes: several results per window, fired by watermarks, batches, counts or clocks.

Spark's ``trigger()`` only schedules micro-batches, so per-window firing is
expressed here on data: every function returns one row per emitted pane, with
the batch (or instant) it fires in, its timing and its value.  All pane work
happens on per-(key, window, batch) partial sums, never on raw rows, so the
state per window is a handful of small rows however hot the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.scalars import epoch_micros, from_micros
from tidewater.operators.watermarks import fire_batches


def batch_partials(rows: DataFrame, keys: Sequence[str], window_start: str, value: str,
                   batch: str = "batch") -> DataFrame:
    """Per key, window and batch: ``_s`` (SQL sum of value) and ``_n`` (rows)."""
    return rows.groupBy(*keys, window_start, batch).agg(
        F.sum(value).alias("_s"), F.count(F.lit(1)).alias("_n"))


def _null_sum(arr: Column, field: str = "_s") -> Column:
    return F.aggregate(
        arr, F.lit(None).cast("long"),
        lambda acc, x: F.when(x[field].isNull(), acc).otherwise(F.coalesce(acc, F.lit(0)) + x[field]))


def discarding(partials: DataFrame, keys: Sequence[str], window_start: str,
               batch: str = "batch") -> DataFrame:
    """One pane per window and batch holding only that batch's rows."""
    return partials.select(*keys, window_start, batch, F.col("_n").alias("events"), F.col("_s").alias("total"))


def accumulating(partials: DataFrame, keys: Sequence[str], window_start: str,
                 batch: str = "batch") -> DataFrame:
    """One pane per window and batch holding all of the window's rows so far."""
    upto = Window.partitionBy(*keys, window_start).orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)
    return partials.select(*keys, window_start, batch, F.sum("_n").over(upto).alias("events"),
                           F.sum("_s").over(upto).alias("total"))


def watermark_panes(partials: DataFrame, wm: DataFrame, keys: Sequence[str], window_start: str,
                    size_us: int, early: bool, batch: str = "batch") -> DataFrame:
    """Accumulating panes fired by the watermark.

    ``on_time`` fires in the first batch whose watermark reaches the window end, if
    the window holds rows by then; windows the watermark never reaches fire on
    time in ``last_batch + 1``.  Every later batch adding rows fires a ``late``
    pane.  With ``early``, every earlier batch adding rows fires an ``early`` pane.
    ``partials`` must already exclude rows dropped for lateness.
    """
    fire = fire_batches(wm, size_us)
    last = wm.agg(F.max("last_batch")).first()[0]
    window_end_us = epoch_micros(window_start) + F.lit(size_us)
    part = (partials.join(fire, window_end_us == F.col("point_us"), "left")
            .withColumn("_on_time", F.coalesce("fire_batch", F.lit(0 if last is None else last + 1))))
    w = Window.partitionBy(*keys, window_start).orderBy(batch)
    part = part.withColumn("_cum", F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
               .withColumn("_next", F.lead(batch).over(w))

    def pane(b, timing):
        return F.struct(b.cast("int").alias("pane_batch"), F.lit(timing).alias("timing"), F.col("_cum").alias("total"))

    b, on = F.col(batch), F.col("_on_time")
    candidates = [
        F.when(b > on, pane(b, "late")),
        F.when((b <= on) & (F.col("_next").isNull() | (F.col("_next") > on)), pane(on, "on_time")),
    ]
    if early:
        candidates.insert(0, F.when(b < on, pane(b, "early")))
    return (part.select(*keys, window_start, F.explode(F.filter(F.array(*candidates), lambda x: x.isNotNull())).alias("_p"))
            .select(*keys, window_start, "_p.pane_batch", "_p.timing", "_p.total"))


def continuous_partials(kept: DataFrame, keys: Sequence[str], window_start: str, value: str,
                        order: str = "seq", ts: str = "ts", batch: str = "batch") -> DataFrame:
    """Per key, window and batch: ``_s``, ``_n`` and ``_first`` (lowest ``order`` with its ``ts``)."""
    return (kept.groupBy(*keys, window_start, batch)
            .agg(F.sum(value).alias("_s"), F.count(F.lit(1)).alias("_n"),
                 F.min(F.struct(F.col(order).alias("order"), F.col(ts).alias("ts"))).alias("_first")))


def continuous_panes(kept: DataFrame, wm: DataFrame, keys: Sequence[str], window_start: str,
                     size_us: int, interval_us: int, purging: bool, value: str, order: str = "seq",
                     ts: str = "ts", batch: str = "batch") -> DataFrame:
    """Panes of a continuous event-time trigger.

    Fire points of a window are the multiples of ``interval_us`` strictly after the
    event time of its first-arriving row (lowest ``order``) and before its end, plus
    the end.  A point fires in the first batch whose watermark reaches it (or at the
    end of input) and covers rows of that and earlier batches; with ``purging`` a
    pane covers only rows no earlier pane covered, and empty panes are skipped.
    """
    parts = continuous_partials(kept, keys, window_start, value, order, ts, batch)
    return panes_from_partials(parts, wm, keys, window_start, size_us, interval_us, purging, batch) \
        .drop("fire_batch", "first_batch")


def panes_from_partials(parts: DataFrame, wm: DataFrame, keys: Sequence[str], window_start: str,
                        size_us: int, interval_us: int, purging: bool, batch: str = "batch") -> DataFrame:
    """Continuous-trigger panes from stored partials; ``fire_batch`` is NULL for panes
    that fire only at the end of input, ``first_batch`` the first batch with rows of the window."""
    import math

    grid = math.gcd(interval_us, size_us)
    windows = parts.groupBy(*keys, window_start).agg(
        F.collect_list(F.struct(F.col(batch).alias("b"), "_s", "_n")).alias("_parts"),
        F.min("_first").alias("_first"), F.min(batch).alias("first_batch"))
    first_us = epoch_micros(F.col("_first")["ts"])
    start_us = epoch_micros(window_start)
    end_us = start_us + F.lit(size_us)
    next_point = first_us - F.pmod(first_us, F.lit(interval_us)) + F.lit(interval_us)
    inner = F.when(next_point < end_us, F.sequence(next_point, end_us - F.lit(1), F.lit(interval_us))) \
        .otherwise(F.array().cast("array<bigint>"))
    points = windows.select(*keys, window_start, "_parts", "first_batch",
                            F.explode(F.array_union(inner, F.array(end_us))).alias("_f"))
    fire = fire_batches(wm, grid)
    never = F.lit(2**31 - 1)
    points = (points.join(fire, F.col("_f") == F.col("point_us"), "left")
              .withColumn("_fb", F.coalesce("fire_batch", never)))
    if purging:
        prev = F.lag("_fb").over(Window.partitionBy(*keys, window_start).orderBy("_f"))
        points = points.withColumn("_lo", F.coalesce(prev, F.lit(-(2**31))))
        covered = F.filter("_parts", lambda p: (p["b"] > F.col("_lo")) & (p["b"] <= F.col("_fb")))
        out = points.select(*keys, window_start, "_f", "fire_batch", "first_batch", covered.alias("_cov")) \
            .where(F.aggregate("_cov", F.lit(0).cast("long"), lambda a, p: a + p["_n"]) > 0)
    else:
        # A point that the watermark had passed before the window's first row came fires with that row.
        covered = F.filter("_parts", lambda p: p["b"] <= F.greatest("_fb", "first_batch"))
        out = points.select(*keys, window_start, "_f", "fire_batch", "first_batch", covered.alias("_cov"))
    return out.select(*keys, window_start, from_micros(F.col("_f")).alias("fire_ts"),
                      _null_sum(F.col("_cov")).alias("total"), "fire_batch", "first_batch")
