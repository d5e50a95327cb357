"""Window assigners: tumbling, sliding, staggered, session and chained windows.

Windows are half-open ``[start, end)`` and aligned to multiples of their size since
the epoch (plus an optional offset).  Results carry ``window_start`` (and, where
useful, ``window_end``) as plain timestamp columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.scalars import epoch_micros, floor_micros, floor_time, from_micros
from tidewater.operators.common import interval_text


def tumbling_start(ts, size_us: int, offset_us: int = 0) -> Column:
    """Start of the tumbling window of ``size_us`` holding ``ts``."""
    return floor_time(ts, size_us, offset_us)


def staggered_start(ts, key, size_us: int, offset_unit_us: int, offsets: int) -> Column:
    """Tumbling windows shifted per key by ``(key mod offsets) * offset_unit_us``.

    Spreading window ends over the period evens out the load of firing all
    windows of all keys at the same instant.
    """
    offset = F.pmod(F.col(key) if isinstance(key, str) else key, F.lit(offsets)).cast("long") * F.lit(offset_unit_us)
    m = epoch_micros(ts)
    return from_micros(m - F.pmod(m - offset, F.lit(size_us)))


def window_sum(df: DataFrame, keys: Sequence[str], ts: str, size_us: int, value: str,
               offset_us: int = 0) -> DataFrame:
    """Per key and tumbling window: ``total`` (SQL sum of ``value``) and ``events``."""
    return (
        df.groupBy(*keys, tumbling_start(ts, size_us, offset_us).alias("window_start"))
        .agg(F.sum(value).alias("total"), F.count(F.lit(1)).alias("events"))
    )


def sliding_sum(df: DataFrame, keys: Sequence[str], ts: str, size_us: int, slide_us: int,
                value: str) -> DataFrame:
    """Per key and sliding window: ``total`` and ``events``.

    Rows are first summed per key and slide-sized pane, then each pane is copied
    into the ``size / slide`` windows that contain it.  Copying panes instead of
    rows keeps the expansion proportional to the number of panes, not of events.
    A slide larger than the size yields the first ``size`` of every slide.
    """
    if slide_us > size_us:
        kept = df.where(F.pmod(epoch_micros(ts), F.lit(slide_us)) < F.lit(size_us))
        return window_sum(kept, keys, ts, slide_us, value)
    if size_us % slide_us:
        w = F.window(ts, interval_text(size_us), interval_text(slide_us))
        return (df.groupBy(*keys, w.start.alias("window_start"))
                .agg(F.sum(value).alias("total"), F.count(F.lit(1)).alias("events")))
    panes = (
        df.groupBy(*keys, floor_micros(epoch_micros(ts), slide_us).alias("_pane"))
        .agg(F.sum(value).alias("_s"), F.count(F.lit(1)).alias("_n"))
    )
    copies = size_us // slide_us
    starts = F.transform(F.sequence(F.lit(0), F.lit(copies - 1)),
                         lambda k: F.col("_pane") - k.cast("long") * F.lit(slide_us))
    return (
        panes.select(*keys, F.explode(starts).alias("_start"), "_s", "_n")
        .groupBy(*keys, from_micros(F.col("_start")).alias("window_start"))
        .agg(F.sum("_s").alias("total"), F.sum("_n").alias("events"))
    )


def session_aggregate(df: DataFrame, keys: Sequence[str], ts: str, gap_us: int, value: str,
                      bucket_us: int = 6 * 3_600_000_000) -> DataFrame:
    """Per key activity sessions closed by a gap: bounds, ``events`` and ``total``.

    A new session starts where the time to the previous row exceeds the gap; rows
    exactly one gap apart share a session.  ``session_end`` is the last row plus
    the gap.  Work is split in two levels so a hot key never lands in one task:
    sessions are first formed inside fixed time buckets (spreading every key over
    many tasks), then the per-bucket pieces, a few per bucket, are chained per key.
    """
    bucket = floor_micros(epoch_micros(ts), bucket_us)
    pieces = (
        df.groupBy(*keys, bucket.alias("_bucket"), F.session_window(ts, interval_text(gap_us)).alias("_sw"))
        .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
             F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    )
    return chain_sessions(pieces, keys, gap_us)


def chain_sessions(pieces: DataFrame, keys: Sequence[str], gap_us: int) -> DataFrame:
    """Merge session pieces ``(_first, _last, _n, _s)`` of each key into sessions."""
    w = Window.partitionBy(*keys).orderBy("_first", "_last")
    prev_last = F.max(epoch_micros("_last")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = pieces.withColumn(
        "_new", F.when(prev_last.isNull() | (epoch_micros("_first") - prev_last > F.lit(gap_us)), 1).otherwise(0)
    ).withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        starts.groupBy(*keys, "_sid")
        .agg(F.min("_first").alias("session_start"),
             from_micros(epoch_micros(F.max("_last")) + F.lit(gap_us)).alias("session_end"),
             F.sum("_n").alias("events"), F.sum("_s").alias("total"))
        .drop("_sid")
    )


def window_end_stamp(window_start: str, size_us: int) -> Column:
    """The instant a window result is stamped at: its end minus one microsecond.

    A stamped result falls inside its own window, so it can be windowed again.
    """
    return from_micros(epoch_micros(window_start) + F.lit(size_us - 1))
