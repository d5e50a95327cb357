"""Two-stream joins bounded by windows, sessions or intervals.

All joins are equi-joins on a key plus a time bound, so Spark plans them as hash
or sort-merge joins on the key (and window); pairs multiply like in any join.
Outer joins mark a missing partner with a default value only where no row
matched, using a never-NULL column of the other side as the match marker.
Every function works on tables; the window and interval forms also work on
watermarked streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.scalars import epoch_micros, from_micros
from tidewater.operators.windows import tumbling_start


def _side(df: DataFrame, prefix: str) -> DataFrame:
    return df.select([F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def window_join(left: DataFrame, right: DataFrame, key: str, size_us: int, how: str = "inner",
                slide_us: int | None = None) -> DataFrame:
    """Pair rows of equal ``key`` whose ``ts`` fall in the same window.

    Returns ``l_*`` and ``r_*`` columns plus ``window_start``.  With ``slide_us``
    the windows slide: each row is copied into the ``size / slide`` windows that
    hold it, and a pair sharing several windows appears once per window.
    """
    def windows(df: DataFrame) -> DataFrame:
        if slide_us is None:
            return df.withColumn("window_start", tumbling_start("ts", size_us))
        if size_us % slide_us:
            raise ValueError("size must be a multiple of slide")
        m = epoch_micros("ts")
        last = m - F.pmod(m, F.lit(slide_us))
        starts = F.transform(F.sequence(F.lit(0), F.lit(size_us // slide_us - 1)),
                             lambda k: from_micros(last - k.cast("long") * F.lit(slide_us)))
        return df.withColumn("window_start", F.explode(starts))

    lw = _side(windows(left), "l_")
    rw = _side(windows(right), "r_")
    cond = (F.col(f"l_{key}") == F.col(f"r_{key}")) & (F.col("l_window_start") == F.col("r_window_start"))
    joined = lw.join(rw, cond, how)
    return joined.withColumn("window_start", F.coalesce("l_window_start", "r_window_start"))


def interval_join(left: DataFrame, right: DataFrame, key: str, lower_us: int, upper_us: int,
                  how: str = "inner") -> DataFrame:
    """Pair rows of equal ``key`` with ``l.ts + lower <= r.ts <= l.ts + upper`` (both inclusive)."""
    lw, rw = _side(left, "l_"), _side(right, "r_")
    cond = ((F.col(f"l_{key}") == F.col(f"r_{key}"))
            & (F.col("r_ts") >= F.col("l_ts") + F.expr(f"INTERVAL {lower_us} MICROSECONDS"))
            & (F.col("r_ts") <= F.col("l_ts") + F.expr(f"INTERVAL {upper_us} MICROSECONDS")))
    return lw.join(rw, cond, how)


def assign_sessions(rows: DataFrame, sessions: DataFrame, key: str, gap_us: int,
                    bucket_us: int = 3_600_000_000) -> DataFrame:
    """Attach ``session_start``/``session_end`` of the session holding each row.

    Sessions of one key never overlap, so a row belongs to exactly one.  Each session
    is listed under every time bucket it covers and each row under its own bucket;
    an equi-join on (key, bucket) plus the time bounds finds the session, and no key's
    rows ever meet in one task.
    """
    last = epoch_micros("session_end") - F.lit(gap_us)
    first = epoch_micros("session_start")
    covered = F.sequence(first - F.pmod(first, F.lit(bucket_us)), last - F.pmod(last, F.lit(bucket_us)),
                         F.lit(bucket_us))
    listed = sessions.select(F.col(key).alias("_k"), "session_start", "session_end",
                             last.alias("_last"), F.explode(covered).alias("_b"))
    t = epoch_micros("ts")
    placed = rows.withColumn("_b", t - F.pmod(t, F.lit(bucket_us)))
    cond = ((F.col(key) == F.col("_k")) & (placed["_b"] == listed["_b"])
            & (t >= epoch_micros(F.col("session_start"))) & (t <= F.col("_last")))
    return placed.join(listed, cond).drop("_k", "_b", "_last")


def session_join(left: DataFrame, right: DataFrame, key: str, gap_us: int, how: str = "inner") -> DataFrame:
    """Pair rows of equal ``key`` that fall in one session formed over both inputs.

    Sessions are cut per key where the time between consecutive rows of either
    input exceeds ``gap_us``.  Returns ``l_*``/``r_*`` columns with
    ``session_start`` (first row) and ``session_end`` (last row plus the gap).
    Sessions are built in two levels (time buckets, then per key), rows are placed
    in their session by a bucketed equi-join, and the pairs come from an equi-join
    on (key, session), so a hot key is spread over many tasks throughout.
    """
    from tidewater.operators.windows import session_aggregate

    times = left.select(key, "ts").unionByName(right.select(key, "ts")).withColumn("_one", F.lit(1))
    sessions = session_aggregate(times, [key], "ts", gap_us, "_one").select(key, "session_start", "session_end")
    l = _side(assign_sessions(left, sessions, key, gap_us), "l_")
    r = _side(assign_sessions(right, sessions, key, gap_us).drop("session_end"), "r_")
    cond = (F.col(f"l_{key}") == F.col(f"r_{key}")) & (F.col("l_session_start") == F.col("r_session_start"))
    return l.join(r, cond, how).withColumnsRenamed(
        {"l_session_start": "session_start", "l_session_end": "session_end"})


def cogroup_window(left: DataFrame, right: DataFrame, key: str, size_us: int,
                   left_value: str, right_value: str) -> DataFrame:
    """Per key and window, the sorted values of both inputs side by side (empty when absent)."""
    l = left.select(F.col(key), tumbling_start("ts", size_us).alias("window_start"),
                    F.col(left_value).alias("_lv"), F.lit(None).cast(right.schema[right_value].dataType).alias("_rv"))
    r = right.select(F.col(key), tumbling_start("ts", size_us).alias("window_start"),
                     F.lit(None).cast(left.schema[left_value].dataType).alias("_lv"), F.col(right_value).alias("_rv"))
    return (l.unionByName(r).groupBy(key, "window_start")
            .agg(F.sort_array(F.collect_list("_lv")).alias(f"{left_value}s"),
                 F.sort_array(F.collect_list("_rv")).alias(f"{right_value}s")))


def default_unmatched(marker: str, value: str, default) -> Column:
    """``value``, or ``default`` where the other side had no match (``marker`` is NULL)."""
    return F.when(F.col(marker).isNull(), F.lit(default)).otherwise(F.col(value))


def semi_join_keys(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys_df`` (once each, however many matches)."""
    return df.join(keys_df.select(*on), on=list(on), how="left_semi")
