"""Retracting session results: refine sessions batch by batch with signed panes.

When late rows arrive, sessions grow or merge.  A retracting stream withdraws
each superseded result (sign -1) before emitting its replacement (sign +1), so a
downstream signed sum always holds the current sessions.

Rows are first folded into per-(key, batch) session pieces with Spark's own
``session_window``: a piece is a few numbers however many rows it holds.  Each
key's pieces are then replayed in batch order by a short pandas function; the
pieces of a key number at most (batches x sessions per batch), which follows the
time span of the stream and not its volume.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.scalars import epoch_micros, from_micros
from tidewater.operators.common import interval_text
from tidewater.session import python_partitions, ship_package


def replay_pieces(batches, firsts_all, lasts_all, sums_all, gap: int, starts: list, lasts: dict,
                  totals: dict) -> list[tuple]:
    """Fold session pieces, ordered by batch, into the sessions ``starts``/``lasts``/``totals``
    (updated in place) and return the signed changes ``(batch, start, end, total, sign)``."""
    cuts = [0, *(np.flatnonzero(np.diff(batches)) + 1).tolist(), len(batches)] if len(batches) else [0]
    out: list[tuple] = []
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        b = int(batches[lo])
        firsts, pl, ps = firsts_all[lo:hi], lasts_all[lo:hi], sums_all[lo:hi]
        touched = set()
        for f, last in zip(firsts, pl):
            i = bisect.bisect_right(starts, last + gap) - 1
            while i >= 0 and lasts[starts[i]] >= f - gap:
                touched.add(starts[i])
                i -= 1
        items = [(x, lasts[x], totals[x], False) for x in touched]
        items += [(f, last, int(t), True) for f, last, t in zip(firsts, pl, ps)]
        items.sort()
        clusters: list[list] = []
        for it in items:
            if clusters and it[0] <= clusters[-1][1] + gap:
                c = clusters[-1]
                c[1] = max(c[1], it[1])
                c[2] += it[2]
                if not it[3]:
                    c[3].append(it)
            else:
                clusters.append([it[0], it[1], it[2], [] if it[3] else [it]])
        for first, last, total, olds in clusters:
            if len(olds) == 1 and olds[0][:3] == (first, last, total):
                continue
            for of, ol, ot, _ in olds:
                out.append((b, of, ol + gap, ot, -1))
                starts.pop(bisect.bisect_left(starts, of))
                del lasts[of], totals[of]
            out.append((b, first, last + gap, total, 1))
            bisect.insort(starts, first)
            lasts[first] = last
            totals[first] = total
    return out


def _replay(keys: Sequence[str], gap: int, pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one key's session pieces in batch order, emitting signed session changes."""
    pdf = pdf.sort_values(["batch", "first_us"], kind="stable")
    out = replay_pieces(pdf["batch"].to_numpy(), pdf["first_us"].to_numpy().tolist(),
                        pdf["last_us"].to_numpy().tolist(), pdf["s"].to_numpy().tolist(), gap, [], {}, {})
    frame = pd.DataFrame(out, columns=["batch", "start_us", "end_us", "total", "sign"])
    for k in keys:
        frame[k] = pdf[k].iloc[0]
    return frame[list(keys) + ["batch", "start_us", "end_us", "total", "sign"]]


def pieces_from_rows(pdf: pd.DataFrame, gap: int) -> pd.DataFrame:
    """Session pieces of raw rows (``batch``, ``ts_us``, ``value``): per batch, runs of rows
    whose gaps are at most ``gap``, with first and last time and summed value."""
    out = []
    for b, g in pdf.sort_values(["batch", "ts_us"], kind="stable").groupby("batch", sort=True):
        t = g["ts_us"].to_numpy()
        v = g["value"].fillna(0).to_numpy()
        for seg in np.split(np.arange(len(t)), np.flatnonzero(np.diff(t) > gap) + 1):
            out.append((int(b), int(t[seg[0]]), int(t[seg[-1]]), int(v[seg].sum())))
    return pd.DataFrame(out, columns=["batch", "first_us", "last_us", "s"])


def retracting_sessions(events: DataFrame, keys: Sequence[str], ts: str, value: str, gap_us: int,
                        batch: str = "batch") -> DataFrame:
    """After every batch, sessions over all rows so far; emit -1 for each session that no
    longer exists as it was and +1 for each new or changed one.  ``total`` counts NULL
    values as 0.  The signed totals of a key always add up to its current total."""
    keys = list(keys)
    pieces = (events.groupBy(*keys, F.col(batch).alias("batch"),
                             F.session_window(ts, interval_text(gap_us)).alias("_sw"))
              .agg(epoch_micros(F.min(ts)).alias("first_us"), epoch_micros(F.max(ts)).alias("last_us"),
                   F.sum(F.coalesce(F.col(value), F.lit(0))).alias("s"))
              .drop("_sw"))
    key_fields = [f"{f.name} {f.dataType.simpleString()}" for f in events.schema.fields if f.name in keys]
    key_fields.sort(key=lambda s: keys.index(s.split(" ")[0]))
    schema = ", ".join(key_fields + ["batch int", "start_us bigint", "end_us bigint", "total bigint", "sign int"])
    spark = events.sparkSession
    ship_package(spark)
    def replay(pdf):
        return _replay(keys, gap_us, pdf)

    replayed = pieces.repartition(python_partitions(spark), *keys).groupBy(*keys).applyInPandas(replay, schema)
    return replayed.select(*keys, "batch", from_micros("start_us").alias("session_start"),
                           from_micros("end_us").alias("session_end"), "total",
                           F.col("sign").cast("tinyint").alias("sign"))


def net_sessions(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Consume a retracting session stream: the sessions whose signs sum above zero."""
    return (stream.groupBy(*keys, "session_start", "session_end")
            .agg(F.sum("sign").alias("_net"), F.sum(F.col("sign") * F.col("total")).alias("total"))
            .where(F.col("_net") > 0).drop("_net"))


def first_alerts(pieces: Iterable[tuple], gap: int, least: int) -> Iterator[tuple]:
    """Alerts ``(batch, first, last, rows)`` of the sessions that pieces ``(batch, first, last, rows)``, in
    batch order, build up and merge."""
    sessions: list[list] = []
    for batch, new in groupby(pieces, lambda piece: piece[0]):
        merged: list[list] = []
        for session in sorted([*sessions, *([*piece[1:], False] for piece in new)]):
            if merged and session[0] - merged[-1][1] <= gap:
                into = merged[-1]
                into[1:] = [max(into[1], session[1]), into[2] + session[2], into[3] or session[3]]
            else:
                merged.append(session)
        sessions = merged
        for session in sessions:
            if session[2] >= least and not session[3]:
                session[3] = True
                yield batch, *session[:3]


def session_alerts(events: DataFrame, key: str, ts: str, gap_us: int, least: int, batch: str = "batch") -> DataFrame:
    """One row for each session that reaches ``least`` rows, in the batch in which it does.

    A session that holds an earlier alert stays silent, also after late rows have merged it with
    others.  Sessions of one key never touch in the end, so each final session is replayed on its
    own, from the few numbers that its rows of a batch come down to.
    """
    spark = events.sparkSession
    pieces = (events.groupBy(key, F.col(batch).alias("batch"), F.session_window(ts, interval_text(gap_us)).alias("_sw"))
              .agg(epoch_micros(F.min(ts)).alias("first"), epoch_micros(F.max(ts)).alias("last"), F.count("*").alias("n")).drop("_sw"))
    in_time = Window.partitionBy(key).orderBy("first", "last", "batch")
    apart = F.col("first") - F.max("last").over(in_time.rowsBetween(Window.unboundedPreceding, -1)) > gap_us
    pieces = pieces.withColumn("_apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("session", F.sum("_apart").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    enough = pieces.withColumn("_all", F.sum("n").over(Window.partitionBy(key, "session"))).where(F.col("_all") >= least)
    dealt = (enough.select(key, "session", "batch", "first", "last", "n").repartition(python_partitions(spark), key, "session")
             .sortWithinPartitions(key, "session", "batch", "first"))
    ship_package(spark)

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in zip(*(frame[c].tolist() for c in frame.columns)))
        alerts = ((ident, *alert) for (ident, _), own in groupby(rows, lambda row: row[:2]) for alert in first_alerts((row[2:] for row in own), gap_us, least))
        while part := list(islice(alerts, 10_000)):
            yield pd.DataFrame(part, columns=[key, "batch", "first", "last", "events"])

    found = dealt.mapInPandas(run, f"{key} {events.schema[key].dataType.simpleString()}, batch int, first long, last long, events long")
    return found.select(key, "batch", from_micros("first").alias("session_start"), from_micros(F.col("last") + gap_us).alias("session_end"), "events")
