"""Count windows on streams: per-key counters kept in Spark's state store.

Streams cannot number rows with window functions, so each key keeps a small state
(rows in the open group, group index, first seq, running total) and every
micro-batch continues counting from it.  Rows of one key must arrive in ascending
``seq`` across micro-batches (``seq`` is arrival order); inside a micro-batch they
are sorted.  The state per key is five numbers, whatever the key's volume.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.session import ship_package

OUTPUT = "id int, group_index bigint, first_seq bigint, last_seq bigint, total bigint"
STATE = "open_rows long, group_index long, first_seq long, total long, seen long"


def _count_groups(size: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        open_rows, group_index, first_seq, total, seen = state.get if state.exists else (0, 0, None, 0, 0)
        rows = pd.concat(list(batches)).sort_values("seq")
        out = []
        for seq, count in zip(rows["seq"].tolist(), rows["count"].tolist()):
            if open_rows == 0:
                first_seq = seq
            open_rows += 1
            if count is not None and count == count:
                total += int(count)
                seen += 1
            if open_rows == size:
                out.append((key[0], group_index, first_seq, seq, total if seen else None))
                group_index, open_rows, total, seen = group_index + 1, 0, 0, 0
        state.update((open_rows, group_index, first_seq if open_rows else 0, total, seen))
        yield pd.DataFrame(out, columns=["id", "group_index", "first_seq", "last_seq", "total"])
    return step


def count_windows_stream(events: DataFrame, size: int) -> DataFrame:
    """Every ``size`` consecutive events per user, emitted as soon as a group is complete.

    Copies of a delivery are dropped by ``seq`` first (state kept for a day of
    arrival time).
    """
    ship_package(events.sparkSession)
    unique = events.withWatermark("arrival_ts", "1 day").dropDuplicatesWithinWatermark(["seq"])
    return unique.select("id", "seq", "count").groupBy("id").applyInPandasWithState(
        _count_groups(size), OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout)


SESSION_OUTPUT = "id int, batch int, start_us bigint, end_us bigint, total bigint, sign int"
SESSION_STATE = "starts array<bigint>, lasts array<bigint>, totals array<bigint>"


def _session_changes(gap: int):
    from tidewater.operators.sessions import pieces_from_rows, replay_pieces

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, lasts_list, totals_list = state.get if state.exists else ([], [], [])
        starts = [int(x) for x in starts]
        lasts = dict(zip(starts, (int(x) for x in lasts_list)))
        totals = dict(zip(starts, (int(x) for x in totals_list)))
        pieces = pieces_from_rows(pd.concat(list(batches)), gap)
        out = replay_pieces(pieces["batch"].to_numpy(), pieces["first_us"].tolist(), pieces["last_us"].tolist(),
                            pieces["s"].tolist(), gap, starts, lasts, totals)
        state.update((starts, [lasts[x] for x in starts], [totals[x] for x in starts]))
        frame = pd.DataFrame(out, columns=["batch", "start_us", "end_us", "total", "sign"])
        frame.insert(0, "id", key[0])
        yield frame
    return step


def retracting_sessions_stream(events: DataFrame, gap_us: int) -> DataFrame:
    """Per user, signed session changes after every delivery batch, on a stream.

    Each user's current sessions (a few numbers each, bounded by the time span over
    the gap) live in the state store; every micro-batch folds its rows in, delivery
    batch by delivery batch, withdrawing superseded sessions with sign -1 before
    emitting new or changed ones with +1.  Delivery batches must reach the stream in
    ascending order and whole.
    """
    from pyspark.sql import functions as F

    ship_package(events.sparkSession)
    unique = events.withWatermark("arrival_ts", "1 day").dropDuplicatesWithinWatermark(["seq"])
    rows = unique.select("id", "batch", F.unix_micros("ts").alias("ts_us"),
                         F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("value"))
    changes = rows.groupBy("id").applyInPandasWithState(
        _session_changes(gap_us), SESSION_OUTPUT, SESSION_STATE, "append", GroupStateTimeout.NoTimeout)
    return changes.select("id", "batch", F.timestamp_micros("start_us").alias("session_start"),
                          F.timestamp_micros("end_us").alias("session_end"), "total",
                          F.col("sign").cast("tinyint").alias("sign"))


DELTA_OUTPUT = "car_id int, fire_seq bigint, fire_us bigint, distance double, max_speed int"
DELTA_STATE = "anchor double, top double"


def _delta_step(threshold: float):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        anchor, top = state.get if state.exists else (None, None)
        rows = pd.concat(list(batches)).sort_values("seq")
        out = []
        for seq, ts_us, dist, speed in zip(rows["seq"].tolist(), rows["ts_us"].tolist(), rows["distance"].tolist(),
                                           rows["speed"].tolist()):
            if speed is not None and speed == speed:
                top = float(speed) if top is None else max(top, float(speed))
            if anchor is None:
                anchor = dist
            elif dist - anchor > threshold:
                out.append((key[0], seq, ts_us, dist, None if top is None else int(top)))
                anchor, top = dist, None
        state.update((anchor, top))
        yield pd.DataFrame(out, columns=["car_id", "fire_seq", "fire_us", "distance", "max_speed"])
    return step


def delta_trigger_stream(reports: DataFrame, threshold: float = 10_000.0) -> DataFrame:
    """Per car, fire when the distance since the last firing report exceeds ``threshold``.

    The anchor distance and the top speed of the open stretch are the car's state;
    reports must reach the stream in ascending ``seq`` across micro-batches.
    """
    from pyspark.sql import functions as F

    ship_package(reports.sparkSession)
    unique = reports.withWatermark("ts", "1 day").dropDuplicatesWithinWatermark(["seq"])
    rows = unique.select("car_id", "seq", F.unix_micros("ts").alias("ts_us"), "distance", "speed")
    fired = rows.groupBy("car_id").applyInPandasWithState(
        _delta_step(threshold), DELTA_OUTPUT, DELTA_STATE, "append", GroupStateTimeout.NoTimeout)
    return fired.select("car_id", "fire_seq", F.timestamp_micros("fire_us").alias("fire_ts"), "distance",
                        "max_speed")
