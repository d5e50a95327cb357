"""User callbacks: per-window processing, co-groups, triggers, assigners and keyed state."""

import pandas as pd
from pyspark.sql import functions as F

from tests.helpers import at, naive, rows
from tidewater.operators.callbacks import (
    UserAggregate,
    assign_windows,
    cogroup_apply,
    merge_assigned,
    process_windows,
    python_aggregate,
)

EVENTS = "seq long, id int, ts timestamp, count int, arrival_ts timestamp"


def _events(spark, data):
    return spark.createDataFrame([(s, i, at("2024-03-01", t), c, at("2024-03-01", a)) for s, i, t, c, a in data], EVENTS)


def spread(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"id": [pdf["id"].iloc[0]], "n": [len(pdf)], "span": [int(pdf["count"].max() - pdf["count"].min())]})


def test_process_windows(spark):
    df = _events(spark, [(1, 1, "10:00", 3, "10:00"), (2, 1, "10:20", 9, "10:20"), (3, 1, "11:10", 4, "11:10")])
    df = df.withColumn("w", F.window("ts", "1 hour").start)
    out = process_windows(df, ["id"], "w", spread, "id int, n long, span long")
    assert rows(out, "n", "span") == [(1, 0), (2, 6)]


def pair_counts(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    key = left["k"].iloc[0] if len(left) else right["k"].iloc[0]
    return pd.DataFrame({"k": [key], "l": [len(left)], "r": [len(right)]})


def test_cogroup_apply(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, v string")
    right = spark.createDataFrame([(1, "x"), (3, "y")], "k int, v string")
    out = cogroup_apply(left, right, ["k"], pair_counts, "k int, l long, r long")
    assert rows(out, "k", "l", "r") == [(1, 2, 1), (2, 1, 0), (3, 0, 1)]


def test_assigned_windows_merge(spark):
    data = [(1, 1, "10:00", 1, "10:00"), (2, 1, "10:05", 1, "10:05"), (3, 1, "10:30", 1, "10:30"),
            (4, 2, "10:00", 5, "10:00")]

    def ten_minutes(ts):
        return F.array(F.struct(ts.alias("start"), (ts + F.expr("INTERVAL 10 MINUTES")).alias("end")))

    out = merge_assigned(assign_windows(_events(spark, data), "ts", ten_minutes), ["id"], "count",
                         bucket_us=600_000_000)
    assert rows(out, "id", "events", "total") == [(1, 1, 1), (1, 2, 2), (2, 1, 5)]


def test_derived_columns(spark):
    from tidewater.operators.columns import fill_defaults, stored_columns

    df = spark.createDataFrame([(1, None), (2, "x")], "id int, tag string")
    filled = fill_defaults(df, {"tag": F.lit("none"), "weight": F.lit(1)})
    assert rows(filled, "id", "tag", "weight") == [(1, "none", 1), (2, "x", 1)]
    stored = stored_columns(filled.withColumn("double_id", F.lit(0)), {"double_id": F.col("id") * 2})
    assert rows(stored, "id", "double_id") == [(1, 2), (2, 4)]


class MeanOfSquares(UserAggregate):
    """Example user aggregate: the mean of squared values, NULLs skipped."""

    def create(self):
        return [0.0, 0]

    def add(self, acc, values):
        v = values.dropna().astype(float)
        return [acc[0] + float((v * v).sum()), acc[1] + int(v.count())]

    def merge(self, a, b):
        return [a[0] + b[0], a[1] + b[1]]

    def result(self, acc):
        return acc[0] / acc[1] if acc[1] else None


def test_python_aggregate_matches_builtin(spark):
    data = [(i % 3, None if i % 7 == 0 else float(i)) for i in range(200)]
    df = spark.createDataFrame(data, "k int, x double").repartition(5)
    got = {r["k"]: r["result"] for r in python_aggregate(df, ["k"], "x", MeanOfSquares(), "double").collect()}
    want = {r["k"]: r["m"] for r in df.groupBy("k").agg(F.avg(F.col("x") * F.col("x")).alias("m")).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 * max(1.0, abs(want[k])) for k in got)


def newest_two(rows: pd.DataFrame):
    """Count evictor: keep the two rows that arrived last."""
    return rows["seq"].rank(ascending=False, method="first") <= 2


def test_eviction_after_the_function_affects_later_panes_only(spark):
    from tidewater.operators.evictors import panes_with_eviction

    data = [(1, 1, 1, 1), (2, 1, 1, 2), (3, 1, 1, 4), (4, 1, 2, 8), (5, 1, 3, 16)]
    df = spark.createDataFrame([(s, i, b, v, at("2024-03-01", "10:00")) for s, i, b, v in data],
                               "seq long, id int, batch int, count int, window_start timestamp")
    schema = "id int, window_start timestamp, batch int, events long, total long"
    after = panes_with_eviction(df, ["id"], "window_start", "count", schema, keep_after=newest_two)
    assert rows(after, "batch", "events", "total") == [(1, 3, 7), (2, 3, 14), (3, 3, 28)]
    before = panes_with_eviction(df, ["id"], "window_start", "count", schema, keep_before=newest_two)
    assert rows(before, "batch", "events", "total") == [(1, 2, 6), (2, 2, 12), (3, 2, 24)]


def _deliveries(spark, data):
    """Rows (seq, batch, event time, arrival time) of one user, each with a count of 1."""
    return spark.createDataFrame([(s, 1, at("2024-03-01", t), 1, at("2024-03-01", a), b) for s, b, t, a in data], EVENTS + ", batch int")


def test_panes_time_out_by_their_own_first_row(spark):
    from tidewater.plans.custom import count_or_timeout_panes

    # The first pane fills up (50 rows) at 10:04; the second starts at 10:09 and may wait until 10:19.
    data = [(i, 1, "10:00", "10:00") for i in range(49)] + [(49, 1, "10:04", "10:04"), (50, 1, "10:09", "10:09"), (51, 1, "10:12", "10:12")]
    out = count_or_timeout_panes(_deliveries(spark, [*data, (52, 1, "10:30", "10:30"), (52, 1, "10:30", "10:30")]))
    assert rows(out, "pane", "reason", "fire_ts", "events") == [
        (0, "element", naive(at("2024-03-01", "10:04")), 50), (1, "processing_time", naive(at("2024-03-01", "10:19")), 2),
        (2, "processing_time", naive(at("2024-03-01", "10:40")), 1)]


def test_window_end_timers_follow_the_watermark_of_all_rows(spark):
    from tidewater.plans.custom import count_or_timeout_panes

    # Batch 1 takes the watermark past 11:00, so the hour's last row meets a closed window and makes a late pane.
    data = [(1, 1, "10:58", "10:58"), (2, 1, "11:05", "11:05"), (3, 2, "10:59", "11:07")]
    out = count_or_timeout_panes(_deliveries(spark, data)).where(F.hour("window_start") == 10)
    assert rows(out, "pane", "reason", "events") == [(0, "event_time", 1), (1, "event_time", 1)]


def test_state_is_dropped_for_every_closed_window(spark):
    from tidewater.plans.custom import firings_with_state

    data = [(1, 1, "10:10", "10:10"), (2, 2, "10:50", "10:50"), (3, 3, "11:40", "11:40"), (4, 4, "12:10", "12:10"), (5, 5, "12:50", "12:50")]
    out = firings_with_state(_deliveries(spark, data))
    got = rows(out.withColumn("h", F.hour("window_start")), "h", "batch", "closed", "firings", "window_total", "key_total", "windows_closed")
    # The watermark (30 minutes back) passes 11:00 with batch 3 and 12:00 with batch 5; 13:00 is never passed.
    assert got == sorted([(10, 1, False, 1, 1, 1, 0), (10, 2, False, 2, 2, 2, 0), (11, 3, False, 1, 1, 3, 0), (10, 2, True, 2, 2, 3, 1),
                          (12, 4, False, 1, 1, 4, 1), (12, 5, False, 2, 2, 5, 1), (11, 3, True, 1, 1, 5, 2)])
