"""Jobs driven by user rules: a custom trigger, a custom window assigner and keyed state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.scalars import epoch_micros, from_micros
from tidewater.operators import panes
from tidewater.operators.bundles import bundles
from tidewater.operators.callbacks import apply_keyed_state, assign_windows, merge_assigned
from tidewater.operators.common import distinct_deliveries
from tidewater.operators.watermarks import batch_watermarks, with_watermark_before
from tidewater.operators.windows import tumbling_start
from tidewater.sources.tables import load

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def count_or_timeout_panes(events: DataFrame, delay_us: int = 2 * MINUTE, most: int = 50, wait_us: int = 10 * MINUTE) -> DataFrame:
    """Hourly windows of each user, fired and purged at ``most`` rows, ``wait_us`` of arrival time
    after a pane's first row, or once the watermark has passed the window end.

    A pane without enough rows fires at whichever limit falls due first; the watermark trails the
    clock by ``delay_us``.  Rows that come after the watermark has passed each make a late pane.
    """
    rows = with_watermark_before(distinct_deliveries(events), batch_watermarks(events, delay_us)).select(
        "id", tumbling_start("ts", HOUR).alias("window_start"), "seq", "ts", "count",
        epoch_micros("arrival_ts").alias("arrival"), epoch_micros("wm_before").alias("watermark"))

    def window_end(row: Column) -> Column:
        return epoch_micros(row["window_start"]) + F.lit(HOUR)

    def timed_out(first: Column, row: Column) -> Column:
        return row["arrival"] >= first["arrival"] + F.lit(wait_us)

    def closed(first: Column, row: Column) -> Column:
        return F.coalesce(row["watermark"] >= window_end(first), F.lit(False))

    def pane(bundle: Column, after: Column) -> list[Column]:
        first, full = bundle[0], F.size(bundle) == most
        timeout_first = first["arrival"] + F.lit(wait_us) < window_end(first) + F.lit(delay_us)
        # At the end of the input both limits are passed.
        by_clock = F.when(after.isNull() | (timed_out(first, after) & closed(first, after)), timeout_first).otherwise(timed_out(first, after))
        counts = F.filter(F.transform(bundle, lambda r: r["count"].cast("long")), lambda n: n.isNotNull())
        fired = F.when(full, epoch_micros(F.element_at(bundle, -1)["ts"])).when(by_clock, first["arrival"] + F.lit(wait_us)).otherwise(window_end(first))
        return [F.when(full, "element").when(by_clock, "processing_time").otherwise("event_time").alias("reason"), from_micros(fired).alias("fire_ts"),
                F.size(bundle).cast("long").alias("events"), F.when(F.size(counts) > 0, F.aggregate(counts, F.lit(0).cast("long"), lambda a, n: a + n)).alias("total")]

    found = bundles(rows, ["id", "window_start"], "seq", most, lambda first, row: timed_out(first, row) | closed(first, row), pane)
    pane_number = F.row_number().over(Window.partitionBy("id", "window_start").orderBy("start")).cast("long") - 1  # of one user and hour
    return found.select("id", "window_start", pane_number.alias("pane"), "reason", "fire_ts", "events", "total")


def custom_window_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly windows fired and purged by a user rule with counts and timers."""
    return count_or_timeout_panes(load(spark, data_dir, "user_events"))


def activity_windows(ts):
    """Example assigner: an event keeps its user active for ten minutes from its own time."""
    return F.array(F.struct(ts.alias("start"), (ts + F.expr("INTERVAL 10 MINUTES")).alias("end")))


def custom_window_assigner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, periods of activity from merged ten-minute windows opened by each event."""
    events = distinct_deliveries(load(spark, data_dir, "user_events"))
    return merge_assigned(assign_windows(events, "ts", activity_windows), ["id"], "count")


def count_firings(row, window_state: dict, key_state: dict) -> dict:
    """Example keyed-state callback: firings and totals per window, running total per key."""
    added = 0 if row["_s"] is None or row["_s"] != row["_s"] else int(row["_s"])
    window_state["firings"] = window_state.get("firings", 0) + 1
    window_state["total"] = window_state.get("total", 0) + added
    key_state["total"] = key_state.get("total", 0) + added
    return state_report(window_state, key_state)


def count_closed(window_state: dict, key_state: dict) -> dict:
    """Last word on a window before its state is dropped."""
    key_state["closed"] = key_state.get("closed", 0) + 1
    return state_report(window_state, key_state)


def state_report(window_state: dict, key_state: dict) -> dict:
    return {"firings": window_state["firings"], "window_total": window_state["total"],
            "key_total": key_state["total"], "windows_closed": key_state.get("closed", 0)}


def firings_with_state(events: DataFrame, delay_us: int = 30 * MINUTE) -> DataFrame:
    """One row per user, hour and batch with rows, and one (``closed``) when the watermark passes the hour's end."""
    wm = batch_watermarks(events, delay_us).select(
        "batch", "wm_before", F.max("wm_after").over(Window.partitionBy()).alias("wm_last"))
    parts = panes.batch_partials(distinct_deliveries(events).withColumn("window_start", tumbling_start("ts", HOUR)),
                                 ["id"], "window_start", "count")
    staged = parts.join(wm, on="batch").withColumn("window_end", from_micros(epoch_micros("window_start") + F.lit(HOUR)))
    return apply_keyed_state(staged, ["id"], count_firings, count_closed,
                             "firings int, window_total bigint, key_total bigint, windows_closed int")


def window_keyed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and hour window, user code keeping per-window and per-user state across
    batch firings; a window's state is dropped when the watermark closes it."""
    return firings_with_state(load(spark, data_dir, "user_events"))
