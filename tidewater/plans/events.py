"""Jobs over ``user_events``: the user activity stream.

Every job counts a delivery once (rows repeating a ``seq`` are copies).  Times
are event time ``ts`` unless a job says arrival time.  ``batch`` numbers the
delivery a row came in; jobs that model a running stream replay the table batch
by batch through the watermark rules of :mod:`tidewater.operators.watermarks`.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidewater.functions.scalars import epoch_micros, format_ts, from_micros, hash_bucket, utc_date
from tidewater.operators import panes, sessions
from tidewater.operators.bundles import bundles
from tidewater.operators.checks import check_step, check_report
from tidewater.operators.common import distinct_deliveries
from tidewater.operators.ordering import running_totals
from tidewater.operators.watermarks import batch_watermarks, closed_before, with_watermark_before
from tidewater.operators.windows import (
    session_aggregate,
    sliding_sum,
    staggered_start,
    tumbling_start,
    window_end_stamp,
    window_sum,
)
from tidewater.session import run_dir
from tidewater.sources.tables import load

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def unique_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_deliveries(load(spark, data_dir, "user_events"))


def _end(window_start: str, size_us: int):
    return from_micros(epoch_micros(window_start) + F.lit(size_us))


# --- the flagship job and the watermark-driven jobs -------------------------------------
#
# These take the deliveries as they came: copies cannot move a watermark, so it is found in
# one pass over two columns, and copies are removed only from the rows that go on.

def window_sum_on_time(events: DataFrame, size_us: int = 5 * MINUTE, delay_us: int = 2 * MINUTE) -> DataFrame:
    """Per user and tumbling window, the total of rows that were not late.

    A row is dropped when its window had ended by the watermark before its batch.
    The window start is labelled as ``yyyy-MM-dd HH:mm`` text in UTC.  Only
    partial sums are kept per window, as an incremental aggregate would.
    """
    wm = batch_watermarks(events, delay_us)
    rows = with_watermark_before(distinct_deliveries(events).withColumn("window_start", tumbling_start("ts", size_us)), wm)
    kept = rows.where(~closed_before(_end("window_start", size_us)))
    return (kept.groupBy("id", "window_start").agg(F.sum("count").alias("total"))
            .select(format_ts("window_start").alias("window_start"), "id", "total"))


def event_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: five-minute on-time totals per user, two-minute watermark delay."""
    return window_sum_on_time(load(spark, data_dir, "user_events"))


def _kept_with_watermark(events: DataFrame, size_us: int, delay_us: int, allowed_us: int):
    wm = batch_watermarks(events, delay_us)
    rows = with_watermark_before(distinct_deliveries(events).withColumn("window_start", tumbling_start("ts", size_us)), wm)
    return rows.where(~closed_before(_end("window_start", size_us), allowed_us)), wm


def continuous_trigger(events: DataFrame, purging: bool, size_us: int = 5 * MINUTE,
                       interval_us: int = 2 * MINUTE, delay_us: int = 2 * MINUTE) -> DataFrame:
    kept, wm = _kept_with_watermark(events, size_us, delay_us, 0)
    return panes.continuous_panes(kept, wm, ["id"], "window_start", size_us, interval_us, purging, "count")


def event_window_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute windows re-emitting their running total every two minutes of event time."""
    return continuous_trigger(load(spark, data_dir, "user_events"), purging=False)


def event_window_continuous_purging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The continuous trigger with purging: each pane holds only rows not emitted before."""
    return continuous_trigger(load(spark, data_dir, "user_events"), purging=True)


def lateness_panes(events: DataFrame, early: bool, size_us: int = HOUR, delay_us: int = 30 * MINUTE,
                   allowed_us: int = HOUR) -> DataFrame:
    kept, wm = _kept_with_watermark(events, size_us, delay_us, allowed_us)
    parts = panes.batch_partials(kept, ["id"], "window_start", "count")
    return panes.watermark_panes(parts, wm, ["id"], "window_start", size_us, early=early)


def event_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals firing at the watermark and again for late rows within one hour."""
    return lateness_panes(load(spark, data_dir, "user_events"), early=False)


def event_trigger_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early panes per batch, one on-time pane, late panes within one hour of lateness."""
    return lateness_panes(load(spark, data_dir, "user_events"), early=True)


def late_rows(events: DataFrame, size_us: int = HOUR, delay_us: int = 30 * MINUTE,
              allowed_us: int = HOUR) -> tuple[DataFrame, DataFrame]:
    """Split rows into (main window totals, too-late rows) for hourly windows."""
    wm = batch_watermarks(events, delay_us)
    rows = with_watermark_before(distinct_deliveries(events).withColumn("window_start", tumbling_start("ts", size_us)), wm)
    tagged = rows.withColumn("_too_late", closed_before(_end("window_start", size_us), allowed_us))
    main = (tagged.where(~F.col("_too_late")).groupBy("id", "window_start")
            .agg(F.sum("count").alias("total")))
    side = tagged.where(F.col("_too_late")).select("seq", "id", "ts", "batch", "window_start")
    return main, side


def event_late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write window totals and too-late rows to their own tables; return the side table."""
    main, side = late_rows(load(spark, data_dir, "user_events"))
    out = run_dir(spark, "late_side_output")
    main.write.parquet(f"{out}/main")
    side.write.parquet(f"{out}/late")
    return spark.read.schema("seq bigint, id int, ts timestamp, batch int, window_start timestamp") \
        .parquet(f"{out}/late")


def watermark_lag(events: DataFrame, size_us: int = 5 * MINUTE, delay_us: int = 2 * MINUTE) -> DataFrame:
    """Per batch: rows, watermark after it, its lag behind arrival time, and rows dropped."""
    wm = batch_watermarks(events, delay_us)
    rows = distinct_deliveries(events).join(wm.select("batch", "wm_before", "wm_after"), on="batch")
    dropped = closed_before(_end("_ws", size_us))
    return (rows.withColumn("_ws", tumbling_start("ts", size_us))
            .groupBy("batch")
            .agg(F.count(F.lit(1)).alias("events"), F.first("wm_after").alias("watermark"),
                 F.max("arrival_ts").alias("_arr"), F.sum(dropped.cast("long")).alias("dropped"))
            .select("batch", "events", "watermark",
                    ((epoch_micros("_arr") - epoch_micros("watermark")) / F.lit(1e6)).alias("lag_seconds"),
                    "dropped"))


def event_watermark_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the watermark trails arrival time per batch, and how many rows it drops."""
    return watermark_lag(load(spark, data_dir, "user_events"))


# --- panes per delivery batch -------------------------------------------------------------

def _hour_partials(events: DataFrame) -> DataFrame:
    return panes.batch_partials(events.withColumn("window_start", tumbling_start("ts", HOUR)),
                                ["id"], "window_start", "count")


def event_panes_discarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and hour window, one pane per batch with only that batch's rows."""
    return panes.discarding(_hour_partials(unique_events(spark, data_dir)), ["id"], "window_start")


def event_panes_accumulating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and hour window, one pane per batch with the running total."""
    return panes.accumulating(_hour_partials(unique_events(spark, data_dir)), ["id"], "window_start")


def percentile_trigger(events: DataFrame, share: float = 0.9, size_us: int = HOUR) -> DataFrame:
    """Fire each window once, in the first batch by which ``share`` of its rows arrived."""
    parts = panes.batch_partials(events.withColumn("window_start", tumbling_start("ts", size_us)),
                                 ["id"], "window_start", "count")
    win = Window.partitionBy("id", "window_start")
    upto = win.orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    staged = (parts.withColumn("events_at_fire", F.sum("_n").over(upto))
              .withColumn("total_at_fire", F.sum("_s").over(upto))
              .withColumn("events_final", F.sum("_n").over(win)))
    ratio = Fraction(share).limit_denominator(1000)
    reached = staged.where(F.col("events_at_fire") * ratio.denominator >= F.col("events_final") * ratio.numerator)
    first = Window.partitionBy("id", "window_start").orderBy("batch")
    return (reached.withColumn("_r", F.row_number().over(first)).where("_r = 1")
            .select("id", "window_start", F.col("batch").alias("fire_batch"), "events_at_fire",
                    "total_at_fire", "events_final"))


def event_trigger_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly windows firing once ninety percent of their rows have arrived."""
    return percentile_trigger(unique_events(spark, data_dir))


def periodic_trigger(events: DataFrame, size_us: int = HOUR, period_us: int = 10 * MINUTE) -> DataFrame:
    """Running window totals re-emitted at the end of every processing-time period with input."""
    parts = (events.groupBy("id", tumbling_start("ts", size_us).alias("window_start"),
                            tumbling_start("arrival_ts", period_us).alias("_period"))
             .agg(F.sum("count").alias("_s")))
    upto = Window.partitionBy("id", "window_start").orderBy("_period") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return parts.select("id", "window_start", _end("_period", period_us).alias("fire_ts"),
                        F.sum("_s").over(upto).alias("total"))


def event_trigger_periodic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly windows re-emitted every ten minutes of processing time while rows arrive."""
    return periodic_trigger(unique_events(spark, data_dir))


def processing_time_trigger(events: DataFrame, size_us: int = 5 * MINUTE) -> DataFrame:
    """One pane per window when the clock passes its end, covering rows that arrived by then."""
    rows = events.withColumn("window_start", tumbling_start("ts", size_us))
    return (rows.where(F.col("arrival_ts") < _end("window_start", size_us))
            .groupBy("id", "window_start")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("count").alias("total")))


def event_trigger_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute windows fired once by the wall clock at their end."""
    return processing_time_trigger(unique_events(spark, data_dir))


# --- count windows and count triggers (arrival order) -------------------------------------

def count_trigger(events: DataFrame, every: int = 100) -> DataFrame:
    """In one global window per user, the running total after every ``every`` rows."""
    numbered = running_totals(distinct_deliveries(events), ["id"], "seq", sums=["count"], sized_by=events)
    return (numbered.where(F.pmod("row_number", F.lit(every)) == 0)
            .select("id", "row_number", F.col("seq").alias("last_seq"), F.col("running_count").alias("total")))


def event_trigger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total per user after every hundred events in arrival order."""
    return count_trigger(load(spark, data_dir, "user_events"))


def count_windows(events: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Every ``size`` consecutive rows (ascending ``seq``) per key; a short last group emits nothing."""
    numbered = running_totals(distinct_deliveries(events), keys, "seq", sized_by=events)
    return (numbered.groupBy(*keys, F.expr(f"(row_number - 1) div {size}").alias("group_index"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"), F.sum("count").alias("total"))
            .where(F.col("_n") == size).drop("_n"))


def event_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, totals of every fifty consecutive events in arrival order."""
    return count_windows(load(spark, data_dir, "user_events"), ["id"], 50)


def event_count_window_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of every thousand consecutive events of the whole stream, without a key."""
    return count_windows(load(spark, data_dir, "user_events"), [], 1000)


def sliding_count_windows(events: DataFrame, size: int = 50, every: int = 10) -> DataFrame:
    """At every ``every``-th row per user, the total of the last ``size`` rows.

    Running sums give each total as a difference of two prefixes, looked up by an
    equi-join on (id, row number).  When ``size`` is a multiple of ``every`` the
    earlier prefix is itself an emitted row, so only emitted rows are joined.
    """
    numbered = running_totals(distinct_deliveries(events), ["id"], "seq", sums=["count"], sized_by=events)
    fired = numbered.where(F.pmod("row_number", F.lit(every)) == 0).select(
        "id", "row_number", "seq", "running_count", "seen_count")
    source = fired if size % every == 0 else numbered
    earlier = source.select("id", (F.col("row_number") + F.lit(size)).alias("row_number"),
                            F.col("running_count").alias("_p0"), F.col("seen_count").alias("_c0"))
    joined = fired.join(earlier, on=["id", "row_number"], how="left")
    cnt = F.col("seen_count") - F.coalesce("_c0", F.lit(0))
    total = F.coalesce("running_count", F.lit(0)) - F.coalesce("_p0", F.lit(0))
    return joined.select("id", "row_number", F.col("seq").alias("last_seq"),
                         F.when(cnt > 0, total).alias("total"))


def event_count_window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, every tenth event: the total of the last fifty events."""
    return sliding_count_windows(load(spark, data_dir, "user_events"))


# --- evictors --------------------------------------------------------------------------------

def evict_count(events: DataFrame, keep: int = 10, size_us: int = HOUR) -> DataFrame:
    """Per user and window, total only the ``keep`` most recently arrived rows."""
    rows = events.withColumn("window_start", tumbling_start("ts", size_us))
    newest = Window.partitionBy("id", "window_start").orderBy(F.col("seq").desc())
    return (rows.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= keep)
            .groupBy("id", "window_start")
            .agg(F.count(F.lit(1)).alias("kept"), F.sum("count").alias("total")))


def event_evict_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals over the ten newest arrivals of each window."""
    return evict_count(unique_events(spark, data_dir))


def evict_time(events: DataFrame, span_us: int = 10 * MINUTE, size_us: int = HOUR) -> DataFrame:
    """Per user and window, total only rows within ``span_us`` before the window's newest row."""
    rows = events.withColumn("window_start", tumbling_start("ts", size_us))
    # newest row per window as an aggregate joined back: combined before the shuffle, and a
    # hot window's join partition can be split, which a window function's partition cannot
    newest = rows.groupBy("id", "window_start").agg(F.max(epoch_micros("ts")).alias("_newest"))
    return (rows.join(newest, on=["id", "window_start"]).where(epoch_micros("ts") > F.col("_newest") - F.lit(span_us))
            .groupBy("id", "window_start")
            .agg(F.count(F.lit(1)).alias("kept"), F.sum("count").alias("total")))


def event_evict_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals over the last ten minutes of event time of each window."""
    return evict_time(unique_events(spark, data_dir))


# --- plain windows ---------------------------------------------------------------------------

def event_values_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC day, the sorted list of event counts."""
    ev = unique_events(spark, data_dir)
    return (ev.groupBy("id", tumbling_start("ts", DAY).alias("day"))
            .agg(F.sort_array(F.collect_list("count")).alias("counts"), F.count(F.lit(1)).alias("events")))


def event_sum_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, total count over the whole stream (the single global window)."""
    ev = unique_events(spark, data_dir)
    return ev.groupBy("id").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("events"))


def event_sliding_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, one-hour windows sliding every fifteen minutes."""
    return sliding_sum(unique_events(spark, data_dir), ["id"], "ts", HOUR, 15 * MINUTE, "count") \
        .select("id", "window_start", "total", "events")


def event_arrival_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, five-minute windows of arrival time: nothing is ever late."""
    return window_sum(unique_events(spark, data_dir), ["id"], "arrival_ts", 5 * MINUTE, "count") \
        .select("id", "window_start", "total", "events")


def event_arrival_sliding_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, ten-minute windows of arrival time sliding every five minutes."""
    return sliding_sum(unique_events(spark, data_dir), ["id"], "arrival_ts", 10 * MINUTE, 5 * MINUTE, "count") \
        .select("id", "window_start", "total", "events")


def event_window_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals across all users, without a key."""
    ev = unique_events(spark, data_dir)
    return (ev.groupBy(tumbling_start("ts", HOUR).alias("window_start"))
            .agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("events"),
                 F.countDistinct("id").alias("users")))


def event_staggered_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly windows shifted by (id mod 60) minutes per user."""
    ev = unique_events(spark, data_dir)
    return (ev.groupBy("id", staggered_start("ts", "id", HOUR, MINUTE, 60).alias("window_start"))
            .agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("events")))


def window_chain(events: DataFrame, inner_us: int = 5 * MINUTE, outer_us: int = HOUR) -> DataFrame:
    """Window results windowed again, each inner result stamped at its window end."""
    inner = (events.groupBy("id", tumbling_start("ts", inner_us).alias("_w"))
             .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("total5")))
    stamped = inner.withColumn("_stamp", window_end_stamp("_w", inner_us))
    return (stamped.groupBy("id", tumbling_start("_stamp", outer_us).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("windows"), F.max("total5").alias("max_total5"),
                 F.sum("total5").alias("total")))


def event_window_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and hour, a summary of the five-minute window totals."""
    return window_chain(unique_events(spark, data_dir))


# --- sessions --------------------------------------------------------------------------------

def event_session_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, sessions closed by thirty minutes without events."""
    ev = unique_events(spark, data_dir)
    return session_aggregate(ev, ["id"], "ts", 30 * MINUTE, "count") \
        .select("id", "session_start", "session_end", "events", "total")


def event_session_retracting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions recomputed after every batch, superseded results withdrawn with sign -1."""
    ev = unique_events(spark, data_dir)
    return sessions.retracting_sessions(ev, ["id"], "ts", "count", 30 * MINUTE)


def event_session_net_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's final sessions, recovered from the retracting stream by signed sums."""
    stream = event_session_retracting(spark, data_dir)
    return sessions.net_sessions(stream, ["id"])


# --- data-driven trigger -----------------------------------------------------------------------

def spike_detection(events: DataFrame, min_events: int = 20, factor: int = 3, trailing_hours: int = 24) -> DataFrame:
    """Runs of hours whose event count is at least ``min_events`` and above ``factor``
    times the mean of the trailing ``trailing_hours`` hours (hours without rows count 0)."""
    hourly = (events.groupBy("id", F.expr(f"unix_micros(ts) div {HOUR}L").alias("_h"))
              .agg(F.count(F.lit(1)).alias("_e")))
    trailing = Window.partitionBy("id").orderBy("_h").rangeBetween(-trailing_hours, -1)
    base = F.coalesce(F.sum("_e").over(trailing), F.lit(0))
    hot = hourly.withColumn("_base", base) \
        .where((F.col("_e") >= min_events) & (F.col("_e") * trailing_hours > F.col("_base") * factor))
    islands = hot.withColumn("_g", F.col("_h") - F.row_number().over(Window.partitionBy("id").orderBy("_h")))
    return (islands.groupBy("id", "_g")
            .agg(from_micros(F.min("_h") * F.lit(HOUR)).alias("spike_start"),
                 from_micros((F.max("_h") + 1) * F.lit(HOUR)).alias("spike_end"),
                 F.count(F.lit(1)).cast("int").alias("hours"), F.max("_e").alias("peak_events"))
            .drop("_g"))


def event_spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each user's hourly rate spikes above its trailing day, and where it stops."""
    return spike_detection(unique_events(spark, data_dir))


# --- checks and samples ------------------------------------------------------------------------

def event_check_rules() -> dict:
    """Named checks of the event stream: a count is present; arrival is not before the event."""
    return {
        "count_present": F.col("count").isNotNull(),
        "arrival_after_event": F.col("arrival_ts") >= F.col("ts"),
    }


def event_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass every event through named checks and report rows, passed and failed per check."""
    rules = event_check_rules()
    checked, _observation = check_step(load(spark, data_dir, "user_events"), rules)
    return check_report(checked, rules)


def sample_by_key(df: DataFrame, key: str, fraction: float, buckets: int = 10_000) -> DataFrame:
    """Keep all or none of each key's rows, by a fixed hash of the key.

    The same key is always kept or dropped, in every run and under any partitioning,
    and a smaller fraction keeps a subset of the keys a larger one keeps.
    """
    return df.where(hash_bucket(key, buckets) < F.lit(int(round(fraction * buckets))))


def user_sample_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """About one user in ten, with all of their events."""
    return sample_by_key(load(spark, data_dir, "user_events"), "id", 0.1)


def event_duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: rows received, distinct deliveries among them, and repeated rows.

    Copies of a delivery share its ``seq``; counting them per batch shows how much
    the exactly-once steps of the streaming jobs remove.
    """
    ev = load(spark, data_dir, "user_events")
    per_seq = ev.groupBy("batch", "seq").agg(F.count(F.lit(1)).alias("_n"))
    return (per_seq.groupBy("batch")
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("deliveries"))
            .withColumn("repeats", F.col("rows") - F.col("deliveries")))


# --- SQL statements of what the jobs above return (DuckDB dialect, tables as views) -------
#
# Times are compared as microseconds since the epoch and rendered as UTC timestamps, so the
# statements do not depend on a session time zone.  ``u`` is the stream with copies removed.

_UNIQUE = "u AS (SELECT DISTINCT * FROM user_events)"


def _watermarks(delay_us: int) -> str:
    return f"""
b AS (SELECT batch, max(epoch_us(ts)) AS mx FROM u GROUP BY batch),
wm AS (SELECT batch, max(mx) OVER (ORDER BY batch) - {delay_us} AS wm_after FROM b),
wb AS (SELECT batch, wm_after, lag(wm_after) OVER (ORDER BY batch) AS wm_before FROM wm)"""


def _kept(size_us: int, allowed_us: int) -> str:
    return f"""
k AS (SELECT u.id, u.seq, u.count, u.batch, epoch_us(u.ts) AS t,
             epoch_us(u.ts) - epoch_us(u.ts) % {size_us} AS ws
      FROM u JOIN wb USING (batch)
      WHERE wm_before IS NULL OR epoch_us(u.ts) - epoch_us(u.ts) % {size_us} + {size_us + allowed_us} > wm_before)"""


ON_TIME_WINDOW_TOTALS_SQL = f"""
WITH {_UNIQUE}, {_watermarks(2 * MINUTE)}, {_kept(5 * MINUTE, 0)}
SELECT strftime(make_timestamp(ws), '%Y-%m-%d %H:%M') AS window_start, id, sum(count)::BIGINT AS total
FROM k GROUP BY ws, id
"""


def _continuous_sql(purging: bool) -> str:
    fire = f"""
fp AS (SELECT id, ws, unnest(generate_series(first_t - first_t % {2 * MINUTE} + {2 * MINUTE},
                                            ws + {5 * MINUTE} - 1, {2 * MINUTE})) AS f FROM win
       UNION ALL SELECT id, ws, ws + {5 * MINUTE} FROM win),
fb AS (SELECT fp.*, coalesce((SELECT min(batch) FROM wb WHERE wb.wm_after >= fp.f), 2147483647) AS fbe FROM fp)"""
    if purging:
        return f"""
WITH {_UNIQUE}, {_watermarks(2 * MINUTE)}, {_kept(5 * MINUTE, 0)},
win AS (SELECT id, ws, arg_min(t, seq) AS first_t FROM k GROUP BY id, ws), {fire},
fl AS (SELECT *, lag(fbe) OVER (PARTITION BY id, ws ORDER BY f) AS prev FROM fb)
SELECT fl.id, make_timestamp(fl.ws) AS window_start, make_timestamp(fl.f) AS fire_ts, sum(k.count)::BIGINT AS total
FROM fl JOIN k ON k.id = fl.id AND k.ws = fl.ws AND k.batch <= fl.fbe AND (fl.prev IS NULL OR k.batch > fl.prev)
GROUP BY fl.id, fl.ws, fl.f
"""
    return f"""
WITH {_UNIQUE}, {_watermarks(2 * MINUTE)}, {_kept(5 * MINUTE, 0)},
win AS (SELECT id, ws, arg_min(t, seq) AS first_t, arg_min(batch, seq) AS first_b FROM k GROUP BY id, ws), {fire}
SELECT fb.id, make_timestamp(fb.ws) AS window_start, make_timestamp(fb.f) AS fire_ts, sum(k.count)::BIGINT AS total
FROM fb JOIN win USING (id, ws) JOIN k ON k.id = fb.id AND k.ws = fb.ws AND k.batch <= greatest(fb.fbe, win.first_b)
GROUP BY fb.id, fb.ws, fb.f
"""


CONTINUOUS_TRIGGER_PANES_SQL = _continuous_sql(purging=False)
PURGING_CONTINUOUS_PANES_SQL = _continuous_sql(purging=True)


def _lateness_sql(early: bool) -> str:
    early_panes = """
  UNION ALL
  SELECT c.id, c.ws, c.batch, 'early', c.cum FROM c JOIN ot USING (id, ws) WHERE c.batch < ot.on_time""" if early else ""
    return f"""
WITH {_UNIQUE}, {_watermarks(30 * MINUTE)}, {_kept(HOUR, HOUR)},
p AS (SELECT id, ws, batch, sum(count) AS s FROM k GROUP BY id, ws, batch),
c AS (SELECT id, ws, batch, sum(s) OVER (PARTITION BY id, ws ORDER BY batch) AS cum FROM p),
ot AS (SELECT id, ws, coalesce((SELECT min(batch) FROM wb WHERE wb.wm_after >= w.ws + {HOUR}),
                               (SELECT max(batch) + 1 FROM wb)) AS on_time
       FROM (SELECT DISTINCT id, ws FROM p) w),
panes AS (
  SELECT c.id, c.ws, c.batch AS pane_batch, 'late' AS timing, c.cum AS total
  FROM c JOIN ot USING (id, ws) WHERE c.batch > ot.on_time
  UNION ALL
  SELECT c.id, c.ws, ot.on_time, 'on_time', first(c.cum ORDER BY c.batch DESC)
  FROM c JOIN ot USING (id, ws) WHERE c.batch <= ot.on_time GROUP BY c.id, c.ws, ot.on_time{early_panes})
SELECT id, make_timestamp(ws) AS window_start, pane_batch::INTEGER AS pane_batch, timing, total::BIGINT AS total
FROM panes
"""


ALLOWED_LATENESS_PANES_SQL = _lateness_sql(early=False)
COMPOSITE_TRIGGER_PANES_SQL = _lateness_sql(early=True)

TOO_LATE_ROWS_SQL = f"""
WITH {_UNIQUE}, {_watermarks(30 * MINUTE)},
r AS (SELECT u.*, epoch_us(u.ts) - epoch_us(u.ts) % {HOUR} AS ws, wb.wm_before FROM u JOIN wb USING (batch))
SELECT seq, id, make_timestamp(epoch_us(ts)) AS ts, batch, make_timestamp(ws) AS window_start
FROM r WHERE wm_before IS NOT NULL AND ws + {2 * HOUR} <= wm_before
"""

WATERMARK_LAG_SQL = f"""
WITH {_UNIQUE},
b AS (SELECT batch, max(epoch_us(ts)) AS mx, count(*) AS events, max(epoch_us(arrival_ts)) AS arr FROM u GROUP BY batch),
w AS (SELECT batch, events, arr, max(mx) OVER (ORDER BY batch) - {2 * MINUTE} AS wm FROM b),
wb AS (SELECT *, lag(wm) OVER (ORDER BY batch) AS prev FROM w),
d AS (SELECT u.batch, count(*) FILTER (WHERE wb.prev IS NOT NULL AND
             epoch_us(u.ts) - epoch_us(u.ts) % {5 * MINUTE} + {5 * MINUTE} <= wb.prev) AS dropped
      FROM u JOIN wb USING (batch) GROUP BY u.batch)
SELECT batch, events, make_timestamp(wm) AS watermark, (arr - wm) / 1e6 AS lag_seconds, dropped
FROM wb JOIN d USING (batch)
"""

_HOUR_PARTIALS = f"""
p AS (SELECT id, epoch_us(ts) - epoch_us(ts) % {HOUR} AS ws, batch, count(*) AS n, sum(count) AS s
      FROM u GROUP BY ALL)"""

DISCARDING_PANES_SQL = f"""
WITH {_UNIQUE}, {_HOUR_PARTIALS}
SELECT id, make_timestamp(ws) AS window_start, batch, n AS events, s::BIGINT AS total FROM p
"""

ACCUMULATING_PANES_SQL = f"""
WITH {_UNIQUE}, {_HOUR_PARTIALS}
SELECT id, make_timestamp(ws) AS window_start, batch,
       sum(n) OVER w::BIGINT AS events, (sum(s) OVER w)::BIGINT AS total
FROM p WINDOW w AS (PARTITION BY id, ws ORDER BY batch)
"""

PERCENTILE_FIRING_SQL = f"""
WITH {_UNIQUE}, {_HOUR_PARTIALS},
c AS (SELECT id, ws, batch, sum(n) OVER w AS cn, sum(s) OVER w AS cs, sum(n) OVER (PARTITION BY id, ws) AS nf
      FROM p WINDOW w AS (PARTITION BY id, ws ORDER BY batch))
SELECT id, make_timestamp(ws) AS window_start, batch AS fire_batch, cn::BIGINT AS events_at_fire,
       cs::BIGINT AS total_at_fire, nf::BIGINT AS events_final
FROM c WHERE cn >= 0.9 * nf
QUALIFY row_number() OVER (PARTITION BY id, ws ORDER BY batch) = 1
"""

PERIODIC_PANES_SQL = f"""
WITH {_UNIQUE},
p AS (SELECT id, epoch_us(ts) - epoch_us(ts) % {HOUR} AS ws,
             epoch_us(arrival_ts) - epoch_us(arrival_ts) % {10 * MINUTE} AS pe, sum(count) AS s
      FROM u GROUP BY ALL)
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(pe + {10 * MINUTE}) AS fire_ts,
       (sum(s) OVER (PARTITION BY id, ws ORDER BY pe))::BIGINT AS total
FROM p
"""

PROCESSING_TIME_PANES_SQL = f"""
WITH {_UNIQUE},
r AS (SELECT id, count, epoch_us(ts) - epoch_us(ts) % {5 * MINUTE} AS ws, epoch_us(arrival_ts) AS a FROM u)
SELECT id, make_timestamp(ws) AS window_start, count(*) AS events, sum(count)::BIGINT AS total
FROM r WHERE a < ws + {5 * MINUTE} GROUP BY id, ws
"""

_NUMBERED = """
r AS (SELECT id, seq, count, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn,
             sum(count) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run,
             sum(count) OVER (PARTITION BY id ORDER BY seq ROWS 49 PRECEDING) AS last50
      FROM u)"""

COUNT_TRIGGER_SQL = f"""
WITH {_UNIQUE}, {_NUMBERED}
SELECT id, rn AS row_number, seq AS last_seq, run::BIGINT AS total FROM r WHERE rn % 100 = 0
"""

COUNT_WINDOWS_SQL = f"""
WITH {_UNIQUE}, {_NUMBERED}
SELECT id, (rn - 1) // 50 AS group_index, min(seq) AS first_seq, max(seq) AS last_seq, sum(count)::BIGINT AS total
FROM r GROUP BY id, (rn - 1) // 50 HAVING count(*) = 50
"""

GLOBAL_COUNT_WINDOWS_SQL = f"""
WITH {_UNIQUE},
r AS (SELECT seq, count, row_number() OVER (ORDER BY seq) AS rn FROM u)
SELECT (rn - 1) // 1000 AS group_index, min(seq) AS first_seq, max(seq) AS last_seq, sum(count)::BIGINT AS total
FROM r GROUP BY (rn - 1) // 1000 HAVING count(*) = 1000
"""

SLIDING_COUNT_WINDOWS_SQL = f"""
WITH {_UNIQUE}, {_NUMBERED}
SELECT id, rn AS row_number, seq AS last_seq, last50::BIGINT AS total FROM r WHERE rn % 10 = 0
"""

NEWEST_TEN_TOTALS_SQL = f"""
WITH {_UNIQUE},
r AS (SELECT id, count, epoch_us(ts) - epoch_us(ts) % {HOUR} AS ws,
             row_number() OVER (PARTITION BY id, epoch_us(ts) - epoch_us(ts) % {HOUR} ORDER BY seq DESC) AS k
      FROM u)
SELECT id, make_timestamp(ws) AS window_start, count(*) AS kept, sum(count)::BIGINT AS total
FROM r WHERE k <= 10 GROUP BY id, ws
"""

LAST_TEN_MINUTES_TOTALS_SQL = f"""
WITH {_UNIQUE},
r AS (SELECT id, count, epoch_us(ts) AS t, epoch_us(ts) - epoch_us(ts) % {HOUR} AS ws FROM u),
m AS (SELECT *, max(t) OVER (PARTITION BY id, ws) AS newest FROM r)
SELECT id, make_timestamp(ws) AS window_start, count(*) AS kept, sum(count)::BIGINT AS total
FROM m WHERE t > newest - {10 * MINUTE} GROUP BY id, ws
"""

DAILY_COUNT_LISTS_SQL = f"""
WITH {_UNIQUE}
SELECT id, make_timestamp(epoch_us(ts) - epoch_us(ts) % {DAY}) AS day,
       coalesce(list_sort(list(count) FILTER (WHERE count IS NOT NULL)), []::INTEGER[]) AS counts,
       count(*) AS events
FROM u GROUP BY id, epoch_us(ts) - epoch_us(ts) % {DAY}
"""

USER_TOTALS_SQL = f"""
WITH {_UNIQUE}
SELECT id, sum(count)::BIGINT AS total, count(*) AS events FROM u GROUP BY id
"""

SLIDING_HOUR_TOTALS_SQL = f"""
WITH {_UNIQUE},
x AS (SELECT id, count, epoch_us(ts) - epoch_us(ts) % {15 * MINUTE} - k * {15 * MINUTE} AS ws
      FROM u, range(4) t(k))
SELECT id, make_timestamp(ws) AS window_start, sum(count)::BIGINT AS total, count(*) AS events
FROM x GROUP BY id, ws
"""

ARRIVAL_WINDOW_TOTALS_SQL = f"""
WITH {_UNIQUE}
SELECT id, make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % {5 * MINUTE}) AS window_start,
       sum(count)::BIGINT AS total, count(*) AS events
FROM u GROUP BY id, epoch_us(arrival_ts) - epoch_us(arrival_ts) % {5 * MINUTE}
"""

ARRIVAL_SLIDING_TOTALS_SQL = f"""
WITH {_UNIQUE},
x AS (SELECT id, count, epoch_us(arrival_ts) - epoch_us(arrival_ts) % {5 * MINUTE} - k * {5 * MINUTE} AS ws
      FROM u, range(2) t(k))
SELECT id, make_timestamp(ws) AS window_start, sum(count)::BIGINT AS total, count(*) AS events
FROM x GROUP BY id, ws
"""

HOURLY_ALL_USERS_SQL = f"""
WITH {_UNIQUE}
SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % {HOUR}) AS window_start, sum(count)::BIGINT AS total,
       count(*) AS events, count(DISTINCT id) AS users
FROM u GROUP BY epoch_us(ts) - epoch_us(ts) % {HOUR}
"""

STAGGERED_HOUR_TOTALS_SQL = f"""
WITH {_UNIQUE},
r AS (SELECT id, count, epoch_us(ts) AS t, (id % 60)::BIGINT * {MINUTE} AS off FROM u)
SELECT id, make_timestamp(t - (t - off) % {HOUR}) AS window_start, sum(count)::BIGINT AS total, count(*) AS events
FROM r GROUP BY id, t - (t - off) % {HOUR}
"""

CHAINED_WINDOW_SUMMARY_SQL = f"""
WITH {_UNIQUE},
f AS (SELECT id, epoch_us(ts) - epoch_us(ts) % {5 * MINUTE} AS w5, coalesce(sum(count), 0) AS total5
      FROM u GROUP BY ALL),
s AS (SELECT id, total5, w5 + {5 * MINUTE} - 1 AS stamp FROM f)
SELECT id, make_timestamp(stamp - stamp % {HOUR}) AS window_start, count(*) AS windows,
       max(total5)::BIGINT AS max_total5, sum(total5)::BIGINT AS total
FROM s GROUP BY id, stamp - stamp % {HOUR}
"""

_SESSIONS = f"""
r AS (SELECT id, epoch_us(ts) AS t, count,
             CASE WHEN epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY id ORDER BY epoch_us(ts))
                       <= {30 * MINUTE} THEN 0 ELSE 1 END AS nw
      FROM u),
g AS (SELECT *, sum(nw) OVER (PARTITION BY id ORDER BY t, nw DESC ROWS UNBOUNDED PRECEDING) AS sid FROM r)"""

SESSION_TOTALS_SQL = f"""
WITH {_UNIQUE}, {_SESSIONS}
SELECT id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + {30 * MINUTE}) AS session_end,
       count(*) AS events, sum(count)::BIGINT AS total
FROM g GROUP BY id, sid
"""

NET_SESSIONS_SQL = f"""
WITH {_UNIQUE}, {_SESSIONS}
SELECT id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + {30 * MINUTE}) AS session_end,
       sum(coalesce(count, 0))::BIGINT AS total
FROM g GROUP BY id, sid
"""

RETRACTING_SESSIONS_SQL = f"""
WITH {_UNIQUE},
ib AS (SELECT DISTINCT id, batch FROM u),
ver AS (SELECT ib.id, ib.batch AS b, 'new' AS v, epoch_us(u.ts) AS t, coalesce(u.count, 0) AS c
        FROM ib JOIN u ON u.id = ib.id AND u.batch <= ib.batch
        UNION ALL
        SELECT ib.id, ib.batch, 'old', epoch_us(u.ts), coalesce(u.count, 0)
        FROM ib JOIN u ON u.id = ib.id AND u.batch < ib.batch),
m AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY id, b, v ORDER BY t) <= {30 * MINUTE} THEN 0 ELSE 1 END AS nw
      FROM ver),
g AS (SELECT *, sum(nw) OVER (PARTITION BY id, b, v ORDER BY t, nw DESC ROWS UNBOUNDED PRECEDING) AS sid FROM m),
s AS (SELECT id, b, v, min(t) AS st, max(t) + {30 * MINUTE} AS en, sum(c) AS total FROM g GROUP BY id, b, v, sid),
o AS (SELECT id, b, st, en, total FROM s WHERE v = 'old'),
n AS (SELECT id, b, st, en, total FROM s WHERE v = 'new')
SELECT id, b AS batch, make_timestamp(st) AS session_start, make_timestamp(en) AS session_end,
       total::BIGINT AS total, CAST(-1 AS TINYINT) AS sign
FROM (SELECT * FROM o EXCEPT ALL SELECT * FROM n)
UNION ALL
SELECT id, b, make_timestamp(st), make_timestamp(en), total::BIGINT, CAST(1 AS TINYINT)
FROM (SELECT * FROM n EXCEPT ALL SELECT * FROM o)
"""

SPIKES_SQL = f"""
WITH {_UNIQUE},
h AS (SELECT id, epoch_us(ts) // {HOUR} AS hr, count(*) AS e FROM u GROUP BY ALL),
b AS (SELECT *, coalesce(sum(e) OVER (PARTITION BY id ORDER BY hr RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) AS base
      FROM h),
hot AS (SELECT id, hr, e, hr - row_number() OVER (PARTITION BY id ORDER BY hr) AS g
        FROM b WHERE e >= 20 AND e * 24 > 3 * base)
SELECT id, make_timestamp(min(hr) * {HOUR}) AS spike_start, make_timestamp((max(hr) + 1) * {HOUR}) AS spike_end,
       count(*)::INTEGER AS hours, max(e)::BIGINT AS peak_events
FROM hot GROUP BY id, g
"""

CHECK_COUNTS_SQL = """
SELECT 'check_count_present' AS "check", count(*) AS rows,
       count(*) FILTER (WHERE count IS NOT NULL) AS passed, count(*) FILTER (WHERE count IS NULL) AS failed
FROM user_events
UNION ALL
SELECT 'check_arrival_after_event', count(*), count(*) FILTER (WHERE arrival_ts >= ts),
       count(*) - count(*) FILTER (WHERE arrival_ts >= ts)
FROM user_events
"""

USER_SAMPLE_SQL = """
SELECT seq, id, make_timestamp(epoch_us(ts)) AS ts, count, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, batch
FROM user_events
WHERE ('0x' || substr(md5(id::VARCHAR), 1, 8))::BIGINT % 10000 < 1000
"""

DELIVERY_REPEATS_SQL = """
SELECT batch, count(*) AS rows, count(DISTINCT seq) AS deliveries, count(*) - count(DISTINCT seq) AS repeats
FROM user_events GROUP BY batch
"""


def event_session_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once for each busy session of a user, in the batch that brings it to ten events."""
    return sessions.session_alerts(unique_events(spark, data_dir), "id", "ts", 30 * MINUTE, 10)


# --- growth reports -------------------------------------------------------------------------

def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen on each day, how many are active again on each later day, up to the last day of the input."""
    active = load(spark, data_dir, "user_events").select("id", utc_date("ts").alias("day")).distinct()
    # A user has one entry for each day at most, however many events.
    users = active.groupBy("id").agg(F.min("day").alias("cohort_day"), F.collect_list("day").alias("days"))
    counted = users.select("cohort_day", F.explode("days").alias("day")).groupBy("cohort_day", "day").agg(F.count("*").alias("active_users"))
    cohorts = counted.where("day = cohort_day").select("cohort_day", F.col("active_users").alias("cohort_users"))
    last = counted.agg(F.max("day").alias("last"))  # one row
    grid = cohorts.crossJoin(F.broadcast(last)).select("cohort_day", "cohort_users", F.explode(F.sequence("cohort_day", "last")).alias("day"))
    returned = F.coalesce("active_users", F.lit(0))
    return grid.join(counted, ["cohort_day", "day"], "left").select(
        "cohort_day", F.datediff("day", "cohort_day").alias("day_number"), "cohort_users", returned.alias("active_users"), (returned / F.col("cohort_users")).alias("retention"))


RETENTION_SQL = """
WITH a AS (SELECT DISTINCT id, make_timestamp(epoch_us(ts))::DATE AS day FROM user_events),
c AS (SELECT id, min(day) AS cohort_day FROM a GROUP BY id),
g AS (SELECT cohort_day, count(*) AS cohort_users, unnest(range(0, (SELECT max(day) FROM a) - cohort_day + 1))::INT AS day_number FROM c GROUP BY cohort_day),
r AS (SELECT cohort_day, (day - cohort_day)::INT AS day_number, count(*) AS active_users FROM a JOIN c USING (id) GROUP BY ALL)
SELECT cohort_day, day_number, cohort_users, coalesce(active_users, 0) AS active_users, coalesce(active_users, 0) / cohort_users AS retention
FROM g LEFT JOIN r USING (cohort_day, day_number)
"""


def user_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users of each day: how many are new, stayed from the day before or came back, and how many were lost."""
    active = load(spark, data_dir, "user_events").select("id", utc_date("ts").alias("day")).distinct()
    # A user has one row for each day at most, however many events.
    own = Window.partitionBy("id").orderBy("day")
    days = active.select("day", F.lag("day").over(own).alias("before"), F.lead("day").over(own).alias("after"))
    gap = F.datediff("day", "before")
    daily = days.groupBy("day").agg(F.count("*").alias("active_users"), F.count_if(F.col("before").isNull()).alias("new_users"),
                                    F.count_if(gap == 1).alias("stayed_users"), F.count_if(gap > 1).alias("returned_users"))
    # An active day counts for the week that begins with it, up to the user's next active day.
    week = F.least(F.date_add("day", 6), F.date_sub("after", 1))
    weekly = days.select(F.explode(F.sequence("day", week)).alias("day")).groupBy("day").agg(F.count("*").alias("weekly_users"))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    counts = ["active_users", "new_users", "stayed_users", "returned_users", "weekly_users"]
    report = (span.select(F.explode(F.sequence("first", "last")).alias("day")).join(daily, "day", "left").join(weekly, "day", "left")
              .select("day", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]))
    lost = F.coalesce(F.lag("active_users").over(Window.orderBy("day")) - F.col("stayed_users"), F.lit(0))  # one row for each day
    return report.select("day", "active_users", "new_users", "stayed_users", "returned_users", lost.alias("lost_users"), "weekly_users")


USER_GROWTH_SQL = """
WITH a AS (SELECT DISTINCT id, make_timestamp(epoch_us(ts))::DATE AS day FROM user_events),
d AS (SELECT unnest(generate_series((SELECT min(day) FROM a), (SELECT max(day) FROM a), INTERVAL 1 DAY))::DATE AS day),
c AS (SELECT day, (SELECT count(*) FROM a WHERE a.day = d.day) AS active_users,
             (SELECT count(*) FROM (SELECT id FROM a GROUP BY id HAVING min(a.day) = d.day)) AS new_users,
             (SELECT count(*) FROM a JOIN a b USING (id) WHERE a.day = d.day AND b.day = d.day - 1) AS stayed_users,
             (SELECT count(*) FROM a WHERE a.day = d.day - 1) AS day_before,
             (SELECT count(DISTINCT id) FROM a WHERE a.day BETWEEN d.day - 6 AND d.day) AS weekly_users FROM d)
SELECT day, active_users, new_users, stayed_users, active_users - new_users - stayed_users AS returned_users, day_before - stayed_users AS lost_users, weekly_users FROM c
"""


# --- corrections ----------------------------------------------------------------------------

def event_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of the five-minute stream that missed late events, with the complete totals that replace the streamed ones."""
    events = load(spark, data_dir, "user_events")
    rows = with_watermark_before(distinct_deliveries(events), batch_watermarks(events, 2 * MINUTE)).withColumn("window_start", tumbling_start("ts", 5 * MINUTE))
    missed = F.coalesce(epoch_micros("window_start") + F.lit(5 * MINUTE) <= epoch_micros("wm_before"), F.lit(False))
    totals = rows.groupBy("id", "window_start").agg(
        F.count_if(missed).alias("late_events"), F.sum(F.when(~missed, F.col("count"))).alias("streamed_total"), F.sum("count").alias("full_total"))
    return totals.where("late_events > 0")


LATE_CORRECTIONS_SQL = f"""
WITH {_UNIQUE}, {_watermarks(2 * MINUTE)},
r AS (SELECT u.id, u.count, epoch_us(u.ts) - epoch_us(u.ts) % {5 * MINUTE} AS ws, coalesce(ws + {5 * MINUTE} <= wb.wm_before, false) AS missed FROM u JOIN wb USING (batch))
SELECT id, make_timestamp(ws) AS window_start, count(*) FILTER (missed) AS late_events,
       (sum(count) FILTER (NOT missed))::BIGINT AS streamed_total, sum(count)::BIGINT AS full_total
FROM r GROUP BY id, ws HAVING late_events > 0
"""


# --- bundles --------------------------------------------------------------------------------

def event_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward each user's events in bundles of ten, or of what has arrived ten minutes after the first.

    Consumers get few, well-filled messages, and no event waits longer than ten minutes.
    """
    events = unique_events(spark, data_dir).select("id", "seq", "arrival_ts", F.col("count").cast("long").alias("count"))
    limit = F.expr("INTERVAL 10 MINUTES")

    def bundle_row(bundle, after):
        counts = F.filter(F.transform(bundle, lambda r: r["count"]), lambda n: n.isNotNull())
        full = F.size(bundle) == 10
        return [bundle[0]["seq"].alias("first_seq"), F.element_at(bundle, -1)["seq"].alias("last_seq"), F.size(bundle).cast("long").alias("events"),
                F.when(F.size(counts) > 0, F.aggregate(counts, F.lit(0).cast("long"), lambda a, n: a + n)).alias("total"),
                F.when(full, "count").otherwise("timeout").alias("reason"),
                F.when(full, F.element_at(bundle, -1)["arrival_ts"]).otherwise(bundle[0]["arrival_ts"] + limit).alias("closed_at")]

    return bundles(events, ["id"], "seq", 10, lambda first, row: row["arrival_ts"] >= first["arrival_ts"] + limit, bundle_row).drop("start")


EVENT_BUNDLES_SQL = """
WITH RECURSIVE rows AS MATERIALIZED (
    SELECT id, seq, any_value(arrival_ts) AS arrival_ts, any_value(count) AS count, row_number() OVER (PARTITION BY id ORDER BY seq) AS n
    FROM user_events GROUP BY id, seq),
nexts AS MATERIALIZED (
    SELECT a.id, a.n, coalesce(min(b.n) FILTER (b.arrival_ts >= a.arrival_ts + INTERVAL 10 MINUTE), a.n + 10) AS next
    FROM rows a LEFT JOIN rows b ON b.id = a.id AND b.n > a.n AND b.n < a.n + 10 GROUP BY a.id, a.n),
walk AS (
    SELECT id, n, next FROM nexts WHERE n = 1
    UNION ALL SELECT x.id, x.n, x.next FROM walk w JOIN nexts x ON x.id = w.id AND x.n = w.next)
SELECT w.id, min(r.seq) AS first_seq, max(r.seq) AS last_seq, count(*) AS events, sum(r.count)::BIGINT AS total,
       CASE WHEN count(*) = 10 THEN 'count' ELSE 'timeout' END AS reason,
       CASE WHEN count(*) = 10 THEN arg_max(r.arrival_ts, r.seq) ELSE arg_min(r.arrival_ts, r.seq) + INTERVAL 10 MINUTE END AS closed_at
FROM walk w JOIN rows r ON r.id = w.id AND r.n >= w.n AND r.n < w.next GROUP BY w.id, w.n
"""
