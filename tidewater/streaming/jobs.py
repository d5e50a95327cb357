"""Streaming jobs: the same operators as the table jobs, run over table streams.

Each job reads its inputs as streams with declared schemas, keeps its progress in a
checkpoint below the shared checkpoint folder and writes a durable table; running it
again with the same checkpoint resumes where it stopped and adds nothing twice.

Jobs that must count every delivery once, however late it or its copy arrives, keep the keys
they have seen in Spark's state store.  That state grows with the stream; for long streams
use the RocksDB store, which holds it on disk.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.scalars import epoch_micros, format_ts, from_micros
from tidewater.operators import merges
from tidewater.operators.common import bounded_broadcast
from tidewater.operators.windows import tumbling_start
from tidewater.session import run_dir
from tidewater.sources.messages import count_rejects, decode, decoded_rows
from tidewater.sources.tables import SCHEMAS, STAFF_COLUMNS
from tidewater.streaming.states import StoredStates
from tidewater.streaming.runner import append_to_table, for_each_batch, table_stream, write_batch

MINUTE = 60_000_000


# --- two-stream joins ------------------------------------------------------------------------

def _watermarked(stream: DataFrame, delay: str) -> DataFrame:
    return stream.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["seq"])


def window_join_stream(left: DataFrame, right: DataFrame, size: str = "5 minutes",
                       delay: str = "5 seconds") -> DataFrame:
    """Amounts paired with items of the same order in the same tumbling event-time window.

    Both sides carry a watermark, so Spark drops join state once a window can no
    longer receive rows.
    """
    lw = _watermarked(left, delay).withColumn("w", F.window("ts", size)).alias("l")
    rw = _watermarked(right, delay).withColumn("w", F.window("ts", size)).alias("r")
    cond = (F.col("l.order_id") == F.col("r.order_id")) & (F.col("l.w") == F.col("r.w"))
    return lw.join(rw, cond).select(F.col("l.order_id").alias("order_id"), F.col("l.amount").alias("amount"),
                                    F.col("r.item_id").alias("item_id"))


def interval_join_stream(left: DataFrame, right: DataFrame, lower: str = "2 minutes", upper: str = "1 minute",
                         delay: str = "5 seconds") -> DataFrame:
    """Amounts paired with items of the same order logged within ``[ts - lower, ts + upper]``."""
    lw = _watermarked(left, delay).alias("l")
    rw = _watermarked(right, delay).alias("r")
    cond = ((F.col("l.order_id") == F.col("r.order_id"))
            & (F.col("r.ts") >= F.col("l.ts") - F.expr(f"INTERVAL {lower}"))
            & (F.col("r.ts") <= F.col("l.ts") + F.expr(f"INTERVAL {upper}")))
    return lw.join(rw, cond).select(F.col("l.order_id").alias("order_id"), F.col("l.amount").alias("amount"),
                                    F.col("r.item_id").alias("item_id"))


def _join_to_table(spark: SparkSession, data_dir: str, job: str, build) -> DataFrame:
    out = run_dir(spark, job)
    joined = build(table_stream(spark, data_dir, "order_logs"), table_stream(spark, data_dir, "item_logs"))
    append_to_table(joined, f"{out}/table", f"{out}/checkpoint")
    return spark.read.schema("order_id bigint, amount double, item_id bigint").parquet(f"{out}/table")


def order_window_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both order logs, window-join them and append the pairs to a sink table."""
    return _join_to_table(spark, data_dir, "order_window_join", window_join_stream)


def order_interval_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both order logs, interval-join them and append the pairs to a sink table."""
    return _join_to_table(spark, data_dir, "order_interval_join", interval_join_stream)


# --- topic ingest --------------------------------------------------------------------------------

MESSAGE_KEY = ["topic", "kpartition", "msg_offset"]
TOPIC_ROWS = "topic string, kpartition int, msg_offset bigint, line_index int, id decimal(20,0), name string"


def ingest_topic(stream: DataFrame, table_dir: str, checkpoint_dir: str, max_broken: int,
                 rejects_dir: str | None = None) -> None:
    """Consume a message stream once into a durable table of decoded rows.

    Messages delivered twice are dropped by key, whenever they come; every micro-batch counts its broken
    messages and fails as a whole when they exceed ``max_broken``, so nothing of it
    is committed.  Decoded rows of a batch go to that batch's own folder.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(batch).persist()
        try:
            broken = count_rejects(decoded, max_broken)
            write_batch(decoded_rows(decoded, MESSAGE_KEY), table_dir, batch_id)
            if rejects_dir:
                batch.sparkSession.createDataFrame([(batch_id, broken)], "batch_id long, broken long") \
                    .write.mode("overwrite").parquet(f"{rejects_dir}/batch_id={batch_id}")
        finally:
            decoded.unpersist()

    for_each_batch(stream.dropDuplicates(MESSAGE_KEY), handle, checkpoint_dir)


def topic_to_table(spark: SparkSession, data_dir: str, max_broken: int = 1_000_000) -> DataFrame:
    """Read the staff-name topic as a stream and keep every decoded row in a table.

    Micro-batches are cut at a gigabyte of files, so the number of broken messages
    allowed in each does not depend on the length of the topic.
    """
    out = run_dir(spark, "topic_to_table")
    ingest_topic(table_stream(spark, data_dir, "topic_messages", bytes_per_batch=1 << 30), f"{out}/table", f"{out}/checkpoint",
                 max_broken, f"{out}/rejects")
    return spark.read.schema(TOPIC_ROWS).parquet(f"{out}/table").select(*[c.split(" ")[0] for c in TOPIC_ROWS.split(", ")])


# --- materialized aggregate view -------------------------------------------------------------

SALARY_STATES = ("emp_id int, name string, salary_sum decimal(19,2), row_count bigint, "
                 "salary_min decimal(9,2), salary_max decimal(9,2)")


def salary_states(spark: SparkSession, states_dir: str) -> StoredStates:
    return StoredStates(spark, states_dir, SALARY_STATES, lambda states: merges.fold_states(states, ["emp_id", "name"], "salary"))


def maintain_salary_view(stream: DataFrame, states_dir: str, checkpoint_dir: str) -> None:
    """Keep salary states current with every micro-batch of staff inserts."""
    stored = salary_states(stream.sparkSession, states_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored.add(merges.aggregate_states(batch, ["emp_id", "name"], "salary"), batch_id)

    for_each_batch(stream.dropDuplicates(["seq"]), handle, checkpoint_dir)


def read_salary_view(spark: SparkSession, states_dir: str) -> DataFrame:
    """Finish the stored partial states: total salary per employee id and name."""
    return salary_states(spark, states_dir).read().select("emp_id", "name", F.col("salary_sum").alias("salary_total"))


def staff_salary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialized salary totals kept current as staff inserts stream in."""
    out = run_dir(spark, "staff_salary_view")
    maintain_salary_view(table_stream(spark, data_dir, "staff_log"), f"{out}/states", f"{out}/checkpoint")
    return read_salary_view(spark, f"{out}/states")


# --- change-log merge --------------------------------------------------------------------------

MANIFEST = "bucket int, v long"
CHANGELOG_KEYS = ["work_place", "emp_id", "name"]


def _manifest(spark: SparkSession, target_dir: str) -> tuple[int | None, DataFrame]:
    """The batch id and rows of the latest committed manifest."""
    try:
        stored = spark.read.schema(MANIFEST + ", batch_id long").parquet(f"{target_dir}/manifests")
        latest = stored.agg(F.max("batch_id")).first()[0]
    except AnalysisException:
        latest = None
    if latest is None:
        return None, spark.createDataFrame([], MANIFEST)
    return latest, stored.where(F.col("batch_id") == latest).drop("batch_id")


def read_current_state(spark: SparkSession, target_dir: str) -> DataFrame:
    """Rows of the current state: in each bucket, the version the latest manifest names."""
    _, manifest = _manifest(spark, target_dir)
    stored = spark.read.schema(SCHEMAS["staff_log"] + ", v long, bucket int").parquet(f"{target_dir}/data")
    return stored.join(bounded_broadcast(manifest), on=["bucket", "v"], how="left_semi").select(*STAFF_COLUMNS)


def merge_changelog(stream: DataFrame, target_dir: str, checkpoint_dir: str, buckets: int = 64) -> None:
    """Merge each micro-batch of a change log into a current-state table.

    Which rows of a key remain depends on all of its rows, cancelled ones too, so the
    distinct log rows are stored, dealt into ``buckets`` by a hash of the key.  Each
    micro-batch collapses the buckets it touches anew from the stored log and writes them
    as a new version folder named by the batch id; the result does not depend on the order
    of arrival.  A manifest with one row per bucket, written last, names each bucket's
    current version, so readers switch atomically and a replayed batch, whose manifest
    already exists, changes nothing.  Choose ``buckets`` so that one fits a task.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        done, previous = _manifest(spark, target_dir)
        if done is not None and done >= batch_id:
            return
        placed = batch.select(*STAFF_COLUMNS, F.pmod(F.hash(*CHANGELOG_KEYS), F.lit(buckets)).alias("bucket"))
        placed.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{target_dir}/log/batch_id={batch_id}")
        log = spark.read.schema(SCHEMAS["staff_log"] + ", batch_id long, bucket int").parquet(f"{target_dir}/log")
        # At most one number per bucket.
        touched = [r[0] for r in log.where(F.col("batch_id") == batch_id).select("bucket").distinct().collect()]
        rows = log.where(F.col("bucket").isin(touched) & (F.col("batch_id") <= batch_id)).select(*STAFF_COLUMNS, "bucket")
        # Dealt by bucket once; the collapse and the folders both keep that partitioning.
        merges.versioned_collapse(rows.repartition("bucket"), ["bucket", *CHANGELOG_KEYS]) \
            .write.mode("overwrite").partitionBy("bucket").parquet(f"{target_dir}/data/v={batch_id}")
        moved = spark.createDataFrame([(b, batch_id) for b in touched], MANIFEST)
        write_batch(previous.where(~F.col("bucket").isin(touched)).unionByName(moved), f"{target_dir}/manifests", batch_id)

    for_each_batch(stream.dropDuplicates(["seq"]), handle, checkpoint_dir)


def latest_version(spark: SparkSession, target_dir: str) -> int | None:
    """Batch id of the latest committed manifest, or None before the first batch."""
    return _manifest(spark, target_dir)[0]


def staff_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staff change log into a current-state table, cancelling signs per version."""
    out = run_dir(spark, "staff_changelog")
    merge_changelog(table_stream(spark, data_dir, "staff_log"), f"{out}/table", f"{out}/checkpoint")
    return read_current_state(spark, f"{out}/table")


# --- flagship: on-time window totals, incrementally ------------------------------------------

PARTIALS = "id int, window_start timestamp, total bigint, batch int"
HISTORY = "batch int, batch_max_ts timestamp"


def window_sum_stream(stream: DataFrame, state_dir: str, checkpoint_dir: str, size_us: int = 5 * MINUTE,
                      delay_us: int = 2 * MINUTE) -> None:
    """Keep per-batch partial window sums of on-time rows, exactly as a watermarked stream.

    The watermark history (highest event time per delivery batch) is stored with the
    partial sums, so a row is judged against the watermark of all earlier delivery
    batches even when they came in earlier micro-batches.  Copies of a row are dropped
    in whatever micro-batch they come.  Only partial sums are stored; the window totals
    are their sums.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            seen = rows.groupBy("batch").agg(F.max("ts").alias("batch_max_ts"))
            try:
                history = spark.read.schema(HISTORY + ", batch_id long").parquet(f"{state_dir}/history") \
                    .where(F.col("batch_id") != batch_id).drop("batch_id")
            except AnalysisException:
                history = spark.createDataFrame([], HISTORY)
            # one row per delivery batch: the highest event time of all earlier batches
            marks = history.unionByName(seen).groupBy("batch").agg(F.max("batch_max_ts").alias("m"))
            earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
            before = marks.select("batch", F.max("m").over(earlier).alias("_prev_max"))
            judged = rows.join(bounded_broadcast(before), on="batch", how="left")
            start = tumbling_start("ts", size_us)
            wm_before = from_micros(epoch_micros("_prev_max") - F.lit(delay_us))
            kept = judged.where(F.col("_prev_max").isNull() | (from_micros(epoch_micros(start) + F.lit(size_us)) > wm_before))
            partial = kept.groupBy("id", start.alias("window_start"), "batch").agg(F.sum("count").alias("total"))
            write_batch(partial, f"{state_dir}/partials", batch_id)
            write_batch(seen, f"{state_dir}/history", batch_id)
        finally:
            rows.unpersist()

    for_each_batch(stream.dropDuplicates(["seq"]), handle, checkpoint_dir)


def read_window_sums(spark: SparkSession, state_dir: str) -> DataFrame:
    partials = spark.read.schema(PARTIALS + ", batch_id long").parquet(f"{state_dir}/partials")
    return (partials.groupBy("id", "window_start").agg(F.sum("total").alias("total"))
            .select(format_ts("window_start").alias("window_start"), "id", "total"))


def event_window_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship as a stream: on-time five-minute totals kept as stored partial sums."""
    out = run_dir(spark, "event_window_sum")
    window_sum_stream(table_stream(spark, data_dir, "user_events"), f"{out}/state", f"{out}/checkpoint")
    return read_window_sums(spark, f"{out}/state")


# --- continuous event-time trigger, panes appended per micro-batch ---------------------------

CONTINUOUS_PARTIALS = ("id int, window_start timestamp, batch int, _s bigint, _n bigint, "
                       "_first struct<order: bigint, ts: timestamp>")
CONTINUOUS_HISTORY = "batch int, batch_max_ts timestamp, batch_min_ts timestamp"
PANES = "id int, window_start timestamp, fire_ts timestamp, total bigint"


def continuous_trigger_stream(stream: DataFrame, state_dir: str, panes_dir: str, checkpoint_dir: str,
                              size_us: int = 5 * MINUTE, interval_us: int = 2 * MINUTE,
                              delay_us: int = 2 * MINUTE, purging: bool = False) -> None:
    """Continuous-trigger panes of a watermarked stream, appended as they fire.

    Every micro-batch stores its partial sums and its watermark history, then appends the
    panes of the delivery batches that are complete.  The newest delivery batch may go on
    in the next micro-batch, so its panes wait until a later one has begun.  A pane belongs
    to the batch whose watermark reaches its fire point, or to the batch of the window's
    first row if that comes later.  Only windows the watermark had not closed before are
    read, by day.  When the available input is consumed the watermark becomes unbounded
    and the remaining panes are written, to be replaced if the stream goes on.
    """
    spark = stream.sparkSession
    from tidewater.operators.panes import continuous_partials, panes_from_partials
    from tidewater.operators.watermarks import batch_watermarks

    def history():
        return spark.read.schema(CONTINUOUS_HISTORY + ", batch_id long").parquet(f"{state_dir}/history")

    def open_panes(wm: DataFrame, begun: int | None) -> DataFrame:
        """Panes of the windows still open after the batches before ``begun``; ``due`` is the batch each belongs to."""
        parts = spark.read.schema(CONTINUOUS_PARTIALS + ", batch_id long, day date").parquet(f"{state_dir}/partials")
        closed = None if begun is None else wm.where(F.col("batch") < begun).agg(F.max("wm_after")).first()[0]
        if closed is not None:
            start = from_micros(epoch_micros(F.lit(closed)) - F.lit(size_us))
            parts = parts.where((F.col("day") >= F.to_date(start)) & (F.col("window_start") > start))
        fired = panes_from_partials(parts.drop("batch_id", "day"), wm, ["id"], "window_start", size_us, interval_us, purging)
        return fired.withColumn("due", F.when(F.col("fire_batch").isNotNull(), F.greatest("fire_batch", "first_batch")))

    def watermarks(seen: DataFrame) -> DataFrame:
        return batch_watermarks(seen.select("batch", F.explode(F.array("batch_max_ts", "batch_min_ts")).alias("ts")), delay_us)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            write_batch(rows.groupBy("batch").agg(F.max("ts").alias("batch_max_ts"), F.min("ts").alias("batch_min_ts")),
                        f"{state_dir}/history", batch_id)
            seen = history()
            wm = watermarks(seen)
            window_end = from_micros(epoch_micros("window_start") + F.lit(size_us))
            kept = rows.join(wm.select("batch", "wm_before"), on="batch").withColumn("window_start", tumbling_start("ts", size_us)) \
                .where(F.col("wm_before").isNull() | (window_end > F.col("wm_before")))
            continuous_partials(kept, ["id"], "window_start", "count").withColumn("day", F.to_date("window_start")) \
                .write.mode("overwrite").partitionBy("day").parquet(f"{state_dir}/partials/batch_id={batch_id}")
            begun, newest = seen.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("batch"))), F.max("batch")).first()
            due = F.col("due") < F.lit(newest)
            if begun is not None:
                due &= F.col("due") >= F.lit(begun)
            write_batch(open_panes(wm, begun).where(due).drop("fire_batch", "first_batch", "due"), panes_dir, batch_id)
        finally:
            rows.unpersist()

    for_each_batch(stream.dropDuplicates(["seq"]), handle, checkpoint_dir)
    seen = history()
    newest = seen.agg(F.max("batch")).first()[0]
    rest = open_panes(watermarks(seen), newest).where(F.col("due").isNull() | (F.col("due") >= F.lit(newest)))
    rest.drop("fire_batch", "first_batch", "due").write.mode("overwrite").parquet(f"{panes_dir}/end_of_input")


def read_panes(spark: SparkSession, panes_dir: str) -> DataFrame:
    return spark.read.schema(PANES).parquet(f"{panes_dir}/*")


def event_window_continuous_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The continuous-trigger demo as a stream: panes appended to a sink table as they fire."""
    out = run_dir(spark, "event_window_continuous")
    continuous_trigger_stream(table_stream(spark, data_dir, "user_events"), f"{out}/state", f"{out}/panes",
                              f"{out}/checkpoint")
    return read_panes(spark, f"{out}/panes")


# --- SQL statements of what the streaming jobs return (DuckDB dialect) ------------------------

SALARY_VIEW_SQL = """
WITH u AS (SELECT DISTINCT * FROM staff_log)
SELECT emp_id, name, sum(salary) AS salary_total FROM u GROUP BY ALL
"""

CURRENT_STATE_ROWS_SQL = """
WITH u AS (SELECT DISTINCT * FROM staff_log),
n AS (SELECT *, sum(sign) OVER (PARTITION BY work_place, emp_id, name, version) AS net,
             row_number() OVER (PARTITION BY work_place, emp_id, name, version, sign ORDER BY seq DESC) AS rk
      FROM u)
SELECT seq, emp_id, name, work_place, age, depart, salary, sign, version,
       make_timestamp(epoch_us(insert_ts)) AS insert_ts
FROM n WHERE sign = sign(net) AND rk <= abs(net)
"""


# --- accumulating panes with Spark's own windowed aggregation ----------------------------------

PANE_ROWS = "id int, window_start timestamp, events bigint, total bigint, pane bigint"


def accumulating_panes_stream(stream: DataFrame, panes_dir: str, checkpoint_dir: str, size: str = "1 hour",
                              delay: str = "3 days", every: str | None = None):
    """Running window totals re-emitted at every trigger that updates them.

    Spark keeps the partial sums in its state store and, in update mode, outputs only
    the windows a trigger changed; each trigger's output is stored as one pane per
    window, numbered by the trigger.  ``every`` sets a processing-time trigger (for
    periodic panes); without it the available input is processed and the job stops.
    Windows older than the watermark (highest event time minus ``delay``) are closed
    and their state dropped.
    """
    unique = stream.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["seq"])
    sums = (unique.groupBy("id", F.window("ts", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("events"), F.sum("count").alias("total")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        panes = batch.select("id", F.col("w.start").alias("window_start"), "events", "total",
                             F.lit(batch_id).cast("long").alias("pane"))
        write_batch(panes, panes_dir, batch_id)

    writer = (sums.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint_dir))
    query = writer.trigger(processingTime=every).start() if every else writer.trigger(availableNow=True).start()
    if not every:
        query.awaitTermination()
    return query
