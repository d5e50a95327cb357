"""Streaming jobs over inputs split into many micro-batches, stopped and resumed midway."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.helpers import rows
from tidewater.plans import events, staff
from tidewater.sources.tables import SCHEMAS, load
from tidewater.streaming import jobs


def _split_by_batch(spark, data_dir, table, folder, groups):
    """Write a table as one file per group of delivery batches, oldest first."""
    df = load(spark, data_dir, table)
    key = "batch" if "batch" in df.columns else "seq"
    bounds = df.agg(F.min(key), F.max(key)).first()
    step = (bounds[1] - bounds[0]) // groups + 1
    files = []
    for i in range(groups):
        lo, hi = bounds[0] + i * step, bounds[0] + (i + 1) * step
        path = f"{folder}/part{i:03d}"
        df.where((F.col(key) >= lo) & (F.col(key) < hi)).coalesce(1).write.parquet(path)
        files.append(path)
    for i, path in enumerate(files):
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + i, 1_000_000 + i))
    return files


def _stream(spark, folder, table):
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder)


def test_window_sum_stream_resumes_exactly(spark, data_root):
    data = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="stream-")
    source = f"{work}/source"
    os.makedirs(source)
    staged = tempfile.mkdtemp(prefix="staged-")
    files = _split_by_batch(spark, data, "user_events", staged, 6)
    for path in files[:3]:
        os.rename(path, f"{source}/{os.path.basename(path)}")
    jobs.window_sum_stream(_stream(spark, source, "user_events"), f"{work}/state", f"{work}/ck")
    for path in files[3:]:
        os.rename(path, f"{source}/{os.path.basename(path)}")
    jobs.window_sum_stream(_stream(spark, source, "user_events"), f"{work}/state", f"{work}/ck")
    got = jobs.read_window_sums(spark, f"{work}/state")
    want = events.event_window_sum(spark, data)
    assert rows(got, "window_start", "id", "total") == rows(want, "window_start", "id", "total")


def test_continuous_trigger_stream_matches_table_form(spark, data_root):
    data = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="stream-")
    files = _split_by_batch(spark, data, "user_events", f"{work}/source", 5)
    assert files
    jobs.continuous_trigger_stream(_stream(spark, f"{work}/source", "user_events"), f"{work}/state",
                                   f"{work}/panes", f"{work}/ck")
    got = jobs.read_panes(spark, f"{work}/panes")
    want = events.event_window_continuous(spark, data)
    assert rows(got, "id", "window_start", "fire_ts", "total") == rows(want, "id", "window_start", "fire_ts", "total")


def test_changelog_stream_replay_and_order(spark, data_root):
    data = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="stream-")
    _split_by_batch(spark, data, "staff_log", f"{work}/source", 4)
    jobs.merge_changelog(_stream(spark, f"{work}/source", "staff_log"), f"{work}/table", f"{work}/ck")
    version = jobs.latest_version(spark, f"{work}/table")
    got = jobs.read_current_state(spark, f"{work}/table")
    want = staff.live_states(spark, data)
    assert sorted(got.collect()) == sorted(want.collect())
    jobs.merge_changelog(_stream(spark, f"{work}/source", "staff_log"), f"{work}/table", f"{work}/ck")
    assert jobs.latest_version(spark, f"{work}/table") == version


def test_salary_view_over_many_batches(spark, data_root):
    data = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="stream-")
    _split_by_batch(spark, data, "staff_log", f"{work}/source", 4)
    jobs.maintain_salary_view(_stream(spark, f"{work}/source", "staff_log"), f"{work}/states", f"{work}/ck")
    got = jobs.read_salary_view(spark, f"{work}/states")
    want = staff.staff_aggregating_merge(spark, data).selectExpr("emp_id", "name", "salary_sum AS salary_total")
    assert sorted(got.collect()) == sorted(want.collect())


def test_topic_ingest_fails_a_batch_with_too_many_rejects(spark, data_root):
    import pytest

    work = tempfile.mkdtemp(prefix="stream-")
    stream = spark.readStream.schema(SCHEMAS["topic_messages"]) \
        .option("pathGlobFilter", "topic_messages.parquet").parquet(f"{data_root}/sf0.001")
    with pytest.raises(Exception):
        jobs.ingest_topic(stream, f"{work}/table", f"{work}/ck", max_broken=0)
    assert not os.path.exists(f"{work}/table")


def test_count_windows_stream_matches_table_form(spark, data_root):
    from tidewater.streaming.runner import append_to_table
    from tidewater.streaming.stateful import OUTPUT, count_windows_stream

    data = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="stream-")
    _split_by_batch(spark, data, "user_events", f"{work}/source", 5)
    stream = count_windows_stream(_stream(spark, f"{work}/source", "user_events"), 20)
    append_to_table(stream, f"{work}/table", f"{work}/ck")
    got = spark.read.schema(OUTPUT).parquet(f"{work}/table")
    want = events.count_windows(events.unique_events(spark, data), ["id"], 20)
    cols = ["id", "group_index", "first_seq", "last_seq", "total"]
    assert rows(got, *cols) == rows(want, *cols)


def test_accumulating_panes_stream_ends_at_window_totals(spark, data_root):
    data = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="stream-")
    _split_by_batch(spark, data, "user_events", f"{work}/source", 4)
    jobs.accumulating_panes_stream(_stream(spark, f"{work}/source", "user_events"), f"{work}/panes", f"{work}/ck")
    panes = spark.read.schema(jobs.PANE_ROWS + ", batch_id long").parquet(f"{work}/panes")
    last = panes.groupBy("id", "window_start").agg(F.max_by(F.struct("events", "total"), "pane").alias("p")) \
        .select("id", "window_start", "p.events", "p.total")
    direct = events.unique_events(spark, data).groupBy("id", F.window("ts", "1 hour").start.alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("events"), F.sum("count").alias("total"))
    assert rows(last, "id", "window_start", "events", "total") == rows(direct, "id", "window_start", "events", "total")
    assert panes.select("pane").distinct().count() > 1


def test_continuous_trigger_stream_resumes_without_lost_or_repeated_panes(spark, data_root):
    data = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="stream-")
    source = f"{work}/source"
    os.makedirs(source)
    files = _split_by_batch(spark, data, "user_events", tempfile.mkdtemp(prefix="staged-"), 6)
    for path in files[:2]:
        os.rename(path, f"{source}/{os.path.basename(path)}")
    run = (f"{work}/state", f"{work}/panes", f"{work}/ck")
    jobs.continuous_trigger_stream(_stream(spark, source, "user_events"), *run)
    for path in files[2:]:
        os.rename(path, f"{source}/{os.path.basename(path)}")
    jobs.continuous_trigger_stream(_stream(spark, source, "user_events"), *run)
    got = jobs.read_panes(spark, f"{work}/panes")
    want = events.event_window_continuous(spark, data)
    cols = ["id", "window_start", "fire_ts", "total"]
    assert rows(got, *cols) == rows(want, *cols)


def test_join_stream_rerun_on_its_checkpoint_adds_nothing(spark, data_root):
    from tidewater.streaming.runner import append_to_table, table_stream

    data = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="stream-")

    def run():
        joined = jobs.window_join_stream(table_stream(spark, data, "order_logs"), table_stream(spark, data, "item_logs"))
        append_to_table(joined, f"{work}/table", f"{work}/ck")
        return sorted(spark.read.parquet(f"{work}/table").collect())

    first = run()
    assert first and run() == first


def test_retracting_sessions_stream_matches_table_form(spark, data_root):
    from tidewater.streaming.runner import append_to_table
    from tidewater.streaming.stateful import retracting_sessions_stream

    data = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="stream-")
    _split_by_batch(spark, data, "user_events", f"{work}/source", 5)
    stream = retracting_sessions_stream(_stream(spark, f"{work}/source", "user_events"), 30 * 60_000_000)
    append_to_table(stream, f"{work}/table", f"{work}/ck")
    got = spark.read.parquet(f"{work}/table")
    want = events.event_session_retracting(spark, data)
    cols = ["id", "batch", "session_start", "session_end", "total", "sign"]
    assert rows(got, *cols) == rows(want, *cols)


def test_delta_trigger_stream_matches_table_form(spark, data_root):
    from tidewater.plans import vehicles
    from tidewater.streaming.runner import append_to_table
    from tidewater.streaming.stateful import delta_trigger_stream

    data = f"{data_root}/sf0.01"
    work = tempfile.mkdtemp(prefix="stream-")
    _split_by_batch(spark, data, "vehicle_reports", f"{work}/source", 4)
    append_to_table(delta_trigger_stream(_stream(spark, f"{work}/source", "vehicle_reports")),
                    f"{work}/table", f"{work}/ck")
    got = spark.read.parquet(f"{work}/table")
    want = vehicles.vehicle_delta_trigger(spark, data)
    cols = ["car_id", "fire_seq", "fire_ts", "distance", "max_speed"]
    assert rows(got, *cols) == rows(want, *cols)


def _in_files(frame, folder, parts):
    """Store rows in ``parts`` files, oldest first; ``frame`` says in ``part`` which file a row goes to."""
    for i in range(parts):
        path = f"{folder}/part{i:03d}"
        frame.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + i, 1_000_000 + i))


def _with_late_copies(df, key, parts):
    """Spread rows over files regardless of their age, and repeat every seventh row in the last file."""
    spread = df.withColumn("part", F.pmod(F.hash(key), F.lit(parts - 1)))
    return spread.unionByName(spread.where(F.pmod(key, F.lit(7)) == 0).withColumn("part", F.lit(parts - 1)))


def test_old_rows_and_late_copies_count_once(spark, data_root, tmp_path):
    from tidewater.plans import messages

    data = f"{data_root}/sf0.001"
    _in_files(_with_late_copies(load(spark, data, "staff_log"), "seq", 4), f"{tmp_path}/staff", 4)
    _in_files(_with_late_copies(load(spark, data, "topic_messages"), "msg_offset", 4), f"{tmp_path}/topic", 4)
    for _ in range(2):  # the second run finds nothing new
        jobs.maintain_salary_view(_stream(spark, f"{tmp_path}/staff", "staff_log"), f"{tmp_path}/states", f"{tmp_path}/ck1")
        jobs.merge_changelog(_stream(spark, f"{tmp_path}/staff", "staff_log"), f"{tmp_path}/table", f"{tmp_path}/ck2", buckets=4)
        jobs.ingest_topic(_stream(spark, f"{tmp_path}/topic", "topic_messages"), f"{tmp_path}/rows", f"{tmp_path}/ck3", 1_000_000)
    view = jobs.read_salary_view(spark, f"{tmp_path}/states")
    want = staff.staff_aggregating_merge(spark, data).selectExpr("emp_id", "name", "salary_sum AS salary_total")
    assert sorted(view.collect()) == sorted(want.collect())
    assert sorted(jobs.read_current_state(spark, f"{tmp_path}/table").collect()) == sorted(staff.live_states(spark, data).collect())
    cols = ["topic", "kpartition", "msg_offset", "line_index"]
    once = jobs.topic_to_table(spark, data)
    assert rows(spark.read.parquet(f"{tmp_path}/rows"), *cols) == rows(once, *cols)


def test_changelog_keeps_the_latest_state_in_any_order(spark, tmp_path):
    """A state and a cancel arrive first, then an older state, then a copy of the cancelled row."""
    from tests.helpers import at

    def row(part, seq, sign):
        return (seq, 1, "Ann", "", 30, "sales", None, sign, 1, at("2024-03-01", "10:00"), part)

    log = [row(0, 10, 1), row(0, 5, -1), row(1, 1, 1), row(2, 1, 1), row(2, 5, -1)]
    _in_files(spark.createDataFrame(log, SCHEMAS["staff_log"] + ", part int"), f"{tmp_path}/log", 3)
    jobs.merge_changelog(_stream(spark, f"{tmp_path}/log", "staff_log"), f"{tmp_path}/table", f"{tmp_path}/ck")
    assert rows(jobs.read_current_state(spark, f"{tmp_path}/table"), "seq", "work_place") == [(10, "")]


def test_event_streams_match_tables_when_batches_are_split_and_copied(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    df = load(spark, data, "user_events")
    low, high = df.agg(F.min("seq"), F.max("seq")).first()
    # Cut by arrival order, in the middle of delivery batches; copies of old rows come with the last file.
    cut = df.withColumn("part", ((F.col("seq") - low) * 4 / (high - low + 1)).cast("int"))
    copies = cut.where("seq % 7 = 0").withColumn("part", F.lit(3))
    _in_files(cut.unionByName(copies), f"{tmp_path}/events", 4)
    jobs.window_sum_stream(_stream(spark, f"{tmp_path}/events", "user_events"), f"{tmp_path}/sums", f"{tmp_path}/ck1")
    cols = ["window_start", "id", "total"]
    assert rows(jobs.read_window_sums(spark, f"{tmp_path}/sums"), *cols) == rows(events.event_window_sum(spark, data), *cols)
    jobs.continuous_trigger_stream(_stream(spark, f"{tmp_path}/events", "user_events"), f"{tmp_path}/state", f"{tmp_path}/panes", f"{tmp_path}/ck2")
    got, want = jobs.read_panes(spark, f"{tmp_path}/panes"), events.event_window_continuous(spark, data)

    def panes(df):
        return sorted((r.id, r.window_start, r.fire_ts, r.total is None, r.total or 0) for r in df.collect())

    assert panes(got) == panes(want)
