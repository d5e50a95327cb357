"""Inputs of unusual shape: tables stored as folders, very long texts, empty tables."""

from tidewater.plans.events import lateness_panes
from tidewater.sources.files import parse_staff_lines
from tidewater.sources.messages import decode
from tidewater.sources.tables import load
from tidewater.streaming.jobs import order_window_join_stream


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    whole, parts = f"{data_root}/sf0.001", str(tmp_path)
    for name in ("order_logs", "item_logs"):
        load(spark, whole, name).coalesce(1).write.parquet(f"{parts}/{name}.parquet")
    want = order_window_join_stream(spark, whole).collect()
    assert want and sorted(order_window_join_stream(spark, parts).collect()) == sorted(want)


def test_names_of_any_length(spark):
    names = ["x" * 20_000, "\\n" * 20_000]
    rows = [(f'{{"id": 1, "name": "{name}"}}',) for name in names]
    assert [r.broken for r in decode(spark.createDataFrame(rows, "value string")).collect()] == [False, False]


def test_quoted_fields_of_any_length(spark):
    name = "a,b" * 7000
    line = f'1,"{name}",city,30,sales,10.00'
    valid, _ = parse_staff_lines(spark.createDataFrame([("a.csv", 1, line)], "file_name string, line_no int, line string"))
    assert [r.name for r in valid.collect()] == [name]


def test_late_panes_of_no_events(spark, data_root):
    events = load(spark, f"{data_root}/sf0.001", "user_events").limit(0)
    assert lateness_panes(events, early=True).count() == 0
