"""Declared schemas of the event and table inputs, and a loader that applies them.

Readers never infer a schema: every table is read with the schema below, so a
file with a drifting layout fails loudly instead of changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # user activity counts, the main event stream
    "user_events": "seq bigint, id int, ts timestamp, count int, arrival_ts timestamp, batch int",
    # order amounts (left side of the order joins) and order items (right side)
    "order_logs": "order_id bigint, amount double, ts timestamp, seq bigint",
    "item_logs": "order_id bigint, item_id bigint, ts timestamp, seq bigint",
    # inserts into the staff table, also read as a change log
    "staff_log": (
        "seq bigint, emp_id int, name string, work_place string, age smallint, depart string, "
        "salary decimal(9,2), sign tinyint, version tinyint, insert_ts timestamp"
    ),
    "sensor_readings": "sensor_id string, ts timestamp, temperature double, seq bigint",
    "vehicle_reports": "seq bigint, car_id int, ts timestamp, distance double, speed int",
    "topic_messages": (
        "topic string, kpartition int, msg_offset bigint, msg_key string, value string, "
        "broker_ts timestamp"
    ),
    "metric_points": "path string, ts timestamp, value double, version bigint",
    "staff_file_lines": "file_name string, line_no int, line string",
    "work_places": "work_place string, region_name string, shard int, opened date",
}

STAFF_COLUMNS = [
    "seq", "emp_id", "name", "work_place", "age", "depart", "salary", "sign", "version", "insert_ts",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
