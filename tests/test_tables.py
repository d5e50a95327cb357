"""Clustered tables and file tables: keys, raw reads, compaction, partition-only rewrites."""

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tidewater.operators import merges
from tidewater.sources.files import register_files, staff_file_table
from tidewater.sources.layouts import ClusteredTable, check_primary_key

ROWS = "seq long, emp_id int, name string, work_place string, salary int"
DATA = [(1, 1, "tom", "上海", 10), (2, 1, "tom", "上海", 20), (3, 2, "bob", "北京", 30), (4, 2, "bob", " 北京", 40),
        (5, 3, "amy", "杭州", 50)]


def test_primary_key_must_prefix_sort_key():
    check_primary_key(["emp_id", "name"], ["emp_id"])
    with pytest.raises(ValueError):
        check_primary_key(["emp_id", "name"], ["name"])


def _table(spark):
    location = tempfile.mkdtemp(prefix="table-")
    name = f"t_{uuid.uuid4().hex[:10]}"
    return ClusteredTable(spark, name, location, ["work_place"], ["emp_id", "name"], ["emp_id"]) \
        .create(spark.createDataFrame(DATA, ROWS))


def _files(table):
    return {r[0] for r in table.read().select(F.input_file_name()).distinct().collect()}


def test_raw_reads_then_compaction(spark):
    table = _table(spark)
    table.append(spark.createDataFrame([(6, 1, "tom", "上海", 60)], ROWS))
    assert table.read().count() == 6

    def keep_last(df):
        return merges.replace_latest(df, ["work_place", "emp_id", "name"])

    table.compact(keep_last)
    once = sorted(table.read().collect())
    assert [(r["seq"], r["salary"]) for r in once if r["name"] == "tom"] == [(6, 60)]
    assert len(once) == 4
    table.compact(keep_last)
    assert sorted(table.read().collect()) == once


def test_partition_rewrite_leaves_other_files(spark):
    table = _table(spark)
    before = {f for f in _files(table) if "%E5%8C%97%E4%BA%AC" not in f and "北京" not in f}
    table.delete_where(F.col("work_place") == "北京")
    after = _files(table)
    assert before <= after
    assert table.read().where("work_place = '北京'").count() == 0
    assert table.read().where("work_place = ' 北京'").count() == 1


def test_files_added_outside_appear_on_next_read(spark):
    root = tempfile.mkdtemp(prefix="files-")
    # made-up export lines for this test
    first = spark.createDataFrame([("a.csv", "emp_id,name,work_place,age,depart,salary\n1,tom,上海,25,技术部,1.00")],
                                  "file_name string, value string")
    first.write.partitionBy("file_name").text(f"{root}/files")
    name = f"t_{uuid.uuid4().hex[:10]}"
    register_files(spark, name, f"{root}/files")
    assert staff_file_table(spark, name, f"{root}/q1").count() == 1
    more = spark.createDataFrame([("b.csv", "2,bob,北京,30,人事部,2.00")], "file_name string, value string")
    more.write.mode("append").partitionBy("file_name").text(f"{root}/files")
    assert staff_file_table(spark, name, f"{root}/q2").count() == 2


def test_memory_table_view_and_discard(spark):
    from tidewater.sources.sinks import discard, logical_view, memory_table

    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    name = f"m_{uuid.uuid4().hex[:8]}"
    memory_table(df, name)
    assert spark.table(name).count() == 2
    view = f"v_{uuid.uuid4().hex[:8]}"
    logical_view(spark.table(name).where("k > 1"), view)
    assert [r["v"] for r in spark.table(view).collect()] == ["b"]
    discard(spark.table(view))


def test_empty_partition_keys_stay_as_they_are(spark, tmp_path):
    places = ["", "~", "~~", " ", "a~", None, "上海"]
    data = [(i, i % 3, "tom", place, 10 * i) for i, place in enumerate(places * 2)]
    table = ClusteredTable(spark, f"t_{uuid.uuid4().hex[:10]}", str(tmp_path), ["work_place"], ["emp_id", "name"]).create(spark.createDataFrame(data[:7], ROWS))
    table.append(spark.createDataFrame(data[7:], ROWS))

    def held():
        return sorted(map(tuple, table.read().collect()))

    assert held() == data
    table.compact(lambda df: df)
    assert held() == data
    table.update_where(F.col("work_place") == "", {"salary": F.lit(-1)})
    data = [(*r[:4], -1) if r[3] == "" else r for r in data]
    assert held() == data
    table.delete_where(F.col("seq") == 0)
    table.expire(F.col("seq") == 1, str(tmp_path / "cold"))
    assert held() == data[2:]
    plan = table.read().where("work_place = ''")._jdf.queryExecution().toString()
    assert "PartitionFilters: []" not in plan and plan.count("PartitionFilters") > 0


def test_panes_that_fire_late_are_never_empty(spark):
    """The watermark passes 10:02 and 10:04 before the window's only row comes."""
    from tests.helpers import at
    from tidewater.plans.events import continuous_trigger

    rows = [(1, 1, at("2024-03-01", "10:06:30"), 1, 1), (2, 2, at("2024-03-01", "10:01"), 5, 2), (3, 1, at("2024-03-01", "10:20"), 1, 3)]
    df = spark.createDataFrame(rows, "seq long, id int, ts timestamp, count int, batch int")
    got = continuous_trigger(df, purging=False).where("id = 2").selectExpr("minute(fire_ts) m", "total").collect()
    assert sorted(map(tuple, got)) == [(2, 5), (4, 5), (5, 5)]
