"""Recorded and derived results of the demo programs, rebuilt as small tables."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, naive, rows
from tidewater.functions.scalars import format_ts, parse_ts
from tidewater.operators import merges
from tidewater.operators.sessions import net_sessions, retracting_sessions
from tidewater.plans import events, orders, sensors, vehicles

DAY = "2020-12-15"
USER_EVENTS = "seq long, id int, ts timestamp, count int, arrival_ts timestamp, batch int"


def user_events(spark, one_batch=True):
    data = [(1, "12:00", 1), (2, "12:04", 2), (3, "12:03", 3), (4, "12:08", 4), (5, "12:10", 5)]
    return spark.createDataFrame(
        [(s, 1, at(DAY, t), c, at(DAY, t), 0 if one_batch else s) for s, t, c in data], USER_EVENTS)


def test_flagship_window_sums(spark):
    out = events.window_sum_on_time(user_events(spark))
    assert rows(out, "window_start", "id", "total") == [
        ("2020-12-15 12:00", 1, 6), ("2020-12-15 12:05", 1, 4), ("2020-12-15 12:10", 1, 5)]


def test_continuous_trigger_one_batch(spark):
    out = events.continuous_trigger(user_events(spark), purging=False)
    got = rows(out, "window_start", "fire_ts", "total")
    assert [g[2] for g in got] == [6, 6, 6, 4, 5, 5, 5]


def test_continuous_trigger_one_row_per_batch(spark):
    out = events.continuous_trigger(user_events(spark, one_batch=False), purging=False)
    got = rows(out, "window_start", "fire_ts", "total")
    assert [g[2] for g in got] == [3, 6, 6, 4, 5, 5, 5]


def test_continuous_trigger_purging(spark):
    out = events.continuous_trigger(user_events(spark), purging=True)
    assert [g[2] for g in rows(out, "window_start", "fire_ts", "total")] == [6, 4, 5]


def test_count_windows(spark):
    df = user_events(spark)
    tumbling = events.count_windows(df, ["id"], 2)
    assert [r[1] for r in rows(tumbling, "group_index", "total")] == [3, 7]
    sliding = events.sliding_count_windows(df, size=3, every=2)
    assert [r[1] for r in rows(sliding, "row_number", "total")] == [3, 9]


def test_parse_and_format_round_trip(spark):
    df = spark.createDataFrame([("2020-12-02 11:10",)], "s string")
    ms = df.select(parse_ts("s").alias("ms")).first()["ms"]
    assert ms == 1606907400000
    back = df.select(format_ts(F.timestamp_millis(parse_ts("s"))).alias("t")).first()["t"]
    assert back == "2020-12-02 11:10"


def test_format_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = spark.createDataFrame([(at("2024-03-01", "12:00"),)], "ts timestamp")
        assert df.select(format_ts("ts").alias("t")).first()["t"] == "2024-03-01 12:00"
        assert df.select(parse_ts(F.lit("2024-03-01 12:00")).alias("m")).first()["m"] == 1709294400000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


ORDER_DAY = "2020-04-29"
AMOUNTS = [(1, 22.1, "13:01"), (2, 22.2, "13:03"), (4, 22.3, "13:04"), (4, 22.4, "13:05"), (5, 22.5, "13:07"),
           (6, 22.6, "13:09")]
ITEMS = [(1, 121, "13:01"), (2, 122, "13:03"), (3, 123, "13:04"), (4, 124, "13:05"), (5, 125, "13:07"),
         (7, 126, "13:09")]
INNER = [(1, 22.1, 121), (2, 22.2, 122), (4, 22.4, 124), (5, 22.5, 125)]


@pytest.fixture
def order_sides(spark):
    left = spark.createDataFrame([(o, a, at(ORDER_DAY, t), i) for i, (o, a, t) in enumerate(AMOUNTS)],
                                 "order_id long, amount double, ts timestamp, seq long")
    right = spark.createDataFrame([(o, it, at(ORDER_DAY, t), i) for i, (o, it, t) in enumerate(ITEMS)],
                                  "order_id long, item_id long, ts timestamp, seq long")
    return left, right


def _triples(df):
    return rows(df, "order_id", "amount", "item_id")


def test_window_joins(order_sides):
    from tidewater.operators.joins import interval_join, window_join

    left, right = order_sides
    five = 5 * 60_000_000
    assert _triples(orders._pairs(window_join(left, right, "order_id", five))) == INNER
    assert _triples(orders._pairs(window_join(left, right, "order_id", five, "left"), left_default=True)) == \
        sorted(INNER + [(4, 22.3, 0), (6, 22.6, 0)])
    assert _triples(orders._pairs(window_join(left, right, "order_id", five, "right"), right_default=True)) == \
        sorted(INNER + [(3, 0.0, 123), (7, 0.0, 126)])
    interval = orders._pairs(interval_join(left, right, "order_id", -2 * 60_000_000, 60_000_000))
    assert _triples(interval) == sorted(INNER + [(4, 22.3, 124)])
    interval_left = orders._pairs(interval_join(left, right, "order_id", -2 * 60_000_000, 60_000_000, "left"),
                                  left_default=True)
    assert _triples(interval_left) == sorted(INNER + [(4, 22.3, 124), (6, 22.6, 0)])


STAFF = "seq long, emp_id int, name string, work_place string, age short, depart string, salary decimal(9,2)"
BASE = [(1, 1, "tom", "上海", 25, "技术部", Decimal("20000.00")), (2, 2, "jack", "上海", 26, "人事部", Decimal("10000.00")),
        (3, 3, "bob", "北京", 33, "财务部", Decimal("50000.00")), (4, 4, "tony", "杭州", 28, "销售事部", Decimal("50000.00"))]


def test_replace_latest(spark):
    df = spark.createDataFrame(BASE + [(5, 1, "tom", "上海", 25, "技术部", Decimal("50000.00"))], STAFF)
    merged = merges.replace_latest(df, ["work_place", "emp_id"])
    assert merged.count() == 4
    assert merged.where("name = 'tom'").first()["salary"] == Decimal("50000.00")


def test_replace_keeps_partitions_apart(spark):
    more = [(5, 1, "tom", "上海", 25, "技术部", Decimal("50000.00")), (6, 1, "sam", "上海", 25, "技术部", Decimal("20000.00")),
            (7, 1, "tom", "北京", 26, "技术部", Decimal("10000.00"))]
    merged = merges.replace_latest(spark.createDataFrame(BASE + more, STAFF), ["work_place", "emp_id", "name"])
    assert merged.count() == 6
    assert rows(merged.where("name = 'tom'"), "work_place", "salary") == [
        ("上海", Decimal("50000.00")), ("北京", Decimal("10000.00"))]


def test_summing_merge(spark):
    more = [(5, 1, "tom", "上海", 25, "信息部", Decimal("10000.00")), (6, 1, "tom", "北京", 26, "人事部", Decimal("10000.00"))]
    merged = merges.summing_merge(spark.createDataFrame(BASE + more, STAFF), ["work_place", "emp_id", "name"],
                                  ["salary"])
    assert merged.count() == 5
    assert rows(merged.where("name = 'tom'"), "work_place", "age", "depart", "salary") == [
        ("上海", 25, "技术部", Decimal("30000.00")), ("北京", 26, "人事部", Decimal("10000.00"))]


def test_states_and_merge(spark):
    df = spark.createDataFrame([(1, "tom", Decimal("10000.00")), (1, "tom", Decimal("20000.00"))],
                               "emp_id int, name string, salary decimal(9,2)")
    states = merges.aggregate_states(df.withColumn("part", F.monotonically_increasing_id()),
                                     ["emp_id", "name", "part"], "salary")
    folded = merges.fold_states(states, ["emp_id", "name"], "salary")
    assert rows(folded, "emp_id", "name", "salary_sum") == [(1, "tom", Decimal("30000.00"))]


CHANGES = STAFF + ", sign byte, version byte"


def _changes(spark, signs):
    return spark.createDataFrame(
        [(i, 1, "tom", "上海", 25, "技术部", Decimal(s), sign, v) for i, (s, sign, v) in enumerate(signs)], CHANGES)


def test_collapse_recorded_cases(spark):
    keys = ["work_place", "emp_id", "name"]
    out = merges.collapse(_changes(spark, [("20000", 1, 1), ("20000", -1, 1), ("30000", 1, 1)]), keys)
    assert rows(out, "salary", "sign") == [(Decimal("30000.00"), 1)]
    out = merges.collapse(_changes(spark, [("20000", -1, 1), ("20000", 1, 1)]), keys)
    assert out.count() == 2


def test_versioned_collapse_and_signed_sum(spark):
    keys = ["work_place", "emp_id", "name"]
    df = _changes(spark, [("20000", -1, 1), ("20000", 1, 1), ("30000", 1, 2)])
    assert rows(merges.versioned_collapse(df, keys), "salary", "sign", "version") == [(Decimal("30000.00"), 1, 2)]
    totals = merges.signed_sum(df, ["emp_id", "name"], "salary")
    assert [r["salary_net"] for r in totals.collect()] == [Decimal("30000.00")]
    cancelled = merges.signed_sum(_changes(spark, [("20000", -1, 1), ("20000", 1, 1)]), ["emp_id", "name"], "salary")
    assert cancelled.count() == 0


def test_retracting_sessions_recorded_sequence(spark):
    data = [(1, "12:00:30", 5), (1, "12:02:10", 7), (2, "12:03:40", 3), (2, "12:04:00", 4), (2, "12:04:20", 3),
            (3, "12:03:00", 8), (4, "12:01:20", 9), (5, "12:06:40", 3), (6, "12:07:20", 8), (6, "12:07:40", 1)]
    df = spark.createDataFrame([(b, "k", at("2024-01-01", t), v) for b, t, v in data],
                               "batch int, key string, ts timestamp, value int")
    out = retracting_sessions(df, ["key"], "ts", "value", 60_000_000)
    emitted = {}
    for r in out.collect():
        emitted.setdefault(r["batch"], []).append(r["sign"] * r["total"])
    assert {b: sorted(v) for b, v in emitted.items()} == {
        1: [5, 7], 2: [10], 3: [-10, -7, 25], 4: [-25, -5, 39], 5: [3], 6: [-3, 12]}
    assert sorted(r["total"] for r in net_sessions(out, ["key"]).collect()) == [12, 39]


def test_sensor_windows(spark):
    df = spark.createDataFrame([("a", at("2024-01-01", f"10:00:{s:02d}"), t, i) for i, (s, t) in
                                enumerate([(0, 20.0), (4, 26.0), (5, 17.0), (15, 30.0)])],
                               "sensor_id string, ts timestamp, temperature double, seq long")
    fifteen = 15_000_000
    mins = sensors._by_window(df, fifteen).agg(F.min("temperature").alias("v"))
    assert [r[1] for r in rows(mins, "window_start", "v")] == [17.0, 30.0]
    avgs = sensors._by_window(df, fifteen).agg(F.avg("temperature").alias("v"))
    assert [r[1] for r in rows(avgs, "window_start", "v")] == [21.0, 30.0]


def test_vehicle_delta_trigger(spark):
    reports = [(0, 50), (6000, 80), (10000, 60), (12000, 70), (21000, 90), (23000, 65)]
    df = spark.createDataFrame([(i, 7, at("2024-01-01", f"10:{i:02d}"), float(d), s) for i, (d, s) in enumerate(reports)],
                               "seq long, car_id int, ts timestamp, distance double, speed int")
    out = vehicles.delta_trigger(df)
    assert rows(out, "distance", "max_speed") == [(12000.0, 80), (23000.0, 90)]
    assert naive(at("2024-01-01", "10:03")) in [r["fire_ts"] for r in out.collect()]
