"""Operators checked against brute-force models on small inputs the tests build."""

import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import at, rows
from tidewater.operators import merges
from tidewater.operators.ordering import running_totals
from tidewater.operators.sessions import net_sessions, retracting_sessions
from tidewater.operators.windows import session_aggregate
from tidewater.plans import events, vehicles
from tidewater.sources.messages import decode, decoded_rows

CHANGES = ("seq long, emp_id int, name string, work_place string, age short, depart string, "
           "salary decimal(9,2), sign byte, version byte")


def stack_collapse(signs):
    """Stack model: each -1 cancels the nearest earlier uncancelled +1."""
    alive, stack = [True] * len(signs), []
    for i, s in enumerate(signs):
        if s > 0:
            stack.append(i)
        elif stack:
            j = stack.pop()
            alive[i] = alive[j] = False
    return [i for i, a in enumerate(alive) if a]


def test_collapse_matches_stack_model(spark):
    cases = [seq for n in range(1, 7) for seq in itertools.product([1, -1], repeat=n)]
    data, expected = [], set()
    for key, signs in enumerate(cases):
        for i, s in enumerate(signs):
            data.append((key * 100 + i, key, "n", "p", 1, "d", Decimal("1.00"), s, 1))
        expected |= {key * 100 + i for i in stack_collapse(signs)}
    df = spark.createDataFrame(data, CHANGES)
    got = {r["seq"] for r in merges.collapse(df, ["work_place", "emp_id", "name"]).collect()}
    assert got == expected


def test_versioned_collapse_ignores_order(spark):
    rng = random.Random(7)
    data = []
    for key in range(40):
        for i in range(rng.randint(1, 6)):
            data.append((key * 10 + i, key, "n", "p", 1, "d", Decimal("1.00"), rng.choice([1, -1]), rng.randint(1, 2)))
    df = spark.createDataFrame(data, CHANGES)
    keys = ["work_place", "emp_id", "name"]
    once = {r["seq"] for r in merges.versioned_collapse(df, keys).collect()}
    for key in range(40):
        mine = [d for d in data if d[1] == key]
        for version in (1, 2):
            group = [d for d in mine if d[8] == version]
            net = sum(d[7] for d in group)
            sign = 1 if net > 0 else -1
            keep = sorted((d[0] for d in group if d[7] == sign), reverse=True)[: abs(net)]
            assert {s for s in once if s in {d[0] for d in group}} == set(keep)


def test_running_totals_split_into_buckets(spark):
    rng = random.Random(3)
    data = [(i * 7 + rng.randint(0, 3) * 0, rng.choice([1, 1, 1, 2, 3]), rng.choice([None, 1, 2, 5]))
            for i in range(400)]
    df = spark.createDataFrame(data, "seq long, id int, count int")
    out = running_totals(df, ["id"], "seq", sums=["count"], rows_per_bucket=17)
    got = {r["seq"]: (r["row_number"], r["running_count"], r["seen_count"]) for r in out.collect()}
    for key in (1, 2, 3):
        mine = sorted(d for d in data if d[1] == key)
        total, seen = 0, 0
        for n, (seq, _, c) in enumerate(mine, 1):
            if c is not None:
                total, seen = total + c, seen + 1
            assert got[seq] == (n, total if seen else None, seen)
    glob = running_totals(df, [], "seq", rows_per_bucket=13)
    assert sorted(r["row_number"] for r in glob.collect()) == list(range(1, 401))


def brute_sessions(times, gap):
    times = sorted(times)
    out, start, last = [], times[0], times[0]
    for t in times[1:]:
        if t - last > gap:
            out.append((start, last))
            start = t
        last = t
    out.append((start, last))
    return out


def test_sessions_across_buckets_match_brute_force(spark):
    rng = random.Random(11)
    base = at("2024-03-01", "00:00")
    gap = 30 * 60_000_000
    data = []
    for uid in range(5):
        t = 0
        for i in range(150):
            t += rng.choice([10, 60, 600, 1700, 1800, 1801, 7200]) * 1_000_000
            data.append((uid * 1000 + i, uid, t))
    df = spark.createDataFrame([(s, u, base.timestamp() * 1e6 + t) for s, u, t in data], "seq long, id int, us double") \
        .select("seq", "id", F.timestamp_micros(F.col("us").cast("long")).alias("ts"), F.lit(1).alias("count"))
    out = session_aggregate(df, ["id"], "ts", gap, "count", bucket_us=3_600_000_000)
    for uid in range(5):
        want = brute_sessions([t for _, u, t in data if u == uid], gap)
        got = sorted((r["session_start"], r["events"]) for r in out.where(F.col("id") == uid).collect())
        assert len(got) == len(want)
        assert [g[1] for g in got] == [sum(1 for _, u, t in data if u == uid and s <= t <= e) for s, e in want]


def test_retractions_sum_to_final_sessions(spark):
    rng = random.Random(5)
    base = at("2024-03-01", "00:00").timestamp()
    data = [(i, rng.randint(0, 3), rng.randint(0, 6), base + rng.randint(0, 20_000), rng.randint(0, 9)) for i in range(300)]
    df = spark.createDataFrame(data, "seq long, id int, batch int, t double, count int") \
        .withColumn("ts", F.timestamp_seconds("t"))
    stream = retracting_sessions(df, ["id"], "ts", "count", 1800 * 1_000_000)
    final = net_sessions(stream, ["id"])
    direct = session_aggregate(df, ["id"], "ts", 1800 * 1_000_000, "count")
    assert rows(final, "id", "session_start", "session_end", "total") == \
        rows(direct, "id", "session_start", "session_end", "total")


def test_discarding_panes_add_up(spark, data_root):
    ev = events.unique_events(spark, f"{data_root}/sf0.001")
    panes = events.event_panes_discarding(spark, f"{data_root}/sf0.001")
    totals = panes.groupBy("id").agg(F.sum("events").alias("n"))
    direct = ev.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    assert rows(totals, "id", "n") == rows(direct, "id", "n")


def test_quantiles_within_rank_error(spark, data_root):
    from tidewater.plans import sensors

    out = sensors.sensor_window_quantiles_approx(spark, f"{data_root}/sf0.01")
    values = (sensors.readings(spark, f"{data_root}/sf0.01").where("temperature IS NOT NULL")
              .withColumn("window_start", F.timestamp_micros(F.unix_micros("ts") - F.unix_micros("ts") % 3_600_000_000))
              .groupBy("sensor_id", "window_start").agg(F.sort_array(F.collect_list("temperature")).alias("v")))
    import math
    for r in out.join(values, ["sensor_id", "window_start"]).collect():
        v, n = r["v"], len(r["v"])
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)


def test_sample_keeps_whole_users_and_nests(spark, data_root):
    ev = events.unique_events(spark, f"{data_root}/sf0.01")
    small = {r["id"] for r in events.sample_by_key(ev, "id", 0.05).select("id").distinct().collect()}
    large = {r["id"] for r in events.sample_by_key(ev, "id", 0.1).select("id").distinct().collect()}
    assert small <= large
    kept = events.sample_by_key(ev, "id", 0.1)
    per_user = kept.groupBy("id").count().join(ev.groupBy("id").count().withColumnRenamed("count", "all"), "id")
    assert per_user.where("count != all").count() == 0


def brute_delta(reports, threshold=10_000):
    reports = sorted(reports)
    out, anchor, top = [], reports[0][1], None
    for i, (seq, dist, speed) in enumerate(reports):
        if speed is not None:
            top = speed if top is None else max(top, speed)
        if i > 0 and dist - anchor > threshold:
            out.append((seq, top))
            anchor, top = dist, None
    return out


def test_vehicle_delta_trigger_matches_brute_force(spark):
    rng = random.Random(2)
    data, d = [], 0.0
    for i in range(300):
        d += rng.choice([0, 500, 2500, 7000])
        data.append((i, 1 + i % 3, at("2024-03-01", "00:00"), d + rng.choice([0, -300]), rng.choice([None, 40, 90, 120])))
    df = spark.createDataFrame(data, "seq long, car_id int, ts timestamp, distance double, speed int")
    got = rows(vehicles.delta_trigger(df), "car_id", "fire_seq", "max_speed")
    want = sorted((car, s, top) for car in (1, 2, 3)
                  for s, top in brute_delta([(q, dist, sp) for q, c, _, dist, sp in data if c == car]))
    assert got == want


def test_message_decoding_rules(spark):
    # made-up payloads for this test, covering valid and broken shapes
    payloads = [
        ("ok", '{"id": 1, "name": "tom"}\n{"name":"a\\"b","id":18446744073709551615}\n'),
        ("too_big", '{"id": 18446744073709551616, "name": "x"}'),
        ("text_id", '{"id": "7", "name": "x"}'),
        ("extra", '{"id": 7, "name": "x", "age": 3}'),
        ("cut", '{"id": 7, "na'),
        ("misspelt", '{"id": 7, "nmae": "x"}'),
        ("empty", ""),
        ("fraction", '{"id": 7.0, "name": "x"}'),
    ]
    df = spark.createDataFrame([(k, v) for k, v in payloads], "k string, value string")
    broken = {r["k"]: r["broken"] for r in decode(df).collect()}
    assert broken == {"ok": False, "too_big": True, "text_id": True, "extra": True, "cut": True,
                      "misspelt": True, "empty": False, "fraction": True}
    decoded = decoded_rows(decode(df), ["k"]).collect()
    assert [(r["line_index"], str(r["id"]), r["name"]) for r in decoded] == [
        (0, "1", "tom"), (1, "18446744073709551615", 'a"b')]


def _spread(spark, df):
    """Number of tasks holding rows of ``df`` in its last stage."""
    return df.select(F.spark_partition_id().alias("p")).distinct().count()


def test_hot_key_numbering_is_spread_over_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        hot = spark.range(0, 40_000).select((F.col("id") * 10).alias("seq"), F.lit(1).alias("id"),
                                            F.lit(2).alias("count"))
        out = running_totals(hot, ["id"], "seq", sums=["count"], rows_per_bucket=1_000)
        assert _spread(spark, out) > 1
        top = out.agg(F.max("row_number"), F.max("running_count")).first()
        assert tuple(top) == (40_000, 80_000)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_hot_key_sessions_are_formed_per_bucket_first(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        base = int(at("2024-03-01", "00:00").timestamp())
        hot = spark.range(0, 20_000).select(F.col("id").alias("seq"), F.lit(1).alias("id"),
                                            F.timestamp_seconds(F.lit(base) + F.col("id") * 60).alias("ts"),
                                            F.lit(1).alias("count"))
        bucket = 6 * 3_600_000_000
        pieces = hot.groupBy("id", (F.unix_micros("ts") - F.unix_micros("ts") % bucket).alias("_bucket"),
                             F.session_window("ts", "1800 seconds")).count()
        assert _spread(spark, pieces) > 1
        out = session_aggregate(hot, ["id"], "ts", 30 * 60_000_000, "count", bucket_us=bucket)
        assert [(r["events"], r["total"]) for r in out.collect()] == [(20_000, 20_000)]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
