"""Rising runs and session alerts agree with plain loops, whatever the buckets and batches."""

import random

import pytest

from tests.helpers import at
from tidewater.operators.runs import rising_runs
from tidewater.operators.sessions import session_alerts


@pytest.mark.parametrize("bucket_us", [1_000_000, 7_000_000, 3_600_000_000])
def test_runs_over_many_buckets(spark, bucket_us):
    draw = random.Random(4)
    rows, value = [], 0
    for i in range(600):
        value += draw.choice([1, 1, 1, 1, 2, 0, -3])
        rows.append((draw.choice("ab") if i % 3 else "a", draw.randrange(200) if i % 5 else i // 2, i, float(value % 40)))
    want = []
    for key in "ab":
        run = []
        for _, t, i, v in sorted(r for r in rows if r[0] == key):
            if run and v <= run[-1][1]:
                want.append((key, run[0][0], run[-1][0], len(run)))
                run = []
            run.append((i, v))
        want.append((key, run[0][0], run[-1][0], len(run)))
    df = spark.createDataFrame([(k, t, i, v) for k, t, i, v in rows], "k string, t long, i long, v double").selectExpr("k", "timestamp_seconds(t) ts", "i", "v")
    got = rising_runs(df, "k", "ts", "i", "v", bucket_us).collect()
    assert sorted((r.k, r.first.order, r.last.order, r.readings) for r in got) == sorted(want)


def plain_alerts(rows, gap, least):
    """After every batch, form all sessions anew and look for alerts inside them."""
    out, alerted = [], []
    for b in sorted({r[2] for r in rows}):
        for key in sorted({r[0] for r in rows}):
            sessions = []
            for t in sorted(t for k, t, batch in rows if k == key and batch <= b):
                if sessions and t - sessions[-1][-1] <= gap:
                    sessions[-1].append(t)
                else:
                    sessions.append([t])
            for s in sessions:
                if len(s) >= least and not any(k == key and s[0] <= t <= s[-1] for k, t in alerted):
                    alerted.append((key, s[0]))
                    out.append((key, b, s[0], s[-1] + gap, len(s)))
    return sorted(out)


def test_sessions_alert_once_though_late_rows_merge_them(spark):
    draw, gap = random.Random(6), 30
    rows = [(draw.choice([1, 1, 2, 3]), draw.randrange(4000), draw.randrange(12)) for _ in range(700)]
    df = spark.createDataFrame(rows, "id int, t long, batch int").selectExpr("id", "timestamp_seconds(t) ts", "batch")
    got = session_alerts(df, "id", "ts", gap * 1_000_000, 10).selectExpr("id", "batch", "unix_seconds(session_start)", "unix_seconds(session_end)", "events")
    want = plain_alerts(rows, gap, 10)
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 20


def test_history_of_missing_versions_and_late_cancels(spark):
    from tidewater.plans.staff import validity_spans

    # made-up change log: (seq, version, sign, time); version 3 is missing, version 5 was only cancelled
    log = [(1, 1, 1, "10:00"), (2, 2, 1, "11:00"), (3, 1, -1, "12:00"), (4, 2, -1, "12:30"), (5, 4, 1, "13:00"), (6, 4, 1, "13:10"), (7, 4, -1, "14:00"), (8, 5, -1, "15:00")]

    def spans(rows):
        df = spark.createDataFrame([(s, 7, "tom", "a", 30, "b", g, v, at("2024-03-01", t)) for s, v, g, t in rows],
                                   "seq long, emp_id int, name string, work_place string, age int, depart string, sign int, version int, insert_ts timestamp").selectExpr("*", "1.00 salary")
        return [(r.version, r.a, r.b) for r in validity_spans(df).selectExpr("version", "date_format(valid_from, 'HH:mm') a", "date_format(valid_to, 'HH:mm') b").orderBy("version").collect()]

    assert spans(log) == [(1, "10:00", "11:00"), (2, "11:00", "13:00"), (4, "13:00", None)]
    assert spans([*log, (9, 4, -1, "16:00")])[-1] == (4, "13:00", "16:00")
