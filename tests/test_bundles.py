"""Bundles found chunk by chunk are those of one walk over each key's rows."""

import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators.bundles import bundles


def one_walk(rows, most, span):
    out, last = [], {}
    for key, order, at, n in sorted(rows, key=lambda r: (r[0], r[1])):
        group = last.get(key)
        if group is None or len(group) == most or at >= group[0][1] + span:
            last[key] = group = []
            out.append((key, group))
        group.append((order, at, n))
    return sorted((key, g[0][0], g[-1][0], len(g), sum(n for _, _, n in g)) for key, g in out)


@pytest.mark.parametrize("most,chunk_rows,group", [(10, 2000, 1000), (10, 12, 3), (3, 7, 1000), (1, 5, 2)])
def test_same_as_one_walk(spark, monkeypatch, most, chunk_rows, group):
    monkeypatch.setattr("tidewater.operators.bundles.CHAINED_PLACES", group)
    draw, rows, clock = random.Random(most), [], 0
    for i in range(900):
        clock += draw.choice([0, 1, 1, 2, 30])
        # Key 1 holds a third of all rows; some rows come before their turn.
        rows.append((draw.choice([1, *range(1, 4), None]) if i % 3 else 1, i * 2, clock - draw.choice([0, 0, 5]), draw.randrange(9)))
    rows = [r for r in rows if r[0] is not None]
    df = spark.createDataFrame(rows, "k int, o long, at long, n int")

    def result(bundle, after):
        total = F.aggregate(bundle, F.lit(0), lambda a, r: a + r["n"])
        return [bundle[0]["o"].alias("first"), F.element_at(bundle, -1)["o"].alias("last"), F.size(bundle).alias("rows"), total.alias("total")]

    got = bundles(df, ["k"], "o", most, lambda first, row: row["at"] >= first["at"] + 20, result, chunk_rows).collect()
    assert sorted((r.k, r.first, r.last, r.rows, r.total) for r in got) == one_walk(rows, most, 20)
    own = sorted((r.start, r.rows) for r in got if r.k == 1)
    assert [start for start, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]


def test_a_key_is_spread_over_chunks(spark):
    """All rows belong to one key; no group that is gathered holds more than a chunk of them."""
    df = spark.range(5000).select(F.lit(1).alias("k"), F.col("id").alias("o"))
    got = bundles(df, ["k"], "o", 4, lambda first, row: F.lit(False), lambda b, after: [F.size(b).alias("n"), after.isNull().alias("full")], 100)
    assert got.groupBy("n", "full").count().collect() == [(4, True, 1250)]


def test_no_rows(spark):
    df = spark.createDataFrame([], "k int, o long")
    assert bundles(df, ["k"], "o", 4, lambda first, row: F.lit(False), lambda b, after: [F.size(b).alias("n")]).count() == 0
