"""The curve search finds the same neighbours as comparing every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import neighbours
from tidewater.llm.neighbours import embedding_neighbours, hilbert_keys, nearest_neighbours


def brute_force(rows, is_query, k):
    ok = {i: np.array(v, float) for i, v in rows if v is not None and i is not None and len(v) == 5 and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    out = []
    for q in filter(is_query, ok):
        near = sorted((float(np.sqrt(((ok[q] - v) ** 2).sum())), i) for i, v in ok.items() if i != q)[:k]
        out += [(q, r + 1, i, round(d, 9)) for r, (d, i) in enumerate(near)]
    return sorted(out)


def test_curve_visits_every_place_in_steps_of_one():
    grid = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("cell_rows", [30, 10_000])
def test_same_as_comparing_every_pair(spark, cell_rows):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(6, 5)) * 10
    rows = [(i, (centres[i % 6] + draw.normal(size=5)).round(1).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[3][1]) for i in range(25)]  # ties
    rows += [(2000, None), (2010, [0.0] * 5), (2020, [1.0, None, 1.0, 1.0, 1.0]), (2030, [float("nan")] * 5), (2040, [float("inf")] * 5), (2050, [1.0]), (None, [1.0] * 5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted((r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in nearest_neighbours(df, F.col("vec_id") % 10 == 0, 7, cell_rows).collect())
    assert got == brute_force(rows, lambda i: i % 10 == 0, 7)


@pytest.mark.parametrize("odd", ["equal", "far"])
def test_no_cell_holds_many_rows(spark, monkeypatch, odd):
    """Neither many equal vectors nor one far from all others put most rows into one cell."""
    draw, held, meet = np.random.default_rng(2), [], neighbours.meet
    rows = [(i, draw.normal(size=5).round(3).tolist()) for i in range(900)]
    if odd == "equal":
        rows[300:700] = [(i, rows[300][1]) for i in range(300, 700)]
    else:
        rows[5] = (5, [1e5] * 5)

    def watched(cells, queries, k):
        held.append(cells.groupBy("cell").count().agg(F.max("count")).first()[0])
        return meet(cells, queries, k)

    monkeypatch.setattr(neighbours, "meet", watched)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted((r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in nearest_neighbours(df, F.col("vec_id") % 50 == 0, 7, 50).collect())
    assert got == brute_force(rows, lambda i: i % 50 == 0, 7)
    assert max(held) <= 100


def test_few_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert [tuple(r)[:3] for r in nearest_neighbours(spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], schema), F.col("vec_id") == 0).collect()] == [(0, 1, 1)]
    assert nearest_neighbours(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0


def test_embeddings(spark, data_root):
    n = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").where("vec_id % 100 = 0").count()
    assert embedding_neighbours(spark, f"{data_root}/sf0.001").count() == 10 * n
