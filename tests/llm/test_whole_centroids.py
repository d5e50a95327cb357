"""Clusters agree with a plain loop over exact whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from tidewater.llm.whole_centroids import cluster, embedding_clusters, nearest, restored, transform


def plain_clusters(rows, k=8, rounds=10):
    """The rules in Python numbers of any size: {vec_id: (cluster, distance)} and the centroids."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    near = lambda v: min((far(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    return {i: near(v)[::-1] for i, v in kept}, centroids


def test_transform_keeps_distances():
    draw = np.random.default_rng(0)
    rows = draw.integers(-(1 << 23), 1 << 23, (50, 64))
    found = transform(rows)
    assert (restored(found) == rows).all()
    assert ((found[0] - found[1]) ** 2).sum() == 64 * ((rows[0] - rows[1]) ** 2).sum()
    assert (transform(np.ones((1, 64), int)) == [[64] + [0] * 63]).all()  # the coarsest coefficient comes first


def test_search_keeps_ties_and_largest_values():
    centroids = np.array([[5] * 64, [1] * 64, [-1] * 64, [1] * 64, [1 << 23] * 64])
    which, distance = nearest(transform(np.array([[0] * 64, [1] * 64, [-(1 << 23)] * 64])), transform(centroids))
    assert which.tolist() == [1, 1, 2] and distance.tolist() == [64, 0, 64 * ((1 << 23) - 1) ** 2]


@pytest.mark.parametrize("n", [300, 5, 0])
def test_same_as_a_plain_loop(spark, n):
    draw = np.random.default_rng(n)
    centres = draw.normal(size=(5, 64))
    rows = [(i, (centres[i % 5] + draw.normal(size=64) * 0.5).round(2).tolist()) for i in range(n)]
    odd = [(1000, None), (1001, [0.5] * 63), (1002, [0.5] * 63 + [None]), (1003, [float("nan")] * 64), (1004, [float("-inf")] * 64), (1005, [])]
    if n == 300:
        odd += [(1010 + i, rows[0][1]) for i in range(40)] + [(1100, [0.0] * 64), (1101, [-0.0001] * 64)]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int")
    placed, centroids = cluster(df)
    want, last = plain_clusters(rows + odd)
    assert {r.vec_id: (r.cluster, r.distance) for r in placed.collect()} == want
    assert centroids.tolist() == last


def test_embeddings(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    want, last = plain_clusters(rows)
    sums = {c: sum(d for k, d in want.values() if k == c) for c in range(8)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in last]
    got = {tuple(r) for r in embedding_clusters(spark, folder).collect()}
    assert got == {(i, c, d, sums[c], sum(sums.values()), digest[c]) for i, (c, d) in want.items()}
