"""Exact clustering of vectors around centroids, with whole numbers throughout.

Components are scaled and rounded down to whole numbers, so every distance, sum and centroid
is exact and does not depend on how rows are dealt to tasks.

Distances are taken between Walsh-Hadamard transforms, which multiply each squared distance by
the vectors' length.  The first coefficients describe a vector coarsely and hold much of a
difference.  The search adds up squared differences from coarse to fine, drops a centroid once
its sum is above the whole distance to the one that looked nearest, and finishes the others
over all coefficients.  Dropped centroids are strictly farther away, so ties are kept.

A round reads the stored transforms once and returns one sum for each centroid and component
to the driver, whatever the number of vectors.

Defined results: only vectors with exactly ``COMPONENTS`` components take part, none of them
null or non-finite.  Repeated rows each count.  Ties go to the smaller cluster number.  With
fewer vectors than clusters, each vector starts a centroid.  Scaled components beyond +-2**23
count as that number, so that distances fit 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir, ship_package

COMPONENTS, CLUSTERS, ROUNDS, SCALE = 64, 8, 10, 1024
LARGEST = 1 << 23
# Where the search pauses to drop centroids.
STEPS = (0, 2, 8, 24, COMPONENTS)
# Vectors searched at once.
SEARCHED_ROWS = 4096


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, coefficients by number of sign changes.

    Transforming twice multiplies a row by its length, if the coefficients are put back in
    order first; see ``restored``.
    """
    return butterflies(rows)[:, coarse_to_fine()]


def restored(coefficients: np.ndarray) -> np.ndarray:
    """The rows whose transforms are given."""
    plain = np.empty_like(coefficients)
    plain[:, coarse_to_fine()] = coefficients
    return butterflies(plain) // COMPONENTS


def butterflies(rows: np.ndarray) -> np.ndarray:
    rows, half = rows.astype(np.int64), 1
    while half < COMPONENTS:
        pairs = rows.reshape(len(rows), COMPONENTS // (2 * half), 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), COMPONENTS)
        half *= 2
    return rows


def coarse_to_fine() -> np.ndarray:
    """Places of the coefficients, ordered by how often their pattern changes sign."""
    i = np.arange(COMPONENTS)
    signs = np.bitwise_count(i[:, None] & i[None]) & 1
    return np.argsort((np.diff(signs.astype(int), axis=1) != 0).sum(axis=1))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector and the squared distance, all given as transforms."""
    n, k = len(vectors), len(centroids)

    def between(who: np.ndarray, which: np.ndarray, a: int, b: int) -> np.ndarray:
        return ((vectors[who, a:b] - centroids[which, a:b]) ** 2).sum(axis=1)

    who, which = np.repeat(np.arange(n), k), np.tile(np.arange(k), n)
    so_far = between(who, which, *STEPS[:2])
    likely = so_far.reshape(n, k).argmin(axis=1)
    limit = between(np.arange(n), likely, 0, COMPONENTS)
    for a, b in zip(STEPS[1:-1], STEPS[2:], strict=True):
        left = so_far <= limit[who]
        who, which = who[left], which[left]
        so_far = so_far[left] + between(who, which, a, b)
    order = np.lexsort((which, so_far, who))
    best = order[np.searchsorted(who[order], np.arange(n))]
    return which[best], so_far[best] // COMPONENTS


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, whole``: scaled whole components of the vectors that take part."""
    v, huge = F.col("embedding").cast("array<double>"), F.lit(float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v")).where(F.size("v") == COMPONENTS)
    rows = rows.where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < huge)))
    bound = F.lit(float(LARGEST))
    return rows.select("vec_id", F.transform("v", lambda x: F.floor(F.greatest(-bound, F.least(bound, x * SCALE)))).alias("whole"))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, COMPONENTS)


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Cluster (vec_id, embedding) in a fixed number of rounds.

    Returns ``vec_id, cluster, distance`` (squared, between whole numbers) and the final
    centroids.  The vectors whose ids, hashed with ``seed``, come first are the first centroids.
    """
    ship_package(vectors.sparkSession)
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = usable(vectors)

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = transform(matrix(batch.column("whole")))
            flat = pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, COMPONENTS), pa.int32()), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), flat], ["vec_id", "v"])

    stored = rows.mapInArrow(change, "vec_id long, v array<long>").checkpoint()
    first = rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "whole").limit(clusters).collect()
    centroids = np.array([r.whole for r in first], np.int64).reshape(-1, COMPONENTS)

    def parts(batch: pa.RecordBatch, now: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for at in range(0, batch.num_rows, SEARCHED_ROWS):
            part = batch.slice(at, SEARCHED_ROWS)
            v = matrix(part.column("v"))
            yield part, v, *nearest(v, now)

    for _ in range(rounds if len(centroids) else 0):
        def add_up(batches: Iterator[pa.RecordBatch], now: np.ndarray = transform(centroids)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, v, which, _ in parts(batch, now):
                    found = np.unique(which)
                    sums = restored(np.stack([v[which == c].sum(axis=0) for c in found]))
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.bincount(which)[found]), pa.array(list(sums))], ["cluster", "n", "sums"])

        totals = stored.mapInArrow(add_up, "cluster long, n long, sums array<long>").groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]) for i in range(COMPONENTS)])
        centroids = centroids.copy()
        for c, n, *sums in totals.collect():  # one row for each cluster
            centroids[c] = [s // n for s in sums]

    def assign(batches: Iterator[pa.RecordBatch], now: np.ndarray = transform(centroids)) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, which, distance in parts(batch, now):
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(which.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return stored.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, its distance, the summed distances and a digest of its centroid."""
    placed, centroids = cluster(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"))
    placed = placed.checkpoint()
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    named = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    about = F.broadcast(named.crossJoin(inertia.agg(F.sum("cluster_inertia").alias("inertia"))))  # one row for each cluster
    return placed.join(about, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
