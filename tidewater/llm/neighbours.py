"""Nearest neighbours of vectors along shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert curves, each
over a shifted grid.  Every curve is cut into cells of neighbouring keys; where too many
vectors share a key, their cell is dealt out to several.  A query is first
compared with its own cell and the next ones on each curve, which gives k good candidates
and so a bound on the distance of the k-th neighbour.  Then it visits the cells of the
first curve whose box can hold anything nearer than that bound; a projection never makes
two vectors farther apart, so no neighbour is lost and the result is exact.  On clustered
vectors most cells are skipped; on vectors without any structure none can be.

Defined results: vectors that are null, zero, hold null or non-finite components, or have
another length than most vectors take no part; neither do rows without an id.  Ties go to
the smaller id.  A query with fewer than k candidates gets all of them.  Queries are any
subset of the rows and never find themselves.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir, python_partitions, ship_package

AXES, BITS = 6, 10
CURVES = 3
# Rows of a cell on average; cells with over half as many again are split.
CELL_ROWS = 8192
FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(grid: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point of an integer grid (rows of coordinates below 2**bits) on the Hilbert curve."""
    x = grid.astype(np.int64).T.copy()
    n = len(x)
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations of each level
        low = q - 1
        for i in range(n):
            set_ = (x[i] & q) > 0
            swap = np.where(set_, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(set_, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    turn, q = np.zeros_like(x[0]), top
    while q > 1:
        turn = np.where(x[-1] & q, turn ^ (q - 1), turn)
        q >>= 1
    x ^= turn
    keys = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            keys = keys << 1 | (x[i] >> b & 1)
    return keys


def projection(size: int) -> np.ndarray:
    """Orthonormal columns that project vectors of ``size`` components to at most ``AXES``."""
    return np.linalg.qr(np.random.default_rng(11).normal(size=(size, min(size, AXES))))[0]


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, v array<double>) that take part."""
    v = F.col("embedding").cast("array<double>")
    huge = F.lit(float("inf"))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v")).where(F.col("vec_id").isNotNull() & F.col("v").isNotNull())
            .where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < huge)) & F.exists("v", lambda x: x != 0)))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (length.n if length else 0))


def on_curves(rows: DataFrame) -> DataFrame:
    """Add ``keys`` (the place on each curve) and ``at`` (the projected coordinates)."""
    first = rows.first()
    axes = projection(len(first.v) if first else 1)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = matrix(batch.column("v")) @ axes
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(at), pa.list_(pa.float64()))], ["vec_id", "v", "at"])

    placed = rows.mapInArrow(project, "vec_id long, v array<double>, at array<double>")
    # The grid spans twice the range of the middle 98 %; the few vectors beyond it lie on its edge, so they cannot press all others together.
    edges = placed.select([F.percentile_approx(F.col("at")[i], [0.0, 0.01, 0.99, 1.0], 1000) for i in range(axes.shape[1])]).first()
    least, low, high, most = np.array([e or [0.0] * 4 for e in edges]).T
    if not (high > low).any():
        low, high = least, most
    low, width = low - (high - low) / 2, max(2 * float((high - low).max()), 1e-300)

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = np.clip((matrix(batch.column("at")) - low) / width, 0, 1)  # 0 to 1; each curve's grid is shifted by up to as much again
                keys = [hilbert_keys(((unit + c / CURVES) / 2 * ((1 << BITS) - 1)).astype(np.int64)) for c in range(CURVES)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(np.stack(keys, axis=1)), pa.list_(pa.int64()))], ["vec_id", "v", "at", "keys"])

    return placed.mapInArrow(order, "vec_id long, v array<double>, at array<double>, keys array<long>")


def meet(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k nearest rows of each query within every cell it is sent to.

    ``rows`` has (cell, vec_id, v) and ``queries`` the same; a cell's rows come first in its
    task and are held, its queries stream past them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, vectors, fresh = None, [], [], False
        for batch in batches:
            cells, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "asks"))
            cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(asks) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(cells)], strict=True):
                if a == b:
                    continue
                if cells[a] != cell:
                    cell, ids, vectors = cells[a], [], []
                own, v = batch.column("vec_id").to_numpy()[a:b], matrix(batch.column("v").slice(a, b - a))
                if not asks[a]:
                    ids.append(own)
                    vectors.append(v)
                    fresh = True
                elif ids:
                    if fresh:
                        ids, vectors, fresh = [np.concatenate(ids)], [np.concatenate(vectors)], False
                        squares = (vectors[0] ** 2).sum(axis=1)
                    for at in range(0, len(own), 256):
                        yield nearest(own[at : at + 256], v[at : at + 256], ids[0], vectors[0], squares)

    def nearest(asking: np.ndarray, q: np.ndarray, ids: np.ndarray, v: np.ndarray, squares: np.ndarray) -> pa.RecordBatch:
        # A quick estimate picks the rows; the distances returned are computed from the differences.
        rough = squares[None] - 2 * q @ v.T
        rough[asking[:, None] == ids[None]] = np.inf
        worst = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        slack = 1e-9 * (squares.max() + (q**2).sum(axis=1))
        who, which = np.nonzero((rough <= (worst + slack)[:, None]) & np.isfinite(rough))
        distance = np.sqrt(((q[who] - v[which]) ** 2).sum(axis=1))
        order = np.lexsort((ids[which], distance, who))
        who, which, distance = who[order], which[order], distance[order]
        best = np.arange(len(who)) - np.searchsorted(who, who) < k
        return pa.RecordBatch.from_arrays([pa.array(asking[who[best]]), pa.array(ids[which[best]]), pa.array(distance[best])], ["query_id", "vec_id", "score"])

    both = rows.select("cell", F.lit(0).alias("asks"), "vec_id", "v").unionByName(queries.select("cell", F.lit(1).alias("asks"), "vec_id", "v"))
    tasks = python_partitions(rows.sparkSession)
    return both.repartition(tasks, "cell").sortWithinPartitions("cell", "asks").mapInArrow(run, FOUND)


def split_cells(rows: DataFrame, queries: DataFrame, cell_rows: int) -> tuple[DataFrame, DataFrame]:
    """Deal the rows of large cells out to cells of about ``cell_rows``, and send their queries to each of these."""
    parts = F.broadcast(rows.groupBy("cell").agg(F.round(F.count("*") / cell_rows).cast("long").alias("parts")).where("parts > 1"))
    n = F.coalesce("parts", F.lit(1))
    rows, queries = (df.join(parts, "cell", "left").withColumn("part", part).withColumn("cell", F.shiftleft(F.col("cell").cast("long"), 32) + F.col("part")).drop("part", "parts")
                     for df, part in ((rows, F.pmod(F.xxhash64("vec_id"), n)), (queries, F.explode(F.sequence(F.lit(0).cast("long"), n - 1)))))
    return rows, queries


def best_of(found: DataFrame, k: int) -> DataFrame:
    """Rank each query's rows found in several cells and keep the k nearest."""
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``k`` nearest rows (Euclidean) of every row for which the condition ``is_query`` on vec_id holds.

    ``vectors`` has (vec_id, embedding).  Returns ``query_id, rank, vec_id, score``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    placed = on_curves(usable(vectors)).checkpoint()
    n = placed.count()
    cells = max(1, -(-n // cell_rows))
    # The keys that cut each curve into cells of about equal size: one number per cell_rows rows.
    cuts = placed.select([F.percentile_approx(F.col("keys")[c], [i / cells for i in range(1, cells)] or [0.5], 20 * cells + 1000).alias(str(c))
                          for c in range(CURVES)]).first() if n else [[]] * CURVES

    def cell(curve: int):
        own = F.array(*map(F.lit, sorted(set(cuts[curve] or [])))).cast("array<long>") if cells > 1 else F.array().cast("array<long>")
        return F.size(F.filter(own, lambda x: x < F.col("keys")[curve]))

    queries = placed.where(is_query)
    windows = []
    for c in range(CURVES):
        # The grid of curve c in its own cell, and in the cells on both sides.
        beside = queries.withColumn("own", cell(c)).withColumn("cell", F.explode(F.sequence(F.col("own") - 1, F.col("own") + 1)))
        windows.append(meet(*split_cells(placed.withColumn("cell", cell(c)), beside, cell_rows), k))
    candidates = windows[0]
    for more in windows[1:]:
        candidates = candidates.unionByName(more)
    bound = best_of(candidates, k).groupBy("query_id").agg(F.when(F.count("*") == k, F.max("score")).alias("bound"))
    rows, _ = split_cells(placed.withColumn("cell", cell(0)), queries.withColumn("cell", cell(0)), cell_rows)
    axes = range(len(placed.select("at").first()[0])) if n else range(1)
    boxes = rows.groupBy("cell").agg(F.array(*[F.min(F.col("at")[i]) for i in axes]).alias("low"), F.array(*[F.max(F.col("at")[i]) for i in axes]).alias("high"))
    # One row for every cell_rows vectors: small beside the queries themselves.
    boxes = boxes.agg(F.collect_list(F.struct("cell", "low", "high")).alias("boxes"))
    outside = lambda b: F.aggregate(F.zip_with(F.col("at"), F.zip_with(b["low"], b["high"], lambda l, h: F.struct(l.alias("l"), h.alias("h"))),
                                    lambda x, s: F.greatest(s["l"] - x, x - s["h"], F.lit(0.0))), F.lit(0.0), lambda a, d: a + d * d)
    asking = (queries.join(bound, queries.vec_id == bound.query_id, "left").crossJoin(F.broadcast(boxes))
              .withColumn("cell", F.explode(F.transform(F.filter("boxes", lambda b: F.col("bound").isNull() | (F.sqrt(outside(b)) <= F.col("bound") * (1 + 1e-9))), lambda b: b["cell"]))))
    return best_of(meet(rows, asking.select("cell", "vec_id", "v"), k), k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by 100."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"), F.col("vec_id") % 100 == 0)
