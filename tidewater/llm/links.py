"""Connected groups of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir


def components(pairs: DataFrame) -> DataFrame:
    """Label each id of ``pairs (a, b)`` with the least id of its group: ``id, group_id``.

    Every round first hangs each node's larger neighbours, then its smaller ones, on its
    least neighbour, until nothing moves; the number of rounds grows with the logarithm of
    the longest path.  Least neighbours are found with partial aggregates, so a hub with
    very many links is no single task's work, and no link ever passes through the driver.
    """
    ensure_checkpoint_dir(pairs.sparkSession)

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        """``edges`` are (u, v) with u > v; move links to the least neighbour."""
        links = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else edges
        least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        near = links.join(least, "u")
        moved = near.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")) if larger else (
            near.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v"))))
        return moved.where("u <> v").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = pairs.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before, now = None, state(edges)
    while now != before:
        edges = star(star(edges, True), False).checkpoint()
        before, now = now, state(edges)
    return edges.select(F.col("u").alias("id"), F.col("v").alias("group_id")).unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("group_id")).distinct())
