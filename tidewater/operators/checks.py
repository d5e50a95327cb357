"""Named check stages: rows pass through unchanged while pass counts are recorded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def check_step(df: DataFrame, checks: Mapping[str, Column], name: str = "checks") -> tuple[DataFrame, Observation]:
    """Attach named metrics ``check_<name>`` (rows passing) and ``rows`` to ``df``.

    The returned DataFrame has the same rows and schema as ``df``; the metrics are
    filled in by Spark when an action runs over it and are read from the
    returned :class:`Observation`.  A check passes only when its predicate is true
    (NULL fails).
    """
    observation = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")] + [
        F.sum(F.when(pred, 1).otherwise(0)).alias(f"check_{label}") for label, pred in checks.items()
    ]
    return df.observe(observation, *metrics), observation


def check_report(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """One row per check: ``check``, ``rows``, ``passed`` and ``failed``, computed by Spark."""
    sums = [F.sum(F.when(pred, 1).otherwise(0)).alias(f"_p{i}") for i, pred in enumerate(checks.values())]
    totals = df.agg(F.count(F.lit(1)).alias("rows"), *sums)
    entries = [F.struct(F.lit(f"check_{label}").alias("check"), F.col(f"_p{i}").cast("long").alias("passed"))
               for i, label in enumerate(checks)]
    return (totals.select("rows", F.explode(F.array(*entries)).alias("_c"))
            .select("_c.check", "rows", F.coalesce("_c.passed", F.lit(0)).alias("passed"))
            .withColumn("failed", F.col("rows") - F.col("passed")))
