"""Remote relational tables over JDBC: parallel range reads and append-only writes.

These need a reachable database and its JDBC driver on the classpath; they are not
exercised by this package's tests.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_in_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                   partitions: int, properties: Mapping[str, str]) -> DataFrame:
    """Read a table (or ``(query) AS alias``) in ``partitions`` parallel ranges of ``column``.

    The bounds only shape the ranges: the first range also takes values below
    ``lower`` and NULLs, the last one values above ``upper``, so every row is read
    exactly once whatever the bounds.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(properties))


def append_rows(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
                writers: int | None = None) -> None:
    """Insert rows into a remote table; existing rows are never updated or deleted."""
    out = df.repartition(writers) if writers else df
    out.write.jdbc(url, table, mode="append", properties=dict(properties))
