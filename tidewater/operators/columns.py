"""Projections with derived columns: defaults filled on write, values stored on write,
and expressions computed on read."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add every column of ``defaults`` the input lacks, and fill its NULLs where present."""
    out = df
    for name, value in defaults.items():
        out = out.withColumn(name, F.coalesce(F.col(name), value) if name in df.columns else value)
    return out


def stored_columns(df: DataFrame, stored: Mapping[str, Column]) -> DataFrame:
    """Compute columns on write, always from their expression, never taken from the input."""
    return df.withColumns(dict(stored))


def read_time_view(df: DataFrame, name: str, computed: Mapping[str, Column]) -> None:
    """Register a view whose extra columns are computed on every read and never stored."""
    df.withColumns(dict(computed)).createOrReplaceTempView(name)


def stamp_ingestion_time(df: DataFrame, column: str = "ingest_ts") -> DataFrame:
    """Use arrival at ingest as event time: one timestamp per micro-batch or job, so nothing
    can be late with respect to it."""
    return df.withColumn(column, F.current_timestamp())
