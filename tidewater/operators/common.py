"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir

# Largest number of rows a derived lookup table may have before it is joined
# with a shuffle instead of being broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def distinct_deliveries(df: DataFrame, keys: Sequence[str] = ("seq",)) -> DataFrame:
    """Count each delivery once: rows that repeat the same ``keys`` are copies.

    The delivery key is (nearly) unique, so the shuffle it needs is balanced even
    when a few users or sensors own most of the rows.
    """
    return df.dropDuplicates(list(keys))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Materialize a small derived table and broadcast it only if its size is proven small.

    The table is checkpointed to the shared checkpoint folder (computed once, lineage
    cut, safe against executor loss), counted, and hinted for broadcast when it has at
    most ``max_rows`` rows.  Larger tables are returned as they are and join by shuffle.
    """
    ensure_checkpoint_dir(df.sparkSession)
    small = df.checkpoint(eager=True)
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def interval_text(micros: int) -> str:
    """Spark interval text for a duration given in microseconds."""
    if micros % 1_000_000 == 0:
        return f"{micros // 1_000_000} seconds"
    if micros % 1000 == 0:
        return f"{micros // 1000} milliseconds"
    return f"{micros} microseconds"
