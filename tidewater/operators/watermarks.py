"""Event-time watermarks over delivery batches, and lateness.

The watermark after batch ``b`` is the highest event time seen in batches up to
``b`` minus a fixed delay; it is global across keys and advances between
batches.  ``wm_before`` of a batch is the watermark after the previous present
batch (NULL for the first one), which is what a row arriving in that batch is
judged against.  These rules are those of a micro-batch stream with a bounded
out-of-orderness watermark, evaluated on a table of all batches at once.

The per-batch table has one row per delivery batch, so it stays small however
many events each batch holds; it is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.scalars import epoch_micros, floor_micros, from_micros
from tidewater.operators.common import bounded_broadcast

def batch_watermarks(df: DataFrame, delay_us: int, batch: str = "batch", ts: str = "ts") -> DataFrame:
    """One row per batch present: ``batch``, ``batch_max_ts``, ``wm_after``, ``wm_before``,
    ``first_ts`` (lowest event time of all batches) and ``last_batch``."""
    per_batch = df.groupBy(batch).agg(F.max(ts).alias("batch_max_ts"), F.min(ts).alias("_min_ts"))
    ordered = Window.orderBy(batch)
    everything = Window.partitionBy()
    wm_after = from_micros(
        F.max(epoch_micros("batch_max_ts")).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
        - F.lit(delay_us)
    )
    wm = per_batch.select(
        batch, "batch_max_ts", wm_after.alias("wm_after"),
        F.min("_min_ts").over(everything).alias("first_ts"),
        F.max(batch).over(everything).alias("last_batch"),
    )
    return bounded_broadcast(wm.withColumn("wm_before", F.lag("wm_after").over(ordered)))


def with_watermark_before(df: DataFrame, wm: DataFrame, batch: str = "batch") -> DataFrame:
    """Attach ``wm_before`` and ``last_batch`` of each row's own batch."""
    return df.join(wm.select(batch, "wm_before", "last_batch"), on=batch, how="inner")


def closed_before(window_end: Column, allowed_us: int = 0) -> Column:
    """True when a window (plus allowed lateness) had closed before the row's batch."""
    limit = from_micros(epoch_micros(window_end) + F.lit(allowed_us)) if allowed_us else window_end
    return F.coalesce(limit <= F.col("wm_before"), F.lit(False))


def fire_batches(wm: DataFrame, grid_us: int, batch: str = "batch") -> DataFrame:
    """For every instant on a grid of ``grid_us``, the first batch whose watermark reaches it.

    Batch ``b`` claims the grid points in ``(wm_before(b), wm_after(b)]``; the first
    batch claims everything from the first event time on.  Points beyond the last
    watermark are absent: they fire only at the end of input.  The table has one row
    per grid step of watermark progress, so its size follows the time span, not the
    number of events.
    """
    lo = F.coalesce(epoch_micros("wm_before"), epoch_micros("first_ts") - F.lit(2 * grid_us))
    first = floor_micros(lo, grid_us) + F.lit(grid_us)
    last = floor_micros(epoch_micros("wm_after"), grid_us)
    points = F.when(last >= first, F.sequence(first, last, F.lit(grid_us))).otherwise(F.array().cast("array<bigint>"))
    table = wm.select(F.col(batch).alias("fire_batch"), F.explode(points).alias("point_us"))
    return bounded_broadcast(table)
