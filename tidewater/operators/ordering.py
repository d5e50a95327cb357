"""Row numbers and running sums per key in a given order, without hot-key tasks.

A ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one task,
which fails when one key holds a large share of the stream.  Here the order
column is cut into ranges ("buckets") sized from the data, so a key is spread
over as many tasks as it has buckets:

1. count and sum rows per (key, bucket), a small table;
2. turn those into per-bucket offsets with a running sum per key, over buckets only;
3. number and sum rows inside each (key, bucket) and add the offsets.

Results are exact and do not depend on the bucket size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Target rows per (all keys) bucket; a bucket is one task's share of the ordering work.
ROWS_PER_BUCKET = 2_000_000


def _bucket_width(df: DataFrame, order: str, rows_per_bucket: int) -> tuple[int, int]:
    lo, hi, n = df.agg(F.min(order), F.max(order), F.count(F.lit(1))).first()
    if n == 0 or lo is None:
        return 0, 1
    buckets = max(1, math.ceil(n / rows_per_bucket))
    return int(lo), max(1, (int(hi) - int(lo)) // buckets + 1)


def running_totals(df: DataFrame, keys: Sequence[str], order: str, sums: Sequence[str] = (),
                   rows_per_bucket: int = ROWS_PER_BUCKET, sized_by: DataFrame | None = None) -> DataFrame:
    """Add ``row_number`` (from 1, ascending ``order``) per key, and for each column
    ``c`` of ``sums`` the running SQL sum ``running_<c>`` (NULLs ignored; NULL while
    only NULLs were seen) and the running count of non-NULL values ``seen_<c>``
    over rows 1 to ``row_number``.

    ``order`` must be unique within a key (deduplicate deliveries first).  ``keys``
    may be empty for one global order.  Buckets are sized by a pass over ``sized_by``
    (default ``df``), which may be the table ``df`` was made from, copies included.
    """
    keys = list(keys)
    lo, width = _bucket_width(df if sized_by is None else sized_by, order, rows_per_bucket)
    bucketed = df.withColumn("_bucket", F.expr(f"({order} - {lo}L) div {width}L"))

    bucket_aggs = [F.count(F.lit(1)).alias("_n")]
    for c in sums:
        bucket_aggs += [F.sum(c).alias(f"_s_{c}"), F.count(c).alias(f"_c_{c}")]
    per_bucket = bucketed.groupBy(*keys, "_bucket").agg(*bucket_aggs)

    before = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n")]
    for c in sums:
        offset_cols += [F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_off_s_{c}"),
                        F.coalesce(F.sum(f"_c_{c}").over(before), F.lit(0)).alias(f"_off_c_{c}")]
    offsets = per_bucket.select(*keys, "_bucket", *offset_cols)

    joined = bucketed.join(offsets, on=[*keys, "_bucket"], how="inner")
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    out = joined.withColumn("row_number", F.row_number().over(inside) + F.col("_off_n"))
    for c in sums:
        seen = F.count(c).over(upto) + F.col(f"_off_c_{c}")
        total = F.coalesce(F.sum(c).over(upto), F.lit(0)) + F.col(f"_off_s_{c}")
        out = out.withColumn(f"running_{c}", F.when(seen > 0, total)).withColumn(f"seen_{c}", seen)
    drop = ["_bucket", "_off_n"] + [f"_off_{p}_{c}" for c in sums for p in ("s", "c")]
    return out.drop(*drop)
