"""Keyed table merges: what a merging table does to its rows, as DataFrame operators.

Rows are inserts with an insert order ``seq``.  A merge groups rows by the
table's partition key plus sort key (equal keys in different partitions never
merge) and applies a rule: keep the last insert, keep the highest version, sum,
fold partial aggregates, or cancel rows of a change log.  Every rule returns
the fully merged rows and is idempotent: merging a merged table again, or a
merged table plus new inserts, equals merging all inserts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], ordering, largest: bool = True) -> DataFrame:
    pick = F.max_by if largest else F.min_by
    rows = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy(*keys).agg(pick(rows, ordering).alias("_row")).select("_row.*")


def replace_latest(df: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """One row per key: the last insert (highest ``order``)."""
    return _pick(df, keys, F.col(order))


def replace_by_version(df: DataFrame, keys: Sequence[str], version: str = "version",
                       order: str = "seq") -> DataFrame:
    """One row per key: the highest ``version``; among equal versions the last insert."""
    return _pick(df, keys, F.struct(version, order))


def summing_merge(df: DataFrame, keys: Sequence[str], sum_columns: Sequence[str],
                  order: str = "seq") -> DataFrame:
    """Sum ``sum_columns`` per key; every other column comes from the first insert.

    Sums of ``decimal(p, s)`` widen to ``decimal(p + 10, s)``.
    """
    rest = [c for c in df.columns if c not in keys and c not in sum_columns]
    first = F.min_by(F.struct(*rest), order).alias("_first")
    sums = [F.sum(c).alias(c) for c in sum_columns]
    merged = df.groupBy(*keys).agg(first, *sums)
    return merged.select(*[F.col(f"_first.{c}") if c in rest else F.col(c) for c in df.columns])


def aggregate_states(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Storable partial aggregates of ``value`` per key: sum, count, minimum and maximum."""
    return df.groupBy(*keys).agg(
        F.sum(value).alias(f"{value}_sum"), F.count(value).alias("row_count"),
        F.min(value).alias(f"{value}_min"), F.max(value).alias(f"{value}_max"))


def fold_states(states: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Fold partial states into one unfinished state per key (sum of sums and counts, extremes).

    Folding is associative, so folded states can be folded again with new partials.
    """
    sum_type = states.schema[f"{value}_sum"].dataType
    return states.groupBy(*keys).agg(
        F.sum(f"{value}_sum").cast(sum_type).alias(f"{value}_sum"),
        F.sum("row_count").alias("row_count"),
        F.min(f"{value}_min").alias(f"{value}_min"), F.max(f"{value}_max").alias(f"{value}_max"))


def finish_states(folded: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Finish folded states: sum, count, mean (sum / count as double), minimum, maximum."""
    return folded.select(*keys, f"{value}_sum", "row_count",
                         (F.col(f"{value}_sum").cast("double") / F.col("row_count")).alias(f"{value}_avg"),
                         f"{value}_min", f"{value}_max")


def signed_sum(df: DataFrame, keys: Sequence[str], value: str, sign: str = "sign") -> DataFrame:
    """Correct totals over an unmerged change log: ``sum(value * sign)`` for keys whose
    signs sum above zero.  The answer is the same before and after any merge."""
    return (df.groupBy(*keys)
            .agg(F.sum(F.col(value) * F.col(sign)).alias(f"{value}_net"), F.sum(sign).alias(f"{sign}_net"))
            .where(F.col(f"{sign}_net") > 0))


def collapse(df: DataFrame, keys: Sequence[str], sign: str = "sign", order: str = "seq") -> DataFrame:
    """Collapse a change log: each -1 row cancels the nearest earlier uncancelled +1 row.

    With ``r`` the running sum of sign in insert order, a +1 row survives when no
    later ``r`` is lower, and a -1 row survives when ``r`` is negative and below every
    earlier ``r``.  A cancel that arrives before its state leaves both rows.  Later
    minima are running minima in descending order, so the work is linear per key.
    """
    asc = Window.partitionBy(*keys).orderBy(order)
    desc = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    r = df.withColumn("_r", F.sum(sign).over(asc.rowsBetween(Window.unboundedPreceding, 0)))
    r = r.withColumn("_earlier", F.min("_r").over(asc.rowsBetween(Window.unboundedPreceding, -1)))
    r = r.withColumn("_later", F.min("_r").over(desc.rowsBetween(Window.unboundedPreceding, -1)))
    keep_state = (F.col(sign) > 0) & (F.col("_later").isNull() | (F.col("_later") >= F.col("_r")))
    keep_cancel = (F.col(sign) < 0) & (F.col("_r") < 0) & (F.col("_earlier").isNull() | (F.col("_r") < F.col("_earlier")))
    return r.where(keep_state | keep_cancel).drop("_r", "_earlier", "_later")


def versioned_collapse(df: DataFrame, keys: Sequence[str], version: str = "version", sign: str = "sign",
                       order: str = "seq") -> DataFrame:
    """Cancel opposite signs of each key and version in any arrival order.

    Per key and version, ``net`` is the sum of sign; the ``|net|`` latest rows of the
    majority sign remain.
    """
    group = Window.partitionBy(*keys, version)
    latest = Window.partitionBy(*keys, version, sign).orderBy(F.col(order).desc())
    r = df.withColumn("_net", F.sum(sign).over(group)).withColumn("_rank", F.row_number().over(latest))
    keep = (F.signum("_net") == F.col(sign)) & (F.col("_rank") <= F.abs("_net"))
    return r.where(keep).drop("_net", "_rank")
