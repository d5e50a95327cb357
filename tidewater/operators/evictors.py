"""Evictors: remove rows from a window before (or after) its function runs.

An evictor is a keep-rule over a window's rows.  Rules see window-level values
(newest row, row count, extremes) through window expressions over the window's
partition, so they run inside the JVM without collecting a window's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Rule = Callable[[Window], Column]


def evict_rows(df: DataFrame, window_keys: Sequence[str], keep: Rule) -> DataFrame:
    """Keep the rows for which ``keep(window_spec)`` is true; evict the others.

    ``keep`` receives the window specification partitioned by ``window_keys`` (the
    key and window columns) and returns a boolean column.  Rows whose rule is NULL
    are evicted.
    """
    w = Window.partitionBy(*window_keys)
    return df.withColumn("_keep", keep(w)).where(F.coalesce("_keep", F.lit(False))).drop("_keep")


def _evicting_panes(keys, window_start, value, order, keep_before, keep_after, pdf):
    import pandas as pd

    pdf = pdf.sort_values(["batch", order], kind="stable")
    kept = pdf.iloc[0:0]
    out = []
    for b, arrived in pdf.groupby("batch", sort=True):
        present = pd.concat([kept, arrived])
        if keep_before is not None:
            present = present[keep_before(present)]
        vals = present[value].dropna()
        out.append((int(b), len(present), int(vals.sum()) if len(vals) else None))
        kept = present[keep_after(present)] if keep_after is not None else present
    frame = pd.DataFrame(out, columns=["batch", "events", "total"])
    for k in [*keys, window_start]:
        frame[k] = pdf[k].iloc[0]
    return frame[[*keys, window_start, "batch", "events", "total"]]


def panes_with_eviction(rows: DataFrame, keys: Sequence[str], window_start: str, value: str, schema: str,
                        keep_before=None, keep_after=None, order: str = "seq") -> DataFrame:
    """Accumulating panes per delivery batch with user evictors around the window function.

    At each firing the rows present are the window's kept rows plus the batch's new
    rows; ``keep_before`` (pandas rows -> boolean mask) drops rows before the pane is
    computed, ``keep_after`` after it, so rows it evicts are missing from later panes
    only.  One pandas call per (key, window), whose rows span one window of event time.
    """
    from tidewater.session import python_partitions, ship_package

    ship_package(rows.sparkSession)
    keyed = [*keys, window_start]
    return (rows.repartition(python_partitions(rows.sparkSession), *keyed).groupBy(*keyed)
            .applyInPandas(lambda pdf: _evicting_panes(list(keys), window_start, value, order, keep_before,
                                                       keep_after, pdf), schema))
