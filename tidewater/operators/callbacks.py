"""User callbacks over windows: window assigners, keyed state, functions and aggregates.

Column expressions come first everywhere in this library; these operators are
the escape hatch for rules that only user code can state.  Python runs on the
executors: keyed state walks sorted partitions and holds only the state of one
key; functions over whole windows get one window's rows a call.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.scalars import epoch_micros, from_micros
from tidewater.operators.windows import chain_sessions
from tidewater.session import python_partitions, ship_package


def _rows(batches: Iterable[pd.DataFrame]) -> Iterator[dict]:
    for pdf in batches:
        names = list(pdf.columns)
        for values in zip(*(pdf[c].to_numpy().tolist() for c in names)):
            yield dict(zip(names, values))


def _frames(rows: Iterable[tuple], columns: Sequence[str], size: int = 10_000) -> Iterator[pd.DataFrame]:
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pd.DataFrame(part, columns=columns)


Assigner = Callable[[Column], Column]


def assign_windows(df: DataFrame, ts: str, assigner: Assigner) -> DataFrame:
    """Copy each row into the windows a user assigner returns.

    ``assigner`` maps the row's event-time column to an array of
    ``struct<start: timestamp, end: timestamp>``; it is a column expression, so it
    runs in the JVM.  Adds ``window_start`` and ``window_end``.
    """
    return (df.withColumn("_w", F.explode(assigner(F.col(ts))))
            .withColumn("window_start", F.col("_w.start")).withColumn("window_end", F.col("_w.end")).drop("_w"))


def merge_assigned(windows: DataFrame, keys: Sequence[str], value: str,
                   bucket_us: int = 6 * 3_600_000_000) -> DataFrame:
    """Merge overlapping or touching assigned windows per key, then aggregate.

    Rows are first summed per identical window, then windows are merged inside
    fixed time buckets, and the per-bucket pieces are chained per key, so a hot
    key is spread over many tasks.  Returns keys, ``window_start``, ``window_end``,
    ``events`` and ``total``.
    """
    keys = list(keys)
    per_window = (windows.groupBy(*keys, "window_start", "window_end")
                  .agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s")))
    pieces = per_window.select(*keys, F.col("window_start").alias("_first"), F.col("window_end").alias("_last"),
                               "_n", "_s",
                               (epoch_micros("window_start") - F.pmod(epoch_micros("window_start"), F.lit(bucket_us))).alias("_bucket"))
    local = chain_sessions(pieces, [*keys, "_bucket"], 0)
    local = local.select(*keys, F.col("session_start").alias("_first"), F.col("session_end").alias("_last"),
                         F.col("events").alias("_n"), F.col("total").alias("_s"))
    merged = chain_sessions(local, keys, 0)
    return merged.select(*keys, F.col("session_start").alias("window_start"),
                         F.col("session_end").alias("window_end"), "events", "total")


def apply_keyed_state(panes: DataFrame, keys: Sequence[str], process: Callable, close: Callable, schema: str) -> DataFrame:
    """Run user code over each key's panes in batch order with per-window and per-key state.

    ``panes`` has ``keys``, ``window_start``, ``window_end``, ``batch``, ``wm_before`` (the
    watermark when the batch came in), ``wm_last`` (the last watermark of the input) and the
    pane's values.  ``process(row, window_state, key_state)`` may read and update both dicts.
    As soon as the watermark has passed a window's end, whether or not more of its rows come,
    ``close(window_state, key_state)`` runs and the window's state is gone; later panes of it
    start with an empty one.  Both return the fields of ``schema`` for an output row, or None.
    Rows of ``close`` have ``closed`` set and the last batch that had rows of the window.

    Partitions are sorted and walked row by row: a task holds one key's state and its open
    windows, never all panes of a key.
    """
    keys = list(keys)
    times = {name: epoch_micros(name) for name in ("window_start", "window_end", "wm_before", "wm_last")}
    # No watermark yet: nothing is closed.
    times |= {name: F.coalesce(times[name], F.lit(-(1 << 63))) for name in ("wm_before", "wm_last")}
    key_fields = [f"{panes.schema[k].name} {panes.schema[k].dataType.simpleString()}" for k in keys]
    full_schema = ", ".join([*key_fields, "window_start bigint", "batch int", "closed boolean", schema])
    names = [part.split()[0] for part in full_schema.split(", ")]
    ship_package(panes.sparkSession)
    rows = (panes.withColumns(times).repartition(python_partitions(panes.sparkSession), *keys)
            .sortWithinPartitions(*keys, "batch", "window_start"))

    def results(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
        for key, group in groupby(_rows(batches), lambda row: tuple(row[k] for k in keys)):
            key_state, open_windows = {}, {}

            def closings(watermark: int) -> Iterator[tuple]:
                for start in sorted(w for w, (end, _, _) in open_windows.items() if end <= watermark):
                    _, batch, state = open_windows.pop(start)
                    if (found := close(state, key_state)) is not None:
                        yield *key, start, batch, True, *(found[n] for n in names[len(keys) + 3 :])

            for row in group:
                yield from closings(row["wm_before"])
                _, _, state = open_windows.get(row["window_start"], (0, 0, {}))
                open_windows[row["window_start"]] = row["window_end"], row["batch"], state
                if (found := process(row, state, key_state)) is not None:
                    yield *key, row["window_start"], row["batch"], False, *(found[n] for n in names[len(keys) + 3 :])
            yield from closings(row["wm_last"])

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames(results(batches), names)

    return rows.mapInPandas(run, full_schema).withColumn("window_start", from_micros("window_start"))


def process_windows(df: DataFrame, keys: Sequence[str], window_start: str, fn: Callable, schema: str) -> DataFrame:
    """Run ``fn(pandas_frame)`` over all rows of each key and window; it may emit any rows.

    A window's rows are bounded by the window's length of event time, so one call
    never holds more than one window of one key.
    """
    ship_package(df.sparkSession)
    keyed = [*keys, window_start]
    return df.repartition(python_partitions(df.sparkSession), *keyed).groupBy(*keyed).applyInPandas(fn, schema)


def cogroup_apply(left: DataFrame, right: DataFrame, keys: Sequence[str], fn: Callable, schema: str) -> DataFrame:
    """Run ``fn(left_rows, right_rows)`` per key over both inputs' groups, even if one is empty."""
    ship_package(left.sparkSession)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(fn, schema)


class UserAggregate:
    """A mergeable aggregate written in Python.

    ``create`` makes an empty accumulator, ``add`` folds a pandas Series of values
    into it, ``merge`` combines two accumulators and ``result`` finishes one.
    Accumulators must be JSON-serializable (they travel between tasks as text).
    """

    def create(self):
        raise NotImplementedError

    def add(self, acc, values: pd.Series):
        raise NotImplementedError

    def merge(self, a, b):
        raise NotImplementedError

    def result(self, acc):
        raise NotImplementedError


def _partials(keys, value, agg, batches):
    import json

    for pdf in batches:
        if pdf.empty:
            continue
        out = []
        for key, group in pdf.groupby(list(keys), sort=False, dropna=False):
            key = key if isinstance(key, tuple) else (key,)
            out.append((*key, json.dumps(agg.add(agg.create(), group[value]))))
        yield pd.DataFrame(out, columns=[*keys, "_acc"])


def _finish(keys, agg, pdf: pd.DataFrame) -> pd.DataFrame:
    import json

    acc = agg.create()
    for text in pdf["_acc"]:
        acc = agg.merge(acc, json.loads(text))
    return pd.DataFrame([[*(pdf[k].iloc[0] for k in keys), agg.result(acc)]], columns=[*keys, "result"])


def python_aggregate(df: DataFrame, keys: Sequence[str], value: str, agg: UserAggregate,
                     result_type: str) -> DataFrame:
    """Aggregate ``value`` per key with a user aggregate, combining partials before the shuffle.

    Each task folds its rows into one accumulator per key (so a hot key sends one small
    partial per task, not its rows), then the partials of a key are merged and finished.
    """
    keys = list(keys)
    ship_package(df.sparkSession)
    key_fields = [f"{df.schema[k].name} {df.schema[k].dataType.simpleString()}" for k in keys]
    partial_schema = ", ".join([*key_fields, "_acc string"])
    partials = df.select(*keys, value).mapInPandas(partial(_partials, keys, value, agg), partial_schema)

    def finish(pdf):
        return _finish(keys, agg, pdf)

    return (partials.repartition(python_partitions(df.sparkSession), *keys).groupBy(*keys)
            .applyInPandas(finish, ", ".join([*key_fields, f"result {result_type}"])))
