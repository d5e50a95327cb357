"""Repeated passages by a sparse suffix array.

Only the suffixes at content-chosen anchors are kept, one for each dozen words or so, and of
these only the ones whose first words occur elsewhere.  They are sorted over the cluster in
two orders: by the words that follow, and, among equal anchors, by the words before.  A
suffix shares its longest run of words on either side with one of its two neighbours in the
order of that side.  Neighbours are compared on both sides of the anchor, and matches
reported from 50 words on.

Both orders are sorted by range, with the place as the last key, so a passage that a third of
all texts share is spread over many tasks.  Each task also returns its first and last suffix,
and one small step compares those across the borders.

Every word reported lies in a passage of at least ``window`` words that occurs elsewhere.  A
passage is missed only if at all of its anchors other texts stand between its copies in both
orders, each sharing more words on one side but fewer than ``window`` in all.

Defined results: null, wordless and shorter texts have no repeats; repeats within one text
count; rows without an id are not looked at; rows that repeat an id count as repeats.
Words are compared by 32-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.repeats import merged, neighbourhood, packed, repeated_anchors, with_contexts
from tidewater.session import ensure_checkpoint_dir, python_partitions, ship_package

WINDOW_WORDS = 50
ANCHOR_WORDS = 20
SUFFIX = "doc_id long, place int, after binary, before binary"
SORTED = f"{SUFFIX}, by_left boolean"


def shared_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of the rows of two matrices."""
    differs = a != b
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def unpacked(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Binary values of 32-bit items as a matrix, and their lengths."""
    lengths = np.diff(np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]) // 4
    out = np.zeros((len(values), width), np.uint32)
    out[np.arange(width) < lengths[:, None]] = np.frombuffer(b"".join(values.to_pylist()), np.uint32)
    return out, lengths


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``span_id`` (a doc_id) and ``spans``: stretches of words that also occur elsewhere, ``window`` words or more."""
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    anchor = min(ANCHOR_WORDS, window // 2)
    span = window - anchor + 1

    def make(words, a, text, ids) -> pa.RecordBatch:
        after = np.minimum(window, words.bounds[text + 1] - a.place)
        before = np.minimum(span, a.place - words.bounds[text])
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(a.place - words.bounds[text], pa.int32()), packed(neighbourhood(words, a.place, window), after),
             packed(neighbourhood(words, a.place - span, span)[:, ::-1], before)], ["doc_id", "place", "after", "before"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, ends, rows = None, [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ends = [ends[0] if ends else batch.slice(0, 1), batch.slice(batch.num_rows - 1)]
            rows += batch.num_rows
            if last:
                batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            last = batch.slice(batch.num_rows - 1)
            (after, n_after), (before, n_before) = unpacked(batch.column("after"), window), unpacked(batch.column("before"), span)
            right = np.minimum(shared_prefix(after[1:], after[:-1]), np.minimum(n_after[1:], n_after[:-1]))
            left = np.minimum(shared_prefix(before[1:], before[:-1]), np.minimum(n_before[1:], n_before[:-1]))
            # Where one order ends and the other begins, a suffix could meet itself.
            by_left = batch.column("by_left").to_numpy(zero_copy_only=False)
            hit = np.flatnonzero((left + right >= window) & (by_left[1:] == by_left[:-1]))
            at, left, right = np.append(hit, hit + 1), np.tile(left[hit], 2), np.tile(right[hit], 2)
            place = batch.column("place").to_numpy()[at]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at)), pa.array(place - left, pa.int32()), pa.array(place + right, pa.int32()), pa.nulls(len(at), border)],
                ["doc_id", "first", "last", "border"])
        if ends:
            ends = pa.Table.from_batches(ends[-rows:]).to_pylist()  # a lone suffix is both ends, and returned once
            yield pa.RecordBatch.from_arrays([*(pa.nulls(len(ends), t) for t in (pa.int64(), pa.int32(), pa.int32())), pa.array(ends, border)], ["doc_id", "first", "last", "border"])

    border = pa.struct([("doc_id", pa.int64()), ("place", pa.int32()), ("after", pa.binary()), ("before", pa.binary()), ("by_left", pa.bool_())])
    schema = f"doc_id long, first int, last int, border struct<{SORTED.replace(' ', ':').replace(',:', ',')}>"
    follows = F.when(F.col("by_left"), F.substring("after", 1, 4 * anchor)).otherwise(F.col("after"))
    order = ["by_left", follows, "before", "after", "doc_id", "place"]
    found = repeated_anchors(docs, anchor, span).checkpoint()
    suffixes = with_contexts(docs, found, found.count(), anchor, span, make, SUFFIX).withColumn("by_left", F.explode(F.array(F.lit(False), F.lit(True))))
    compared = suffixes.repartitionByRange(python_partitions(spark), *order).sortWithinPartitions(*order).mapInArrow(compare, schema).checkpoint()
    # At most two suffixes for each task, whatever the size of the corpus.
    borders = compared.where("border is not null").select("border.*").coalesce(1).sortWithinPartitions(*order).mapInArrow(compare, schema)
    return merged(compared.unionByName(borders).where("border is null").drop("border"))


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each repeated passage: ``doc_id, first_word, n_words`` (words counted from 0)."""
    found = repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("span_id").alias("doc_id"), F.explode("spans").alias("s")).select(
        "doc_id", F.col("s.first").cast("long").alias("first_word"), (F.col("s.last") - F.col("s.first")).cast("long").alias("n_words"))
