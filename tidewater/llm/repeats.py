"""Where texts may repeat each other: anchors whose words occur more than once.

Shared by the operators that look for repeated passages.  Every window of words is anchored
at one place chosen by its content; a window can only occur twice if the words at its anchor
do.  Counting anchors therefore leaves just the parts of the corpus that repeat, at the price
of one hash for each dozen words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.words import Words, anchors, slices, split_words

# Per-document lists up to this size reach the texts by broadcast; longer ones by a shuffle of both.
BROADCAST_BYTES = 16 << 20
# A filter of repeated words has 16 to 32 bits for each of them, and at most 2 ** FILTER_BITS (32 MB).  Its
# two places for a key are taken from the key's bits from these on.
KEY_BITS, FILTER_BITS, KEY_SHIFTS = 16, 28, (0, 32)


def beside(df: DataFrame) -> DataFrame:
    """Compute a table once and mark it for broadcast if its measured size allows."""
    df = df.checkpoint()
    size = df.agg(F.sum(F.octet_length(F.to_csv(F.struct(*[F.col(c).cast("string") for c in df.columns]))))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def repeated_anchors(docs: DataFrame, length: int, span: int) -> DataFrame:
    """``key`` (a hash of the words at an anchor) and ``n``, for words anchored more than once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(anchors(split_words(batch.column("text")), length, span).keys.view(np.int64))], ["key"])

    return docs.select("text").mapInArrow(run, "key long").groupBy("key").agg(F.count("*").alias("n")).where("n > 1")


def key_filter(keys: DataFrame, count: int) -> np.ndarray:
    """A Bloom filter of ``count`` keys: bytes with two bits set for each key.

    Its size is bounded.  With more keys than it has room for, more others pass as well.
    """
    bits = 1 << min(FILTER_BITS, max(15, (KEY_BITS * count).bit_length()))
    place = F.explode(F.array(*[F.shiftrightunsigned("key", by).bitwiseAND(F.lit(bits - 1)) + 1 for by in KEY_SHIFTS]))
    rows = (keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    out = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for r in rows:
        out[r.part - 1] = np.frombuffer(r.bits, np.uint8)
    return out.ravel()


def passing(keys: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Which keys the filter ``held`` lets through: all that it was made of, and a few others."""
    places = [(keys >> np.uint64(by) & np.uint64(8 * len(held) - 1)).astype(np.int64) for by in KEY_SHIFTS]
    return np.logical_and.reduce([held[at >> 3] >> (at & 7).astype(np.uint8) & 1 for at in places])


def with_contexts(docs: DataFrame, keys: DataFrame, count: int, length: int, span: int, make: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
    """Rows made from the anchors of each text whose words are among the ``count`` repeated ``keys``.

    ``make(words, a, text, ids)`` gets the words of some texts, these anchors, and the text and
    doc_id each belongs to.  The texts are read where they lie and not shuffled; the price is a
    few anchors that do not repeat.
    """
    held = docs.sparkSession.sparkContext.broadcast(key_filter(keys, count))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            a = anchors(words, length, span)
            at = np.flatnonzero(passing(a.keys, held.value))
            chosen = type(a)(a.place[at], a.first[at], a.last[at], a.keys[at])
            text = np.searchsorted(words.bounds, chosen.place, side="right") - 1
            yield make(words, chosen, text, batch.column("doc_id").take(pa.array(text)))

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def neighbourhood(words: Words, begin: np.ndarray, size: int) -> np.ndarray:
    """32-bit hashes of the ``size`` words from each place in ``begin`` (a matrix; anything beyond the batch is 0)."""
    short = np.concatenate([np.zeros(size, np.uint32), (words.hashes >> np.uint64(32)).astype(np.uint32), np.zeros(size, np.uint32)])
    return np.lib.stride_tricks.sliding_window_view(short, size)[begin + size]


def packed(rows: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Rows of a matrix as binary values, cut to ``lengths`` items."""
    width = rows.itemsize
    if lengths is None:
        lengths = np.full(len(rows), rows.shape[1])
    data = np.ascontiguousarray(rows)[np.arange(rows.shape[1]) < lengths[:, None]]
    offsets = np.append(0, np.cumsum(lengths * width)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())])


def merged(spans: DataFrame) -> DataFrame:
    """Join touching spans (doc_id, first, last) of each document: ``span_id, spans`` (sorted, from first word up to last)."""
    in_order = Window.partitionBy("doc_id").orderBy("first", "last")
    so_far = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("new", F.coalesce((F.col("first") > so_far).cast("int"), F.lit(1))).withColumn("stretch", F.sum("new").over(in_order))
            .groupBy("doc_id", "stretch").agg(F.min("first").cast("int").alias("first"), F.max("last").cast("int").alias("last"))
            .groupBy(F.col("doc_id").alias("span_id")).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")))
