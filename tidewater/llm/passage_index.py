"""Repeated passages by full-text index: backward search over the repeating parts of the corpus.

A word is removed when it lies in a window of 35 words that also starts anywhere else.
Windows anchored at repeated words are gathered by anchor into shards of bounded size, so
all copies of a window meet in one shard.  Each shard gets a compressed index (the
Burrows-Wheeler transform of its words in a wavelet matrix with bit-packed ranks), and its
texts stream through it backwards: the search tells how far back the words before each
point still occur twice, which decides whole stretches of windows at once.

An anchor with very many copies is dealt over several shards; its distinct windows are then
matched between shards by hash, with partial counts, so no shard grows with a popular passage.

Defined results: a null or wordless text has no words and keeps none; a text of fewer than 35
words keeps all; windows are judged on the input, repeats within one text included; rows
without an id keep all words and are not looked at; rows that repeat an id count as repeats.
Words are compared by 32-bit hashes, 35 in a row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.repeats import beside, merged, neighbourhood, packed, repeated_anchors, with_contexts
from tidewater.llm.words import sequence_hashes, slices, split_words
from tidewater.session import ensure_checkpoint_dir, python_partitions, ship_package

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
SHARD_PASSAGES = 20_000


class WaveletMatrix:
    """Counts any symbol in any prefix of a sequence, one packed bit plane per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for bit in range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            plane = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(plane), dtype=np.int64))[:-1].astype(np.int32)
            self.levels.append((bit, plane, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where a prefix of length ``at`` ends among the equal symbols of the last level."""
        for bit, plane, before, zeros in self.levels:
            block = at >> 6
            ones = before[block] + np.bitwise_count(plane[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))).astype(np.int64)
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at


class PassageIndex:
    """FM-index over short passages of words; the passages are searched against all of them."""

    def __init__(self, passages: list[np.ndarray]):
        self.lengths = np.array([len(p) for p in passages])
        self.begin = np.cumsum(self.lengths + 1) - self.lengths - 1
        n, count = int((self.lengths + 1).sum()), len(passages)
        stops = self.begin + self.lengths
        words = np.ones(n, bool)
        words[stops] = False
        symbols, ids = np.unique(np.concatenate(passages), return_inverse=True)
        self.text = np.zeros(n, np.int64)  # 0 stands for the end of any passage
        self.text[words] = ids + 1
        # Sort suffixes by doubling; each end is a symbol of its own, so the order is settled within one passage.
        rank = self.text + count
        rank[stops] = np.arange(count)
        reach = 1
        while reach <= self.lengths.max():
            ahead = np.zeros(n, np.int64)
            ahead[:-reach] = rank[reach:] + 1
            rank = np.unique(rank * (n + count + len(symbols) + 2) + ahead, return_inverse=True)[1]
            reach *= 2
        order = np.argsort(rank)
        last = self.text[order - 1]
        self.matrix = WaveletMatrix(last, len(symbols) + 1)
        self.first = np.append(0, np.cumsum(np.bincount(self.text, minlength=len(symbols) + 1)))
        every = np.arange(len(symbols) + 1)
        self.base = self.matrix.descend(every, np.zeros(len(every), np.int64))

    def depth(self, passage: np.ndarray, end: np.ndarray, most: int) -> np.ndarray:
        """How many words before ``end`` (within each passage) occur at least twice in a row, up to ``most``."""
        found = np.zeros(len(end), np.int64)
        lane, low, high = np.arange(len(end)), np.zeros(len(end), np.int64), np.full(len(end), len(self.text))
        at = self.begin[passage] + end
        for step in range(most):
            symbol = self.text[at[lane] - 1 - step]
            base = self.first[symbol] - self.base[symbol]
            low, high = self.matrix.descend(symbol, low) + base, self.matrix.descend(symbol, high) + base
            twice = high - low > 1
            lane, low, high = lane[twice], low[twice], high[twice]
            found[lane] += 1
            if not len(lane):
                break
        return found

    def covered(self, window: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """For the first ``count`` passages, the first and last word (exclusive) in windows occurring twice; equal if none.

        Passages are shorter than two windows, so everything between the first and the last
        repeated window is covered by these two.
        """
        first, last = np.zeros(count, np.int64), np.zeros(count, np.int64)
        open_, end = np.arange(count), np.full(count, window)
        while len(open_):  # a window that fails rules out all that hold the same unique words
            depth = self.depth(open_, end, window)
            hit = depth == window
            first[open_[hit]], last[open_[hit]] = end[hit] - window, end[hit]
            end = end - depth + window
            go = ~hit & (end <= self.lengths[open_])
            open_, end = open_[go], end[go]
        open_ = np.flatnonzero(last)
        end = self.lengths[open_]
        while len(open_):
            hit = self.depth(open_, end, window) == window
            last[open_[hit]] = end[hit]
            end = end - 1
            go = ~hit & (end > last[open_])
            open_, end = open_[go], end[go]
        return first, last


def repeated_words(docs: DataFrame, window: int = WINDOW_WORDS, shard_passages: int = SHARD_PASSAGES) -> DataFrame:
    """``span_id`` (a doc_id) and ``spans``: the stretches of words that lie in repeated windows."""
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    span = window - ANCHOR_WORDS + 1
    found = repeated_anchors(docs, ANCHOR_WORDS, span).checkpoint()
    count, passages = found.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    shards = max(1, -(-passages // shard_passages))
    # Anchors with more copies than a shard holds; there are fewer of them than shards.
    popular = found.where(F.col("n") > shard_passages).sort("key").toPandas().to_numpy(np.int64).reshape(-1, 2)

    def make(words, a, text, ids) -> pa.RecordBatch:
        lengths = a.last - a.first + window
        parts = np.ones(len(a.keys), np.int64)  # shards an anchor is dealt over
        if len(popular):
            keys, often = popular.T
            at = np.minimum(np.searchsorted(keys, a.keys.view(np.int64)), len(keys) - 1)
            parts = np.where(keys[at] == a.keys.view(np.int64), -(-often[at] // shard_passages), 1)
        part = np.where(parts > 1, (a.first * 0x9E3779B1 + text) % parts, 0)
        shard = ((a.keys >> np.uint64(1)).astype(np.int64) + part) % shards
        return pa.RecordBatch.from_arrays([pa.array(shard), pa.array(parts > 1), ids, pa.array(a.first - words.bounds[text]), packed(neighbourhood(words, a.first, window + span - 1), lengths)],
                                          ["shard", "dealt", "doc_id", "first", "words"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, now = [], None
        for batch in batches:
            shard = batch.column("shard").to_numpy()
            cuts = np.flatnonzero(np.diff(shard)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(shard)], strict=True):
                if a < b:
                    if held and shard[a] != now:
                        yield from look_up(pa.Table.from_batches(held))
                        held = []
                    now = shard[a]
                    held.append(batch.slice(a, b - a))
        if held:
            yield from look_up(pa.Table.from_batches(held))

    def look_up(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        passages = [np.frombuffer(x, np.uint32) for x in rows["words"].to_pylist()]
        # Equal passages are searched once; two of them in the index tell as much as thousands.
        number: dict[bytes, int] = {}
        which = np.array([number.setdefault(x.tobytes(), len(number)) for x in passages])
        distinct = [np.frombuffer(x, np.uint32) for x in number]
        again = [distinct[i] for i in np.flatnonzero(np.bincount(which) > 1)]
        first, last = (x[which] for x in PassageIndex(distinct + again).covered(window, len(distinct)))
        ids, offset, dealt = (rows[c].to_numpy() for c in ("doc_id", "first", "dealt"))
        hit = np.flatnonzero(last > first)
        yield rows_of(ids[hit], offset[hit] + first[hit], offset[hit] + last[hit], None)
        # Distinct windows of dealt anchors, with their place if they are still undecided.
        places = [(i, s) for i in np.flatnonzero(dealt) for s in range(len(passages[i]) - window + 1)]
        if places:
            at, start = np.array(places).T
            hashes = np.concatenate([sequence_hashes(passages[i].astype(np.uint64), window)[: len(passages[i]) - window + 1] for i in np.flatnonzero(dealt)]).view(np.int64)
            _, one = np.unique(hashes, return_index=True)
            yield rows_of(ids[at[one]], (offset[at] + start)[one], (offset[at] + start)[one] + window, hashes[one])

    def rows_of(ids, first, last, hashes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.nulls(len(ids), pa.int64()) if hashes is None else pa.array(hashes)],
                                          ["doc_id", "first", "last", "window"])

    contexts = with_contexts(docs, found, count, ANCHOR_WORDS, span, make, "shard long, dealt boolean, doc_id long, first long, words binary")
    looked_up = (contexts.repartition(python_partitions(spark), "shard").sortWithinPartitions("shard")
                 .mapInArrow(search, "doc_id long, first int, last int, window long").checkpoint())
    between = looked_up.where("window is not null")
    again = between.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    return merged(looked_up.where("window is null").drop("window").unionByName(between.join(again, "window").select("doc_id", "first", "last")))


def without_repeated_words(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_words, n_removed, kept_sha256``; the digest is of the kept words joined by blanks."""
    found = beside(repeated_words(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            raw, removed, digests = words.data.tobytes(), [], []
            ends = words.starts + words.lengths
            for a, b, spans in zip(words.bounds[:-1], words.bounds[1:], batch.column("spans").to_pylist(), strict=True):
                kept = np.ones(b - a, bool)
                for s in spans or ():
                    kept[s["first"] : s["last"]] = False
                removed.append(int(b - a - kept.sum()))
                at = a + np.flatnonzero(kept)
                digests.append(hashlib.sha256(b" ".join([raw[s:e] for s, e in zip(words.starts[at].tolist(), ends[at].tolist(), strict=True)])).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.bounds), pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(found, F.col("doc_id") == F.col("span_id"), "left")
    return rows.select("doc_id", "text", "spans").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def document_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the words of repeated 35-word windows from every document."""
    return without_repeated_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
