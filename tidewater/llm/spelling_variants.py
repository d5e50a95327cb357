"""Spelling variants: words one letter apart, grouped under their most frequent form.

A word is a point that counts its letters.  An inserted or deleted letter moves it by one, a
replaced letter by two (one more, one less), so near words lie in a small box around a word,
among the words of its own length and of the lengths beside it.  K-d trees over these points find them:
each level of a tree splits its words by how often one letter occurs, and a search leaves out
every branch that is farther away.  The few words left are compared letter by letter.

Lengths with many words are first cut into cells by a k-d tree over a sample of at most
``SAMPLED_WORDS`` words.  Each word lies in one cell and asks in all cells within reach,
so tasks hold one cell at a time.  They return the number and the most frequent of the near
words found there, one row for each asking word, never the pairs themselves.

Defined results: words keep their accents and the case of accented letters; only A-Z is
lower-cased.  Null texts have no words.  Repeated rows count again.  Words without near words
have ``n_near`` 0 and are their own root.  Of equally frequent near words the first in
code-point order is the form.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir, python_partitions, ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS, LEAST_COUNT = 7, 2
# A near word is a word's form if it is this many times as frequent.
FORM_RATIO = 10
CELL_WORDS, SAMPLED_WORDS = 32_768, 200_000
# Words in a leaf, words that search a tree together, and letters compared at once: memory stays bounded by these.
LEAF_WORDS, ASKING_WORDS, COMPARED_LETTERS = 16, 4096, 1 << 23
FOUND = "word string, n_near long, best struct<n: long, word: string>"


@dataclass
class Tree:
    """A k-d tree; node i has the children ``child[i]`` and the next one, or none (0).

    Its left words hold letter ``letter[i]`` at most ``split[i]`` times.  A node stands for the
    counts from ``low`` to ``high`` and for the points ``order[first:last]``.
    """

    child: np.ndarray
    letter: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    last: np.ndarray
    order: np.ndarray


def letter_counts(words: np.ndarray) -> np.ndarray:
    """Points of equally long words given as rows of letters (Latin-1 codes): how often each letter occurs, up to 255."""
    places = np.where(words < 192, words.astype(np.int64) - 97, words.astype(np.int64) - 192 + 26)
    counts = np.bincount((places + np.arange(len(words))[:, None] * 90).ravel(), minlength=len(words) * 90)
    return np.minimum(counts, 255).astype(np.int16).reshape(len(words), 90)


def build(points: np.ndarray, leaf: int) -> Tree:
    """Split points until no more than ``leaf`` are left together, a whole level at a time, by the letters whose counts vary most."""
    order, first, last = np.arange(len(points)), np.array([0]), np.array([len(points)])
    low, high = np.zeros((1, 90), np.int16), np.full((1, 90), 255, np.int16)
    levels, done = [], 0
    while len(first):
        n = last - first
        held = np.flatnonzero(n)
        starts = np.cumsum(n[held]) - n[held]
        node = np.repeat(held, n[held])
        inside = np.arange(len(node)) + np.repeat(first[held] - starts, n[held])
        mean, squares = np.zeros(low.shape), np.zeros(low.shape)
        if len(held):
            rows = points[order[inside]].astype(float)
            mean[held] = np.add.reduceat(rows, starts) / n[held, None]
            squares[held] = np.add.reduceat(rows**2, starts) / n[held, None]
        spread = squares - mean**2
        letter = spread.argmax(axis=1)
        every = np.arange(len(first))
        split = np.floor(mean[every, letter] + 1e-9).astype(np.int16)
        opened = np.flatnonzero((n > leaf) & (spread[every, letter] > 1e-6))
        child = np.zeros(len(first), np.int64)
        child[opened] = done + len(first) + 2 * np.arange(len(opened))
        levels.append((child, letter, split, low, high, first, last))
        done += len(first)
        # Points of an opened node move to its left or right end; their order is kept otherwise.
        right = points[order[inside], letter[node]] > split[node]
        order[inside] = order[inside[np.lexsort((right, node))]]
        left = np.bincount(node[~right], minlength=len(first))[opened]
        middle = first[opened] + left
        first, last = np.column_stack([first[opened], middle]).ravel(), np.column_stack([middle, last[opened]]).ravel()
        low, high = np.repeat(low[opened], 2, axis=0), np.repeat(high[opened], 2, axis=0)
        pair = 2 * np.arange(len(opened))
        high[pair, letter[opened]] = split[opened]
        low[pair + 1, letter[opened]] = split[opened] + 1
    return Tree(*(np.concatenate(x) for x in zip(*levels, strict=True)), order)


def leaves(tree: Tree, points: np.ndarray, more: int, fewer: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (point, leaf) for every leaf whose box a point reaches with at most ``more`` additional and ``fewer`` missing letters."""
    who, node = np.arange(len(points), dtype=np.int32), np.zeros(len(points), np.int32)
    added, lost = np.zeros((2, len(points)), np.int16)
    found = []
    while len(who):
        end = tree.child[node] == 0
        found.append((who[end], node[end]))
        who, node, added, lost = (x[~end] for x in (who, node, added, lost))
        letter = tree.letter[node]
        at, split, child = points[who, letter], tree.split[node], tree.child[node]
        # Only the side that does not hold the point is farther away than the node was.
        up = np.maximum(0, split + 1 - np.maximum(at, tree.low[node, letter]))
        down = np.maximum(0, np.minimum(at, tree.high[node, letter]) - split)
        right, left = added + up <= more, lost + down <= fewer
        who, node = np.concatenate([who[left], who[right]]), np.concatenate([child[left], child[right] + 1])
        added, lost = np.concatenate([added[left], (added + up)[right]]), np.concatenate([(lost + down)[left], lost[right]])
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def marks(points: np.ndarray) -> np.ndarray:
    """Which letters a word has once and twice, in 64 bits; a letter more or less changes one bit at most."""
    accents = points[:, 26:].reshape(len(points), 8, 8).max(axis=1)
    bits = np.concatenate([points[:, :26] > 0, points[:, :26] > 1, accents > 0, np.zeros((len(points), 4), bool)], axis=1)
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words in the rows of ``a`` become those of ``b`` by one replaced or (``b`` longer) inserted letter."""
    n = a.shape[1]
    if b.shape[1] == n:
        return (a != b).sum(axis=1) == 1
    head = np.logical_and.accumulate(a == b[:, :n], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= n


def near_words(asking: np.ndarray, words: np.ndarray, tree: Tree, marked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``asking``, row of ``words``) one edit apart, in portions; ``tree`` holds ``words``, ``marked`` their marks in its order."""
    points, longer = letter_counts(asking), words.shape[1] - asking.shape[1]
    who, leaf = leaves(tree, points, int(longer >= 0), int(longer <= 0))
    first, size, own = tree.first[leaf], tree.last[leaf] - tree.first[leaf], marks(points)
    ends = np.cumsum(size)
    cuts = np.append(np.searchsorted(ends, np.arange(0, int(size.sum()), COMPARED_LETTERS // words.shape[1] + 1)), len(ends))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        n = size[a:b]
        place = np.repeat(first[a:b] - (ends[a:b] - n), n) + np.arange(ends[a] - size[a], ends[b - 1]) if b > a else np.zeros(0, int)
        x = np.repeat(who[a:b], n)
        alike = np.bitwise_count(own[x] ^ marked[place]) <= 2
        x, y = x[alike], tree.order[place[alike]]
        near = one_edit_apart(asking[x], words[y]) if longer >= 0 else one_edit_apart(words[y], asking[x])
        yield x[near], y[near]


def letters(words: list[str]) -> np.ndarray:
    """Equally long words as rows of Latin-1 codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def occurring_words(docs: DataFrame, change: Column | None = None) -> DataFrame:
    """``word, n``: words of at least ``LEAST_LETTERS`` letters in all texts of (doc_id, text) and how often they occur.

    ``change`` may turn a found ``word`` into another one first.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{LEAST_LETTERS},}}"), F.lit(0))
    found = docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))
    if change is not None:
        found = found.withColumn("word", change)
    return found.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))


def with_lost_letters(one_in: int = 31) -> Column:
    """Takes one letter out of about every ``one_in``-th ``word`` of a document, always the same one."""
    h = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word")))
    at = (h % F.length("word")).cast("int")
    return F.when(h % one_in == 0, F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))).otherwise(F.col("word"))


def cells(words: DataFrame) -> DataFrame:
    """``length, cell, asks, word, n``: each word once in its own cell, and once (asking) in each cell that may hold near words."""
    sizes = words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n"))
    large = {r.length: r.n for r in sizes.where(F.col("n") > CELL_WORDS).collect()}
    every = max(1, math.ceil(sum(large.values()) / SAMPLED_WORDS * 1.1))
    sample: dict[int, list[str]] = {length: [] for length in large}
    for r in words.where(F.length("word").isin(list(large)) & (F.pmod(F.xxhash64("word"), F.lit(every)) == 0)).select("word").limit(SAMPLED_WORDS).collect():
        sample[len(r.word)].append(r.word)
    trees = {n: build(letter_counts(letters(s)), max(1, CELL_WORDS * len(s) // large[n])) for n, s in sample.items() if s}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for n in np.unique(lengths):
                rows = np.flatnonzero(lengths == n)
                own = batch.take(pa.array(rows))
                points = letter_counts(letters(own.column("word").to_pylist())) if {n - 1, n, n + 1} & set(trees) else None
                for at, asks, more, fewer in ((n, 0, 0, 0), (n - 1, 1, 0, 1), (n, 1, 1, 1), (n + 1, 1, 1, 0)):
                    if at < LEAST_LETTERS:
                        continue
                    who, cell = leaves(trees[at], points, more, fewer) if at in trees else (np.arange(len(rows)), np.zeros(len(rows), np.int64))
                    sent = own.take(pa.array(who))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(who), at, np.int32)), pa.array(cell), pa.array(np.full(len(who), asks, np.int32)), sent.column("word"), sent.column("n")],
                                                     ["length", "cell", "asks", "word", "n"])

    return words.select(F.length("word").alias("length"), "word", "n").mapInArrow(run, "length int, cell long, asks int, word string, n long")


def near_word_counts(words: DataFrame) -> DataFrame:
    """``word, n_near, best``: how many words are one edit away from each of (word, n), and the most frequent of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held, counts, tree, codes, marked = None, [], [], None, None, None
        for batch in batches:
            where = list(zip(*(batch.column(c).to_pylist() for c in ("length", "cell", "asks")), strict=True))
            names, n, start = batch.column("word").to_pylist(), batch.column("n").to_numpy(), 0
            while start < len(where):
                key, end = (*where[start], len(names[start])), start + 1
                while end < len(where) and end - start < ASKING_WORDS and (*where[end], len(names[end])) == key:
                    end += 1
                if key[:2] != here:
                    here, held, counts, tree = key[:2], [], [], None
                if not key[2]:
                    held += names[start:end]
                    counts.append(n[start:end])
                elif held:
                    if tree is None:
                        codes, counts = letters(held), [np.concatenate(counts)]
                        points = letter_counts(codes)
                        tree = build(points, LEAF_WORDS)
                        marked = marks(points)[tree.order]
                        # Better forms have lower numbers: more frequent ones, then those first in code-point order.
                        in_order = np.lexsort((np.argsort(np.argsort(np.array(held, object))), -counts[0]))
                        rank = np.argsort(in_order)
                    total, best = np.zeros(end - start, np.int64), np.full(end - start, len(held))
                    for a, b in near_words(letters(names[start:end]), codes, tree, marked):
                        total += np.bincount(a, minlength=len(total))
                        np.minimum.at(best, a, rank[b])
                    some = np.flatnonzero(total)
                    forms = in_order[best[some]]
                    form = pa.StructArray.from_arrays([pa.array(counts[0][forms]), pa.array([held[i] for i in forms], pa.string())], ["n", "word"])
                    yield pa.RecordBatch.from_arrays([pa.array([names[start + i] for i in some], pa.string()), pa.array(total[some]), form], ["word", "n_near", "best"])
                start = end

    tasks = python_partitions(words.sparkSession)
    dealt = cells(words).repartition(tasks, "length", "cell").sortWithinPartitions("length", "cell", "asks", F.length("word"))
    # Most frequent first, then the first in code-point order.
    best = F.min(F.struct((-F.col("best.n")).alias("less"), F.col("best.word").alias("word")))
    return dealt.mapInArrow(run, FOUND).groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def spelling_forms(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of the distinct words (word, n).

    ``form`` is the most frequent near word if it is ``FORM_RATIO`` times as frequent, ``root``
    the last word reached from form to form.
    """
    ship_package(words.sparkSession)
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    found = words.join(near_word_counts(words), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.word").alias("near"), (-F.col("best.less")).alias("near_n"))
    clear = F.col("near_n") >= FORM_RATIO * F.col("n")
    found = found.select("word", "n", "n_near", F.when(clear, F.col("near")).alias("form"), F.when(clear, F.col("near_n")).alias("form_n")).checkpoint()
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ten times as frequent as the word before it, which bounds the steps; each turn doubles those taken.
    most = found.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(math.log(most, FORM_RATIO) + 1))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling forms of all words that occur at least twice in the documents, some of which have lost a letter."""
    words = occurring_words(spark.read.parquet(f"{data_dir}/documents.parquet"), with_lost_letters())
    return spelling_forms(words.where(F.col("n") >= LEAST_COUNT))
