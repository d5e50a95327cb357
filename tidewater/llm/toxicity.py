"""Toxicity scores from a sparse linear model over hashed word sequences.

The features of a text are the distinct words, pairs of neighbours and pairs with one word
between them, lower-cased and hashed; words also count by their first letters, since
insults inflect.  Logistic regression is fitted with the
follow-the-regularised-leader rule: every feature has its own learning rate, and the L1
term keeps all but the telling features at exactly zero, so the model is a short list that
is cheap to send to every task.

Defined results: a null, empty or wordless text has the score of the model's bias alone;
equal texts score alike; without labelled rows every score is 0.5 less a hair, and no text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.labelled import fit_in_task, held_out, labelled_sample
from tidewater.llm.words import Words, mix, slices, split_words
from tidewater.session import ship_package

BITS = 20
# Labelled documents to learn from, at most.
SAMPLE_ROWS = 12_000
STEMS = (4, 6)
FOLDS, HELD_OUT_FOLD = 5, 0
# ASCII characters other than letters and digits part words here, so "trash," is "trash".
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())


@dataclass
class SparseModel:
    """Non-zero weights by feature, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def stems(words: Words) -> list[np.ndarray]:
    """Hashes of the first bytes of each word, for each length in ``STEMS``."""
    h, out = np.zeros(len(words.hashes), np.uint64), []
    data = np.append(words.data, np.zeros(max(STEMS), np.uint8))
    for k in range(max(STEMS)):
        letter = np.where(k < words.lengths, data[words.starts + k], 0).astype(np.uint64)
        h = (h + letter) * np.uint64(0x9E3779B97F4A7C15)
        if k + 1 in STEMS:
            out.append(mix(h + np.uint64(k)))
    return out


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, repeats included, and the text each belongs to."""
    h, text = words.hashes, words.text_of()
    found, owner = [h, *stems(words)], [text] * (1 + len(STEMS))
    for gap, seed in ((1, 0x51ED270B), (2, 0x2545F491)):
        same = text[gap:] == text[:-gap]
        pair = mix(h[:-gap] * np.uint64(0x9E3779B97F4A7C15) + h[gap:] + np.uint64(seed))
        found.append(pair[same])
        owner.append(text[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owner)


def fit(batches: Iterator[pa.RecordBatch], alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0,
        steps: int = 10_000) -> dict:
    """Fit on rows of (text, label), one document at a time, in two passes or as many as make ``steps`` (30 at most)."""
    rows = []
    for batch in slices(batches, "text"):
        found, owner = features(split_words(batch.column("text"), PUNCTUATION, lower=True))
        distinct = np.unique(owner << BITS | found)
        cuts = np.searchsorted(distinct, np.arange(batch.num_rows + 1) << BITS)
        found = (distinct & ((1 << BITS) - 1)).astype(np.int32)
        rows += [(found[a:b].copy(), y) for a, b, y in zip(cuts[:-1], cuts[1:], batch.column("label").to_pylist(), strict=True)]
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)  # the last place is the bias

    def weights(at: np.ndarray | slice) -> np.ndarray:
        own = z[at]
        return np.where(np.abs(own) <= l1, 0.0, (np.sign(own) * l1 - own) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(min(30, max(2, steps // max(1, len(rows))))):
        for found, label in rows:
            at = np.append(found, 1 << BITS)
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            before = n[at]
            z[at] += g - (np.sqrt(before + g * g) - np.sqrt(before)) / alpha * w
            n[at] = before + g * g
    w = weights(slice(None))
    at = np.flatnonzero(w[:-1])
    return {"features": at, "weights": w[at], "bias": float(w[-1])}


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> SparseModel:
    """Learn ``labels.toxic`` from at most ``rows`` labelled documents outside the held-out fold."""
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, "toxic", ~held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD), rows)
    return SparseModel(**fit_in_task(sample, fit))


def score(docs: DataFrame, model: SparseModel, column: str = "score") -> DataFrame:
    """Add the probability that each text is toxic; one pass, no shuffle, all other columns kept."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BITS)
        table[model.features] = model.weights
        for batch in slices(batches, "text"):
            found, owner = features(split_words(batch.column("text"), PUNCTUATION, lower=True))
            telling = np.flatnonzero(table[found])
            distinct = np.unique(owner[telling] << BITS | found[telling])
            total = model.bias + np.bincount(distinct >> BITS, table[distinct & ((1 << BITS) - 1)], batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], [*batch.schema.names, column])

    kept = docs.drop(column) if column in docs.columns else docs
    return kept.mapInArrow(run, kept.withColumn(column, F.lit(0.5)).schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted`` (1 from a score of 0.5)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(docs, model).select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
