"""Text quality from passages: attention-based multiple-instance learning.

A document is a bag of passages of 64 words.  Each passage is described by its characters,
word lengths and repeats, and encoded by a small network; gated attention, learned from the
labels of whole documents, decides how much each passage counts; the weighted sum of the
encodings gives the score.  A few bad passages can thus sink a long text without any label
saying where they are.

Defined results: a null, empty or wordless text is one passage with all features zero;
equal texts score alike; without labelled rows the model is untrained and scores stay near 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.labelled import fit_in_task, held_out, labelled_sample
from tidewater.llm.words import buffer_of, mix, sequence_hashes, slices, split_words
from tidewater.session import ship_package

PASSAGE_WORDS = 64
# Labelled documents to learn from, at most.
SAMPLE_ROWS = 8_000
FOLDS, HELD_OUT_FOLD = 4, 2
GOOD = 0.7


def byte_classes() -> np.ndarray:
    """Classes of bytes whose shares describe a passage: each ASCII symbol alone, and the larger kinds."""
    table = np.zeros(256, np.int64)
    symbols = [c for c in range(33, 127) if not chr(c).isalnum()]
    table[symbols] = np.arange(5, 5 + len(symbols))
    table[ord("0") : ord("9") + 1] = 1
    table[ord("A") : ord("Z") + 1] = 2
    table[ord("a") : ord("z") + 1] = 3
    table[128:] = 4
    return table


CLASSES = 37
FEATURES = CLASSES + 3


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage, and the place of each text's first passage."""
    data, _ = buffer_of(texts)
    words = split_words(texts)
    counts = np.diff(words.bounds)
    per_text = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.cumsum(per_text) - per_text
    total = int(per_text.sum())
    text = words.text_of()
    inside = np.arange(len(text)) - words.bounds[text]
    owner = first[text] + inside // PASSAGE_WORDS
    size = np.bincount(owner, minlength=total)
    out = np.zeros((total, FEATURES), np.float32)
    if len(text):
        ends = np.append(words.starts[1:], len(data))
        place = np.repeat(owner, ends - words.starts)
        kinds = byte_classes()[data[words.starts[0] :]]
        shares = np.bincount(place * CLASSES + kinds, minlength=total * CLASSES).reshape(total, CLASSES)
        out[:, :CLASSES] = np.sqrt(shares / np.maximum(1, shares.sum(axis=1, keepdims=True)))
        out[:, CLASSES] = np.bincount(owner, words.lengths, total) / np.maximum(1, size) / 10
        out[:, CLASSES + 1] = size / PASSAGE_WORDS
        # Share of words that start a run of three that the text holds more than once.
        runs = mix(sequence_hashes(words.hashes, 3) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(runs)
        same = runs[order][1:] == runs[order][:-1]
        repeated = np.zeros(len(runs), bool)
        repeated[order[1:]] = same
        repeated[order[:-1]] |= same
        out[:, CLASSES + 2] = np.bincount(owner, repeated, total) / np.maximum(1, size)
    return out, first


class AttentionModel:
    """Passage encoder, gated attention and document score."""

    def __init__(self, hidden: int = 16, gate: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.p = {"W": draw(0, 0.3, (FEATURES, hidden)), "b": np.zeros(hidden), "V": draw(0, 0.3, (hidden, gate)),
                  "U": draw(0, 0.3, (hidden, gate)), "w": draw(0, 0.3, gate), "c": draw(0, 0.3, hidden), "d": np.zeros(1)}

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.p, {}
        f["doc"] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
        f["h"] = np.tanh(x @ p["W"] + p["b"])
        f["t"] = np.tanh(f["h"] @ p["V"])
        f["s"] = 1 / (1 + np.exp(-(f["h"] @ p["U"])))
        e = (f["t"] * f["s"]) @ p["w"]
        e = np.exp(e - np.maximum.reduceat(e, first)[f["doc"]])
        f["a"] = e / np.add.reduceat(e, first)[f["doc"]]
        f["z"] = np.add.reduceat(f["a"][:, None] * f["h"], first)
        f["y"] = 1 / (1 + np.exp(-np.clip(f["z"] @ p["c"] + p["d"], -35, 35)))
        return f

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        p, f = self.p, self.forward(x, first)
        h, t, s, a, doc = f["h"], f["t"], f["s"], f["a"], f["doc"]
        g = (f["y"] - label) / len(first)
        back = np.outer(g, p["c"])[doc]
        toward = (h * back).sum(axis=1)
        e = a * (toward - np.add.reduceat(a * toward, first)[doc])
        gate = np.outer(e, p["w"])
        dt, ds = gate * s * (1 - t * t), gate * t * s * (1 - s)
        dh = (a[:, None] * back + dt @ p["V"].T + ds @ p["U"].T) * (1 - h * h)
        return {"W": x.T @ dh, "b": dh.sum(axis=0), "V": h.T @ dt, "U": h.T @ ds, "w": (t * s).T @ e, "c": f["z"].T @ g, "d": g.sum(keepdims=True)}


def fit(batches: Iterator[pa.RecordBatch], passes: int = 30, batch_docs: int = 64, rate: float = 0.01) -> dict:
    """Fit on rows of (text, label) with Adam steps over batches of documents."""
    bags, labels = [], []
    for batch in slices(batches, "text"):
        x, first = passages(batch.column("text"))
        bags += np.split(x, first[1:])
        labels += batch.column("label").to_pylist()
    model, label = AttentionModel(), np.array(labels, float)
    mean, square = ({k: np.zeros_like(v) for k, v in model.p.items()} for _ in range(2))
    step = 0
    draw = np.random.default_rng(3)
    for turn in range(passes):
        order = draw.permutation(len(bags))
        for at in range(0, len(order), batch_docs):
            chosen = order[at : at + batch_docs]
            sizes = np.array([len(bags[i]) for i in chosen])
            step += 1
            for k, g in model.gradients(np.concatenate([bags[i] for i in chosen]), np.cumsum(sizes) - sizes, label[chosen]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                fast = rate * (1 - turn / passes)
                model.p[k] -= fast * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model.p


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> AttentionModel:
    """Learn ``labels.quality`` from at most ``rows`` labelled documents outside the held-out fold."""
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, "quality", ~held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD), rows)
    model = AttentionModel()
    model.p = fit_in_task(sample, fit)
    return model


def score(docs: DataFrame, model: AttentionModel, column: str = "score") -> DataFrame:
    """Add the probability that each text is good; one pass, no shuffle, all other columns kept."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            good = model.forward(*passages(batch.column("text")))["y"]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(good.astype(float))], [*batch.schema.names, column])

    kept = docs.drop(column) if column in docs.columns else docs
    return kept.mapInArrow(run, kept.withColumn(column, F.lit(0.5)).schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted`` (1 from a score of 0.7)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(docs, model).select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"),
        "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
