"""Labelled training rows for the text classifiers, and the one task that fits a model on them."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the documents whose labels no model may learn from (by a checksum of the id)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learnable: Column, rows: int) -> DataFrame:
    """Texts with a 0/1 ``label`` for at most ``rows`` documents, chosen by a hash of the id.

    ``learnable`` is a condition on ``doc_id``.  The chosen ids are few whatever the size
    of the tables, so they reach the documents by broadcast.
    """
    chosen = (labels.where(learnable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows).dropDuplicates(["doc_id"]))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def fit_in_task(sample: DataFrame, fit: Callable[[Iterator[pa.RecordBatch]], dict]) -> dict:
    """Run ``fit`` over a bounded sample, in id order, in one task and return the
    arrays it makes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(batches))], pa.binary())], ["model"])

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    made = ordered.mapInArrow(run, "model binary").first()
    return pickle.loads(made[0]) if made else fit(iter(()))
