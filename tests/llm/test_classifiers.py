"""Held-out accuracy of the text classifiers, and their results for odd rows."""

import pytest
from pyspark.sql import functions as F

from tidewater.llm import quality, toxicity


@pytest.mark.parametrize("scores, label", [(toxicity.toxicity_scores, "toxic"), (quality.quality_scores, "quality")])
def test_held_out_accuracy(spark, data_root, scores, label):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id", "left").collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.held_out and r[label] is not None]
    for value in (0, 1):
        own = [r.predicted == value for r in held_out if r[label] == value]
        assert len(own) > 20 and sum(own) >= 0.9 * len(own)


@pytest.mark.parametrize("model", [toxicity, quality])
def test_odd_rows(spark, model):
    # Made-up texts; "scum" stands for any insult.
    texts = [(i, f"you {'scum' if i % 2 else 'are'} word{i} here!" if i % 3 else ("!! X " * 50 if i % 2 else "plain words in a row"), "extra") for i in range(300)]
    docs = spark.createDataFrame([*texts, (900, None, None), (901, "", ""), (None, "a", "b"), (1, texts[1][1], "again")], "doc_id long, text string, score string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), (F.col("doc_id") % 2).cast("int").alias("quality"))
    out = model.score(docs, model.train(docs, labels)).collect()
    assert len(out) == 304 and all(0 <= r.score <= 1 for r in out)
    assert len({r.score for r in out if not r.text}) == 1
    untrained = model.train(docs, labels.limit(0))
    assert model.score(docs, untrained).count() == 304 and model.score(docs.limit(0), untrained).count() == 0
