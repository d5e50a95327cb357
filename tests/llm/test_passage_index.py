"""Removed words agree with comparing all windows of 35 words."""

import hashlib
import random
import re

import numpy as np
import pytest

from tidewater.llm.passage_index import document_repeated_words, repeated_words, without_repeated_words
from tidewater.llm.repeats import key_filter, passing, with_contexts


def brute_force(docs, size=35):
    places = {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in docs}
    for i, w in words.items():
        for k in range(len(w) - size + 1):
            places.setdefault(tuple(w[k : k + size]), []).append((i, k))
    gone = {i: set() for i in words}
    for found in places.values():
        if len(found) > 1:
            for i, k in found:
                gone[i] |= set(range(k, k + size))
    return sorted((i, len(w), len(gone[i]), hashlib.sha256(" ".join(x for k, x in enumerate(w) if k not in gone[i]).encode()).hexdigest()) for i, w in words.items())


def corpus():
    draw = random.Random(4)
    new = lambda n: [f"w{draw.randrange(10**6)}é" for _ in range(n)]
    passages = [new(n) for n in (34, 35, 36, 40, 60, 100, 300)]
    docs = [(i, draw.choice([" ", "\n", "  \t"]).join(sum([new(draw.randrange(30)) + draw.choice(passages)[draw.choice([0, 0, 0, 7]) :] for _ in range(3)], []) + new(draw.randrange(5)))) for i in range(120)]
    few = [f"c{draw.randrange(2)}" for _ in range(600)]  # two words only
    return docs + [(500, None), (501, ""), (502, " \n"), (503, "a " * 35), (504, "a " * 34), (505, "b " * 36), (506, " ".join(few)), (507, docs[0][1]), (508, " ".join(new(90) * 2))]


@pytest.mark.parametrize("shard_passages", [20_000, 15])
def test_all_windows(spark, shard_passages):
    df = spark.createDataFrame(corpus(), "doc_id long, text string")
    want = {i: removed for i, _, removed, _ in brute_force(corpus()) if removed}
    assert {r.span_id: sum(s["last"] - s["first"] for s in r.spans) for r in repeated_words(df, shard_passages=shard_passages).collect()} == want


def test_kept_words(spark):
    assert sorted(map(tuple, without_repeated_words(spark.createDataFrame(corpus(), "doc_id long, text string")).collect())) == brute_force(corpus())
    assert without_repeated_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_repeated_words(spark, folder).collect())) == brute_force(docs)


def test_texts_stay_where_they_are(spark, monkeypatch):
    """However much repeats, whole texts are not shuffled to the places found in them."""
    monkeypatch.setattr("tidewater.llm.repeats.BROADCAST_BYTES", 0)
    plans = []
    monkeypatch.setattr("tidewater.llm.passage_index.with_contexts", lambda *a: plans.append(with_contexts(*a)) or plans[-1])
    repeated_words(spark.createDataFrame(corpus(), "doc_id long, text string"))
    assert "Exchange" not in plans[0]._jdf.queryExecution().executedPlan().toString()


def test_filter_of_repeated_words(spark):
    keys = np.random.default_rng(5).integers(-(2**63), 2**63, 30_000)
    held = key_filter(spark.createDataFrame([(int(k),) for k in keys[:10_000]], "key long"), 10_000)
    found = passing(keys.view(np.uint64), held)
    assert found[:10_000].all() and found[10_000:].mean() < 0.02
