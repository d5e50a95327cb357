"""Repeated passages agree with comparing all windows."""

import random
import re

from tidewater.llm.repeats import with_contexts
from tidewater.llm.sparse_suffixes import document_repeated_passages, repeated_passages


def brute_force(docs, size=50):
    places = {}
    for i, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for k in range(len(w) - size + 1):
            places.setdefault(tuple(w[k : k + size]), []).append((i, k))
    words = {}
    for found in places.values():
        if len(found) > 1:
            for i, k in found:
                words.setdefault(i, set()).update(range(k, k + size))
    return words


def words_of(rows):
    return {r.span_id: {k for s in r.spans for k in range(s["first"], s["last"])} for r in rows}


def test_planted_passages(spark):
    draw = random.Random(4)
    new = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    passages = [new(n) for n in (49, 50, 51, 60, 100, 300)]
    docs = [(i, " ".join(new(draw.randrange(40)) + draw.choice(passages) + new(draw.randrange(40)))) for i in range(150)]
    docs += [(500, None), (501, ""), (502, "a " * 50), (503, "a " * 49), (504, docs[0][1]), (505, " ".join(new(90) * 2))]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert words_of(repeated_passages(df).collect()) == brute_force(docs)
    assert repeated_passages(df.limit(0)).count() == 0


def test_copies_that_end_in_a_common_phrase(spark):
    """What follows the phrase differs, so only the words before it bring two copies together."""
    draw = random.Random(6)
    new = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    phrase, own = new(45), [new(12) for _ in range(300)]
    docs = [(i, " ".join(new(30) + own[i % 300] + phrase + new(30))) for i in range(600)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert words_of(repeated_passages(df).collect()) == brute_force(docs)


def test_a_lone_suffix_is_no_repeat_of_itself(spark):
    shared = [f"s{i}" for i in range(49)]
    docs = [(d, " ".join([f"a{d}-{i}" for i in range(60)] + shared + [f"b{d}-{i}" for i in range(60)])) for d in range(2)]
    assert repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).count() == 0


def test_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    want = brute_force([tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()])
    got = {}
    for r in document_repeated_passages(spark, folder).collect():
        got.setdefault(r.doc_id, set()).update(range(r.first_word, r.first_word + r.n_words))
    assert all(got[i] <= want[i] for i in got) and set(got) == set(want)
    assert sum(map(len, got.values())) >= 0.999 * sum(map(len, want.values()))


def test_texts_stay_where_they_are(spark, monkeypatch):
    """However much repeats, whole texts are not shuffled to the places found in them."""
    plans = []
    monkeypatch.setattr("tidewater.llm.sparse_suffixes.with_contexts", lambda *a: plans.append(with_contexts(*a)) or plans[-1])
    phrase = " ".join(f"p{i}" for i in range(60))
    found = repeated_passages(spark.createDataFrame([(i, f"a{i} {phrase}") for i in range(5)], "doc_id long, text string"))
    assert {r.span_id: [tuple(s) for s in r.spans] for r in found.collect()} == {i: [(1, 61)] for i in range(5)}
    assert "Exchange" not in plans[0]._jdf.queryExecution().executedPlan().toString()
