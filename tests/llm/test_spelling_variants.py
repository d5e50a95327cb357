"""Near words, forms and roots agree with trying every edit of every word."""

import random
import re
import zlib
from collections import Counter

import pytest

from tidewater.llm import spelling_variants
from tidewater.llm.spelling_variants import document_spellings, spelling_forms


def plain_forms(counts):
    """(word, form, root, n, n_near, form_n) of {word: n}, by way of what remains when a letter is taken out."""
    by_rest, near = {}, {w: set() for w in counts}
    for w in counts:
        for i in range(len(w)):
            by_rest.setdefault((i, w[:i] + w[i + 1 :]), set()).add(w)
        for rest in {w[:i] + w[i + 1 :] for i in range(len(w))} & set(counts):
            near[w].add(rest)
            near[rest].add(w)
    for same in by_rest.values():
        for w in same:
            near[w] |= same - {w}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    out = []
    for w, f in form.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, f, root, counts[w], len(near[w]), counts[f] if f else None))
    return sorted(out, key=str)


def occurring(docs):
    counts = Counter()
    for i, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            w = re.sub("[A-Z]", lambda m: m.group().lower(), run)
            h = zlib.crc32(f"{i}:{w}".encode())
            if h % 31 == 0:
                w = w[: h % len(w)] + w[h % len(w) + 1 :]
            counts[w] += 1
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


@pytest.mark.parametrize("cell_words", [32_768, 60])
def test_same_as_trying_every_edit(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", cell_words)
    draw = random.Random(8)
    counts = {}
    for _ in range(120):
        w = "".join(draw.choice("abcàÿ×z") for _ in range(draw.choice([7, 8, 8, 9, 12, 300])))
        for _ in range(12):
            counts[w] = draw.choice([2, 3, 20, 25, 250, 3000, 40_000])
            i = draw.randrange(len(w))
            w = draw.choice([w[:i] + w[i + 1 :], w[:i] + draw.choice("abcÀ") + w[i:], w[:i] + draw.choice("abcé") + w[i + 1 :]])
            w = w if len(w) >= 7 else w + "aaa"
    counts |= {"a" * 7: 9, "a" * 8: 9, "a" * 9: 90, "a" * 600: 2, "a" * 601: 2}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = sorted((tuple(r) for r in spelling_forms(df.repartition(5)).collect()), key=str)
    assert got == plain_forms(counts)


def test_anagrams_share_a_point(spark):
    """Words with equal letter counts cannot be split, and are still compared whole."""
    draw, words = random.Random(1), set()
    while len(words) < 900:
        words.add("".join(draw.sample("aabbccdd", 8)))
    counts = {w: 2 + i for i, w in enumerate(sorted(words))} | {"abbccdd": 100, "aabbccde": 7}
    got = sorted((tuple(r) for r in spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()), key=str)
    assert got == plain_forms(counts)


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_documents(spark, data_root, table):
    folder = f"{data_root}/{table}"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect() if r.doc_id is not None]
    if table == "odd" and len(docs) != spark.read.parquet(f"{folder}/documents.parquet").count():
        pytest.skip("rows without an id")
    got = sorted((tuple(r) for r in document_spellings(spark, folder).collect()), key=str)
    assert got == plain_forms(occurring(docs))
