"""Removed lines agree with comparing each line with all earlier ones."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tidewater.llm import similar_lines
from tidewater.llm.similar_lines import document_repeated_lines, repeated_lines, without_repeated_lines


def brute_force(docs, least=0.8):
    seen, by_word, out = [], {}, {}
    for doc_id, text in sorted(docs):
        for n, line in enumerate((text or "").split("\n") if text is not None else []):
            s = frozenset(re.findall(r"[^\x20\x09-\x0D]+", line))
            if not s:
                continue
            overlap = {}
            for w in s:
                for k in by_word.setdefault(w, []):
                    overlap[k] = overlap.get(k, 0) + 1
            if any(c >= least * (len(s) + len(seen[k]) - c) - 1e-9 for k, c in overlap.items()):
                out.setdefault(doc_id, []).append(n)
            for w in s:
                by_word[w].append(len(seen))
            seen.append(s)
    return out


@pytest.mark.parametrize("common_rows", [similar_lines.COMMON_ROWS, 64])
def test_families_of_lines(spark, monkeypatch, common_rows):
    monkeypatch.setattr(similar_lines, "COMMON_ROWS", common_rows)
    monkeypatch.setattr(similar_lines, "CHUNK_ROWS", common_rows // 2)
    draw = random.Random(9)
    docs = []
    lines = [[f"w{draw.randrange(300)}" for _ in range(draw.choice([1, 2, 3, 4, 5, 6, 9, 10, 20, 60]))] for _ in range(60)]
    for i in range(150):
        own = []
        for _ in range(6):
            line = list(draw.choice(lines))
            for _ in range(draw.choice([0, 0, 1, 1, 2, 4, 8])):
                line[draw.randrange(len(line))] = f"w{draw.randrange(300)}"
            own.append(draw.choice(["", " "]) + " ".join(line))
        docs.append((i, "\n".join([*own, ""])))
    docs += [(1000, None), (1001, ""), (1002, "\n\n \n"), (1003, docs[0][1]), (1004, "only this")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    want = brute_force(docs)
    assert {r.doc_id: r.removed for r in repeated_lines(df.repartition(5)).collect()} == want
    left = {r.doc_id: r.text for r in without_repeated_lines(df).collect()}
    assert 1003 not in left and left[1000] is None and left[1001] == "" and left[1002] == "\n\n \n"
    for i, text in docs:
        if i in left and text is not None:
            assert left[i] == "\n".join(x for n, x in enumerate(text.split("\n")) if n not in want.get(i, []))


def test_lines_of_one_template_do_not_all_meet(spark, monkeypatch):
    """Lines that differ in one word of five share the others, yet no two are similar."""
    monkeypatch.setattr(similar_lines, "COMMON_ROWS", 640)
    monkeypatch.setattr(similar_lines, "CHUNK_ROWS", 100)
    rows, met = [], similar_lines.met

    def watched(lines, every):
        rows.append(lines.groupBy("word").count().agg(F.max("count")).first()[0] or 0)
        return met(lines, every)

    monkeypatch.setattr(similar_lines, "met", watched)
    docs = [(i, f"Posted by name{i} on Monday") for i in range(3000)]
    assert repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).count() == 0
    assert max(rows) < 300


def test_texts_are_read_three_times(spark, monkeypatch):
    """To count words, to list the lines, and to compare the candidates; not again for the result."""
    read, slices = spark.sparkContext.accumulator(0), similar_lines.slices

    def watched(batches, column):
        for batch in slices(batches, column):
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(similar_lines, "slices", watched)
    docs = [(i, f"a{i} b{i} c{i} d{i} e{i}\na{i} b{i} c{i} d{i} e{i} f{i}\nthe same line") for i in range(100)]
    got = {r.doc_id: r.removed for r in repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {i: [1, 2] if i else [1] for i in range(100)}
    assert read.value <= 300


def test_only_candidates_are_split_again(spark, monkeypatch):
    """Other lines are split into words twice: to count the words, and to list the lines."""
    read, quick_words = spark.sparkContext.accumulator(0), similar_lines.quick_words

    def watched(texts):
        words = quick_words(texts)
        read.add(len(words.hashes))
        return words

    monkeypatch.setattr(similar_lines, "quick_words", watched)
    docs = [(i, "\n".join(" ".join(f"w{i}.{n}.{k}" for k in range(10)) for n in range(10))) for i in range(50)]
    docs.append((50, docs[0][1].split("\n")[3] + " more"))
    got = {r.doc_id: r.removed for r in repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {50: [0]}
    assert 2 * 5011 < read.value < 2.1 * 5011


def test_words_travel_in_small_groups(spark, monkeypatch):
    """Lines are dealt out a few words at once, and groups go on from one part to the next."""
    for name, value in {"PACK_WORDS": 7, "MET_ROWS": 20, "GROUP_WORDS": 50}.items():
        monkeypatch.setattr(similar_lines, name, value)
    draw = random.Random(4)
    lines = [[f"w{draw.randrange(80)}" for _ in range(draw.choice([3, 5, 10, 60]))] for _ in range(20)]
    docs = [(i, "\n".join(" ".join([*draw.choice(lines), f"w{draw.randrange(80)}"]) for _ in range(4))) for i in range(60)]
    got = {r.doc_id: r.removed for r in repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()}
    assert got == brute_force(docs)


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string, n_chars long")
    assert repeated_lines(df).count() == 0 and without_repeated_lines(df).count() == 0


def test_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: r.removed for r in document_repeated_lines(spark, folder).collect()}
    assert {i: x for i, x in got.items() if x} == brute_force(docs) and set(got) == {i for i, _ in docs}
