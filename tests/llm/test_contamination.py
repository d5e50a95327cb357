"""Contamination agrees with comparing every window with every place of every text."""

import hashlib
import re

from pyspark.sql import functions as F

from tidewater.llm.contamination import document_contamination, mark_contaminated, proximity_matches


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    out = []
    for doc_id, text in docs:
        w, hit, names = words_of(text), set(), set()
        for item_id, item in items:
            v = words_of(item)
            n = min(13, len(v))
            for window in {tuple(v[i : i + n]) for i in range(len(v) - n + 1)} if n and item_id is not None else ():
                for i in range(len(w) - n + 1):
                    if tuple(w[i : i + n]) == window:
                        hit |= set(range(i, i + n))
                        names.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def test_odd_rows(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"
    docs = [(1, item.upper()), (2, None), (3, ""), (4, "...!"), (5, "x " * 400 + item), (6, item.replace("delta", "other")), (7, "Short ITEM, here"),
            (8, "É b"), (9, "é b"), (10, "a a a a a"), (11, item + " " + item), (None, item), (12, " ".join(reversed(item.split()))), (13, "ΟΔΟΣ'A b"), (14, "οδος a b")]
    items = [("i1", item), ("i2", "short item"), ("i3", None), ("i4", ""), (None, "a a"), ("i5", "a a"), ("i6", "é b"), ("i1", item), ("i7", item), ("i8", "ΟΔΟΣ A b")]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("n_hit", F.lit("clash"))
    items_df = spark.createDataFrame(items, "item_id string, text string")
    got = mark_contaminated(docs_df, items_df).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, items)
    near = {tuple(r) for r in proximity_matches(docs_df, items_df).collect()}
    assert (12, "i1") in near and (1, "i7") in near and (6, "i1") not in near
    assert mark_contaminated(docs_df, items_df.limit(0)).where("n_hit > 0").count() == 0
    assert mark_contaminated(docs_df.limit(0), items_df).count() == 0


def test_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    got = sorted(map(tuple, document_contamination(spark, folder).collect()), key=str)
    assert got == brute_force(docs, items) and any(r[5] for r in got)
    assert "Python" not in document_contamination(spark, folder)._jdf.queryExecution().toString()
