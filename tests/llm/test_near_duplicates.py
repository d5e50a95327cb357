"""Classes agree with comparing all pairs of texts."""

import random

from tidewater.llm.links import components
from tidewater.llm.near_duplicates import SKETCH_DIFFERENCES, document_classes, near_duplicate_classes, shingle_sets, sketch_differences, with_sketches


def classes_by_brute_force(docs, least=0.8):
    """Connected groups over all pairs, for texts without repeated shingles."""
    sets = {}
    for i, text in docs:
        w = (text or "").split()
        sets[i] = frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else None
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    text_of = dict(docs)
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and (text_of[a] == text_of[b] or len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in sets}


def edited(draw, words, edits):
    words = list(words)
    for k in draw.sample(range(len(words)), edits):
        words[k] = f"new{draw.random()}"
    return " ".join(words)


def test_families_of_copies(spark):
    draw = random.Random(5)
    docs, n = [], 0
    for family in range(12):
        words = [f"w{draw.randrange(100000)}" for _ in range(200)]
        for edits in [0] * 3 + [1, 2, 3, 4, 5, 30, 60] * 3:
            docs.append((n := n + 1, edited(draw, words, edits)))
    docs += [(n + 1, None), (n + 2, ""), (n + 3, ""), (n + 4, "two words"), (n + 5, "two words"), (n + 6, "two  words"), (n + 7, " \n"), (n + 8, "one")]
    draw.shuffle(docs)
    got = near_duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == classes_by_brute_force(docs) and len(got) == len(docs)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_classes(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicate_classes(spark.createDataFrame([(7, "same text"), (7, "same text"), (None, "same text"), (3, "same text"), (None, "x")], schema)).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(7, 3), (7, 3), (None, 3), (3, 3), (None, None)], key=str)


def test_components_of_paths_and_stars(spark):
    pairs = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 300)] + [(500, 500), (700, 600)]
    got = {r.id: r.group_id for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 61), 1), **dict.fromkeys(range(100, 300), 100), 600: 600, 700: 600}


def test_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {r.doc_id: r.class_id for r in document_classes(spark, folder).collect()}
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    want = classes_by_brute_force(docs)
    # Texts that repeat their own shingles are compared by weight, so only they may differ.
    repeats = {i for i, t in docs if len(w := (t or "").split()) - 4 > len({tuple(w[k : k + 5]) for k in range(len(w) - 4)})}
    assert all(got[i] == want[i] for i in got if i not in repeats)


def test_chains_of_edits_stay_one_class(spark):
    """Each text resembles the one before it only, so most links run between texts that are no hub."""
    draw = random.Random(8)
    docs = []
    for chain in range(6):
        words = [f"w{draw.randrange(100000)}" for _ in range(300)]
        for _ in range(25):
            docs.append((len(docs), " ".join(words)))
            words = edited(draw, words, 5).split()
    got = near_duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == classes_by_brute_force(docs)


def test_sketches_allow_similar_short_texts(spark):
    """Pairs of 4 to 20 shingles, of which one text lacks every fifth: their similarity is 0.8."""
    draw = random.Random(10)
    docs = []
    for pair in range(1200):
        fifth = pair % 4 + 1
        words = [f"w{draw.randrange(10**6)}" for _ in range(5 * fifth + 4)]
        docs += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(words[:-fifth]))]
    found = with_sketches(shingle_sets(spark.createDataFrame(docs, "doc_id long, text string")))
    pairs = found.where("id % 2 = 0").selectExpr("id", "sketch AS a").join(found.selectExpr("id - 1 AS id", "sketch AS b"), "id")
    apart = [r.n for r in pairs.select(sketch_differences("a", "b").alias("n")).collect()]
    assert len(apart) == 1200 and sum(n > SKETCH_DIFFERENCES for n in apart) == 0
