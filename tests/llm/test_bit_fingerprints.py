"""Fingerprints and their groups agree with hashing each shingle and comparing every pair."""

import random
import re

import numpy as np
import pytest
import xxhash

from tidewater.llm import bit_fingerprints
from tidewater.llm.bit_fingerprints import bit_components, document_components, fingerprint_links, parts_for


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(prints):
    """Least name reachable from each of {name: fingerprint}, by comparing every pair."""
    found = {}
    for start in sorted(prints):
        if start in found:
            continue
        found[start], open_ = start, [start]
        while open_:
            at = prints[open_.pop()]
            more = [i for i, f in prints.items() if i not in found and (f ^ at).bit_count() <= 2]
            found.update(dict.fromkeys(more, start))
            open_ += more
    return found


def test_families_of_texts(spark):
    draw = random.Random(3)
    docs, words = [], [f"WÄrd{i}" for i in range(500)]
    for family in range(12):
        text = [draw.choice(words) for _ in range(draw.choice([3, 40, 400]))]
        for _ in range(15):
            copy = list(text)
            for _ in range(draw.choice([0, 0, 1, 2])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            docs.append((len(docs) * 3 + 7, draw.choice([" ", "\n", " \t"]).join(copy)))
    docs += [(5000, None), (5001, ""), (5002, " \n"), (5003, "one"), (5004, "One\x0b"), (5005, "one two"), (5006, docs[0][1]), (5007, "İ   Σ"), (5008, "word " * 70_000)]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, bits string")
    prints = {i: plain_fingerprint(t) for i, t in docs}
    groups = least_reachable(prints)
    got = sorted(tuple(r) for r in bit_components(df).collect())
    assert got == sorted((i, f"{f:016x}", groups[i]) for i, f in prints.items())
    assert len(set(groups.values())) < len(docs) - 50  # the families do form groups


@pytest.mark.parametrize("parts,block_rows", [(1, 8192), (2, 8192), (4, 8192), (8, 8192), (2, 20)])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, parts, block_rows):
    """However many parts are counted and however small the blocks, no link is lost."""
    monkeypatch.setattr(bit_fingerprints, "parts_for", lambda n: parts)
    monkeypatch.setattr(bit_fingerprints, "BLOCK_ROWS", block_rows)
    draw = random.Random(5)
    prints = [0, 1, (1 << 64) - 1, (1 << 64) - 4, 1 << 63]
    for _ in range(30):
        at = draw.getrandbits(64)
        for _ in range(20):
            at ^= 1 << draw.randrange(64) | draw.choice([0, 1 << draw.randrange(64), 7 << draw.randrange(61)])
            prints.append(at)
    prints = sorted(set(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "bits long")).collect()
    assert all((p & (1 << 64) - 1) in prints for r in links for p in r)
    want = least_reachable({p: p for p in prints})
    joined = {p: {p} for p in prints}
    for a, b in ((a & (1 << 64) - 1, b & (1 << 64) - 1) for a, b in links):
        if joined[a] is not joined[b]:
            joined[a] |= joined[b]
            for p in joined[b]:
                joined[p] = joined[a]
    assert {p: min(g) for p, g in joined.items()} == want


def test_more_fingerprints_are_cut_into_more_parts():
    assert [parts_for(n) for n in (0, 50_000, 500_000, 10**7, 10**10)] == [1, 1, 2, 4, 8]


def test_no_rows_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert bit_components(spark.createDataFrame([], schema)).count() == 0
    got = bit_components(spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (None, "x y z u v")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 4), (4, 4)]


def test_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    prints = {r.doc_id: plain_fingerprint(r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    groups = least_reachable(prints)
    assert sorted(tuple(r) for r in document_components(spark, folder).collect()) == sorted((i, f"{f:016x}", groups[i]) for i, f in prints.items())
