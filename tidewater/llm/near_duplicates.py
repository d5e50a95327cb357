"""Near-duplicate documents by probability-weighted min-hashing.

A text is a set of 5-word shingles, each weighted by how often it occurs.  For every
shingle a Poisson process with that rate deals arrivals to 64 registers, and a register
keeps its earliest arrival; shingles stop once they can no longer come first anywhere.  Two
registers agree with the texts' probability Jaccard similarity, the plain Jaccard similarity
where no shingle repeats.

Registers are banded, and texts that share a band are candidates.  In each bucket the text
that has most company over all of its bands (in a family of edited copies, the original) is
the hub, and the others are compared with it exactly, not with each other: a bucket of n
texts costs n comparisons.  These links form groups.
Where a bucket still holds several groups, every text outside its main group meets all texts
of the other groups: sketches of further registers rule out those that are clearly unlike, the
rest are compared exactly.  So no pair in a common bucket is left undecided unless its texts
are in one class already.

Defined results: equal texts are one class whatever their length; a text of fewer than five
words is one shingle; null and wordless texts are classes of their own.  A class is named by
its least doc_id.  Rows without an id belong to the class of equal texts with an id, if any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.links import components
from tidewater.llm.others import passing_others
from tidewater.llm.words import Words, mix, sequence_hashes, slices, split_words
from tidewater.session import ensure_checkpoint_dir, ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 16 bands of 4 registers: two texts of similarity 0.8 share one with probability 0.9998.
BANDS, BAND_SIZE = 16, 4
REGISTERS = BANDS * BAND_SIZE
# A sketch keeps 2 hashed bits of each of 1024 registers.  In texts of similarity 0.8, 154 of them differ on average, and more than 199 in one pair of 30,000.
SKETCH_REGISTERS = 1024
SKETCH_DIFFERENCES = 199



def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, 32-bit hash and count, in order."""
    sizes = np.diff(words.bounds)
    text = words.text_of()
    hashes = sequence_hashes(words.hashes, SHINGLE_WORDS)
    inside = np.arange(len(text)) + SHINGLE_WORDS <= np.repeat(words.bounds[1:], sizes)
    for i in np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS)):  # short texts: all words together
        a, b = words.bounds[i : i + 2]
        hashes[a] = mix(sequence_hashes(words.hashes[a:b], b - a)[:1])[0]
        inside[a] = True
    both, count = np.unique(text[inside].astype(np.uint64) << np.uint64(32) | hashes[inside] >> np.uint64(32), return_counts=True)
    return (both >> np.uint64(32)).astype(np.int64), (both & np.uint64(0xFFFFFFFF)).astype(np.uint32), count


def registers(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, count: int = REGISTERS) -> np.ndarray:
    """The shingle that arrives first in each register of each text (a matrix of 32-bit hashes).

    Registers of texts without shingles hold the largest number.
    """
    # The high half of an entry is the arrival time (positive floats order like their bits), the low half the shingle.
    first = np.full(texts * count, 0x7F800000FFFFFFFF, np.uint64)
    seed = mix(shingle.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    time, turn = np.zeros(len(text)), 0
    while len(text):
        turn += 1
        draw = mix(seed + np.uint64(turn * 0xD1B54A32D192ED03 & 0xFFFFFFFFFFFFFFFF))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / weight
        entry = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | shingle
        np.minimum.at(first, text * count + (draw & np.uint64(count - 1)).astype(np.int64), entry)
        latest = (first.reshape(-1, count).max(axis=1) >> np.uint64(32)).astype(np.uint32).view(np.float32)
        open_ = time <= latest[text]
        text, shingle, weight, seed, time = text[open_], shingle[open_], weight[open_], seed[open_], time[open_]
    return (first & np.uint64(0xFFFFFFFF)).reshape(-1, count)


def band_keys(docs: DataFrame) -> DataFrame:
    """(doc_id, copy, bands): a digest of the text, and one key for each band; null without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = registers(*shingles(words := split_words(batch.column("text"))), batch.num_rows)
            scale = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(BAND_SIZE)], np.uint64)
            keys = mix((found.reshape(-1, BANDS, BAND_SIZE) * scale).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()), pa.array(keys.ravel()))
            empty = pa.array(np.diff(words.bounds) == 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("copy"), pc.if_else(empty, pa.scalar(None, bands.type), bands)], ["doc_id", "copy", "bands"])

    return docs.select("doc_id", "text", F.md5("text").alias("copy")).mapInArrow(run, "doc_id long, copy string, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, shingles, counts): distinct shingle hashes in order and how often each occurs, packed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, shingle, count = shingles(split_words(batch.column("text")))
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            packed = [(shingle[a:b].tobytes(), b"" if (count[a:b] == 1).all() else count[a:b].astype(np.uint32).tobytes()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.binary()) for x in zip(*packed, strict=True))], ["doc_id", "shingles", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles binary, counts binary")


def probability_jaccard(a: np.ndarray, wa: np.ndarray, b: np.ndarray, wb: np.ndarray) -> float:
    """Chance that two texts' registers agree: the sum over common shingles i of 1 / sum_j max(a_j / a_i, b_j / b_i)."""
    _, at, bt = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(at):
        return 0.0
    if (wa == 1).all() and (wb == 1).all():
        return len(at) / (len(a) + len(b) - len(at))
    # The larger of the two terms depends on the ratio a_j / b_j only, so one sort answers all sums.
    x, y = np.append(wa[at], np.append(np.delete(wa, at), np.zeros(len(b) - len(bt)))), np.append(wb[bt], np.append(np.zeros(len(a) - len(at)), np.delete(wb, bt)))
    with np.errstate(divide="ignore"):
        ratio = x / y
    order = np.argsort(ratio)
    low_y, high_x = np.append(0, np.cumsum(y[order])), np.append(np.cumsum(x[order][::-1])[::-1], 0)
    place = np.searchsorted(ratio[order], ratio[: len(at)])
    return float((1 / (high_x[place] / x[: len(at)] + low_y[place] / y[: len(at)])).sum())


def similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Compare the texts of pairs (a, b) exactly; adds ``linked``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(x: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
            s = np.frombuffer(x, np.uint32)
            return s, np.frombuffer(counts, np.uint32).astype(float) if counts else np.ones(len(s))

        for batch in batches:
            cols = [batch.column(c) for c in ("sa", "ca", "sb", "cb")]
            linked = [probability_jaccard(*read(*(c[i].as_py() for c in cols[:2])), *read(*(c[i].as_py() for c in cols[2:]))) >= least for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    left, right = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"s{x}"), F.col("counts").alias(f"c{x}")) for x in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "sa", "ca", "sb", "cb").mapInArrow(run, "a long, b long, linked boolean")


def with_sketches(sets: DataFrame) -> DataFrame:
    """(id, sketch) of packed shingle sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles"):
            rows = [(np.frombuffer(x, np.uint32), np.frombuffer(n, np.uint32) if n else np.ones(len(x) // 4, np.uint32)) for x, n in zip(batch.column("shingles").to_pylist(), batch.column("counts").to_pylist(), strict=True)]
            shingle, weight = (np.concatenate(x) for x in zip(*rows, strict=True))
            found = registers(np.repeat(np.arange(len(rows)), [len(x) for x, _ in rows]), shingle, weight, len(rows), SKETCH_REGISTERS)
            # Hashed with the register's number, or two shingles would differ in all registers or in none.
            bits = mix(found << np.uint64(32) | np.arange(SKETCH_REGISTERS, dtype=np.uint64)) & np.uint64(3)
            short = (bits.reshape(len(rows), -1, 32) << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=2, dtype=np.uint64).view(np.int64)
            sketch = pa.ListArray.from_arrays(pa.array(np.arange(0, short.size + 1, short.shape[1]), pa.int32()), pa.array(short.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sketch], ["id", "sketch"])

    return sets.mapInArrow(run, "id long, sketch array<long>")


def sketch_differences(a: str, b: str) -> Column:
    """How many registers differ between the sketches in two columns."""
    def differ(i: int) -> Column:
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        return F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))

    return sum((differ(i) for i in range(1, SKETCH_REGISTERS // 32)), differ(0))


def between_groups(members: DataFrame, groups: DataFrame, sets: DataFrame, bands: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts in a common bucket but not in a common group whose sketches allow similarity.

    ``members`` are (id, band), ``groups`` (id, group_id) the groups so far, ``bands`` (id, bands).
    Each such pair has a text outside its bucket's largest group, so only those texts ask.  A
    pair with several common bands is found in the first of them only.
    """
    placed = members.select("id", "band").join(groups, "id", "left").withColumn("group_id", F.coalesce("group_id", "id"))
    sizes = placed.groupBy("band", "group_id").agg(F.count("*").alias("n")).groupBy("band").agg(F.max(F.struct("n", "group_id")).alias("main"), F.count("*").alias("groups"))
    mixed = placed.join(sizes.where("groups > 1"), "band").select("id", "band", "group_id", (F.col("group_id") != F.col("main.group_id")).alias("asks")).checkpoint()
    mixed = mixed.join(with_sketches(sets.join(mixed.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")), "id")
    mixed = mixed.join(bands, "id").withColumn("earlier", F.slice("bands", F.lit(1), F.array_position("bands", F.col("band")).cast("int") - 1)).drop("bands").checkpoint()
    asking = mixed.where("asks").select(F.col("id").alias("a"), "band", F.col("group_id").alias("group_a"), F.col("sketch").alias("sketch_a"), F.col("earlier").alias("earlier_a"))
    others = mixed.select(F.col("id").alias("b"), F.col("band").alias("band_b"), F.col("group_id").alias("group_b"), F.col("sketch").alias("sketch_b"), F.col("asks").alias("asks_b"), F.col("earlier").alias("earlier_b"))
    # Two asking texts would find each other twice.
    allowed = ((F.col("band") == F.col("band_b")) & (F.col("group_a") != F.col("group_b")) & (~F.col("asks_b") | (F.col("a") < F.col("b")))
               & (sketch_differences("sketch_a", "sketch_b") <= SKETCH_DIFFERENCES) & ~F.arrays_overlap("earlier_a", "earlier_b"))
    return asking.join(others, allowed).select("a", "b")


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Class of every document of (doc_id, text): ``doc_id, class_id``, one row for each row."""
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keys = band_keys(docs).checkpoint()
    texts = keys.where("bands is not null").groupBy("copy").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")).where("id is not null")
    rows = texts.select("id", F.explode("bands").alias("band"))
    shared = rows.join(rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band")
    # Company: how many texts share a band with this one, over all bands.
    company = shared.groupBy("id").agg(F.sum("n").alias("company"))
    members = shared.select("id", "band").join(company, "id").checkpoint()
    hubs = members.groupBy("band").agg(F.max(F.struct("company", (-F.col("id")).alias("less"))).alias("hub"))
    pairs = members.join(hubs, "band").select(F.col("id").alias("a"), (-F.col("hub.less")).alias("b")).where("a <> b").distinct()
    involved = members.select(F.col("id").alias("doc_id")).distinct()
    sets = shingle_sets(docs.join(involved, "doc_id").dropDuplicates(["doc_id"])).checkpoint()
    decided = similar(pairs, sets, least).checkpoint()
    groups = components(decided.where("linked").select("a", "b")).checkpoint()
    known = decided.select("a", "b").union(decided.select("b", "a"))
    more = similar(between_groups(members, groups, sets, texts.select("id", "bands")).join(known, ["a", "b"], "left_anti"), sets, least).where("linked").select("a", "b")
    # Every group is one node now: its links are those to its first text.
    groups = components(more.union(groups.select(F.col("id").alias("a"), F.col("group_id").alias("b"))))
    names = texts.select("copy", "id").join(groups, "id", "left").select("copy", F.coalesce("group_id", "id").alias("named"))
    return keys.join(names, "copy", "left").select("doc_id", F.coalesce(F.when(F.col("bands").isNotNull(), F.col("named")), "doc_id").alias("class_id"))


@passing_others("doc_id", "text")
def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each class, the one with the least id; all columns pass through.

    Rows without an id stay unless their text is that of a row with one.
    """
    ids = near_duplicate_classes(docs).where("doc_id = class_id").select(F.col("doc_id").alias("kept_id_")).distinct()
    kept = docs.join(ids, F.col("doc_id") == F.col("kept_id_"), "left_semi").dropDuplicates(["doc_id"])
    nameless = docs.where("doc_id is null")
    known = kept.select(F.md5("text").alias("copy_"))
    return kept.unionByName(nameless.join(known, F.md5("text") == F.col("copy_"), "left_anti"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: ``doc_id, class_id, class_size, kept`` (the least id of a class is kept)."""
    classes = near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    sizes = classes.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return classes.join(sizes, "class_id").select("doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept"))
