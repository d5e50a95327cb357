"""Near-duplicate documents by the bits of their SimHash fingerprints.

A text's words are cut into overlapping shingles of three; a bit of its 64-bit fingerprint
is set if more than half of the shingles' hashes have it.  Edited copies differ in few bits.

Fingerprints link if they differ in at most ``RADIUS`` bits.  All are compared exactly, tile
by tile: a tile holds the fingerprints whose parts have the same population counts.  Two
fingerprints differ in at least as many bits as their population counts do, summed over the
parts, so most pairs of tiles are skipped unseen.  The more fingerprints there are, the more
parts are counted, which keeps tiles small.  Tiles that are still large (a family of many
edited copies) are cut into blocks, and tasks compare two blocks at a time.  A pair of blocks
gives a spanning forest of its links, never all of them, and the forests together connect the
same fingerprints as all links would.

Defined results: texts of fewer than three words are one shingle; null, empty and wordless
texts have fingerprint zero and link like any other.  Every row gets a result, repeated rows
too.  Rows without an id take part, but never name a group; a group of such rows only has a
null component_id.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.links import components
from tidewater.llm.words import slices
from tidewater.session import ensure_checkpoint_dir, python_partitions, ship_package

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 2
BLOCK_ROWS = 8192
# Hashes whose bits are counted at once, and fingerprints compared with a whole block at once: both bound memory.
COUNTED_HASHES, COMPARED_ROWS = 1 << 16, 64


def shingle_hashes(text: str) -> Iterator[np.ndarray]:
    """XXH64 of each shingle of a text, some thousands at a time."""
    words = text.encode().lower().split()  # of bytes: only A-Z and only ASCII white space
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts, joined = np.append(0, ends + 1), b" ".join(words)
    n = min(SHINGLE_WORDS, len(words))
    starts, ends = starts[: len(words) - n + 1], ends[n - 1 :]
    for at in range(0, len(ends) if words else 0, COUNTED_HASHES):
        places = zip(starts[at : at + COUNTED_HASHES].tolist(), ends[at : at + COUNTED_HASHES].tolist(), strict=True)
        yield np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in places], np.uint64)


def fingerprint(text: str | None) -> int:
    """Bits that more than half of a text's shingle hashes have."""
    ones, n = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text or ""):
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every row of (doc_id, text) as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bits = np.array([fingerprint(t.as_py()) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, bits long")


def parts_for(n: int) -> int:
    """In how many parts to count bits so that ``n`` random fingerprints fill tiles of at most ``BLOCK_ROWS``."""
    for parts in (1, 2, 4):
        # A binomial count spreads over about sqrt(2 pi e variance) values.
        if n <= BLOCK_ROWS * math.sqrt(2 * math.pi * math.e * 16 / parts) ** parts:
            return parts
    return 8


def tile_steps(parts: int) -> list[int]:
    """What to add to a tile's number to get the later tiles within the radius, itself included.

    A tile's number holds one population count in each byte.
    """
    near = (s for s in product(range(-RADIUS, RADIUS + 1), repeat=parts) if sum(map(abs, s)) <= RADIUS)
    return sorted(n for s in near if (n := sum(d << 8 * i for i, d in enumerate(s))) >= 0)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (u, v) that connect the same fingerprints of two blocks as all links between them do."""
    both = np.concatenate([a, b])
    group = np.arange(len(both))
    for at in range(0, len(a), COMPARED_ROWS):
        x, y = np.nonzero(np.bitwise_count(a[at : at + COMPARED_ROWS, None] ^ b[None]) <= RADIUS)
        x, y = x + at, y + len(a)
        while len(x := x[apart := group[x] != group[y]]):
            y = y[apart]
            high, low = np.maximum(group[x], group[y]), np.minimum(group[x], group[y])
            np.minimum.at(group, high, low)
            while (group != group[group]).any():
                group = group[group]
    moved = np.flatnonzero(both != both[group])
    return both[moved], both[group[moved]]


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``bits`` within the radius of each other, directly or in steps."""
    spark, n = prints.sparkSession, prints.count()
    parts = parts_for(n)
    width = 64 // parts
    counts = [F.bit_count(F.shiftrightunsigned("bits", i * width).bitwiseAND(F.lit((1 << width) - 1 if parts > 1 else -1))).cast("long") for i in range(parts)]
    tile = sum((F.shiftleft(c, 8 * i) for i, c in enumerate(counts)), F.lit(0).cast("long"))
    placed = prints.select("bits", tile.alias("tile"))
    sizes = placed.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    blocks = (placed.join(sizes, "tile").groupBy("tile", F.pmod(F.xxhash64("bits"), "blocks").alias("block"))
              .agg(F.collect_list("bits").alias("held"))).checkpoint()  # about BLOCK_ROWS numbers at most
    names = blocks.select("tile", "block")
    later = names.withColumn("step", F.explode(F.array([F.lit(s).cast("long") for s in tile_steps(parts)])))
    others = names.select(F.col("tile").alias("other_tile"), F.col("block").alias("other_block"))
    pairs = later.join(others, F.col("tile") + F.col("step") == F.col("other_tile")).where("step > 0 or block <= other_block")
    held = pairs.join(blocks, ["tile", "block"]).join(blocks.select(F.col("tile").alias("other_tile"), F.col("block").alias("other_block"), F.col("held").alias("other")), ["other_tile", "other_block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held, other in zip(batch.column("held"), batch.column("other"), strict=True):
                links = forest(*(x.values.to_numpy().view(np.uint64) for x in (held, other)))
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in links], ["a", "b"])

    return held.select("held", "other").repartition(python_partitions(spark)).mapInArrow(run, "a long, b long")


def bit_components(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of (doc_id, text).

    ``fingerprint`` is written as 16 hexadecimal digits; ``component_id`` is the least doc_id
    that can be reached over links, the row's own included.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    rows = fingerprints(docs).checkpoint()
    prints = rows.groupBy("bits").agg(F.min("doc_id").alias("least"))
    groups = components(fingerprint_links(prints.select("bits")))
    named = prints.join(groups, prints.bits == groups.id, "left").select("bits", "least", F.coalesce("group_id", "bits").alias("group_id"))
    named = named.join(named.groupBy("group_id").agg(F.min("least").alias("component_id")), "group_id").select("bits", "component_id")
    return rows.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return bit_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
