"""Byte-pair token encoding and decoding with a given vocabulary of byte strings.

A text is cut into pieces by the usual letter / number / symbol / space pattern, and each
piece is encoded on its own, in two tiers.  A minimal perfect hash over the vocabulary
resolves pieces that are tokens as a whole; the others are built up from single bytes,
merging the adjacent pair of lowest rank first, with a heap over linked bytes (n log n
steps however long the piece is).

Defined results: a null or empty text has no ids and decodes to nothing; every text
round-trips byte for byte.  Rows are independent, so repeated rows and ties need no rule,
and other columns of the input pass through.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import buffer_of, mix, powers, slices
from tidewater.session import ship_package

VOCABULARY = "byte_bpe_50k.tiktoken"
OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
# Unicode's White_Space characters, as inclusive ranges.
SPACES = [(0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
          (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000)]
# English endings that stay with their apostrophe.
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]
# Pieces remembered by a task; each holds a few hundred bytes at most in ordinary text.
REMEMBERED = 400_000


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The vocabulary of a rank file (lines of base64 token and rank), by rank.

    A plain path is read where the job starts, a path with a scheme through Spark.
    A vocabulary has a fixed size, whatever the corpus.
    """
    if "://" in path:
        lines = [r[0] for r in spark.read.text(path).collect()]
    else:
        with open(path) as f:
            lines = f.read().splitlines()
    pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in (x.split() for x in lines if x.strip()))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError(f"{path}: ranks must count from 0 without gaps")
    return [token for _, token in pairs]


def character_classes() -> np.ndarray:
    """For each code point: letter, number, white space or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    for low, high in SPACES:
        table[low : high + 1] = SPACE
    return table


def piece_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings that begin at ``starts`` and fill ``data``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    letters = mix(np.arange(1, 257, dtype=np.uint64))
    return mix(np.add.reduceat(letters[data] * powers(0x9E3779B97F4A7C15, int(lengths.max()))[place], starts))


class PerfectHash:
    """Minimal perfect hash: n distinct keys to slots 0 to n - 1, by hash and displace.

    Keys fall into small buckets; every bucket has a displacement that sends all of its
    keys to slots no other bucket uses.  Buckets of one key name their slot directly.
    """

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        self.size, self.buckets = n, max(1, n // 2)
        self.shift = np.zeros(self.buckets, np.int64)
        bucket = hashes % np.uint64(self.buckets)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if n else []
        free = np.ones(n, bool)
        for group in sorted(groups, key=len, reverse=True):
            b = int(bucket[group[0]])
            if len(group) == 1:
                break
            shifts, fits = np.arange(1, 65), np.zeros(0, np.int64)
            while not len(fits):
                slots = np.sort(self._slots(hashes[group], shifts[:, None]), axis=1)
                fits = np.flatnonzero(free[slots].all(axis=1) & (np.diff(slots) > 0).all(axis=1))
                shifts += 64
            self.shift[b] = shifts[fits[0]] - 64
            free[slots[fits[0]]] = False
        left = iter(np.flatnonzero(free).tolist())
        for group in groups:
            if len(group) == 1:
                self.shift[int(bucket[group[0]])] = -1 - next(left)

    def _slots(self, hashes: np.ndarray, shift: np.ndarray) -> np.ndarray:
        moved = mix(hashes + np.asarray(shift).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        return (moved % np.uint64(max(1, self.size))).astype(np.int64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each key; a string that is no key gets some slot, so compare what lies there."""
        shift = self.shift[(hashes % np.uint64(self.buckets)).astype(np.int64)]
        return np.where(shift < 0, -1 - shift, self._slots(hashes, shift))


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece: join the neighbours whose union has the lowest rank (leftmost first) until none is a token."""
    n = len(piece)
    end = list(range(1, n + 1))  # end[i]: end of the part that starts at i; 0 once it is part of another
    before = list(range(-1, n))  # before[i]: start of the part that ends at i
    wide = n + 1
    heap = []
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            heap.append((rank * wide + i) * wide + i + 2)
    heapq.heapify(heap)
    pop, push, get = heapq.heappop, heapq.heappush, ranks.get
    while heap:
        rest, stop = divmod(pop(heap), wide)
        i = rest % wide
        middle = end[i]
        if not middle or middle >= stop or end[middle] != stop:
            continue
        end[i], end[middle], before[stop] = stop, 0, i
        if stop < n:
            after = end[stop]
            rank = get(piece[i:after])
            if rank is not None:
                push(heap, (rank * wide + i) * wide + after)
        if i:
            left = before[i]
            rank = get(piece[left:stop])
            if rank is not None:
                push(heap, (rank * wide + left) * wide + stop)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class Codec:
    """Encoder and decoder for one vocabulary; a task keeps one and reuses the pieces it has seen."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.classes = tokens, character_classes()
        data = np.frombuffer(b"".join(tokens), np.uint8)
        starts = np.cumsum([0, *map(len, tokens)])[:-1]
        hashes = piece_hashes(data, starts)
        self.find = PerfectHash(hashes)
        self.at = np.zeros(len(tokens), np.int64)  # slot to id
        self.at[self.find(hashes)] = np.arange(len(tokens))

    def start(self) -> Codec:
        """Prepare the parts that are quicker to rebuild in a task than to send to it."""
        self.ranks = {token: i for i, token in enumerate(self.tokens)}
        self.seen: dict[bytes, list[int]] = {}
        return self

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte positions where the pieces of the texts start."""
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        n = len(points)
        kind = self.classes[points]
        new_text = np.zeros(n + 1, bool)
        new_text[np.searchsorted(lead, offsets)] = True
        new_text[n] = True
        start = new_text.copy()
        start[1:n] |= kind[1:] != kind[:-1]
        # White space before other characters: its last character stands alone, and a plain blank joins what follows.
        after = np.flatnonzero(start[:n] & ~new_text[:n] & (np.append(SPACE, kind[:-1]) == SPACE))
        start[after - 1] = True
        start[after[points[after - 1] == 0x20]] = False
        # A lone apostrophe that starts a piece takes an ending with it.
        quote = np.flatnonzero((points == 0x27) & start[:n] & ~new_text[1:])
        quote = quote[kind[quote + 1] == LETTER]
        padded = np.append(points, np.zeros(2, np.uint32))
        for ending in ENDINGS:
            hit = quote[np.all([padded[quote + 1 + k] == ord(c) for k, c in enumerate(ending)], axis=0)]
            if len(ending) == 2:
                hit = hit[~new_text[hit + 2]]
            start[hit + 1] = False
            start[hit + 1 + len(ending)] = True
        return lead[np.flatnonzero(start[:n])]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the bounds of each text's ids."""
        data, offsets = buffer_of(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        starts = self.pieces(data, offsets)
        hashes, first, which = np.unique(piece_hashes(data, starts), return_index=True, return_inverse=True)
        ends = np.append(starts, len(data))
        raw = data.tobytes()
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        seen, tokens, lists = self.seen, self.tokens, []
        for a, b, i in zip(starts[first].tolist(), ends[first + 1].tolist(), self.at[self.find(hashes)].tolist(), strict=True):
            piece = raw[a:b]
            if tokens[i] == piece:
                lists.append((i,))
                continue
            ids = seen.get(piece)
            if ids is None:
                ids = seen[piece] = merge_bytes(piece, self.ranks)
            lists.append(ids)
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        flat = np.fromiter((i for ids in lists for i in ids), np.int32, int(sizes.sum()))
        begin = np.cumsum(sizes) - sizes
        counts = sizes[which]
        total = np.append(0, np.cumsum(counts))
        ids = flat[np.arange(total[-1]) + np.repeat(begin[which] - total[:-1], counts)]
        return ids, total[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode(docs: DataFrame, tokens: list[bytes], text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids`` (array of int) with the token ids of column ``text``."""
    ship_package(docs.sparkSession)
    codec = Codec(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec.start()
        for batch in slices(batches, text):
            flat, bounds = own.encode(batch.column(text))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))
            kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != ids]
            yield pa.RecordBatch.from_arrays([*(c for _, c in kept), lists], [*(n for n, _ in kept), ids])

    kept = docs.drop(ids) if ids in docs.columns else docs
    return kept.mapInArrow(run, kept.withColumn(ids, F.lit(None).cast("array<int>")).schema)


def decode(coded: DataFrame, tokens: list[bytes], ids: str = "ids", data: str = "data") -> DataFrame:
    """Add column ``data`` (binary) with the bytes that the ids in column ``ids`` stand for (null: nothing)."""
    ship_package(coded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, x or ())) for x in batch.column(ids).to_pylist()]
            kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != data]
            yield pa.RecordBatch.from_arrays([*(c for _, c in kept), pa.array(texts, pa.binary())], [*(n for n, _ in kept), data])

    kept = coded.drop(data) if data in coded.columns else coded
    return kept.mapInArrow(run, kept.withColumn(data, F.lit(None).cast("binary")).schema)


def token_digests(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Encode every text, decode its ids, and return counts and digests of both per document.

    ``n_tokens``; ``ids_sha256`` of the decimal ids joined by blanks; ``decoded_sha256`` of
    the decoded bytes, which equals the digest of the text itself.  One stage without a
    shuffle: ids never leave the task that made them.
    """
    ship_package(docs.sparkSession)
    codec = Codec(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec.start()
        names = [str(i).encode() for i in range(len(tokens))]
        for batch in slices(batches, "text"):
            flat, bounds = own.encode(batch.column("text"))
            coded, plain = [], []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                ids = flat[a:b]
                coded.append(hashlib.sha256(b" ".join(map(names.__getitem__, ids.tolist()))).hexdigest())
                plain.append(hashlib.sha256(own.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds), pa.int64()), pa.array(coded, pa.string()), pa.array(plain, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document; ``vocabulary`` defaults to the byte-level file in the folder TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), read_ranks(spark, path))
