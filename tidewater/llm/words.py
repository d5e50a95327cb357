"""Vectorised word splitting and hashing of whole Arrow text columns.

Texts stay in the UTF-8 buffer Arrow delivers them in; words, their 64-bit hashes and
the hashes of word sequences are numpy arrays over that buffer, so a batch costs a few
passes over its bytes and no Python object per word.  Batches are cut by bytes first,
which bounds a task's memory however long the texts are (one text is never cut).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
# The separators are the ASCII white space characters, 0x20 and 0x09 to 0x0D.
WHITE_SPACE = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """The words of a batch of texts, in order: byte range, hash, and each text's word range."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # text i holds words bounds[i]:bounds[i + 1]
    offsets: np.ndarray  # and bytes offsets[i]:offsets[i + 1]

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the byte offsets of its texts (null: empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """Find and hash the words of every text: the longest runs of bytes outside ``separators``."""
    data, offsets = buffer_of(texts)
    if lower:
        fold = np.arange(256, dtype=np.uint8)
        fold[65:91] += 32
        data = fold[data]
    table = np.ones(256, bool)
    table[list(separators)] = False
    inside = table[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    at = np.flatnonzero(inside)
    heads = np.flatnonzero(first[at])
    lengths = np.diff(np.append(heads, len(at)))
    starts = at[heads]
    if len(heads):
        place = np.arange(len(at)) - np.repeat(heads, lengths)
        letters = mix(np.arange(1, 257, dtype=np.uint64))
        terms = letters[data[at]] * powers(0x9E3779B97F4A7C15, int(lengths.max()))[place]
        hashes = mix(np.add.reduceat(terms, heads))
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, starts, lengths, hashes, np.searchsorted(starts, offsets), offsets)


def quick_words(texts: pa.Array) -> Words:
    """As ``split_words`` with white space, for uses that only need equal words to have equal hashes.

    The hashes are other ones, made of eight bytes at a time, which takes a fraction of the time.
    """
    data, offsets = buffer_of(texts)
    inside = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    first, last = inside.copy(), inside.copy()
    np.greater(inside[1:], inside[:-1], out=first[1:])
    np.greater(inside[:-1], inside[1:], out=last[:-1])
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    edges = offsets[1:][offsets[1:] > 0] - 1
    last[edges] = inside[edges]
    starts = np.flatnonzero(first)
    lengths = np.flatnonzero(last) + 1 - starts
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    blocks = np.ndarray(len(data) + 1, np.uint64, padded, strides=1)  # the eight bytes from each one on
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

    def eight(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The bytes from each place on, at most eight and at most ``left``, as one number."""
        return blocks[at] & masks[np.minimum(left, 8)]

    hashes = mix(eight(starts, lengths) + lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    long_ = np.flatnonzero(lengths > 8)
    if len(long_):
        pieces = (lengths[long_] - 1) >> 3  # after the first one
        heads = np.cumsum(pieces) - pieces
        place = np.arange(1, int(pieces.sum()) + 1) - np.repeat(heads, pieces)
        word = np.repeat(long_, pieces)
        rest = mix(eight(starts[word] + 8 * place, lengths[word] - 8 * place) ^ mix(place.astype(np.uint64)))
        hashes[long_] = mix(hashes[long_] + np.add.reduceat(rest, heads))
    return Words(data, starts, lengths, hashes, np.searchsorted(starts, offsets), offsets)


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that start at each word (the last n - 1 places mean nothing)."""
    base = 0xD6E8FEB86659FD93
    out, done = np.zeros(len(hashes), np.uint64), 0
    block, size = hashes, 1
    while size <= n:
        if n & size:
            part = np.zeros_like(out)
            part[: max(0, len(out) - done)] = block[done:]
            out = out + part * np.uint64(pow(base, done, 1 << 64))
            done += size
        ahead = np.zeros_like(block)
        ahead[: max(0, len(block) - size)] = block[size:]
        block = block + ahead * np.uint64(pow(base, size, 1 << 64))
        size *= 2
    return mix(out)


def sliding(values: np.ndarray, n: int, pick, fill) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over ``values[i:i + n]`` for each i."""
    out, size = values, 1
    while size < n:
        step = min(size, n - size)
        ahead = np.full_like(out, fill)
        ahead[: max(0, len(out) - step)] = out[step:]
        out = pick(out, ahead)
        size += step
    return out


@dataclass
class Anchors:
    """Places chosen by content, one for each group of neighbouring windows.

    Windows ``first`` to ``last`` (their first words) of a text are all anchored at ``place``;
    ``keys`` are hashes of the words there.
    """

    place: np.ndarray
    first: np.ndarray
    last: np.ndarray
    keys: np.ndarray


def anchors(words: Words, length: int, span: int) -> Anchors:
    """Anchor every window of ``length + span - 1`` words at its least-hashed sequence of ``length`` words.

    Equal windows are anchored at the same distance from their start, wherever they occur.
    """
    keys = sequence_hashes(words.hashes, length)
    n = len(keys)
    bits = max(1, n.bit_length())
    # The order is by hash, then by place, so that a minimum also tells where it lies.
    order = keys >> np.uint64(bits) << np.uint64(bits) | np.arange(n, dtype=np.uint64)
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    start = np.flatnonzero(np.arange(n) + length + span - 1 <= ends)
    place = (sliding(order, span, np.minimum, NEVER)[start] & np.uint64((1 << bits) - 1)).astype(np.int64)
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)))[: len(start)]
    return Anchors(place[new], start[new], np.append(start[new[1:] - 1], start[-1:]), keys[place[new]])


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts (or binary values) of each part hold about ``limit`` bytes (at least one row)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        base, row = 0, 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(row, stop - row)
            base, row = int(ends[stop - 1]), stop
