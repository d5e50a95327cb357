"""Removal of lines that resemble an earlier line, by an exact set-similarity join.

A line is the set of its distinct words.  A later line goes when any earlier line of the
corpus (by doc_id, then line number) has a Jaccard similarity of 0.8 or more with it.

The words of each set are ordered by rarity.  Two similar sets must share a word within
their first few (the prefix filter), their sizes and the places of that word must leave
room for enough overlap (length and positional filters), and the parities of their words
over 64 or, in long lines, 256 bits may differ only so far.  What passes is compared word by word.  A line looks
for one match at a time, the nearest earlier one first, so families of near copies cost a
few comparisons per line and not all pairs.  Where parities leave doubt, it notes the candidate
and looks on for a while.  Only lines that stopped looking at a candidate that then fails meet
all remaining ones; most lines without a match have already seen every candidate.

Lines that share a prefix word meet in one task; the words travel there in groups.  Those of a very common one are first cut
into chunks by size and place of the word, and only chunks whose sizes and places leave room
for a match meet, each two of them on their own.

Texts are split once to count their words and once to list their lines, which are kept in a file of
the shared folder.  Only lines that are candidates are split into words again, to be compared word by word.

Defined results: lines without words always stay, and so do lines of rows without an id; a
null text has no lines; equal sets are matches whatever their size; rows that repeat a
doc_id count as one document.  Words are compared by 32-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.others import passing_others
from tidewater.llm.repeats import beside, key_filter, passing
from tidewater.llm.words import mix, quick_words, slices
from tidewater.session import ensure_checkpoint_dir, python_partitions, run_dir, ship_package

SIMILARITY = 0.8
# Words are counted in so many hash buckets; the counts only order words, so a shared bucket costs time, never a match.
COUNT_BITS, COUNT_PARTS = 20, 16
LINE = ["doc_id", "line_no"]
# Up to so many words, 64 parities tell unlike lines apart; longer lines have 256.  ``parity`` holds them
# folded to 64, the other columns the last three quarters of them.
SHORT_WORDS = 96
PARITIES = ["parity", "parity_1", "parity_2", "parity_3"]
LINE_SETS = f"doc_id long, line_no int, set_key long, size int, {' long, '.join(PARITIES)} long, words array<int>"
# A prefix word of about so many lines is common.  One line in SAMPLED is counted for that; it only decides how lines are dealt out.
COMMON_ROWS, SAMPLED = 16384, 64
CHUNK_ROWS = 8192
PAIRS = "doc_id long, line_no int, old_id long, old_no int, more boolean"
# Rows of different words are compared together, about so many at once.
MET_ROWS = 1 << 17
# Words travel in so many groups for each task, or in one for so many words of the texts, of which about a sixth are in prefixes.
GROUPS_PER_TASK, GROUP_WORDS = 8, 1 << 20
# Prefix words are dealt to their groups so many at once.
PACK_WORDS = 1 << 19
PACKED = {"word": "i4", "place": "i4", "size": "i4", "doc_id": "i8", "line_no": "i4"} | dict.fromkeys(PARITIES, "i8")
# A line stops looking, for each word, at a candidate whose parities differ so many times less than they may, or after
# so many doubtful ones.  If all of these fail, it is compared with everything.
SURE, DOUBTFUL = 1.6, 32


def least_overlap(total: np.ndarray) -> np.ndarray:
    """Fewest common words of two similar sets whose sizes add up to ``total``."""
    return np.ceil(SIMILARITY / (1 + SIMILARITY) * total - 1e-9).astype(np.int64)


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often the words of each hash bucket occur in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in slices(batches, "text"):
            counts += np.bincount(buckets(quick_words(batch.column("text")).hashes), minlength=len(counts))
        parts = counts.reshape(COUNT_PARTS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(COUNT_PARTS)), pa.array([p.tobytes() for p in parts])], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["part", "counts"])

    schema = "part long, counts binary"
    counts = np.zeros((COUNT_PARTS, (1 << COUNT_BITS) // COUNT_PARTS), np.int64)
    for row in docs.select("text").mapInArrow(count, schema).repartition(COUNT_PARTS, "part").mapInArrow(add, schema).collect():
        counts[row.part] = np.frombuffer(row.counts, np.int64)
    return counts.ravel()


def buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def line_keys(doc_id: np.ndarray, line_no: np.ndarray) -> np.ndarray:
    return mix(mix(doc_id.astype(np.int64).view(np.uint64)) + line_no.astype(np.uint64))


def line_sets(docs: DataFrame, rarity: Broadcast, chosen: Broadcast | None = None) -> DataFrame:
    """One row for each line with words: its id, a key of its set, size, parities and words, rarest first.

    ``words`` holds only the prefix that must contain a word of any similar set.  With a filter
    of ``chosen`` lines it holds all words, and most other lines are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lines = pc.split_pattern(batch.column("text"), "\n")
            n_lines = lines.value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(lines)), n_lines)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(n_lines) - n_lines, n_lines)
            lines = lines.flatten()
            if chosen is not None:
                held = np.flatnonzero(passing(line_keys(batch.column("doc_id").to_numpy()[owner], number), chosen.value))
                owner, number, lines = owner[held], number[held], lines.take(pa.array(held))
            w = quick_words(lines)
            if not len(w.hashes):
                continue
            n_words = np.diff(w.bounds)
            worded = np.flatnonzero(n_words)
            owner, number = owner[worded], number[worded]
            line = np.repeat(np.arange(len(worded), dtype=np.uint64), n_words[worded])
            order = rarity.value[buckets(w.hashes)].astype(np.uint64)
            words = line << np.uint64(43) | order << np.uint64(32) | w.hashes >> np.uint64(8) & np.uint64(0xFFFFFFFF)
            words.sort()
            words = words[np.append(True, words[1:] != words[:-1])]
            of = words >> np.uint64(43)
            first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
            size = np.diff(np.append(first, len(of)))
            token = words & np.uint64(0xFFFFFFFF)
            key = mix(np.add.reduceat(mix(token + np.uint64(1)), first))
            bit, quarter = np.uint64(1) << (token & np.uint64(63)), token >> np.uint64(6) & np.uint64(3)
            parities = [np.bitwise_xor.reduceat(bit, first)]
            parities += [np.where(size > SHORT_WORDS, np.bitwise_xor.reduceat(bit * (quarter == q), first), np.uint64(0)) for q in (1, 2, 3)]
            if chosen is None:
                held = np.where(size < 4, 0, size - np.ceil(SIMILARITY * size - 1e-9).astype(np.int64) + 1)
                ends = np.cumsum(held)
                token = token[np.arange(ends[-1]) + np.repeat(first - ends + held, held)]
            else:
                ends = np.cumsum(size)
            ids = batch.column("doc_id").take(pa.array(owner))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(number, pa.int32()), pa.array(key.view(np.int64)), pa.array(size, pa.int32()), *(pa.array(x.view(np.int64)) for x in parities),
                 pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(token.astype(np.uint32).view(np.int32)))],
                ["doc_id", "line_no", "set_key", "size", *PARITIES, "words"])

    return docs.select("doc_id", "text").mapInArrow(run, LINE_SETS)


def common_words(rows: DataFrame) -> DataFrame:
    """The prefix words that very many lines share."""
    seen = rows.where(F.pmod(F.xxhash64(*LINE), F.lit(SAMPLED)) == 0).groupBy("word").agg(F.count("*").alias("n"))
    return seen.where(F.col("n") * SAMPLED >= COMMON_ROWS).select("word").checkpoint()


def in_chunks(rows: DataFrame) -> DataFrame:
    """Rows of common words, once for each two chunks that may hold a match; ``word`` then names the two chunks."""
    in_order = Window.partitionBy("word").orderBy("size", "place").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("word", "size", "place").agg(F.count("*").alias("n")).withColumn("start", F.coalesce(F.sum("n").over(in_order), F.lit(0)))
    placed = (rows.join(beside(blocks), ["word", "size", "place"])
              .withColumn("chunk", F.floor((F.col("start") + F.pmod(F.xxhash64(*LINE), F.col("n"))) / CHUNK_ROWS)).drop("start", "n"))
    chunks = placed.groupBy("word", "chunk").agg(F.min("size").alias("size"), F.max(F.col("size") - F.col("place")).alias("room"), F.max("asks").alias("asks")).checkpoint()
    a, b = (chunks.select("word", *(F.col(c).alias(f"{c}_{x}") for c in ("chunk", "size", "room", "asks"))) for x in "ab")
    need = F.ceil(SIMILARITY / (1 + SIMILARITY) * (F.col("size_a") + F.col("size_b")) - 1e-9)
    both = a.join(b, "word").where((F.col("chunk_a") <= F.col("chunk_b")) & (F.col("asks_a") | F.col("asks_b")) & (need <= F.least("room_a", "room_b")))
    meetings = (both.select("word", F.xxhash64("word", "chunk_a", "chunk_b").alias("meeting"), F.explode(F.array_distinct(F.array("chunk_a", "chunk_b"))).alias("chunk"))
                .groupBy("word", "chunk").agg(F.collect_list("meeting").alias("meetings")))
    return placed.join(beside(meetings), ["word", "chunk"]).withColumn("word", F.explode("meetings")).drop("chunk", "meetings")


def exploded(lines: DataFrame) -> DataFrame:
    """One row for each prefix word of each line, with its ``place``."""
    return lines.select(*LINE, "size", *PARITIES, F.posexplode("words").alias("place", "word"), "asks")


def candidates(lines: DataFrame, n_words: int) -> DataFrame:
    """Pairs (later line, earlier line) that share a prefix word and pass all filters.

    All lines ask: they find the nearest earlier candidates for each of their words, up to a
    sure one (one for all common words together).  ``more`` tells where a search ended early.
    ``n_words`` is the number of words in all texts.
    """
    rows = exploded(lines.withColumn("asks", F.lit(True)))
    common = common_words(rows)
    apart = np.array([r.word for r in common.collect()], np.int32)
    found = met_packed(lines, apart, n_words)
    if len(apart):
        of_common = met(in_chunks(rows.join(F.broadcast(common), "word")), every=False)
        found = found.union(of_common.groupBy(*LINE).agg(F.max(F.struct("old_id", "old_no")).alias("old")).select(*LINE, "old.*", F.lit(True).alias("more")))
    return once(found)


def all_candidates(rows: DataFrame) -> DataFrame:
    """All such pairs whose later line ``asks``; ``rows`` are (word, place, size, parities, doc_id, line_no, asks)."""
    common = common_words(rows)
    if common.isEmpty():
        return once(met(rows, every=True))
    found = met(in_chunks(rows.join(F.broadcast(common), "word")), every=True)
    return once(met(rows.join(F.broadcast(common), "word", "left_anti"), every=True).union(found))


def once(pairs: DataFrame) -> DataFrame:
    """Pairs found by several words, once."""
    return pairs.groupBy(*LINE, "old_id", "old_no").agg(F.max("more").alias("more"))


def compared(cols: dict[str, np.ndarray], every: bool) -> pa.RecordBatch:
    """The candidates among rows of equal ``word``."""
    in_order = np.lexsort((cols["line_no"], cols["doc_id"], cols["word"]))
    cols = {n: c[in_order] for n, c in cols.items()}
    word, size = cols["word"], cols["size"].astype(np.int64)
    # Largest size of another set that leaves room for enough common words from this place on.
    largest = np.floor((size - cols["place"]) * (1 + SIMILARITY) / SIMILARITY + 1e-6).astype(np.int64) - size
    parities = [cols[c].view(np.uint64) for c in PARITIES]
    later, earlier, back = [], [], 1
    doubts = np.zeros(len(word), np.int8)
    begin = np.flatnonzero(np.append(True, word[1:] != word[:-1]))[: len(word)]
    before = np.arange(len(word)) - np.repeat(begin, np.diff(np.append(begin, len(word))))  # rows of the same word
    at = np.flatnonzero(cols["asks"])
    while len(at := at[before[at] >= back]):
        near = at - back
        fits = np.flatnonzero((size[near] <= largest[at]) & (size[at] <= largest[near]))
        a, b = at[fits], near[fits]
        total = size[a] + size[b]
        room = total - 2 * least_overlap(total)
        differ = np.bitwise_count(parities[0][a] ^ parities[0][b]).astype(np.int64)
        long_ = np.flatnonzero((differ <= room) & (np.minimum(size[a], size[b]) > SHORT_WORDS))
        if len(long_):
            apart = [p[a[long_]] ^ p[b[long_]] for p in parities]
            apart[0] = np.bitwise_xor.reduce(apart)  # the first quarter
            differ[long_] = np.bitwise_count(apart).sum(axis=0, dtype=np.int64)
        fits = differ <= room
        a, b = a[fits], b[fits]
        if len(a):
            later.append(a)
            earlier.append(b)
            if not every:
                doubts[a] += np.where(SURE * differ[fits] <= room[fits], DOUBTFUL, 1).astype(np.int8)
                at = at[doubts[at] < DOUBTFUL]
        back += 1
    a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (later, earlier))
    return pa.RecordBatch.from_arrays([*(pa.array(cols[c][x]) for x in (a, b) for c in LINE), pa.array(doubts[a] >= DOUBTFUL)], ["doc_id", "line_no", "old_id", "old_no", "more"])


def compared_groups(parts: Iterator[dict[str, np.ndarray]], group: str, every: bool) -> Iterator[pa.RecordBatch]:
    """The same for rows that come in parts, in order of ``group``; rows of equal ``word`` are in one group."""
    held: list[dict[str, np.ndarray]] = []
    for part in parts:
        held.append(part)
        if sum(len(c[group]) for c in held) >= MET_ROWS:
            cols = {n: np.concatenate([c[n] for c in held]) for n in part}
            cut = np.searchsorted(cols[group], cols[group][-1])  # the last group may go on in the next part
            yield compared({n: c[:cut] for n, c in cols.items()}, every)
            held = [{n: c[cut:] for n, c in cols.items()}]
    if held:
        yield compared({n: np.concatenate([c[n] for c in held]) for n in held[0]}, every)


def met(rows: DataFrame, every: bool) -> DataFrame:
    """The candidates among rows of equal ``word``; all of these are in one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = ({n: c.to_numpy(zero_copy_only=False) for n, c in zip(b.schema.names, b.columns, strict=True)} for b in batches)
        return compared_groups(parts, "word", every)

    tasks = python_partitions(rows.sparkSession)
    return rows.repartition(tasks, "word").sortWithinPartitions("word").mapInArrow(run, PAIRS)


def met_packed(lines: DataFrame, apart: np.ndarray, n_words: int) -> DataFrame:
    """The nearest candidates of all lines by their prefix words, without the words ``apart``.

    As ``met`` with a row for each word, but words travel in groups: a row holds those of one group from
    very many lines, each column as the bytes of its values.  That is far cheaper than a row for each.
    """
    tasks = python_partitions(lines.sparkSession)
    groups = max(GROUPS_PER_TASK * tasks, n_words // GROUP_WORDS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        n = 0
        for batch in batches:
            ends = np.cumsum(batch.column("words").value_lengths().to_numpy(), dtype=np.int64)
            row = done = 0
            while row < batch.num_rows:
                stop = max(row + 1, int(np.searchsorted(ends, done + PACK_WORDS - n, side="right")))
                held.append(batch.slice(row, stop - row))
                n += int(ends[stop - 1]) - done
                row, done = stop, int(ends[stop - 1])
                if row < batch.num_rows:  # the next line has no room
                    yield packed_words(pa.Table.from_batches(held).combine_chunks().to_batches()[0])
                    held, n = [], 0
        if held:
            yield packed_words(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    def packed_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = batch.column("words")
        n = words.value_lengths().to_numpy()
        word = words.flatten().to_numpy()
        line = np.repeat(np.arange(len(n)), n)
        group = (mix(word.astype(np.uint64)) % np.uint64(groups)).astype(np.int32)
        in_order = np.argsort(group, kind="stable")
        if len(apart):
            in_order = in_order[~np.isin(word[in_order], apart)]
        group, of = group[in_order], line[in_order]
        heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))[: len(group)]
        ends = np.append(heads, len(group))
        cols = {"word": word[in_order], "place": (np.arange(len(line)) - np.repeat(np.cumsum(n) - n, n))[in_order]}
        cols |= {c: batch.column(c).to_numpy()[of] for c in PACKED if c not in cols}
        values = [pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer((ends * np.dtype(t).itemsize).astype(np.int32)), pa.py_buffer(cols[c].astype(t))])
                  for c, t in PACKED.items()]
        return pa.RecordBatch.from_arrays([pa.array(group[heads]), *values], ["group", *PACKED])

    def unpacked(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        cols = {c: np.frombuffer(b"".join(batch.column(c).to_pylist()), t) for c, t in PACKED.items()}
        n = pc.binary_length(batch.column("word")).to_numpy() // 4
        return cols | {"group": np.repeat(batch.column("group").to_numpy(), n), "asks": np.ones(len(cols["word"]), bool)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return compared_groups(map(unpacked, batches), "group", every=False)

    packed = lines.select(*LINE, "size", *PARITIES, "words").mapInArrow(pack, f"group int, {' binary, '.join(PACKED)} binary")
    return packed.repartition(tasks, "group").sortWithinPartitions("group").mapInArrow(run, PAIRS)


def matches(pairs: DataFrame, docs: DataFrame, rarity: Broadcast) -> DataFrame:
    """Compare the sets of candidate pairs word by word; adds ``match``."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(line_keys(*(c.to_numpy() for c in batch.columns)).view(np.int64))], ["key"])

    # Texts are read where they lie, and a filter picks these lines (and a few others) from them.
    lines = pairs.select(*LINE).union(pairs.select("old_id", "old_no")).distinct().mapInArrow(keys, "key long").checkpoint()
    chosen = docs.sparkSession.sparkContext.broadcast(key_filter(lines, lines.count()))
    sets = line_sets(docs, rarity, chosen).select(*LINE, "words").checkpoint()
    common = F.size(F.array_intersect("words", "old_words"))
    return (pairs.join(sets, LINE).join(sets.select(F.col("doc_id").alias("old_id"), F.col("line_no").alias("old_no"), F.col("words").alias("old_words")), ["old_id", "old_no"])
            .select(*LINE, "old_id", "old_no", "more", (common >= SIMILARITY * (F.size("words") + F.size("old_words") - common) - 1e-9).alias("match")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines that resemble an earlier one: ``doc_id, removed`` (sorted line numbers from 0), for documents that have any."""
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    counts = word_counts(docs)
    rarity = spark.sparkContext.broadcast(np.minimum(2047, np.log2(counts + 1.0) * 48).astype(np.uint16))
    folder = run_dir(spark, "lines")
    line_sets(docs, rarity).write.option("parquet.enable.dictionary", "false").parquet(folder)  # most values are hashes
    lines = spark.read.schema(LINE_SETS).parquet(folder)
    # Equal sets are settled here: only the first line of each set goes on.
    line = F.struct(*LINE)
    repeated = beside(lines.groupBy("set_key").agg(F.min(line).alias("first"), F.count("*").alias("n")).where("n > 1").select("set_key", "first.*")
                      .withColumnsRenamed({"doc_id": "first_id", "line_no": "first_no"}))
    copies = lines.join(repeated, "set_key")
    is_first = (F.col("doc_id") == F.col("first_id")) & (F.col("line_no") == F.col("first_no"))
    firsts = lines.join(repeated, "set_key", "left_anti").unionByName(copies.where(is_first).dropDuplicates(["set_key"]).select(*lines.columns).checkpoint())
    pairs = candidates(firsts, int(counts.sum())).checkpoint()
    decided = matches(pairs, docs, rarity).checkpoint()
    # Lines that stopped early, at candidates that all failed, meet every other candidate.
    open_ = decided.groupBy(*LINE).agg(F.max("match").alias("match"), F.max("more").alias("more")).where("more and not match").select(*LINE, F.lit(True).alias("asks"))
    gone = decided.where("match").select(*LINE).union(copies.where(~is_first).select(*LINE))
    if not (open_ := open_.checkpoint()).isEmpty():
        marked = firsts.join(beside(open_), LINE, "left").withColumn("asks", F.coalesce("asks", F.lit(False)))
        words = beside(marked.where("asks").select(F.explode("words").alias("word")).distinct())
        rows = exploded(marked).join(words, "word", "left_semi").checkpoint()
        more = all_candidates(rows).join(decided, [*LINE, "old_id", "old_no"], "left_anti").checkpoint()
        gone = gone.union(matches(more, docs, rarity).where("match").select(*LINE))
    return gone.groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("removed"))


@passing_others("doc_id", "text", "n_chars")
def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents with such lines taken out of ``text``; a document that loses all of its lines goes too.

    Keeps all columns; ``n_chars``, if there, is counted anew for changed texts.
    """
    # No line number is at or beyond the number of lines, so the array of line parts can be filtered by place.
    marked = docs.join(repeated_lines(docs).withColumnRenamed("doc_id", "line_doc_"), F.col("doc_id") == F.col("line_doc_"), "left")
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("removed", i))
    out = marked.withColumn("left_", F.when(F.col("removed").isNotNull(), left))
    worded = F.exists("left_", lambda x: F.length(F.regexp_replace(x, r"[\x20\x09-\x0D]+", "")) > 0)
    out = out.where(F.col("left_").isNull() | worded).withColumn("text", F.coalesce(F.array_join("left_", "\n"), "text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("left_").isNotNull(), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: ``doc_id, n_lines, n_removed, removed`` (numbers of the lines that go, from 0)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    n_lines = F.coalesce(F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1, F.lit(0))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), n_lines.cast("long").alias("n_lines")).join(repeated_lines(docs), "doc_id", "left")
            .select("doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"), F.coalesce("removed", F.array().cast("array<int>")).alias("removed")))
