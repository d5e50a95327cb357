"""Benchmark decontamination with a distributed positional inverted index.

Benchmark items are cut into windows of 13 words.  The training texts are indexed once for
how often each benchmark word occurs, then for the positions of the rarest words of every
window.  A window can only start where the lists of its rarest words, each shifted by the
word's place in the window, intersect; those places are compared word by word.  Everything
is DataFrame expressions, so no text leaves the JVM.

Words are runs of letters, digits and non-ASCII characters; only A-Z are lower-cased.

Defined results: a null or wordless text has no words and no hits; a wordless or null item
and an item without an id match nothing; an item of fewer than 13 words is one window;
repeated rows are judged row by row; an empty benchmark hits nothing.  Other columns of
the documents pass through ``mark_contaminated``, replaced where names clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.others import passing_others
from tidewater.session import ensure_checkpoint_dir

WINDOW_WORDS = 13
# Each window is looked up by this many of its rarest words.
RAREST = 2
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Lookup tables up to this size are sent to every task; larger ones are joined by shuffle.
BROADCAST_BYTES = 32 << 20


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def exact(phrase: Column) -> Column:
    """Lower-case A-Z only.  The index is ``folded``, which also unites other letters and so
    finds no fewer places; this form then decides."""
    return F.translate(phrase, UPPER, LOWER)


def folded(text: Column) -> Column:
    """Lower-case all letters.  The small sigma has a second form for word ends, which depends on its neighbours."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def beside(df: DataFrame) -> DataFrame:
    """Mark a lookup table of (term, ...) for broadcast if its measured size allows it."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def postings(docs: DataFrame) -> DataFrame:
    """The positional index: one row (term, doc_id, pos) for each word of each text."""
    return docs.select("doc_id", F.posexplode(words(folded(F.col("text")))).alias("pos", "term"))


def windows_of(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows: ``phrase`` (words joined by blanks), ``length``, and the ids of the ``items`` that hold it."""
    cut = F.when(F.size("w") >= size, F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - size + 1)), lambda i: F.slice("w", i, size)))
    return (items.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("string").alias("item_id"), words(exact(F.col("text"))).alias("w"))
            .where(F.size("w") > 0).select("item_id", F.explode(F.coalesce(cut, F.array("w"))).alias("window"))
            .groupBy(F.array_join("window", " ").alias("phrase")).agg(F.first(F.size("window")).alias("length"), F.collect_set("item_id").alias("items")))


def rarest_words(docs: DataFrame, windows: DataFrame, count: int) -> DataFrame:
    """The ``count`` words of each window that are rarest in the texts: (phrase, items, length, term, offset, k, all).

    Windows with a word that no text holds are left out.
    """
    terms = windows.select("phrase", "length", "items", F.posexplode(F.split(folded(F.col("phrase")), " ")).alias("offset", "term"))
    known = beside(terms.select("term").distinct())
    counts = postings(docs).join(known, "term").groupBy("term").agg(F.count("*").alias("n"))
    chosen = (terms.join(counts, "term").groupBy("phrase").agg(
        F.first("length").alias("length"), F.first("items").alias("items"), F.count("*").alias("found"),
        F.slice(F.sort_array(F.collect_list(F.struct("n", "offset", "term"))), 1, count).alias("rarest")).where("found = length"))
    return chosen.select("phrase", "length", "items", F.posexplode("rarest").alias("k", "r"), (F.pow(F.lit(2), F.size("rarest")) - 1).cast("int").alias("all")).select(
        "phrase", "length", "items", "k", "all", F.col("r.term").alias("term"), F.col("r.offset").alias("offset"))


def places(docs: DataFrame, windows: DataFrame, count: int = RAREST) -> DataFrame:
    """Where each window may start: (doc_id, places), from the intersection of its rarest words' lists."""
    ensure_checkpoint_dir(docs.sparkSession)
    anchors = beside(rarest_words(docs, windows, count).checkpoint())
    return (postings(docs).join(anchors, "term").withColumn("start", F.col("pos") - F.col("offset")).where("start >= 0")
            .groupBy("doc_id", "start", "phrase").agg(F.expr("bit_or(shiftleft(1, k))").alias("met"), F.first("all").alias("all"), F.first("length").alias("length"), F.first("items").alias("items"))
            .where("met = all").groupBy(F.col("doc_id").alias("hit_id")).agg(F.collect_list(F.struct("start", "phrase", "length", "items")).alias("places")))


@passing_others("doc_id", "text")
def mark_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``n_words, n_hit, n_items, items_sha256, contaminated`` to documents.

    A word is hit if it lies in any occurrence of a window; a text with hits is contaminated
    when at least one word in twenty is hit.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    added = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    docs = docs.drop(*added)
    kept = docs.columns
    found = places(docs, windows_of(items).checkpoint())
    at = lambda p: exact(F.array_join(F.slice("w_", p["start"] + 1, p["length"]), " ")) == p["phrase"]
    rows = (docs.join(found, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").withColumn("w_", words(F.col("text")))
            .withColumn("found_", F.filter(F.coalesce("places", F.array().cast(found.schema["places"].dataType)), at)))
    names = F.sort_array(F.array_distinct(F.flatten(F.transform("found_", lambda p: p["items"]))))
    hit = F.array_distinct(F.flatten(F.transform("found_", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))))
    return (rows.select(*kept, F.size("w_").cast("long").alias("n_words"), F.size(hit).cast("long").alias("n_hit"), names.alias("items_"))
            .select(*kept, "n_words", "n_hit", F.size("items_").cast("long").alias("n_items"), F.sha2(F.array_join("items_", ","), 256).alias("items_sha256"),
                    ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def proximity_matches(docs: DataFrame, items: DataFrame, within: int = 20) -> DataFrame:
    """Looser matches: (doc_id, item_id) where all words of one of the item's windows lie, in
    any order, within ``within`` words of one occurrence of the window's rarest word."""
    ensure_checkpoint_dir(docs.sparkSession)
    anchors = beside(rarest_words(docs, windows_of(items).checkpoint(), 1).checkpoint())
    near = postings(docs).join(anchors, "term").select(F.col("doc_id").alias("hit_id"), "pos", "phrase", "items")
    around = F.slice("w_", F.greatest(F.lit(1), F.col("pos") + 1 - within), F.least(F.col("pos"), F.lit(within)) + within + 1)
    return (docs.select("doc_id", words(exact(F.col("text"))).alias("w_")).join(near, F.col("doc_id").eqNullSafe(F.col("hit_id")))
            .where(F.size(F.array_except(F.split("phrase", " "), around)) == 0).select("doc_id", F.explode("items").alias("item_id")).distinct())


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document against every benchmark item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = mark_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return marked.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
