"""Prepare a text corpus for training: filter, deduplicate, decontaminate and tokenize.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` over all rows the stage
before it kept.  ``run`` applies them in order, each to the Parquet output of the last.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import byte_pairs, contamination, near_duplicates, similar_lines, toxicity
from tidewater.llm.others import passing_others
from tidewater.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones takes for toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return passing_others("doc_id", "text")(lambda rows: toxicity.score(rows, model).where("score < 0.5").select(*rows.columns))(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that resemble an earlier line of the corpus."""
    return similar_lines.without_repeated_lines(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return passing_others("doc_id", "text")(lambda rows: contamination.mark_contaminated(rows, items).where("not contaminated").select(*rows.columns))(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each text; the vocabulary lies in the folder TOKENIZER_DIR names."""
    return byte_pairs.encode(docs, byte_pairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the tokenized corpus."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
