"""Documents made ready for training: clean, without copies, free of the benchmark, and tokenised.

Every stage takes the documents that the stage before it kept and decides on all of them. Results are
written and read back between stages, so a lost executor costs no more than its own tasks. The first
stage gives every row a key, by which later ones drop rows: a doc_id may be missing or repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import bpe, decontaminate, exact_dedup, shingle_join, toxicity
from tidemark.llm.jobs import tokenizer_file
from tidemark.llm.row_keys import ROW_KEY, with_row_keys
from tidemark.workspace import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not predicted to be toxic, with a key for every row."""
    return toxicity.drop_toxic(with_row_keys(docs), spark.read.parquet(f"{folder}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text but for white space."""
    return exact_dedup.drop_duplicates(docs, key=ROW_KEY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that similar sets of five-word shingles link."""
    return shingle_join.keep_one_each(docs, key=ROW_KEY)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), key=ROW_KEY)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token identifiers of every document, with the text they decode to."""
    return bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
