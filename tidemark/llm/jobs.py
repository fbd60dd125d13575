"""Ready-made jobs: each takes a session and the folder of the tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import bpe, decontaminate, exact_dedup, language_id, lm_score, secret_scan, shingle_join, substring_dedup, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all documents with the same text."""
    return exact_dedup.duplicate_decisions(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    return bpe.encoding_digests(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys and random strings in every document, as spans."""
    return secret_scan.scan_secrets(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language_id.identify_languages(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is toxic, for every document."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that repeat anywhere."""
    return substring_dedup.repeated_spans(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document under links between sets of 4-word shingles that agree by 85 %."""
    return shingle_join.near_duplicates(_table(spark, folder, "documents"), width=4, percent=85)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark, word for word or paraphrased."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def likely_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a language model of the corpus."""
    return lm_score.score_texts(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
