"""Exact duplicates found by merging sorted runs of digests in a tree.

Every input partition is one run. A run holds each digest once, with the row that would stay. Runs
are merged in rounds: round r merges the runs whose numbers agree above the low ``bits * r`` bits,
so ``log(partitions)`` rounds leave one run. Each round combines before it shuffles and spreads a
merged run by digest, so a text with very many copies is one row per run and never one large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.row_keys import keyed, without_rows
from tidemark.workspace import stored

_BLANKS = (" ", "\t", "\n", "\x0b", "\x0c", "\r")


def without_blanks(text: Column) -> Column:
    """The text without ASCII white space; a null text is empty."""
    out = F.coalesce(text, F.lit(""))
    for blank in _BLANKS:
        out = F.replace(out, F.lit(blank), F.lit(""))
    return out


def merge_runs(runs: DataFrame, n_runs: int, bits: int = 2) -> DataFrame:
    """Merge rows (run, digest, check, best, rows) until one run is left, 2**bits runs at a time."""
    merged = _combined(runs)
    while n_runs > 1:
        merged = _combined(merged.withColumn("run", F.shiftright("run", bits)))
        n_runs = -(-n_runs >> bits) if n_runs > (1 << bits) else 1
    return merged


def _combined(runs: DataFrame) -> DataFrame:
    return runs.groupBy("run", "digest", "check").agg(F.min("best").alias("best"), F.sum("rows").alias("rows"))


def duplicate_decisions(docs: DataFrame, bits: int = 2) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): which document of its group of equal texts stays.

    Texts are equal when they agree without ASCII white space. The row with the most code points
    stays, then the one with the smallest doc_id. Equality is a SHA-256 digest, verified by length
    and a second hash at every merge. Null texts are empty and equal to each other. Of rows that
    repeat a doc_id, one stays. Other columns of ``docs`` are ignored.
    """
    return _decisions(docs, F.monotonically_increasing_id(), bits).drop("row")


def _decisions(docs: DataFrame, row: Column, bits: int) -> DataFrame:
    """The decisions with ``row``, which tells the rows of ``docs`` apart."""
    plain = docs.select("doc_id", row.alias("row"), F.coalesce("text", F.lit("")).alias("text"), without_blanks(F.col("text")).alias("plain"))
    digests = stored(plain.select(
        "doc_id",
        F.unhex(F.sha2("plain", 256)).alias("digest"),
        F.struct(F.octet_length("plain").alias("n"), F.xxhash64("plain").alias("h")).alias("check"),
        F.char_length("text").alias("n_chars"),
        F.spark_partition_id().alias("run"),
        "row",
    ), "digests")
    n_runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    runs = digests.select("run", "digest", "check", F.lit(1).cast("long").alias("rows"),
                          F.struct((-F.col("n_chars")).alias("fewer"), "doc_id", "row").alias("best"))
    groups = merge_runs(runs, n_runs, bits).select("digest", "check", "best", "rows")
    return digests.join(groups, ["digest", "check"]).select(
        "row",
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("rows").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, key: str | None = None, bits: int = 2) -> DataFrame:
    """The rows of ``docs`` that stay, one per group of equal texts, with all their columns.

    ``key`` names a stored column of numbers that tells the rows apart; without it, ``docs`` is written
    once with such a column. A doc_id may be missing or repeat.
    """
    rows, by = keyed(docs, key)
    copies = _decisions(rows, F.col(by), bits).where("not kept").select(F.col("row").alias(by))
    return without_rows(rows, copies, by).select(docs.columns)
