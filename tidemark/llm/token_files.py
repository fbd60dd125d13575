"""Token counts of documents in flat token files that have no index.

A token file is one run of identifiers; an end-of-document identifier closes each document. Files
are cut into blocks of equal size that are searched at the same time. A document that spans blocks
is stitched by a prefix scan over one small row per block: the last separator before the block, and
how many documents ended before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.workspace import stored


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and the path in it; Spark writes local paths with a single slash."""
    return pafs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def find_separators(blocks: DataFrame, separator: int, width: int) -> DataFrame:
    """For rows (path, block, first, count) in tokens: the positions of separators in each block."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["path"])
                with store.open_input_file(path) as file:
                    ids = np.frombuffer(file.read_at(row["count"] * width, row["first"] * width), f"<u{width}")
                ends = np.flatnonzero(ids == separator) + row["first"]
                yield pa.RecordBatch.from_pylist(
                    [{"path": row["path"], "block": row["block"], "end": row["first"] + row["count"], "ends": ends.tolist()}],
                    pa.schema([("path", pa.string()), ("block", pa.int64()), ("end", pa.int64()), ("ends", pa.list_(pa.int64()))]))

    return blocks.mapInArrow(search, "path string, block long, end long, ends array<long>")


def count_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2, block_tokens: int = 1 << 21) -> DataFrame:
    """One row per document of the ``*.bin`` files in ``folder``: path, document, start, n_tokens, closed.

    ``document`` numbers a file's documents from 0, ``start`` is the position of the first token and
    ``n_tokens`` leaves out the separator. Tokens after the last separator form a document that is
    not ``closed``. Two separators in a row enclose a document of 0 tokens; an empty file has none.
    ``width`` is the size of a token in bytes (2 or 4, little-endian).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder).select("path", "length")
    blocks = files.where(F.col("length") >= width).select(
        "path", F.floor(F.col("length") / width).alias("tokens"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.floor(F.col("length") / width) - 1) / block_tokens))).alias("block"),
    ).select("path", "block", (F.col("block") * block_tokens).alias("first"),
             F.least(F.lit(block_tokens).cast("long"), F.col("tokens") - F.col("block") * block_tokens).alias("count"))
    found = stored(find_separators(blocks.repartition("path", "block"), separator, width), "separators")

    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scan = found.select("path", "block", "end", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    carried = scan.select(
        "path", "block",
        F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        (F.lead("block").over(Window.partitionBy("path").orderBy("block")).isNull()).alias("final"))
    joined = found.join(carried, ["path", "block"])
    tail = F.when(F.col("final") & (F.coalesce(F.array_max("ends") + 1, F.col("open")) < F.col("end")), F.array("end")).otherwise(F.array().cast("array<long>"))
    closed = joined.withColumn("stops", F.concat("ends", tail)).withColumn(
        "starts", F.concat(F.array("open"), F.transform("ends", lambda e: e + 1)))
    return closed.select("path", "documents", F.size("ends").alias("n"), "starts", F.posexplode("stops").alias("at", "stop")).select(
        "path",
        (F.col("documents") + F.col("at")).alias("document"),
        F.get("starts", F.col("at")).alias("start"),
        (F.col("stop") - F.get("starts", F.col("at"))).alias("n_tokens"),
        (F.col("at") < F.col("n")).alias("closed"))
