"""Keys for the rows of tables whose own identifiers can be missing or repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.workspace import stored

ROW_KEY = "_row_key"
_BUCKETS = 1 << 21


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add a number of its own to every row. It holds once the table is written, not if it is computed again."""
    return docs.withColumn(ROW_KEY, F.monotonically_increasing_id())


def keyed(docs: DataFrame, key: str | None) -> tuple[DataFrame, str]:
    """``docs`` and the column that tells its rows apart; without one, the table is written with new keys."""
    return (docs, key) if key else (stored(with_row_keys(docs), "keyed-rows"), ROW_KEY)


def sifted(rows: DataFrame, dropped: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that cannot be in ``dropped``, and those that may be.

    A table of the hash buckets that ``dropped`` falls into tells them apart. It has two million buckets at
    most, however many rows there are.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(_BUCKETS)).cast("int").alias("_bucket")
    buckets = F.broadcast(dropped.select(bucket).distinct())
    placed = rows.withColumn("_bucket", bucket)
    return tuple(placed.join(buckets, "_bucket", how).select(rows.columns) for how in ("left_anti", "left_semi"))


def without_rows(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``rows`` without those whose ``key`` is in ``dropped``.

    Whole texts are shuffled only for the few rows that share a hash bucket with a dropped one; all others
    stay where they are. ``dropped`` is written first, as it is read twice.
    """
    dropped = stored(dropped.select(key), "dropped-rows")
    clear, doubtful = sifted(rows, dropped, key)
    return clear.unionByName(doubtful.join(dropped, key, "left_anti").select(rows.columns))
