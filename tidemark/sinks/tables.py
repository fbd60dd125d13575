"""Day-partitioned Parquet tables: full replacement, partition overwrite and schema guard.

A table is a folder of ``<date column>=yyyy-MM-dd`` partitions. Write tasks keep a file open for
each day they meet, so rows are stored where they were computed, neither shuffled nor sorted first.
Where every task holds rows of all days, as after an aggregate, ``gather`` brings the rows of a day
together: adaptive execution groups them into few files and splits a large day over several tasks.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tidemark import schema as S


class SchemaMismatch(ValueError):
    """An incremental batch whose columns differ from its target's."""


# Files that a write task keeps open; it sorts the rows of any further days.
OPEN_FILES = 64
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def day_writer(df: DataFrame, date_col: str, gather: bool = False) -> Iterator[DataFrameWriter]:
    """A writer of ``df`` by day, to be used within the block; a session's own number of open files stays."""
    conf = df.sparkSession.conf
    before = conf.get(_OPEN_FILES_SETTING)
    if int(before) == 0:
        conf.set(_OPEN_FILES_SETTING, OPEN_FILES)
    try:
        rows = df.hint("rebalance", date_col) if gather else df
        yield rows.write.mode("overwrite").partitionBy(date_col).option("compression", "zstd")
    finally:
        conf.set(_OPEN_FILES_SETTING, before)


def full_refresh(df: DataFrame, path: str, date_col: str, gather: bool = False) -> None:
    """Create or wholly replace a day-partitioned table."""
    with day_writer(df, date_col, gather) as writer:
        writer.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """A table exists once a full write finished (``_SUCCESS``) or any partition was written.

    Dynamic partition overwrites leave no ``_SUCCESS`` marker, so partition folders count too.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    if fs.exists(jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")):
        return True
    parts = fs.globStatus(jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/*=*"))
    return parts is not None and len(parts) > 0


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table with its declared schema, columns in declared order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def scan_partitions(spark: SparkSession, path: str, schema: StructType, date_col: str,
                    since: dt.date | None = None) -> DataFrame:
    """A stored table, whole or from ``since`` on; the literal bound prunes partitions at listing."""
    df = read_stored(spark, path, schema)
    return df if since is None else df.where(F.col(date_col) >= F.lit(since))


def _type_text(t: DataType) -> str:
    return t.simpleString()


def _strip(t: DataType) -> str:
    """Type text without nullability or metadata; nested fields compare by name and type."""
    return t.simpleString()


def schema_diff(target: StructType, batch: StructType) -> list[tuple[str, str, str | None, str | None]]:
    """Differences by column name: ('added' | 'dropped' | 'retyped', target type, batch type)."""
    t = {f.name: f.dataType for f in target.fields}
    b = {f.name: f.dataType for f in batch.fields}
    out: list[tuple[str, str, str | None, str | None]] = []
    for name, bt in b.items():
        if name not in t:
            out.append((name, "added", None, _type_text(bt)))
        elif _strip(t[name]) != _strip(bt):
            out.append((name, "retyped", _type_text(t[name]), _type_text(bt)))
    for name, tt in t.items():
        if name not in b:
            out.append((name, "dropped", _type_text(tt), None))
    return out


def stored_schema(spark: SparkSession, path: str) -> StructType:
    """Schema of a stored table as Spark infers it, partition column included."""
    return spark.read.parquet(path).schema


def guard_schema(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Fail before writing when the batch's columns differ from the stored table's."""
    if not table_exists(spark, path):
        return
    diff = schema_diff(stored_schema(spark, path), df.schema)
    if diff:
        raise SchemaMismatch(f"batch schema differs from {path}: {diff}")


def overwrite_partitions(spark: SparkSession, df: DataFrame, path: str, date_col: str, gather: bool = False) -> None:
    """Replace exactly the days present in the batch; all other days keep their files.

    Nothing is merged: a replaced day holds only the batch's rows.
    """
    guard_schema(spark, df, path)
    with day_writer(df, date_col, gather) as writer:
        writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def _files(spark: SparkSession, path: str, date_col: str, day: dt.date) -> set[str]:
    """Names of the stored files of one day."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{date_col}={day.isoformat()}/*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return {f.getPath().getName() for f in found or []}


def empty_days(spark: SparkSession, path: str, date_col: str, days: list[dt.date]) -> None:
    """Take all rows of these days out of a stored table; other days keep their files.

    A dynamic overwrite leaves a day alone that its batch has no rows for. Spark does replace a day
    that a statement names, with nothing if need be. The statement needs a table name, which lasts
    only as long as this call.
    """
    if not days:
        return
    name = f"emptied_{uuid.uuid4().hex[:12]}"
    columns = [f for f in stored_schema(spark, path).fields if f.name != date_col]
    nothing = spark.createDataFrame([], StructType(columns))
    spark.catalog.createTable(name, path=path, source="parquet")
    try:
        nothing.createOrReplaceTempView(f"{name}_rows")
        for day in days:
            spark.sql(f"INSERT OVERWRITE `{name}` PARTITION (`{date_col}` = DATE'{day.isoformat()}') SELECT * FROM `{name}_rows`")
    finally:
        spark.sql(f"DROP TABLE `{name}`")  # the table is external, so its files stay
        spark.catalog.dropTempView(f"{name}_rows")


def replace_days(spark: SparkSession, df: DataFrame, path: str, date_col: str, days: list[dt.date], gather: bool = False) -> None:
    """Let the stored rows of ``days`` be exactly those of ``df``, which may have none for some of them.

    ``df`` may read the table: Spark writes the new files aside and swaps them in once all are complete. A
    day whose files are still those from before has no rows in ``df``.
    """
    before = {day: _files(spark, path, date_col, day) for day in days}
    overwrite_partitions(spark, df, path, date_col, gather)
    empty_days(spark, path, date_col, [day for day, files in before.items() if files & _files(spark, path, date_col, day)])


def high_water_mark(spark: SparkSession, path: str, date_col: str) -> dt.date | None:
    """Newest stored partition date, or None for a missing or empty table.

    Only the partition column is read, so the scan touches file footers, not data pages.
    """
    if not table_exists(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max(date_col)).first()[0]


def partition_counts(spark: SparkSession, path: str, date_col: str) -> DataFrame:
    """Rows per stored partition date."""
    return (spark.read.parquet(path).groupBy(F.col(date_col).alias("partition_date"))
            .agg(F.count(F.lit(1)).alias("row_count")))


# The five modelled tables: name, schema, partition column.
TABLES: dict[str, tuple[StructType, str]] = {
    "base_analytics__events": (S.BASE_EVENTS, "event_date"),
    "intermediate_analytics__events_params": (S.EVENT_PARAMS, "event_date"),
    "intermediate_analytics__events_wide_format": (S.EVENTS_WIDE, "event_date"),
    "marts_analytics__ga_events": (S.EVENTS_MART, "event_date"),
    "marts_analytics__ga_sessions": (S.SESSIONS_MART, "session_date"),
}
BASE, PARAMS, WIDE, MART, SESSIONS = TABLES
