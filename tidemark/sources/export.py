"""Reading the sharded export.

An export arrives as shards: one daily shard per day (``events_yyyyMMdd``) and intraday shards
(``events_intraday_yyyyMMdd``) fed through the day. Two layouts are read:

* a table that already carries the shard name in ``_table_suffix`` (a stacked export), and
* a folder with one sub-folder per shard, where the suffix comes from the file path.

Both are read with the declared nested schema, so columns and nested fields the caller does not
use are pruned at the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import schema as S
from tidemark.functions.dates import shard_date

INTRADAY_PREFIX = "intraday_"


def read_export(spark: SparkSession, path: str, schema: StructType = S.RAW_EXPORT) -> DataFrame:
    """Read a stacked export (shard name in ``_table_suffix``) with the declared schema."""
    return spark.read.schema(schema).parquet(path)


def scan_shards(spark: SparkSession, root: str, prefix: str = "events_",
                schema: StructType = S.RAW_EXPORT, since: dt.date | None = None) -> DataFrame:
    """Read every ``<prefix>*`` shard folder under ``root`` as one table.

    The text after the prefix in the shard folder's name becomes ``_table_suffix``. Columns are matched
    by name: others that a shard carries are left out, missing ones are NULL. With ``since``, only the
    folders of intraday shards and of daily shards from that date on are opened.
    """
    data_schema = StructType([f for f in schema.fields if f.name != S.SUFFIX])
    folders = f"{root.rstrip('/')}/{prefix}*"
    if since is not None:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folders)
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        names = [f.getPath().getName()[len(prefix):] for f in found]
        kept = [n for n in names if n >= since.strftime("%Y%m%d")]
        folders = [f"{root.rstrip('/')}/{prefix}{n}" for n in kept]
    if not folders:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(data_schema).parquet(*([folders] if isinstance(folders, str) else folders))
    suffix = F.regexp_extract(F.col("_metadata.file_path"), rf"/{prefix}([^/]+)/[^/]*$", 1)
    return df.withColumn(S.SUFFIX, suffix)


def conform(df: DataFrame, columns: Iterable[str] = S.EXPORT_COLUMNS) -> DataFrame:
    """Select the export columns by name, dropping any others a delivery carries."""
    return df.select(*columns)


def union_deliveries(*deliveries: DataFrame) -> DataFrame:
    """Stack deliveries of the export, matching columns by name; repeats are kept."""
    out = conform(deliveries[0])
    for d in deliveries[1:]:
        out = out.unionByName(conform(d))
    return out


def is_intraday(suffix: Column | str = S.SUFFIX) -> Column:
    c = F.col(suffix) if isinstance(suffix, str) else suffix
    return c.startswith(INTRADAY_PREFIX)


def is_daily(suffix: Column | str = S.SUFFIX) -> Column:
    c = F.col(suffix) if isinstance(suffix, str) else suffix
    return c.rlike("^[0-9]{8}$")


def select_shards(df: DataFrame, cutoff: dt.date) -> DataFrame:
    """Every intraday shard, and daily shards dated on or after the cutoff.

    A suffix that is neither is not selected and raises no error. As text, both kinds sort at or after
    the cutoff's own suffix; that plain comparison reaches the scan and skips older shards there.
    """
    recent = F.col(S.SUFFIX) >= cutoff.strftime("%Y%m%d")
    return df.where(recent & (is_intraday() | (is_daily() & shard_date(S.SUFFIX).isNotNull())))


def rows_of_days(df: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Every shard of the given days, daily and intraday, named one by one so that the scan skips the others."""
    names = [d.strftime("%Y%m%d") for d in days]
    return df.where(F.col(S.SUFFIX).isin(names + [INTRADAY_PREFIX + n for n in names]))


def prefer_daily(df: DataFrame) -> DataFrame:
    """Daily shards, and intraday shards of the days that have none; other suffixes are left out.

    The days with a daily shard are distinct dates, at most one row per calendar day, so they
    are broadcast: a shuffle join on a few dozen day keys would send each whole day to one task.
    """
    daily_days = (df.where(is_daily()).select(shard_date(S.SUFFIX).alias("_day")).distinct())
    intraday = (df.where(is_intraday()).withColumn("_day", shard_date(S.SUFFIX))
                .join(F.broadcast(daily_days), on="_day", how="left_anti").drop("_day"))
    return df.where(is_daily()).unionByName(intraday)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_export_tables(spark: SparkSession, folder: str, with_redelivery: bool = False) -> DataFrame:
    """The stacked export in ``folder``, optionally with its later redelivery."""
    first = read_export(spark, f"{folder.rstrip('/')}/export_events.parquet")
    if not with_redelivery:
        return first
    later = read_export(spark, f"{folder.rstrip('/')}/export_events_redelivery.parquet")
    return union_deliveries(first, later)
