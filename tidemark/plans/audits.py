"""Audits of the raw export and its landing log.

They answer delivery questions before any model runs: which rows repeat, which event keys
collide, how intraday and daily deliveries of a day differ, how late rows arrive, and when shard
files landed. All are aggregations over the export with partial aggregation on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.functions.dates import MICROS_PER_HOUR, day_start_micros, shard_date
from tidemark.functions.keys import EVENT_KEY_SQL_DUCKDB, event_key
from tidemark.sources.export import is_daily, is_intraday

# The property's reporting zone is UTC-5: its day starts at 05:00 UTC.
REPORTING_OFFSET_HOURS = 5


def _row_groups(rows: DataFrame, key: str) -> DataFrame:
    """Distinct rows over all export columns (nested values by value, NULL equal to NULL) with their copies,
    of the rows whose ``key`` occurs more than once.

    Equal rows have equal keys. Keys are counted first, so that only few rows are compared, and moved, whole.
    """
    often = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
    return rows.join(often, key, "left_semi").groupBy(key, *S.EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_event_audit(raw: DataFrame) -> DataFrame:
    """Per shard: rows, distinct rows, and rows that repeat another one exactly."""
    rows = raw.select(*S.EXPORT_COLUMNS, F.xxhash64(*S.EXPORT_COLUMNS).alias("_print"))
    repeats = _row_groups(rows, "_print").select(S.SUFFIX, F.lit(0).alias("rows"), (F.col("_copies") - 1).alias("repeated"))
    totals = raw.groupBy(S.SUFFIX).agg(F.count(F.lit(1)).alias("rows")).withColumn("repeated", F.lit(0))
    return totals.union(repeats).groupBy(S.SUFFIX).agg(
        F.sum("rows").alias("rows"), F.sum(F.col("rows") - F.col("repeated")).alias("distinct_rows"), F.sum("repeated").alias("repeated_rows"))


def event_key_collisions(raw: DataFrame) -> DataFrame:
    """Event keys of several rows, with the shards and the distinct rows that they come from."""
    groups = _row_groups(raw.select(*S.EXPORT_COLUMNS, event_key().alias("event_id")), "event_id")
    return groups.groupBy("event_id").agg(
        F.sum("_copies").alias("n_rows"), F.count_distinct(S.SUFFIX).alias("n_shards"), F.count(F.lit(1)).alias("n_distinct_rows"))


def intraday_daily_reconciliation(raw: DataFrame) -> DataFrame:
    """Events of the days that have both kinds of shards, by the kinds that hold them.

    Shard names alone tell these days, at most one row each, so only their events are keyed and counted.
    """
    kinds = raw.groupBy(shard_date(S.SUFFIX).alias("_both")).agg(F.bool_or(is_daily()).alias("d"), F.bool_or(is_intraday()).alias("i"))
    both = F.broadcast(kinds.where("d and i and _both is not null").select("_both"))
    keyed = raw.join(both, shard_date(S.SUFFIX) == F.col("_both"), "left_semi").select(shard_date(S.SUFFIX).alias("shard_date"), event_key().alias("event_id"),
                       is_daily().alias("_d"), is_intraday().alias("_i"))
    per_event = keyed.groupBy("shard_date", "event_id").agg(
        F.max(F.col("_d").cast("int")).alias("d"), F.max(F.col("_i").cast("int")).alias("i"))
    per_day = per_event.groupBy("shard_date").agg(
        F.sum("d").cast("long").alias("daily_events"), F.sum("i").cast("long").alias("intraday_events"),
        F.count_if((F.col("d") == 1) & (F.col("i") == 1)).alias("in_both"),
        F.count_if((F.col("d") == 1) & (F.col("i") == 0)).alias("only_daily"),
        F.count_if((F.col("d") == 0) & (F.col("i") == 1)).alias("only_intraday"))
    return per_day.where((F.col("daily_events") > 0) & (F.col("intraday_events") > 0)
                         & F.col("shard_date").isNotNull())


def late_event_audit(raw: DataFrame) -> DataFrame:
    start = day_start_micros(shard_date(S.SUFFIX), REPORTING_OFFSET_HOURS)
    lateness = F.when(F.col("event_timestamp") < start, start - F.col("event_timestamp"))
    return raw.groupBy(S.SUFFIX).agg(
        F.count(F.lit(1)).alias("rows"), F.count(lateness).alias("late_rows"),
        (F.max(lateness) / F.lit(float(MICROS_PER_HOUR))).alias("max_late_hours"))


def shard_profile(deliveries: dict[str, DataFrame], files: DataFrame) -> DataFrame:
    """Per delivery table and shard: rows, clients, time range and the landed files."""
    parts = []
    for name, df in deliveries.items():
        parts.append(df.groupBy(S.SUFFIX).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("user_pseudo_id").alias("clients"),
            F.timestamp_micros(F.min("event_timestamp")).alias("min_event_time"),
            F.timestamp_micros(F.max("event_timestamp")).alias("max_event_time"))
            .withColumn("source_table", F.lit(name)))
    shards = parts[0]
    for p in parts[1:]:
        shards = shards.unionByName(p)
    landed = files.groupBy("source_table", "table_name").agg(
        F.count_distinct("file_id").alias("files"), F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))
    joined = shards.withColumn("table_name", F.concat(F.lit("events_"), F.col(S.SUFFIX))).join(
        landed, on=["source_table", "table_name"], how="left")
    return joined.select("source_table", S.SUFFIX, "rows", "clients", "min_event_time", "max_event_time",
                         F.coalesce("files", F.lit(0)).cast("long").alias("files"), "first_landed", "last_landed")


def landing_freshness(files: DataFrame) -> DataFrame:
    day_end = day_start_micros(F.date_add(shard_date("table_name"), 1), REPORTING_OFFSET_HOURS)
    agg = files.groupBy("table_name").agg(
        F.count_distinct("file_id").alias("files"), F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))
    return agg.select("table_name", "files", "first_landed", "last_landed",
                      ((F.unix_micros("last_landed") - day_end) / F.lit(float(MICROS_PER_HOUR))).alias("hours_after_day"))


def param_key_catalog(raw: DataFrame) -> DataFrame:
    """Per parameter key: entries by value slot, and rows with at least one entry of it."""
    e = raw.select(F.explode("event_params").alias("p"))
    v = F.col("p.value")
    entries = e.groupBy(F.col("p.key").alias("param_key")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(v["string_value"]).alias("string_entries"), F.count(v["int_value"]).alias("int_entries"),
        F.count(v["float_value"]).alias("float_entries"), F.count(v["double_value"]).alias("double_entries"),
        F.count_if(v.isNull() | (v["string_value"].isNull() & v["int_value"].isNull()
                                 & v["float_value"].isNull() & v["double_value"].isNull())).alias("valueless_entries"))
    keys_per_row = raw.select(F.explode(F.array_distinct(F.transform("event_params", lambda p: p["key"]))).alias("k"))
    rows = keys_per_row.groupBy(F.col("k").alias("param_key")).agg(F.count(F.lit(1)).alias("rows"))
    joined = entries.join(rows, entries["param_key"].eqNullSafe(rows["param_key"]), "left")
    return joined.select(entries["param_key"], "entries", F.coalesce("rows", F.lit(0)).alias("rows"),
                         "string_entries", "int_entries", "float_entries", "double_entries", "valueless_entries")


def source_freshness(raw: DataFrame, as_of: dt.datetime, source_name: str = "export_events",
                     warn_hours: float = 24.0, error_hours: float = 36.0) -> DataFrame:
    """Age of the newest shard date (midnight UTC) at ``as_of``, graded pass, warn or error."""
    as_of_us = int((as_of.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
                   / dt.timedelta(microseconds=1))
    newest = raw.agg(F.max(shard_date(S.SUFFIX)).alias("d"))
    loaded_us = day_start_micros(F.col("d"))
    age = (F.lit(as_of_us) - loaded_us) / F.lit(float(MICROS_PER_HOUR))
    return newest.select(
        F.lit(source_name).alias("source_name"), F.timestamp_micros(loaded_us).alias("max_loaded_at"),
        age.alias("age_hours")).withColumn(
        "status", F.when(F.col("age_hours") <= warn_hours, "pass")
        .when(F.col("age_hours") <= error_hours, "warn").otherwise("error"))


# --- the same audits written as DuckDB SQL over the raw tables, to cross-check them ---------------

DUPLICATE_EVENT_AUDIT_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM export_events GROUP BY ALL)
SELECT _table_suffix, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows
FROM g GROUP BY _table_suffix
"""

LATE_EVENT_AUDIT_SQL = """
WITH r AS (
  SELECT _table_suffix, event_timestamp,
         date_diff('day', DATE '1970-01-01', CAST(try_strptime(right(_table_suffix, 8), '%Y%m%d') AS DATE))
           * 86400000000 + 5 * 3600000000 AS day_start
  FROM export_events)
SELECT _table_suffix, count(*) AS rows, count(*) FILTER (WHERE event_timestamp < day_start) AS late_rows,
       max(CASE WHEN event_timestamp < day_start THEN day_start - event_timestamp END) / 3600000000.0
         AS max_late_hours
FROM r GROUP BY _table_suffix
"""

LANDING_FRESHNESS_SQL = """
SELECT table_name, count(DISTINCT file_id) AS files, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       (epoch_us(max(landed_at))
        - (date_diff('day', DATE '1970-01-01', CAST(try_strptime(right(table_name, 8), '%Y%m%d') AS DATE)) + 1)
          * 86400000000 - 5 * 3600000000) / 3600000000.0 AS hours_after_day
FROM export_files GROUP BY table_name
"""

PARAM_KEY_CATALOG_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, event_params FROM export_events),
e AS (SELECT rid, unnest(event_params) AS p FROM r)
SELECT p.key AS param_key, count(*) AS entries, count(DISTINCT rid) AS rows,
       count(p.value.string_value) AS string_entries, count(p.value.int_value) AS int_entries,
       count(p.value.float_value) AS float_entries, count(p.value.double_value) AS double_entries,
       count(*) FILTER (WHERE p.value IS NULL OR (p.value.string_value IS NULL AND p.value.int_value IS NULL
                        AND p.value.float_value IS NULL AND p.value.double_value IS NULL)) AS valueless_entries
FROM e GROUP BY 1
"""

_BOTH_DELIVERIES_DUCKDB = """
both_deliveries AS (
  SELECT * FROM export_events
  UNION ALL BY NAME
  SELECT * EXCLUDE (is_active_user) FROM export_events_redelivery)
"""

INTRADAY_DAILY_RECONCILIATION_SQL = f"""
WITH {_BOTH_DELIVERIES_DUCKDB},
k AS (
  SELECT CASE WHEN regexp_full_match(right(_table_suffix, 8), '[0-9]{{8}}')
              THEN CAST(try_strptime(right(_table_suffix, 8), '%Y%m%d') AS DATE) END AS shard_date,
         {EVENT_KEY_SQL_DUCKDB} AS event_id,
         regexp_full_match(_table_suffix, '[0-9]{{8}}') AS is_d, starts_with(_table_suffix, 'intraday_') AS is_i
  FROM both_deliveries),
e AS (SELECT shard_date, event_id, bool_or(is_d) AS d, bool_or(is_i) AS i FROM k GROUP BY 1, 2),
per_day AS (
  SELECT shard_date, count(*) FILTER (WHERE d) AS daily_events, count(*) FILTER (WHERE i) AS intraday_events,
         count(*) FILTER (WHERE d AND i) AS in_both, count(*) FILTER (WHERE d AND NOT i) AS only_daily,
         count(*) FILTER (WHERE i AND NOT d) AS only_intraday
  FROM e GROUP BY 1)
SELECT * FROM per_day WHERE daily_events > 0 AND intraday_events > 0 AND shard_date IS NOT NULL
"""

EVENT_KEY_COLLISIONS_SQL = f"""
WITH g AS (SELECT *, count(*) AS n FROM export_events GROUP BY ALL)
SELECT {EVENT_KEY_SQL_DUCKDB} AS event_id, sum(n) AS n_rows, count(DISTINCT _table_suffix) AS n_shards,
       count(*) AS n_distinct_rows
FROM g GROUP BY 1 HAVING sum(n) >= 2
"""

SHARD_PROFILE_SQL = """
WITH d AS (
  SELECT 'export_events' AS source_table, _table_suffix, user_pseudo_id, event_timestamp FROM export_events
  UNION ALL
  SELECT 'export_events_redelivery', _table_suffix, user_pseudo_id, event_timestamp FROM export_events_redelivery),
sh AS (SELECT source_table, _table_suffix, count(*) AS rows, count(DISTINCT user_pseudo_id) AS clients,
              make_timestamp(min(event_timestamp)) AS min_event_time,
              make_timestamp(max(event_timestamp)) AS max_event_time
       FROM d GROUP BY 1, 2),
f AS (SELECT source_table, table_name, count(DISTINCT file_id) AS files, min(landed_at) AS first_landed,
             max(landed_at) AS last_landed
      FROM export_files GROUP BY 1, 2)
SELECT sh.source_table, sh._table_suffix, rows, clients, min_event_time, max_event_time,
       coalesce(files, 0) AS files, first_landed, last_landed
FROM sh LEFT JOIN f ON f.source_table = sh.source_table AND f.table_name = 'events_' || sh._table_suffix
"""
