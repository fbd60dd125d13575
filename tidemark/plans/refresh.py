"""Full and incremental refresh of the five layered tables.

Full refresh rebuilds every table from the raw export, upstream first; each downstream table
reads its stored upstream, so a layer is computed once and lineage is cut at every table.

Incremental refresh restates only recent days. Each table has its own cutoff: the earlier of its
newest stored partition and the run date minus a look-back, so a missed run is caught up.

* base: every intraday shard, every daily shard from the cutoff on, and every other shard of a
  day so read, so that no day is rebuilt from an intraday shard alone;
* parameters, wide events, events mart: days on or after their cutoff from the refreshed
  upstream;
* sessions: computed over the whole wide history for the sessions touched since the cutoff,
  then filtered on their start date, so a session crossing the cutoff sees all its events.

Every batch's schema is compared with its target before anything is written, and only the days
present in a batch are replaced.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark import schema as S
from tidemark.functions.dates import parse_event_date, refresh_cutoff, shard_date
from tidemark.plans import models as M
from tidemark.sinks import tables as T
from tidemark.sources.export import rows_of_days, select_shards
from tidemark.workspace import stored


@dataclass(frozen=True)
class Layout:
    """Folder of the five tables."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"


def _with_params(schema: StructType, custom_params: Sequence[str]) -> StructType:
    return StructType(schema.fields + [StructField(p, StringType()) for p in custom_params])


def _wide_schema(custom_params: Sequence[str]) -> StructType:
    return _with_params(S.EVENTS_WIDE, custom_params)


def build_all(spark: SparkSession, raw: DataFrame, layout: Layout,
              start_date: dt.date | None = None, channel_rules: DataFrame | None = None,
              custom_params: Sequence[str] = ()) -> None:
    """Replace all five tables from the raw export, upstream before downstream.

    With ``channel_rules`` the optional columns are stored too: is_logged_in in the base table,
    sharing_source and acquisition_channel in the session mart. ``custom_params`` become columns of the
    wide table and the events mart.
    """
    T.full_refresh(M.base_events(raw, channel_rules is not None), layout.path(T.BASE), "event_date")
    base = T.read_stored(spark, layout.path(T.BASE), S.BASE_EVENTS)
    T.full_refresh(M.event_params(base), layout.path(T.PARAMS), "event_date")
    T.full_refresh(M.events_wide(base, custom_params=custom_params), layout.path(T.WIDE), "event_date")
    wide = spark.read.schema(_wide_schema(custom_params)).parquet(layout.path(T.WIDE))
    T.full_refresh(M.events_mart(wide, start_date, custom_params), layout.path(T.MART), "event_date")
    sessions = M.sessions_mart(wide)
    T.full_refresh(sessions if channel_rules is None else M.with_session_origin(sessions, channel_rules), layout.path(T.SESSIONS), "session_date", gather=True)


def partition_report(spark: SparkSession, layout: Layout,
                     rewritten: dict[str, list[dt.date]] | None = None) -> DataFrame:
    """One row per stored table and partition with its row count (and whether this run wrote it)."""
    parts = []
    for name, (_, date_col) in T.TABLES.items():
        counts = T.partition_counts(spark, layout.path(name), date_col).select(
            F.lit(name).alias("table_name"), "partition_date", "row_count")
        if rewritten is not None:
            days = rewritten.get(name, [])
            flag = F.col("partition_date").isin(days) if days else F.lit(False)
            counts = counts.withColumn("rewritten", flag)
        parts.append(counts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class RefreshResult:
    cutoffs: dict[str, dt.date] = field(default_factory=dict)
    rewritten: dict[str, list[dt.date]] = field(default_factory=dict)


def _days(df: DataFrame, col: str) -> list[dt.date]:
    """Distinct dates of a batch: at most one value per day, so small."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def table_cutoffs(spark: SparkSession, layout: Layout, as_of: dt.date,
                  lookback_days: int = 2) -> dict[str, tuple[dt.date | None, dt.date]]:
    """Per table: newest stored partition (None when missing or empty) and refresh cutoff."""
    out = {}
    for name, (_, date_col) in T.TABLES.items():
        hw = T.high_water_mark(spark, layout.path(name), date_col)
        out[name] = (hw, refresh_cutoff(hw, as_of, lookback_days))
    return out


def _write_batch(spark: SparkSession, batch: DataFrame, layout: Layout, table: str, date_col: str,
                 result: RefreshResult, days: list[dt.date]) -> None:
    """Overwrite the batch's ``days`` of one table, known from a partition-column read upstream, and record them."""
    T.overwrite_partitions(spark, batch, layout.path(table), date_col)
    result.rewritten[table] = days


def refresh_incremental(spark: SparkSession, raw: DataFrame, layout: Layout, as_of: dt.date,
                        start_date: dt.date | None = None,
                        lookback_days: int = 2, channel_rules: DataFrame | None = None,
                        custom_params: Sequence[str] = (), tables: Collection[str] = tuple(T.TABLES)) -> RefreshResult:
    """Restate recent days of all five tables from the raw export, upstream first.

    Give ``channel_rules`` and ``custom_params`` for tables that were built with them, and only then: a
    batch whose columns differ from its table's is refused, and the tables after it stay as they are. Other
    ``custom_params`` than the stored ones are refused before any table is written.
    ``tables`` leaves out tables that another run takes care of; each has its own cutoff, so a later run
    catches up.
    """
    for table, schema in ((T.WIDE, S.EVENTS_WIDE), (T.MART, S.EVENTS_MART)):
        if table in tables:
            T.guard_schema(spark, spark.createDataFrame([], _with_params(schema, custom_params)), layout.path(table))

    result = RefreshResult()
    cut = {name: c for name, (_, c) in table_cutoffs(spark, layout, as_of, lookback_days).items()}
    result.cutoffs = cut

    # Base: the selected shards decide the days; every shard of those days is read.
    if T.BASE in tables:
        selected_days = _days(select_shards(raw, cut[T.BASE]).select(shard_date(S.SUFFIX).alias("d")), "d")
        day_rows = rows_of_days(raw, selected_days)
        # Each base row keeps its shard's date text, so one column of the selected shards names the days.
        base_days = _days(day_rows.select(parse_event_date("event_date").alias("d")), "d")
        _write_batch(spark, M.base_events(day_rows, channel_rules is not None), layout, T.BASE, "event_date", result, base_days)

    # Parameters, wide events and the events mart map each upstream row to rows of its own date,
    # so their days are the upstream's partitions from the cutoff on.
    if T.PARAMS in tables:
        recent_base = T.scan_partitions(spark, layout.path(T.BASE), S.BASE_EVENTS, "event_date", cut[T.PARAMS])
        _write_batch(spark, M.event_params(recent_base), layout, T.PARAMS, "event_date", result,
                     _days(recent_base, "event_date"))

    if T.WIDE in tables:
        recent_base_w = T.scan_partitions(spark, layout.path(T.BASE), S.BASE_EVENTS, "event_date", cut[T.WIDE])
        _write_batch(spark, M.events_wide(recent_base_w, custom_params=custom_params), layout, T.WIDE, "event_date", result,
                     _days(recent_base_w, "event_date"))

    if T.MART in tables:
        mart_from = cut[T.MART] if start_date is None else max(cut[T.MART], start_date)
        recent_wide = (spark.read.schema(_wide_schema(custom_params)).parquet(layout.path(T.WIDE))
                       .where(F.col("event_date") >= F.lit(mart_from)))
        _write_batch(spark, M.events_mart(recent_wide, start_date, custom_params), layout, T.MART, "event_date", result,
                     _days(recent_wide, "event_date"))

    # A session may have moved away from a day, so every stored day from the cutoff on is replaced.
    if T.SESSIONS in tables:
        sessions_path = layout.path(T.SESSIONS)
        fresh = restate_sessions(spark, T.read_stored(spark, layout.path(T.WIDE), S.EVENTS_WIDE), sessions_path, cut[T.SESSIONS])
        fresh = (fresh if channel_rules is None else M.with_session_origin(fresh, channel_rules)).checkpoint()
        days = set(_days(fresh, "session_date"))
        if T.table_exists(spark, sessions_path):
            days |= set(_days(T.scan_partitions(spark, sessions_path, S.SESSIONS_MART, "session_date", cut[T.SESSIONS]), "session_date"))
        T.replace_days(spark, fresh, sessions_path, "session_date", sorted(days), gather=True)
        result.rewritten[T.SESSIONS] = sorted(days)
    return result


def refresh_or_rebuild(spark: SparkSession, raw: DataFrame, layout: Layout, as_of: dt.date,
                       start_date: dt.date | None = None, custom_params: Sequence[str] = ()) -> RefreshResult | None:
    """Refresh recent days, or rebuild all tables (and return None) if their columns no longer fit.

    A longer list of ``custom_params`` changes the columns of stored tables, and their older days must get
    the new values too. The refresh is refused before it writes anything.
    """
    try:
        return refresh_incremental(spark, raw, layout, as_of, start_date, custom_params=custom_params)
    except T.SchemaMismatch:
        build_all(spark, raw, layout, start_date, custom_params=custom_params)
        return None


def last_writers(spark: SparkSession, layout: Layout, runs: Sequence[tuple[dt.date, RefreshResult | None]]) -> DataFrame:
    """Rows per stored partition and the last of ``runs`` that wrote it; None as a result means all tables.

    Runs are in the order in which they ran. The list of writers has at most one row per table and day.
    """
    built = max(k for k, (_, result) in enumerate(runs) if result is None)
    writers = {(table, day): run for run, result in runs[built + 1:] for table, days in result.rewritten.items() for day in days}
    later = spark.createDataFrame([(*key, run) for key, run in writers.items()], "table_name string, partition_date date, run date")
    return partition_report(spark, layout).join(later, ["table_name", "partition_date"], "left").select(
        "table_name", "partition_date", "row_count", F.coalesce("run", F.lit(runs[built][0])).alias("last_run"))


def days_holding(table: DataFrame, keys: DataFrame, key: str, date_col: str) -> list[dt.date]:
    """Partition dates of ``table`` that hold any of ``keys``.

    Only the key and the partition column are read, so this scan is narrow; the dates, at most
    one per day, come back to the driver and prune the full read that follows.
    """
    hits = table.select(key, date_col).join(keys.select(key), on=key, how="left_semi")
    return _days(hits.select(date_col), date_col)


def restate_sessions(spark: SparkSession, wide: DataFrame, sessions_path: str,
                     cutoff: dt.date) -> DataFrame:
    """Sessions starting on or after the cutoff, computed over all of their events.

    A session that starts on or after the cutoff has its first event on or after it, so the
    sessions seen in recent days are the only candidates. Their events are found in two steps:
    the days that hold any of them (a read of two columns), then the full rows of those days
    only, semi-joined to the candidates before the per-session aggregate. The filter on the start
    date comes after the aggregate. Sessions already stored under an earlier date keep that row
    and get no second one.
    """
    recent_ids = (wide.where((F.col("event_date") >= F.lit(cutoff)) & F.col("session_id").isNotNull())
                  .select("session_id").distinct())
    days = days_holding(wide, recent_ids, "session_id", "event_date")
    history = wide.where(F.col("event_date").isin(days) if days else F.lit(False))
    touched = history.join(recent_ids, on="session_id", how="left_semi")
    fresh = M.sessions_mart(touched).where(F.col("session_date") >= F.lit(cutoff))
    if T.table_exists(spark, sessions_path):
        kept = (T.read_stored(spark, sessions_path, S.SESSIONS_MART)
                .where(F.col("session_date") < F.lit(cutoff)).select("session_id"))
        fresh = fresh.join(kept, on="session_id", how="left_anti")
    return fresh.select(*S.SESSIONS_MART.names)


def restate_touched(spark: SparkSession, wide: DataFrame, sessions_path: str, touched: DataFrame, days: list[dt.date]) -> list[dt.date]:
    """Compute the sessions named in ``touched`` (session_id) anew and store each once, under its first day.

    ``days`` are all days that hold or held one of their events, so no other partition of the wide or the
    session table is read. A session without events left loses its row; sessions not named keep theirs.
    Returns the days whose partitions were rewritten.
    """
    touched = touched.where("session_id is not null").distinct()
    events = wide.where(F.col("event_date").isin(days) if days else F.lit(False)).join(touched, "session_id", "left_semi")
    fresh = stored(M.sessions_mart(events), "restated-sessions")
    if not T.table_exists(spark, sessions_path):
        T.overwrite_partitions(spark, fresh, sessions_path, "session_date", gather=True)
        return _days(fresh, "session_date")
    before = T.read_stored(spark, sessions_path, S.SESSIONS_MART).where(F.col("session_date").isin(days) if days else F.lit(False))
    moved = sorted(set(_days(fresh, "session_date")) | set(_days(before.join(touched, "session_id", "left_semi"), "session_date")))
    if moved:
        others = before.where(F.col("session_date").isin(moved)).join(touched, "session_id", "left_anti")
        T.replace_days(spark, others.unionByName(fresh), sessions_path, "session_date", moved, gather=True)
    return moved
