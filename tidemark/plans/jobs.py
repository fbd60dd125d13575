"""Runnable jobs: each takes a session and the folder holding the export tables.

``folder`` holds ``export_events.parquet`` (the stacked export), and where a job needs them
``export_events_redelivery.parquet`` (later deliveries), ``export_files.parquet`` (the landing
log), ``channel_rules.parquet`` and ``pages.parquet``. Jobs that store tables write them to a new
run folder under the session's shared folder (see :mod:`tidemark.workspace`) and return what
they read back; the others return a lazily evaluated DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import schema as S
from tidemark.plans import audits as A
from tidemark.plans import models as M
from tidemark.plans import people as PE
from tidemark.plans import refresh as R
from tidemark.plans import reports as RP
from tidemark.plans import upkeep as U
from tidemark.plans import visits as V
from tidemark.quality import checks as Q
from tidemark.quality.suite import OPTIONAL_COLUMNS, declared_suite, run_checks
from tidemark.sinks import publish as P
from tidemark.sinks import tables as T
from tidemark.sources.export import (
    conform,
    prefer_daily,
    read_export,
    read_export_tables,
    read_table,
    select_shards,
)
from tidemark.workspace import run_folder, stored

AS_OF = dt.date(2024, 3, 30)
FRESHNESS_AS_OF = dt.datetime(2024, 3, 31, 12, 0, 0)
SHARD_CUTOFF = dt.date(2024, 3, 28)
BACKFILL_DAYS = dt.date(2024, 3, 8), dt.date(2024, 3, 12)
# Parameters of the web store that its analysts want as columns.
CUSTOM_PARAMS = ("page_title", "search_term", "engagement_time_msec")


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_export_tables(spark, folder)


def _both(spark: SparkSession, folder: str) -> DataFrame:
    return read_export_tables(spark, folder, with_redelivery=True)


def _base(spark, folder):
    return M.base_events(_raw(spark, folder))


def _wide(spark, folder):
    return M.events_wide(_base(spark, folder))


def _sessions(spark, folder):
    return M.sessions_mart(_wide(spark, folder))


def _mart(spark, folder):
    return M.events_mart(_wide(spark, folder), M.CUTOVER_DATE)


def _stored(spark: SparkSession, df: DataFrame, job: str, schema: StructType, date_col: str) -> DataFrame:
    path = run_folder(spark, job)
    T.full_refresh(df, path, date_col, gather=date_col == "session_date")
    return T.read_stored(spark, path, schema)


# --- model builds -----------------------------------------------------------------------------

def base_events_build(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, _base(spark, folder), "base_events", S.BASE_EVENTS, "event_date")


def event_params_build(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, M.event_params(_base(spark, folder)), "event_params", S.EVENT_PARAMS, "event_date")


def events_wide_build(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, _wide(spark, folder), "events_wide", S.EVENTS_WIDE, "event_date")


def events_mart_build(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, _mart(spark, folder), "events_mart", S.EVENTS_MART, "event_date")


def sessions_mart_build(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, _sessions(spark, folder), "sessions_mart", S.SESSIONS_MART, "session_date")


def sessions_mart_pooled(spark: SparkSession, folder: str) -> DataFrame:
    pooled = M.sessions_mart(_wide(spark, folder), null_sessions="pooled")
    return _stored(spark, pooled, "sessions_mart_pooled", S.SESSIONS_MART, "session_date")


def sessions_mart_prefer_daily(spark: SparkSession, folder: str) -> DataFrame:
    wide = M.events_wide(M.base_events(prefer_daily(_both(spark, folder))))
    return _stored(spark, M.sessions_mart(wide), "sessions_mart_prefer_daily", S.SESSIONS_MART, "session_date")


# --- refresh ----------------------------------------------------------------------------------

def full_refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    layout = R.Layout(run_folder(spark, "full_refresh"))
    R.build_all(spark, _raw(spark, folder), layout, M.CUTOVER_DATE)
    return R.partition_report(spark, layout)


def _incremental(spark: SparkSession, folder: str) -> tuple[R.Layout, R.RefreshResult]:
    """Build all tables from the first delivery, then refresh with the redelivery added."""
    layout = R.Layout(run_folder(spark, "incremental_refresh"))
    R.build_all(spark, _raw(spark, folder), layout, M.CUTOVER_DATE)
    result = R.refresh_incremental(spark, _both(spark, folder), layout, AS_OF, M.CUTOVER_DATE)
    return layout, result


def incremental_refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    layout, result = _incremental(spark, folder)
    return R.partition_report(spark, layout, result.rewritten)


def _incremental_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    layout, _ = _incremental(spark, folder)
    schema, _ = T.TABLES[table]
    return T.read_stored(spark, layout.path(table), schema)


def base_events_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return _incremental_table(spark, folder, T.BASE)


def event_params_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return _incremental_table(spark, folder, T.PARAMS)


def events_wide_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return _incremental_table(spark, folder, T.WIDE)


def events_mart_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return _incremental_table(spark, folder, T.MART)


def sessions_mart_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return _incremental_table(spark, folder, T.SESSIONS)


def backfill_days(spark: SparkSession, folder: str) -> DataFrame:
    """Late rows of days that the refresh no longer reads, restated in all tables."""
    layout, _ = _incremental(spark, folder)
    result = U.backfill(spark, _both(spark, folder), layout, *BACKFILL_DAYS, M.CUTOVER_DATE)
    return R.partition_report(spark, layout, result.rewritten)


def refresh_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What an incremental refresh left different from a rebuild."""
    layout, _ = _incremental(spark, folder)
    rebuilt = R.Layout(run_folder(spark, "rebuilt"))
    R.build_all(spark, _both(spark, folder), rebuilt, M.CUTOVER_DATE)
    return U.drift_report(spark, layout, rebuilt)


def consent_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Clients that withdrew their consent, erased from all tables."""
    layout = R.Layout(run_folder(spark, "consent_erasure"))
    R.build_all(spark, _raw(spark, folder), layout, M.CUTOVER_DATE)
    return U.erase_clients(spark, layout, U.clients_without_consent(T.read_stored(spark, layout.path(T.BASE), S.BASE_EVENTS)))


def declared_columns_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The session mart of a build with the optional columns; their checks are stored beside the tables."""
    layout = R.Layout(run_folder(spark, "declared_columns"))
    R.build_all(spark, conform(read_table(spark, folder, "export_landed")), layout, M.CUTOVER_DATE, read_table(spark, folder, "channel_rules"))
    tables = {name: spark.read.parquet(layout.path(name)) for name in (T.BASE, T.SESSIONS)}
    suite = declared_suite({"base": T.BASE, "params": T.PARAMS, "wide": T.WIDE, "mart": T.MART, "sessions": T.SESSIONS})
    stored(run_checks(spark, tables, [c for c in suite if c.column in OPTIONAL_COLUMNS]), "declared_columns_checks")
    return tables[T.SESSIONS].select(*S.SESSIONS_MART.names, "sharing_source", "acquisition_channel")


def custom_params_rollout(spark: SparkSession, folder: str) -> DataFrame:
    """The events mart after parameters of one's own became columns, for its whole history."""
    layout = R.Layout(run_folder(spark, "custom_params"))
    raw = _raw(spark, folder)
    R.build_all(spark, raw, layout, M.CUTOVER_DATE)
    for _ in ("rebuilds, as the columns changed", "refreshes recent days"):
        R.refresh_or_rebuild(spark, raw, layout, AS_OF, M.CUTOVER_DATE, CUSTOM_PARAMS)
    return spark.read.parquet(layout.path(T.MART)).select(*S.EVENTS_MART.names, *M.custom_columns(CUSTOM_PARAMS))


def scheduled_refresh_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Daily refreshes at 06:00 UTC, one of them broken off and one missed, and the run that last wrote each day."""
    layout = R.Layout(run_folder(spark, "scheduled_refresh"))
    landed = read_table(spark, folder, "export_landed")

    def seen(day: dt.date) -> DataFrame:
        return conform(prefer_daily(landed.where(F.col("landed_at") < F.expr(f"timestamp'{day.isoformat()} 06:00:00 UTC'"))))

    first = dt.date(2024, 3, 18)
    R.build_all(spark, seen(first), layout, M.CUTOVER_DATE)
    runs = [(first, None)]
    for day, tables in ((19, T.TABLES), (20, (T.BASE, T.PARAMS)), (22, T.TABLES)):
        run = dt.date(2024, 3, day)
        runs.append((run, R.refresh_incremental(spark, seen(run), layout, run, M.CUTOVER_DATE, tables=tables)))
    return R.last_writers(spark, layout, runs)


def refresh_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    layout = R.Layout(run_folder(spark, "refresh_cutoffs"))
    R.build_all(spark, _raw(spark, folder), layout, M.CUTOVER_DATE)
    rows = [(name, hw, cut) for name, (hw, cut) in R.table_cutoffs(spark, layout, AS_OF).items()]
    return spark.createDataFrame(rows, "table_name string, high_water date, cutoff date")


def partition_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "partition_overwrite")
    T.full_refresh(_base(spark, folder), path, "event_date")
    later = read_export(spark, f"{folder.rstrip('/')}/export_events_redelivery.parquet")
    T.overwrite_partitions(spark, M.base_events(conform(later)), path, "event_date")
    return T.read_stored(spark, path, S.BASE_EVENTS)


def shard_selection(spark: SparkSession, folder: str) -> DataFrame:
    return select_shards(_raw(spark, folder), SHARD_CUTOFF)


def shard_union_prefer_daily(spark: SparkSession, folder: str) -> DataFrame:
    return prefer_daily(_both(spark, folder))


def schema_guard(spark: SparkSession, folder: str) -> DataFrame:
    target = read_table(spark, folder, "export_events").schema
    batch = read_table(spark, folder, "export_events_redelivery").schema
    return spark.createDataFrame(T.schema_diff(target, batch),
                                 "column_name string, change string, target_type string, batch_type string")


def publish_layers(spark: SparkSession, folder: str) -> DataFrame:
    return P.publish_layers(spark, _raw(spark, folder), run_folder(spark, "publish"), env="dev", mode="full",
                            start_date=M.CUTOVER_DATE)


def data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    published = publish_layers(spark, folder)
    return P.data_dictionary(spark, sorted({r.database_name for r in published.collect()}))


def publish_light_mode(spark: SparkSession, folder: str) -> DataFrame:
    return P.publish_layers(spark, _raw(spark, folder), run_folder(spark, "publish_light"), env="prod",
                            mode="light", raw_path=f"{folder.rstrip('/')}/export_events.parquet",
                            start_date=M.CUTOVER_DATE)


# --- quality ----------------------------------------------------------------------------------

def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    layout = R.Layout(run_folder(spark, "quality_suite"))
    R.build_all(spark, _raw(spark, folder), layout, M.CUTOVER_DATE)
    tables = {name: T.read_stored(spark, layout.path(name), schema) for name, (schema, _) in T.TABLES.items()}
    suite = declared_suite({"base": T.BASE, "params": T.PARAMS, "wide": T.WIDE, "mart": T.MART,
                            "sessions": T.SESSIONS})
    return run_checks(spark, tables, suite)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["event_id", "event_date", "event_timestamp", "client_id", "user_id", "event_name", "session_id"]
    return Q.null_counts(_wide(spark, folder), cols)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_unique(_base(spark, folder), "event_id")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_accepted_values(M.event_params(_base(spark, folder)), "device_type", Q.ACCEPTED_DEVICE_TYPES)


def check_is_boolean(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_flag_params(M.event_params(_base(spark, folder)))


def check_array_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    bad = Q.check_array_not_empty(_base(spark, folder), "event_params")
    return bad.select("event_id", "event_date", F.col("event_params").isNull().alias("params_null"))


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return A.source_freshness(_raw(spark, folder), FRESHNESS_AS_OF)


# --- reports ----------------------------------------------------------------------------------

def device_geo_sessions(spark, folder):
    return RP.device_geo_sessions(_sessions(spark, folder))


def identity_components(spark, folder):
    return RP.identity_components(_base(spark, folder))


def session_event_funnel(spark, folder):
    return RP.session_event_funnel(_wide(spark, folder))


def page_transitions(spark, folder):
    return RP.page_transitions(_mart(spark, folder))


def client_acquisition(spark, folder):
    return RP.client_acquisition(_sessions(spark, folder))


def top_clients_daily(spark, folder):
    return RP.top_clients_daily(_base(spark, folder))


def engagement_time_by_page(spark, folder):
    return RP.engagement_time_by_page(_base(spark, folder))


def item_funnel(spark, folder):
    return RP.item_funnel(_base(spark, folder))


def page_url_parts(spark, folder):
    from tidemark.functions.urls import page_path, query_params, url_fragment, utm_content
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", page_path("url").alias("page_path"), query_params("url").alias("query_params"),
                        url_fragment("url").alias("fragment"), utm_content("url").alias("traffic_referrer"))


def promote_custom_params(spark, folder):
    return RP.promote_custom_params(_base(spark, folder))


def logged_in_flag(spark, folder):
    return RP.logged_in_flag(_base(spark, folder))


def session_sharing_source(spark, folder):
    return RP.session_sharing_source(_sessions(spark, folder))


def session_acquisition_channel(spark, folder):
    return RP.session_acquisition_channel(_sessions(spark, folder), read_table(spark, folder, "channel_rules"))


def daily_sessions_by_channel(spark, folder):
    return RP.daily_sessions_by_channel(_sessions(spark, folder), read_table(spark, folder, "channel_rules"))


def user_properties_long(spark, folder):
    return RP.user_properties_long(_base(spark, folder))


def purchase_items(spark, folder):
    return RP.purchase_items(_base(spark, folder))


def ecommerce_transactions(spark, folder):
    return RP.ecommerce_transactions(_base(spark, folder))


def gap_sessions(spark, folder):
    return V.gap_sessions(_base(spark, folder))


def scroll_depth_by_page(spark, folder):
    return V.scroll_depth_by_page(M.base_events(prefer_daily(read_table(spark, folder, "export_landed"))))


def campaign_revenue_attribution(spark, folder):
    return V.campaign_revenue_attribution(ecommerce_transactions(spark, folder), _sessions(spark, folder))


def rolling_active_clients(spark, folder):
    return PE.rolling_active_clients(_base(spark, folder))


def person_daily_activity(spark, folder):
    return PE.person_daily_activity(_base(spark, folder))


def users_mart_build(spark, folder):
    """The user mart, published in an environment of its own."""
    return P.publish_users(spark, PE.users_mart(_base(spark, folder)), run_folder(spark, "users_mart"), env="users")


def search_terms(spark, folder):
    return RP.search_terms(_base(spark, folder))


def consent_daily(spark, folder):
    return RP.consent_daily(_base(spark, folder))


def param_value_conflicts(spark, folder):
    return RP.param_value_conflicts(M.event_params(_base(spark, folder)))


def sessionless_events(spark, folder):
    return RP.sessionless_events(_wide(spark, folder))


def param_key_catalog(spark, folder):
    return A.param_key_catalog(_raw(spark, folder))


def midnight_sessions(spark, folder):
    return RP.midnight_sessions(_wide(spark, folder))


def landing_page_report(spark, folder):
    return RP.landing_page_report(_wide(spark, folder))


def exit_page_report(spark, folder):
    return RP.exit_page_report(_sessions(spark, folder))


def first_touch_revenue(spark, folder):
    base = _base(spark, folder)
    return RP.first_touch_revenue(M.sessions_mart(M.events_wide(base)), base)


def session_duration_stats(spark, folder):
    return RP.session_duration_stats(_wide(spark, folder))


def ecommerce_daily_revenue(spark, folder):
    return RP.ecommerce_daily_revenue(_base(spark, folder))


def session_engagement_by_channel(spark, folder):
    base = _base(spark, folder)
    sessions = M.sessions_mart(M.events_wide(base))
    return RP.session_engagement_by_channel(base, sessions, read_table(spark, folder, "channel_rules"))


def revenue_by_channel(spark, folder):
    base = _base(spark, folder)
    return RP.revenue_by_channel(base, M.sessions_mart(M.events_wide(base)), read_table(spark, folder, "channel_rules"))


def stitched_sessions(spark, folder):
    base = _base(spark, folder)
    return RP.stitched_sessions(M.sessions_mart(M.events_wide(base)), base)


def client_retention_weekly(spark, folder):
    return RP.client_retention_weekly(_sessions(spark, folder))


def engaged_sessions_daily(spark, folder):
    return RP.engaged_sessions_daily(_base(spark, folder))


def approx_daily_clients(spark, folder):
    return RP.approx_daily_clients(_base(spark, folder))


def approx_page_clients(spark, folder):
    return RP.approx_page_clients(_mart(spark, folder))


def page_path_daily_views(spark, folder):
    return RP.page_path_daily_views(_mart(spark, folder))


def outbound_click_hosts(spark, folder):
    return RP.outbound_click_hosts(_mart(spark, folder))


# --- audits -----------------------------------------------------------------------------------

def event_key_collisions(spark, folder):
    return A.event_key_collisions(_raw(spark, folder))


def intraday_daily_reconciliation(spark, folder):
    return A.intraday_daily_reconciliation(_both(spark, folder))


def late_event_audit(spark, folder):
    return A.late_event_audit(_raw(spark, folder))


def duplicate_event_audit(spark, folder):
    return A.duplicate_event_audit(_raw(spark, folder))


def shard_profile(spark, folder):
    first = read_export(spark, f"{folder.rstrip('/')}/export_events.parquet")
    later = read_export(spark, f"{folder.rstrip('/')}/export_events_redelivery.parquet")
    files = read_table(spark, folder, "export_files")
    return A.shard_profile({"export_events": first, "export_events_redelivery": later}, files)


def landing_freshness(spark, folder):
    return A.landing_freshness(read_table(spark, folder, "export_files"))


def sessions_mart_view(spark: SparkSession, folder: str) -> DataFrame:
    """The session mart computed from the export without storing it."""
    return _sessions(spark, folder)
