"""Queries against the same computation written as DuckDB SQL over the raw tables."""

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from tidemark.plans import audits as A
from tidemark.plans import jobs as J
from tidemark.plans import models as M
from tidemark.plans import people as PE
from tidemark.plans import reports as RP
from tidemark.quality import checks as Q

CASES = {
    "top_clients_daily": (J.top_clients_daily, RP.TOP_CLIENTS_DAILY_SQL),
    "client_retention_weekly": (J.client_retention_weekly, RP.CLIENT_RETENTION_WEEKLY_SQL),
    "ecommerce_daily_revenue": (J.ecommerce_daily_revenue, RP.ECOMMERCE_DAILY_REVENUE_SQL),
    "events_wide_build": (J.events_wide_build, M.EVENTS_WIDE_SQL),
    "events_mart_build": (J.events_mart_build, M.EVENTS_MART_SQL),
    "sessionless_events": (J.sessionless_events, M.SESSIONLESS_EVENTS_SQL),
    "sessions_mart_build": (J.sessions_mart_build, M.SESSIONS_MART_SQL),
    "device_geo_sessions": (J.device_geo_sessions, RP.DEVICE_GEO_SESSIONS_SQL),
    "exit_page_report": (J.exit_page_report, RP.EXIT_PAGE_REPORT_SQL),
    "page_transitions": (J.page_transitions, RP.PAGE_TRANSITIONS_SQL),
    "search_terms": (J.search_terms, RP.SEARCH_TERMS_SQL),
    "page_path_daily_views": (J.page_path_daily_views, RP.PAGE_PATH_DAILY_VIEWS_SQL),
    "outbound_click_hosts": (J.outbound_click_hosts, RP.OUTBOUND_CLICK_HOSTS_SQL),
    "client_acquisition": (J.client_acquisition, RP.CLIENT_ACQUISITION_SQL),
    "landing_page_report": (J.landing_page_report, RP.LANDING_PAGE_REPORT_SQL),
    "session_event_funnel": (J.session_event_funnel, RP.SESSION_EVENT_FUNNEL_SQL),
    "midnight_sessions": (J.midnight_sessions, RP.MIDNIGHT_SESSIONS_SQL),
    "session_sharing_source": (J.session_sharing_source, RP.SESSION_SHARING_SOURCE_SQL),
    "engagement_time_by_page": (J.engagement_time_by_page, RP.ENGAGEMENT_TIME_BY_PAGE_SQL),
    "promote_custom_params": (J.promote_custom_params, RP.PROMOTE_CUSTOM_PARAMS_SQL),
    "first_touch_revenue": (J.first_touch_revenue, RP.FIRST_TOUCH_REVENUE_SQL),
    "param_value_conflicts": (J.param_value_conflicts, RP.PIVOT_VALUE_CONFLICTS_SQL),
    "intraday_daily_reconciliation": (J.intraday_daily_reconciliation, A.INTRADAY_DAILY_RECONCILIATION_SQL),
    "event_key_collisions": (J.event_key_collisions, A.EVENT_KEY_COLLISIONS_SQL),
    "shard_profile": (J.shard_profile, A.SHARD_PROFILE_SQL),
    "check_not_null": (J.check_not_null, Q.WIDE_NULL_COUNTS_SQL),
    "check_accepted_values": (J.check_accepted_values, Q.DEVICE_TYPE_OUTLIERS_SQL),
    "check_is_boolean": (J.check_is_boolean, Q.FLAG_PARAM_OUTLIERS_SQL),
    "engaged_sessions_daily": (J.engaged_sessions_daily, RP.ENGAGED_SESSIONS_DAILY_SQL),
    "consent_daily": (J.consent_daily, RP.CONSENT_DAILY_SQL),
    "logged_in_flag": (J.logged_in_flag, RP.LOGGED_IN_FLAG_SQL),
    "purchase_items": (J.purchase_items, RP.PURCHASE_ITEMS_SQL),
    "ecommerce_transactions": (J.ecommerce_transactions, RP.ECOMMERCE_TRANSACTIONS_SQL),
    "item_funnel": (J.item_funnel, RP.ITEM_FUNNEL_SQL),
    "user_properties_long": (J.user_properties_long, RP.USER_PROPERTIES_LONG_SQL),
    "duplicate_event_audit": (J.duplicate_event_audit, A.DUPLICATE_EVENT_AUDIT_SQL),
    "late_event_audit": (J.late_event_audit, A.LATE_EVENT_AUDIT_SQL),
    "landing_freshness": (J.landing_freshness, A.LANDING_FRESHNESS_SQL),
    "param_key_catalog": (J.param_key_catalog, A.PARAM_KEY_CATALOG_SQL),
    "check_unique": (J.check_unique, Q.BASE_KEY_REPEATS_SQL),
    "check_array_not_empty": (J.check_array_not_empty, Q.EMPTY_PARAM_BAGS_SQL),
    "rolling_active_clients": (J.rolling_active_clients, PE.ROLLING_ACTIVE_CLIENTS_SQL),
    "users_mart_build": (J.users_mart_build, PE.USERS_MART_SQL),
}


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    return v


def _rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, data_dir, name, sample):
    folder = f"{data_dir}/{sample}"
    job, sql = CASES[name]
    df = job(spark, folder)
    cols, want = _duck(folder, sql)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert _rows(got) == _rows(want)
