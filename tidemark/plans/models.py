"""The five models: base events, event parameters, wide events, events mart, sessions mart.

Each model is a pure ``DataFrame -> DataFrame`` function; reading and storing are separate
(:mod:`tidemark.sources`, :mod:`tidemark.sinks`). Model outputs are unordered.

* base events: one row per export row, keyed and typed, still nested. No de-duplication.
* event parameters: one row per event and parameter, dimensions flattened.
* wide events: one row per event version, chosen parameters as columns.
* events mart: wide events from a cutover date, page URL split into parts.
* sessions mart: one row per session, first-touch landing and traffic, last-touch exit,
  device and geography.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.functions.flags import is_logged_in, session_key
from tidemark.functions.keys import (
    EVENT_DATE_SQL_DUCKDB,
    EVENT_KEY_SQL_DUCKDB,
    event_key_sql,
    param_value,
    surrogate_key,
)
from tidemark.functions.urls import PAGE_PATH_PATTERN, page_path, query_params, sharing_source, url_fragment, utm_content
from tidemark.operators.channels import label_channels
from tidemark.operators.pivot import pivot_params, promote_params
from tidemark.operators.touch import first_last, ordering_fields, ordering_key

# Parameters the wide table promotes, and the column each becomes.
WIDE_KEYS: dict[str, str] = {
    "ga_session_id": "session_param",
    "page_location": "page_location",
    "page_referrer": "page_referrer",
    "click_element_url": "link_click_target",
}
# Tasks that may share the rows of one day when wide events are grouped.
_DAY_SHARES = 64
# Where the web store's event mart begins; the ready-made jobs pass it, the models keep every day.
CUTOVER_DATE = dt.date(2024, 3, 5)

# The base projection as SQL text, so that a stored view and a DataFrame share one definition.
_BASE_SPECIAL = {
    "event_date": "try_to_date(event_date, 'yyyyMMdd')",
    "event_timestamp": "timestamp_micros(event_timestamp)",
    "user_pseudo_id": "user_pseudo_id",
}
_BASE_OUT = {"user_pseudo_id": "client_id"}
BASE_PROJECTION: list[tuple[str, str]] = [("event_id", event_key_sql())] + [
    (_BASE_OUT.get(n, n), _BASE_SPECIAL.get(n, n)) for n, _ in S.EXPORT_FIELDS
]


def base_events_select_sql(relation: str) -> str:
    """SELECT text of the base model over a relation holding the raw export."""
    cols = ",\n  ".join(f"{expr} AS {name}" for name, expr in BASE_PROJECTION)
    return f"SELECT\n  {cols}\nFROM {relation}"


def base_events(raw: DataFrame, login_flag: bool = False) -> DataFrame:
    """Keyed, typed base events: one row per raw row, repeats kept, shard name dropped.

    ``login_flag`` adds is_logged_in, which tells logged-in visitors from all others.
    """
    base = raw.selectExpr(*[f"{expr} AS {name}" for name, expr in BASE_PROJECTION])
    return base.withColumn("is_logged_in", is_logged_in("user_id")) if login_flag else base


def _flat_dims() -> list:
    return [
        F.col("geo.continent").alias("continent"),
        F.col("geo.country").alias("country"),
        F.col("device.category").alias("device_type"),
        F.col("device.web_info.browser").alias("browser"),
        F.col("device.operating_system").alias("operating_system"),
        F.col("traffic_source.source").alias("traffic_source"),
        F.col("traffic_source.name").alias("traffic_campaign"),
        F.col("traffic_source.medium").alias("traffic_medium"),
    ]


_EVENT_COLS = ["event_id", "event_date", "event_timestamp", "client_id", "user_id", "event_name"]


def event_params(base: DataFrame) -> DataFrame:
    """One row per base row and bag entry; an empty or NULL bag gives one row of NULLs."""
    exploded = base.select(*_EVENT_COLS, *_flat_dims(), F.explode_outer("event_params").alias("p"))
    return exploded.select(
        surrogate_key("event_id", "p.key").alias("param_id"),
        *_EVENT_COLS,
        "continent", "country", "device_type", "browser", "operating_system",
        "traffic_source", "traffic_campaign", "traffic_medium",
        F.col("p.key").alias("param_key"),
        param_value(F.col("p.value")).alias("param_value"),
    )


def custom_columns(names: Sequence[str]) -> list[str]:
    """Names of parameters that become columns of the wide table and the events mart, quoted.

    Names that differ only in case, or that such a table has already, cannot be columns.
    """
    taken = {c.lower() for c in S.EVENTS_WIDE.names + S.EVENTS_MART.names + list(WIDE_KEYS.values())}
    for name in names:
        if name.lower() in taken:
            raise ValueError(f"parameter {name!r} cannot be added: there is a column of that name")
        taken.add(name.lower())
    return [f"`{name.replace('`', '``')}`" for name in names]


def _finish_wide(grouped: DataFrame, custom: Sequence[str] = ()) -> DataFrame:
    return grouped.select(
        *_EVENT_COLS,
        "continent", "country", "device_type", "browser", "operating_system",
        "page_location", "page_referrer",
        session_key("session_param").alias("session_id"),
        "link_click_target", "traffic_source", "traffic_medium", "traffic_campaign",
        utm_content("page_location").alias("traffic_referrer"), *custom,
    )


def events_wide(base: DataFrame, keys: Mapping[str, str] = WIDE_KEYS, custom_params: Sequence[str] = ()) -> DataFrame:
    """Wide events straight from base rows, without unnesting.

    Each row's chosen keys are read from its bag, then rows equal in the 14 identifying columns
    collapse with the smallest value per key. This equals pivoting the parameter table.
    ``custom_params`` names further parameters, each of which becomes a column of its own name.

    Equal rows meet by day and by a share of the day's clients and hours. So a task holds rows of few days,
    with most of a visit's events together, and the table can be stored as it comes. On the way, an event's
    key travels as the bytes of its hash and the dimensions as one text, which repeats and so compresses well.
    """
    custom = custom_columns(custom_params)
    rows = promote_params(base.select(*_EVENT_COLS, *_flat_dims(), "event_params"), {**keys, **{p: p for p in custom_params}}).drop("event_params")
    share = F.hash(F.coalesce("client_id", "event_id"), F.unix_seconds(F.date_trunc("hour", "event_timestamp")))
    smallest = [F.min(c).alias(c) for c in keys.values()] + [F.min(c).alias(p) for c, p in zip(custom, custom_params)]
    dims = [c for c in S.WIDE_GROUP if c not in _EVENT_COLS]
    packed = rows.select(F.pmod(share, F.lit(_DAY_SHARES)).alias("_share"), F.unhex("event_id").alias("_key"), *_EVENT_COLS[1:],
                         F.to_json(F.array(*dims)).alias("_dims"), *keys.values(), *custom).repartition("event_date", "_share")
    grouped = packed.groupBy("_share", "_key", *_EVENT_COLS[1:], "_dims").agg(*smallest).withColumn("_dims", F.from_json("_dims", "array<string>"))
    unpacked = {"event_id": F.lower(F.hex("_key"))} | {c: F.col("_dims")[k] for k, c in enumerate(dims)}
    return _finish_wide(grouped.withColumns(unpacked), custom)


def events_wide_from_params(params: DataFrame, keys: Mapping[str, str] = WIDE_KEYS) -> DataFrame:
    """Wide events by pivoting a stored parameter table."""
    return _finish_wide(pivot_params(params, S.WIDE_GROUP, keys))


def events_mart(wide: DataFrame, start_date: dt.date | None = None, custom_params: Sequence[str] = ()) -> DataFrame:
    """Wide events from ``start_date`` on, with the page URL split into path, query, fragment.

    ``custom_params`` are those that the wide events were built with.
    """
    src = wide if start_date is None else wide.where(F.col("event_date") >= F.lit(start_date))
    return src.select(
        "event_id", "event_date", "event_timestamp", "client_id", "session_id", "user_id", "event_name",
        page_path("page_location").alias("page_path"),
        query_params("page_location").alias("query_params"),
        url_fragment("page_location").alias("fragment"),
        "link_click_target", *custom_columns(custom_params),
    )


def events_with_archive(mart: DataFrame, archive: DataFrame, start_date: dt.date) -> DataFrame:
    """Events mart from ``start_date`` on, and archived events of the days before it.

    Archived events may lack columns of the mart, which are then NULL. Every day comes from one side only.
    """
    older = archive.where(F.col("event_date") < F.lit(start_date))
    newer = mart.where(F.col("event_date") >= F.lit(start_date))
    return newer.unionByName(older.select(*[c for c in mart.columns if c in archive.columns]), allowMissingColumns=True)


# Session order: time, key, then every other wide column ascending with NULLs last.
_WIDE_REST = [c for c in S.EVENTS_WIDE.names if c not in ("event_timestamp", "event_id")]
_FIRST = {
    "client_id": "client_id",
    "session_date": "event_date",
    "session_initiated": "event_timestamp",
    "landing_page": "page_location",
    "traffic_source": "traffic_source",
    "traffic_campaign": "traffic_campaign",
    "traffic_medium": "traffic_medium",
    "traffic_referrer": "traffic_referrer",
}
_LAST = {
    "continent": "continent",
    "country": "country",
    "device_type": "device_type",
    "browser": "browser",
    "operating_system": "operating_system",
    "exit_page": "page_location",
}


_SESSION_ORDER = ["event_timestamp", "event_id"], _WIDE_REST


def session_order():
    return ordering_key(*_SESSION_ORDER)


def session_rollup(wide: DataFrame, *extra) -> DataFrame:
    """Per non-NULL session: first- and last-touch columns plus any extra aggregates."""
    with_session = wide.where(F.col("session_id").isNotNull())
    order = _SESSION_ORDER[0], [c for c in _WIDE_REST if c != "session_id"]  # it is the same within a session
    return first_last(with_session, ["session_id"], ordering_key(*order), _FIRST, _LAST, extra, ordering_fields(*order))


def sessions_mart(wide: DataFrame, null_sessions: str = "drop") -> DataFrame:
    """One row per session, stored under the date of its first event.

    ``null_sessions="pooled"`` adds, for events without a session, one row per distinct client
    carrying first and last values taken over all such events together.
    """
    sessions = session_rollup(wide).select(*S.SESSIONS_MART.names)
    if null_sessions == "drop":
        return sessions
    if null_sessions != "pooled":
        raise ValueError(f"null_sessions must be 'drop' or 'pooled', not {null_sessions!r}")
    pool = wide.where(F.col("session_id").isNull())
    first = {k: v for k, v in _FIRST.items() if k != "client_id"}
    # One global aggregate row (partially aggregated on every partition) ...
    pooled = first_last(pool.withColumn("_pool", F.lit(0)), ["_pool"], session_order(), first, _LAST)
    # ... attached to each distinct client of the pool. The aggregate side is exactly one row,
    # so it is broadcast; no pairs are formed.
    clients = pool.select("client_id").distinct().withColumn("_pool", F.lit(0))
    out = clients.join(F.broadcast(pooled), on="_pool").withColumn("session_id", F.lit(None).cast("string"))
    return sessions.unionByName(out.select(*S.SESSIONS_MART.names))


def with_session_origin(sessions: DataFrame, channel_rules: DataFrame) -> DataFrame:
    """Sessions with sharing_source and acquisition_channel as further columns."""
    return label_channels(sessions.withColumn("sharing_source", sharing_source("landing_page")), channel_rules).drop("rule_id")


# --- the wide and mart models written as DuckDB SQL over the raw export, to cross-check them ------

def _bag_min_duckdb(key: str) -> str:
    text = ("coalesce(p.value.string_value, CAST(p.value.int_value AS VARCHAR), "
            "CAST(p.value.float_value AS VARCHAR), CAST(p.value.double_value AS VARCHAR))")
    return f"list_min(list_transform(list_filter(event_params, lambda p: p.key = '{key}'), lambda p: {text}))"


WIDE_CTE_DUCKDB = f"""
b AS (
  SELECT {EVENT_KEY_SQL_DUCKDB} AS event_id, {EVENT_DATE_SQL_DUCKDB} AS event_date,
         make_timestamp(event_timestamp) AS event_timestamp, user_pseudo_id AS client_id, user_id, event_name,
         geo.continent AS continent, geo.country AS country, device.category AS device_type,
         device.web_info.browser AS browser, device.operating_system AS operating_system,
         traffic_source.source AS traffic_source, traffic_source.name AS traffic_campaign,
         traffic_source.medium AS traffic_medium,
         {_bag_min_duckdb('ga_session_id')} AS session_param, {_bag_min_duckdb('page_location')} AS page_location,
         {_bag_min_duckdb('page_referrer')} AS page_referrer, {_bag_min_duckdb('click_element_url')} AS link_click_target
  FROM export_events),
g AS (
  SELECT event_id, event_date, event_timestamp, client_id, user_id, event_name, continent, country, device_type,
         browser, operating_system, traffic_source, traffic_campaign, traffic_medium,
         min(session_param) AS session_param, min(page_location) AS page_location,
         min(page_referrer) AS page_referrer, min(link_click_target) AS link_click_target
  FROM b GROUP BY ALL),
w AS (
  SELECT event_id, event_date, event_timestamp, client_id, user_id, event_name, continent, country, device_type,
         browser, operating_system, page_location, page_referrer, session_param || '-' || client_id AS session_id,
         link_click_target, traffic_source, traffic_medium, traffic_campaign,
         CASE WHEN regexp_matches(page_location, 'utm_content=([^&]+)')
              THEN regexp_extract(page_location, 'utm_content=([^&]+)', 1) END AS traffic_referrer
  FROM g)
"""

EVENTS_WIDE_SQL = f"WITH {WIDE_CTE_DUCKDB} SELECT * FROM w"

MART_CTE_DUCKDB = f"""
{WIDE_CTE_DUCKDB},
m AS (
  SELECT event_id, event_date, event_timestamp, client_id, session_id, user_id, event_name,
         CASE WHEN regexp_matches(page_location, '{PAGE_PATH_PATTERN}')
              THEN regexp_extract(page_location, '{PAGE_PATH_PATTERN}', 1) END AS page_path,
         CASE WHEN strpos(page_location, '?') > 0
              THEN split_part(substr(page_location, strpos(page_location, '?') + 1), '#', 1) END AS query_params,
         CASE WHEN strpos(page_location, '#') > 0
              THEN substr(page_location, strpos(page_location, '#') + 1) END AS fragment,
         link_click_target
  FROM w WHERE event_date >= DATE '{CUTOVER_DATE.isoformat()}')
"""

EVENTS_MART_SQL = f"WITH {MART_CTE_DUCKDB} SELECT * FROM m"

SESSIONLESS_EVENTS_SQL = f"""
WITH {WIDE_CTE_DUCKDB}
SELECT event_date, event_name, count(*) AS events, count(DISTINCT client_id) AS clients
FROM w WHERE session_id IS NULL GROUP BY 1, 2
"""

_REST_ASC = ", ".join(f"{c} ASC NULLS LAST" for c in _WIDE_REST)
_REST_DESC = ", ".join(f"{c} DESC NULLS FIRST" for c in _WIDE_REST)
SESSIONS_CTE_DUCKDB = f"""
{WIDE_CTE_DUCKDB},
o AS (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id, {_REST_ASC}) AS rf,
         row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp DESC, event_id DESC, {_REST_DESC}) AS rl
  FROM w WHERE session_id IS NOT NULL),
s AS (
  SELECT f.session_id, f.client_id, l.continent, l.country, l.device_type, l.browser, l.operating_system,
         f.event_date AS session_date, f.event_timestamp AS session_initiated, f.page_location AS landing_page,
         l.page_location AS exit_page, f.traffic_source, f.traffic_campaign, f.traffic_medium, f.traffic_referrer
  FROM o AS f JOIN o AS l ON f.session_id = l.session_id AND f.rf = 1 AND l.rl = 1)
"""

SESSIONS_MART_SQL = f"WITH {SESSIONS_CTE_DUCKDB} SELECT * FROM s"

PARAMS_CTE_DUCKDB = f"""
params AS (
  SELECT {EVENT_KEY_SQL_DUCKDB} AS event_id, device.category AS device_type, unnest(event_params) AS p
  FROM export_events)
"""
