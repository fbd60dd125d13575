"""Publishing the models as documented tables in per-layer, per-environment databases.

Layers are base, intm and marts. In ``prod`` a layer's database is ``dbt_<layer>``; any other
environment gets ``dbt_<layer>_<env>``. Full mode stores all five models as day-partitioned
tables. Light mode exposes base as a view over the raw export, computes the intermediates inline
and stores only the two marts. Tables and columns carry their descriptions as comments.
"""

from __future__ import annotations

import datetime as dt
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.plans import models as M
from tidemark.sinks import tables as T

USERS = "marts_analytics__ga_users"

LAYER_OF = {
    T.BASE: "base",
    T.PARAMS: "intm",
    T.WIDE: "intm",
    T.MART: "marts",
    T.SESSIONS: "marts",
    USERS: "marts",
}

TABLE_COMMENTS = {
    T.BASE: "One row per exported event row: keyed, typed, still nested. Not de-duplicated.",
    T.PARAMS: "One row per event and parameter, dimensions flattened.",
    T.WIDE: "One row per event version; chosen parameters promoted to columns.",
    T.MART: "Events with the page URL split into path, query and fragment.",
    T.SESSIONS: "One row per session: first-touch landing and traffic, last-touch exit, device and geography.",
    USERS: "One row per login: activity, first traffic, last device and country, revenue and current properties.",
}

COLUMN_COMMENTS = {
    "event_id": "Hash of event time, name, client and parameters; the same exported event always gets the same one.",
    "event_date": "Day of the shard that delivered the event, in the property's time zone.",
    "event_timestamp": "When the event happened (UTC).",
    "event_name": "What happened, such as page_view, scroll or purchase.",
    "event_params": "All parameters sent with the event, each with its value in one of four typed slots.",
    "event_previous_timestamp": "When the client sent its event before this one, in microseconds since 1970 (UTC).",
    "event_value_in_usd": "Money value of the event, converted to US dollars.",
    "event_bundle_sequence_id": "Number of the upload in which the client sent this event with others.",
    "event_server_timestamp_offset": "Microseconds between collection on the device and upload.",
    "client_id": "Browser or device of the visitor, by cookie; missing if consent was denied.",
    "user_id": "Login of the visitor; '0' when logged out, missing when never set.",
    "is_logged_in": "Whether the visitor was logged in at the time of the event.",
    "privacy_info": "What the visitor consented to: storage for analytics and for advertising.",
    "user_properties": "Traits set for the visitor, such as the customer tier, in the form of parameters.",
    "user_first_touch_timestamp": "When the client first came to the site, in microseconds since 1970 (UTC).",
    "user_ltv": "Revenue from the visitor so far, with its currency.",
    "device": "Device category, operating system and browser.",
    "geo": "Where the visitor was, from continent down to city, derived from the network address.",
    "app_info": "Identifier and version of the app; missing for web events.",
    "stream_id": "Data stream of the property that received the event.",
    "platform": "Kind of data stream, WEB for a site.",
    "event_dimensions": "Host name of the page that sent the event.",
    "ecommerce": "Transaction and revenue of a purchase or basket event.",
    "items": "Products that the event is about, with their quantities.",
    "continent": "Continent from which the visitor came.",
    "country": "Country from which the visitor came.",
    "device_type": "Device category: desktop, mobile or tablet, rarely another.",
    "browser": "Web browser that the visitor used.",
    "operating_system": "Operating system of the visitor's device.",
    "traffic_source": "Site or advertiser that first brought the client.",
    "traffic_medium": "Kind of link that first brought the client, such as organic, cpc or email.",
    "traffic_campaign": "Campaign that first brought the client.",
    "traffic_referrer": "Advertisement or link that led to the page, from utm_content in its URL.",
    "param_id": "Hash of the event's key and the parameter's name.",
    "param_key": "Name of the parameter; missing for an event without parameters.",
    "param_value": "Value of the parameter as text, whichever typed slot held it.",
    "session_id": "Visit to which the event belongs: session parameter and client, joined by '-'.",
    "session_date": "Day of the visit's first event, under which the visit is stored.",
    "session_initiated": "When the visit's first event happened (UTC).",
    "landing_page": "URL of the page on which the visit began.",
    "exit_page": "URL of the page on which the visit ended.",
    "sharing_source": "Network through which the landing page was shared, from share in its URL.",
    "acquisition_channel": "Channel that the first matching rule gives the visit's traffic.",
    "page_location": "Full URL of the page on which the event happened.",
    "page_referrer": "URL of the page from which the visitor came.",
    "page_path": "Part of the page's URL after the host and before the query.",
    "query_params": "Part of the page's URL between '?' and '#'.",
    "fragment": "Part of the page's URL after '#'.",
    "link_click_target": "URL to which a clicked link leads.",
    "first_seen": "When the user's first event happened (UTC).",
    "last_seen": "When the user's latest event happened (UTC).",
    "clients": "Browsers and devices on which the user was logged in.",
    "sessions": "Visits during which the user was logged in.",
    "transactions": "Purchases of the user; one that was sent more than once counts once.",
    "revenue": "Revenue from those purchases.",
    "customer_tier": "Customer tier last set for the user.",
    "newsletter_opt_in": "Whether the user takes the newsletter, as last set.",
}
# Where a column holds something else than its namesakes in the other tables.
_OWN_COMMENTS = {
    (T.BASE, "traffic_source"): "Source, medium and campaign that first brought the client.",
    (T.SESSIONS, "traffic_referrer"): "Advertisement or link that led to the landing page, from utm_content in its URL.",
    (USERS, "country"): "Country from which the user last came.",
    (USERS, "device_type"): "Device category that the user last used.",
}


def column_comment(table: str, column: str) -> str:
    return _OWN_COMMENTS.get((table, column), COLUMN_COMMENTS[column])


def database_name(layer: str, env: str = "dev") -> str:
    return f"dbt_{layer}" if env == "prod" else f"dbt_{layer}_{env}"


def _documented(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(c).alias(c, metadata={"comment": column_comment(table, c)}) for c in df.columns])


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "\\'") + "'"


def _ensure_db(spark: SparkSession, db: str, root: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{root}/{db}.db'")


def _store(spark: SparkSession, df: DataFrame, db: str, name: str, date_col: str | None, root: str) -> None:
    documented = _documented(df, name)
    with nullcontext(documented.write.mode("overwrite")) if date_col is None else T.day_writer(documented, date_col, name == T.SESSIONS) as writer:
        writer.option("path", f"{root}/{db}.db/{name}").format("parquet").saveAsTable(f"`{db}`.`{name}`")
    spark.sql(f"COMMENT ON TABLE `{db}`.`{name}` IS {_quoted(TABLE_COMMENTS[name])}")


CATALOG_SCHEMA = StructType([StructField(n, StringType()) for n in
                             ("database_name", "object_name", "object_type", "partition_column")])


def publish_layers(spark: SparkSession, raw: DataFrame, root: str, env: str = "dev", mode: str = "full",
                   raw_path: str | None = None,
                   start_date: dt.date | None = None) -> DataFrame:
    """Publish the models; returns one row per catalog object written.

    Light mode needs ``raw_path``, the Parquet location of the raw export, since a stored view
    can only read stored data. Keep to one mode for an environment: a view does not replace a
    stored table of the same name, and a table does not replace a view.
    """
    dbs = {layer: database_name(layer, env) for layer in ("base", "intm", "marts")}
    for layer in ("base", "marts") if mode == "light" else dbs:
        _ensure_db(spark, dbs[layer], root)
    if mode == "full":
        _store(spark, M.base_events(raw), dbs["base"], T.BASE, "event_date", root)
        base = spark.table(f"`{dbs['base']}`.`{T.BASE}`")
        _store(spark, M.event_params(base), dbs["intm"], T.PARAMS, "event_date", root)
        _store(spark, M.events_wide(base), dbs["intm"], T.WIDE, "event_date", root)
        wide = spark.table(f"`{dbs['intm']}`.`{T.WIDE}`")
    elif mode == "light":
        if raw_path is None:
            raise ValueError("light mode needs the raw export's location")
        view_sql = M.base_events_select_sql(f"parquet.`{raw_path}`")
        columns = ", ".join(f"`{c}` COMMENT {_quoted(column_comment(T.BASE, c))}" for c, _ in M.BASE_PROJECTION)
        spark.sql(f"CREATE OR REPLACE VIEW `{dbs['base']}`.`{T.BASE}` ({columns}) "
                  f"COMMENT {_quoted(TABLE_COMMENTS[T.BASE])} AS {view_sql}")
        base = spark.table(f"`{dbs['base']}`.`{T.BASE}`")
        wide = M.events_wide(base)
    else:
        raise ValueError(f"mode must be 'full' or 'light', not {mode!r}")
    _store(spark, M.events_mart(wide, start_date), dbs["marts"], T.MART, "event_date", root)
    _store(spark, M.sessions_mart(wide), dbs["marts"], T.SESSIONS, "session_date", root)
    layers = ("base", "marts") if mode == "light" else ("base", "intm", "marts")
    return catalog_objects(spark, [dbs[layer] for layer in layers])


def publish_users(spark: SparkSession, users: DataFrame, root: str, env: str = "dev") -> DataFrame:
    """Replace the user mart, with its descriptions, in the marts layer of an environment, and read it."""
    db = database_name("marts", env)
    _ensure_db(spark, db, root)
    _store(spark, users, db, USERS, None, root)
    return spark.table(f"`{db}`.`{USERS}`")


def catalog_objects(spark: SparkSession, databases: list[str]) -> DataFrame:
    """Objects of the given databases as the catalog reports them."""
    rows = []
    for db in databases:
        for t in spark.catalog.listTables(db):
            if t.isTemporary:
                continue
            kind = "view" if t.tableType == "VIEW" else "table"
            part = None
            if kind == "table":
                parts = [c.name for c in spark.catalog.listColumns(f"`{db}`.`{t.name}`") if c.isPartition]
                part = parts[0] if parts else None
            rows.append((db, t.name, kind, part))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def data_dictionary(spark: SparkSession, databases: list[str]) -> DataFrame:
    """Every column of the tables in ``databases`` with its type and the descriptions stored in the catalog."""
    rows = []
    for db in databases:
        for t in spark.catalog.listTables(db):
            if not t.isTemporary:
                rows += [(db, t.name, f.name, f.dataType.simpleString(), t.description, f.metadata.get("comment"))
                         for f in spark.table(f"`{db}`.`{t.name}`").schema.fields]
    return spark.createDataFrame(rows, "database_name string, object_name string, column_name string, data_type string, "
                                       "object_description string, column_description string")
