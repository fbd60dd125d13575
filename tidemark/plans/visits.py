"""Reports on visits: visits from gaps in time, scroll depth per page, revenue per campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.flags import session_key
from tidemark.functions.urls import page_path
from tidemark.operators.asof import latest_before
from tidemark.operators.pivot import promote_params

MAX_GAP_SECONDS = 1800


def _distinct_events(base: DataFrame, keys: dict[str, str], *extra) -> DataFrame:
    """One row per event key, with parameters as columns; repeated deliveries of an event count once."""
    rows = promote_params(base.select("event_id", "client_id", "event_timestamp", "event_name", "event_params", *extra), keys)
    others = [c for c in rows.columns if c not in ("event_id", "event_params")]
    return rows.groupBy("event_id").agg(*[F.min(c).alias(c) for c in others])


def gap_sessions(base: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Visits of every client: events that follow each other within ``max_gap_seconds``.

    Events are first added up per client and slot of time as long as the gap, which no visit can break
    inside. So a client takes as many rows as the history has slots with it, however busy it is, and
    only these are put in order.
    """
    gap = max_gap_seconds * 1_000_000
    events = _distinct_events(base.where("client_id is not null"), {"ga_session_id": "session_param"}).withColumn(
        "session_id", session_key("session_param")).withColumn("at", F.unix_micros("event_timestamp"))
    parts = events.groupBy("client_id", ((F.col("at") - F.pmod("at", F.lit(gap))) / gap).cast("long").alias("slot"), "session_id").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("events"),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"))
    slots = parts.groupBy("client_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_time = Window.partitionBy("client_id").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(by_time) > gap, F.lit(True))
    begun = slots.withColumn("begun", F.when(begins, F.col("first"))).select("client_id", "slot", F.max("begun").over(by_time).alias("visit"))
    sessions = parts.join(begun, ["client_id", "slot"]).groupBy("client_id", "visit", "session_id").agg(
        F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("page_views").alias("page_views"))
    return sessions.groupBy("client_id", "visit").agg(
        F.timestamp_micros(F.max("last")).alias("visit_end"), F.sum("events").alias("events"), F.sum("page_views").alias("page_views"),
        F.count("session_id").alias("exported_sessions"),
        F.coalesce(F.sum(F.when(F.col("session_id").isNull(), F.col("events"))), F.lit(0)).alias("unassigned_events"),
    ).select("client_id", F.timestamp_micros("visit").alias("visit_start"), "visit_end", "events", "page_views", "exported_sessions", "unassigned_events")


SCROLL_STEPS = (25, 50, 75, 90)


def scroll_depth_by_page(base: DataFrame) -> DataFrame:
    """Per page path, views and the share of them that were scrolled at least so far.

    A scroll belongs to the client's latest view of the page at or before it. Scrolls without a client or
    without such a view count for none.
    """
    depth = F.expr("array_max(transform(filter(event_params, p -> p.key = 'percent_scrolled'), p -> p.value.int_value))")
    events = _distinct_events(base, {"page_location": "page_location"}, depth.alias("depth")).withColumn("page_path", page_path("page_location"))
    views = events.where("event_name = 'page_view'")
    scrolls = events.where("depth is not null and client_id is not null").select("client_id", "page_path", "event_timestamp", "depth")
    placed = latest_before(scrolls, views.where("client_id is not null"), ["client_id", "page_path"], "event_timestamp", ["event_id"])
    deepest = placed.where("state is not null").groupBy("page_path", "state.event_id").agg(F.max("depth").alias("depth"))
    # Views and their depths are stacked and added up per page, which spares a join on the path.
    rows = views.select("page_path", F.lit(1).alias("view"), F.lit(None).cast("long").alias("depth")).unionByName(
        deepest.select("page_path", F.lit(0).alias("view"), "depth"))
    return rows.groupBy("page_path").agg(F.sum("view").alias("views"), *[F.count_if(F.col("depth") >= s).alias(f"reached_{s}") for s in SCROLL_STEPS]).select(
        "page_path", "views", *[(F.col(f"reached_{s}") / F.col("views")).alias(f"reached_{s}") for s in SCROLL_STEPS])


def campaign_revenue_attribution(transactions: DataFrame, sessions: DataFrame, days: int = 30) -> DataFrame:
    """Revenue and transactions per campaign referrer, shared equally by the client's visits before a purchase.

    A visit with a referrer counts from its beginning for ``days`` days. The row without a referrer holds
    transactions without such a visit. Visits are joined by client and span of ``days``: the purchase's
    own span and the one before it hold all that can count.
    """
    length = days * 86_400_000_000
    span = lambda time: F.floor(F.unix_micros(time) / length)
    touches = sessions.where("traffic_referrer is not null and client_id is not null").select(
        "client_id", span("session_initiated").alias("span"), "session_initiated", "traffic_referrer")
    bought = transactions.select("transaction_id", "client_id", "first_time", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    age = F.unix_micros("first_time") - F.unix_micros("session_initiated")
    near = bought.withColumn("span", F.explode(F.array(span("first_time"), span("first_time") - 1)))
    shares = near.join(touches, ["client_id", "span"]).where((age >= 0) & (age <= length)).groupBy("transaction_id", "revenue", "traffic_referrer").agg(
        F.count("*").alias("touches"))
    # Every transaction also has a row without a referrer, which stays if it is the only one.
    rows = shares.unionByName(bought.select("transaction_id", "revenue", F.lit(None).cast("string").alias("traffic_referrer"), F.lit(0).cast("long").alias("touches")))
    rows = rows.withColumn("all", F.sum("touches").over(Window.partitionBy("transaction_id"))).where((F.col("touches") > 0) | (F.col("all") == 0))
    part = F.when(F.col("all") == 0, F.col("revenue")).otherwise(F.col("revenue") * F.col("touches") / F.greatest("all", F.lit(1)))
    return rows.groupBy("traffic_referrer").agg(F.count("*").alias("transactions"), F.sum(part).alias("revenue"))
