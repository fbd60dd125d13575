"""Analytics reports over the modelled tables.

Each report is a ``DataFrame -> DataFrame`` function over model outputs. Per-session figures
come from one aggregate over wide events (first/last touch plus the report's own measures), so a
report costs one shuffle on the session key and a small final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import EVENT_DATE_SQL_DUCKDB, EVENT_KEY_SQL_DUCKDB, bag_lookup, param_value
from tidemark.functions.text import normalise_term
from tidemark.functions.urls import PAGE_PATH_PATTERN, page_path, sharing_source, url_host
from tidemark.functions.flags import is_logged_in, session_key
from tidemark.operators.channels import label_channels
from tidemark.operators.components import bipartite_components
from tidemark.operators.ranking import top_k
from tidemark.operators.sequence import consecutive_pairs
from tidemark.plans import models as M


def _distinct_count(col: str):
    return F.count_distinct(F.col(col))


# --- sessions ---------------------------------------------------------------------------------

def device_geo_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("device_type", "country").agg(
        F.count(F.lit(1)).alias("sessions"), _distinct_count("client_id").alias("clients"))


def session_event_funnel(wide: DataFrame) -> DataFrame:
    steps = ["view_item", "add_to_cart", "begin_checkout", "purchase"]
    flags = [F.max((F.col("event_name") == F.lit(s)).cast("int")).alias(f"_{s}") for s in steps]
    per_session = M.session_rollup(wide, *flags)
    return per_session.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(f"_{s}").cast("long").alias(f"with_{s}") for s in steps])


def client_acquisition(sessions: DataFrame) -> DataFrame:
    first = F.min_by(
        F.struct("session_id", "session_date", "traffic_source", "traffic_medium", "traffic_campaign"),
        F.struct("session_initiated", "session_id"))
    return sessions.groupBy("client_id").agg(F.count(F.lit(1)).alias("sessions"), first.alias("f")).select(
        "client_id", "sessions", F.col("f.session_id").alias("first_session_id"),
        F.col("f.session_date").alias("first_session_date"), "f.traffic_source", "f.traffic_medium",
        "f.traffic_campaign")


def session_sharing_source(sessions: DataFrame) -> DataFrame:
    return sessions.select("session_id", "landing_page", sharing_source("landing_page").alias("sharing_source"))


def session_acquisition_channel(sessions: DataFrame, rules: DataFrame) -> DataFrame:
    labelled = label_channels(sessions, rules)
    return labelled.select("session_id", "session_date", "traffic_source", "traffic_medium", "traffic_campaign",
                           "acquisition_channel", "rule_id")


def daily_sessions_by_channel(sessions: DataFrame, rules: DataFrame) -> DataFrame:
    return label_channels(sessions, rules).groupBy("session_date", "acquisition_channel").agg(
        F.count(F.lit(1)).alias("sessions"), _distinct_count("client_id").alias("clients"))


def landing_page_report(wide: DataFrame) -> DataFrame:
    per_session = M.session_rollup(wide, F.count_distinct("event_id").alias("_events"))
    return per_session.groupBy(page_path("landing_page").alias("landing_path")).agg(
        F.count(F.lit(1)).alias("sessions"), _distinct_count("client_id").alias("clients"),
        F.count_if(F.col("_events") == 1).alias("single_event_sessions"))


def exit_page_report(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(page_path("exit_page").alias("exit_path")).agg(
        F.count(F.lit(1)).alias("sessions"), _distinct_count("client_id").alias("clients"))


def midnight_sessions(wide: DataFrame) -> DataFrame:
    per_session = M.session_rollup(
        wide, F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"),
        F.count_distinct("event_date").alias("n_dates"))
    return per_session.where(F.col("n_dates") > 1).select("session_id", "client_id", "first_date", "last_date",
                                                          "n_dates")


def session_duration_stats(wide: DataFrame, accuracy: int = 10_000) -> DataFrame:
    span = (F.unix_micros(F.max("event_timestamp")) - F.unix_micros(F.min("event_timestamp"))) / F.lit(1e6)
    per_session = M.session_rollup(wide, span.alias("duration_s"))
    return per_session.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("duration_s", 0.5, accuracy).cast("double").alias("p50_duration_s"),
        F.percentile_approx("duration_s", 0.9, accuracy).cast("double").alias("p90_duration_s"))


def ecommerce_transactions(base: DataFrame) -> DataFrame:
    buys = base.where((F.col("event_name") == "purchase") & F.col("ecommerce.transaction_id").isNotNull())
    first = F.min_by(F.struct("event_id", "event_timestamp", "client_id",
                              F.col("ecommerce.purchase_revenue").alias("revenue")),
                     F.struct("event_timestamp", "event_id"))
    return buys.groupBy(F.col("ecommerce.transaction_id").alias("transaction_id")).agg(
        first.alias("f"), F.count_distinct("event_id").alias("purchase_events")).select(
        "transaction_id", F.col("f.event_id").alias("first_event_id"), F.col("f.event_timestamp").alias("first_time"),
        F.col("f.client_id").alias("client_id"), F.col("f.revenue").alias("revenue"), "purchase_events")


def _first_sends(base: DataFrame) -> DataFrame:
    """One row per transaction: the day, event key, client and USD value of its earliest send."""
    buys = base.where((F.col("event_name") == "purchase") & F.col("ecommerce.transaction_id").isNotNull())
    first = F.min_by(F.struct("event_date", "event_id", "client_id", F.col("event_value_in_usd").alias("usd")),
                     F.struct("event_timestamp", "event_id", "event_date"))
    return (buys.groupBy(F.col("ecommerce.transaction_id").alias("transaction_id")).agg(first.alias("f"))
            .select("transaction_id", "f.*"))


def ecommerce_daily_revenue(base: DataFrame) -> DataFrame:
    """Per export day of each transaction's first send: transactions, USD revenue, buyers, order value.

    A transaction sent more than once counts once, with the day, client and ``event_value_in_usd``
    of its earliest send (time, then event key, then day). Revenue ignores sends without a value.
    """
    return _first_sends(base).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("usd"), F.lit(0.0)).alias("revenue_usd"),
        F.count_distinct("client_id").alias("purchasing_clients"),
        F.avg("usd").alias("avg_order_value_usd"))


NO_SESSION = "(no session)"


def _purchase_sessions(base: DataFrame) -> DataFrame:
    """The session of every purchase event that has one, read from the event's own parameters."""
    buys = base.where((F.col("event_name") == "purchase") & F.col("ecommerce.transaction_id").isNotNull())
    session = session_key(bag_lookup("event_params", "ga_session_id"))
    return buys.select("event_id", session.alias("session_id")).where("session_id is not null").distinct()


def revenue_by_channel(base: DataFrame, sessions: DataFrame, rules: DataFrame) -> DataFrame:
    """Per export day of the first send and acquisition channel: transactions and USD revenue.

    A transaction belongs to the session of its first send and takes that session's channel; one whose
    first send has no session is reported under ``(no session)``. Every join is on a unique key of one side.
    """
    event_session = _purchase_sessions(base)
    channels = label_channels(sessions, rules).select("session_id", "acquisition_channel")
    placed = (_first_sends(base).join(event_session, on="event_id", how="left")
              .join(channels, on="session_id", how="left")
              .withColumn("acquisition_channel", F.coalesce("acquisition_channel", F.lit(NO_SESSION))))
    return placed.groupBy("event_date", "acquisition_channel").agg(
        F.count(F.lit(1)).alias("transactions"), F.coalesce(F.sum("usd"), F.lit(0.0)).alias("revenue_usd"))


def first_touch_revenue(sessions: DataFrame, base: DataFrame) -> DataFrame:
    """Sessions, purchasing sessions and revenue per first-touch source, medium and campaign.

    A transaction belongs to the session of its first purchase event and counts once.
    """
    tx = ecommerce_transactions(base)
    event_session = _purchase_sessions(base)
    owned = (tx.join(event_session, tx["first_event_id"] == event_session["event_id"])
             .groupBy("session_id").agg(F.sum("revenue").alias("_revenue"), F.lit(1).alias("_tx")))
    keys = ["traffic_source", "traffic_medium", "traffic_campaign"]
    return sessions.join(owned, on="session_id", how="left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"), F.count("_tx").alias("purchase_sessions"),
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("revenue"))


def session_engagement(base: DataFrame, min_engagement_ms: int = 10_000, min_page_views: int = 2) -> DataFrame:
    """Per session: start date, total engagement time in ms and whether it is engaged.

    A session is engaged when any of its events carries ``session_engaged`` = '1', when its
    ``engagement_time_msec`` adds up to at least ``min_engagement_ms``, or when it has at least
    ``min_page_views`` distinct page views. Sessions are keyed as in the wide table; repeated
    rows count once because measures are taken per distinct event key.
    """
    engaged_flag = F.expr("exists(event_params, p -> p.key = 'session_engaged' AND "
                          "coalesce(p.value.string_value, cast(p.value.int_value as string)) = '1')")
    eng_ms = F.expr("aggregate(filter(event_params, p -> p.key = 'engagement_time_msec' "
                    "AND p.value.int_value IS NOT NULL), 0L, (acc, p) -> acc + p.value.int_value)")
    per_event = (base.select(session_key(bag_lookup("event_params", "ga_session_id")).alias("session_id"),
                             "event_id", "event_date", "event_timestamp", "event_name",
                             engaged_flag.alias("_engaged"), eng_ms.alias("_ms"))
                 .where(F.col("session_id").isNotNull())
                 .groupBy("session_id", "event_id")
                 # Copies of one event in several shards share its key and time; the earliest date wins.
                 .agg(F.min_by(F.struct("event_date", "event_timestamp", "event_name"),
                               F.struct("event_timestamp", "event_date")).alias("e"),
                      F.max("_engaged").alias("_engaged"), F.max("_ms").alias("_ms")))
    per_session = per_event.groupBy("session_id").agg(
        F.min_by(F.col("e.event_date"), F.struct(F.col("e.event_timestamp"), F.col("event_id"))).alias("session_date"),
        F.max("_engaged").alias("_flag"), F.sum("_ms").alias("engagement_ms"),
        F.count_if(F.col("e.event_name") == "page_view").alias("_views"))
    engaged = F.col("_flag") | (F.col("engagement_ms") >= min_engagement_ms) | (F.col("_views") >= min_page_views)
    return per_session.select("session_id", "session_date", "engagement_ms", engaged.alias("engaged"))


def _engagement_totals(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("engaged").alias("engaged_sessions"),
        (F.count_if("engaged") / F.count(F.lit(1))).alias("engagement_rate"),
        (F.sum("engagement_ms") / F.count(F.lit(1)) / F.lit(1000.0)).alias("avg_engagement_s"))


def engaged_sessions_daily(base: DataFrame, min_engagement_ms: int = 10_000, min_page_views: int = 2) -> DataFrame:
    """Per start day: sessions, engaged sessions, engagement rate and average engagement seconds."""
    return _engagement_totals(session_engagement(base, min_engagement_ms, min_page_views), "session_date")


def session_engagement_by_channel(base: DataFrame, sessions: DataFrame, rules: DataFrame) -> DataFrame:
    """Per start day and acquisition channel of the session mart: the engagement totals.

    Both sides hold one row per session, so the join on the session key is one-to-one; sessions
    of the mart without engagement measures count as not engaged with no engagement time.
    """
    labelled = label_channels(sessions, rules).select("session_id", "session_date", "acquisition_channel")
    measures = session_engagement(base).select("session_id", "engagement_ms", "engaged")
    joined = (labelled.join(measures, on="session_id", how="left")
              .withColumn("engaged", F.coalesce("engaged", F.lit(False)))
              .withColumn("engagement_ms", F.coalesce("engagement_ms", F.lit(0))))
    return _engagement_totals(joined, "session_date", "acquisition_channel")


def client_retention_weekly(sessions: DataFrame) -> DataFrame:
    """Weekly retention cohorts: clients by the week of their first session, active in later weeks.

    Weeks start on Monday. Per cohort week and week offset (0 = the cohort's own week): clients
    with a session in that week, the cohort's size, and their ratio.
    """
    weekly = sessions.select("client_id", F.date_trunc("week", "session_date").cast("date").alias("week")).distinct()
    first = weekly.groupBy("client_id").agg(F.min("week").alias("cohort_week"))
    active = weekly.join(first, on="client_id").groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")).agg(
        F.count(F.lit(1)).alias("clients"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_clients"))
    return active.join(sizes, on="cohort_week").select(
        "cohort_week", "week_offset", "clients", "cohort_clients",
        (F.col("clients") / F.col("cohort_clients")).alias("retention"))


# --- events -----------------------------------------------------------------------------------

def page_transitions(mart: DataFrame) -> DataFrame:
    """Moves from one page path to the next page view of the same session, in time order.

    Consecutive views are paired without a per-session window (see
    :func:`tidemark.operators.sequence.consecutive_pairs`), so a huge session is spread over many
    tasks.
    """
    views = (mart.where((F.col("event_name") == "page_view") & F.col("session_id").isNotNull())
             .select("session_id", "event_timestamp", "event_id", "page_path").distinct())
    pairs = consecutive_pairs(views, ["session_id"], ["event_timestamp", "event_id"], ["page_path"])
    return pairs.groupBy(F.col("prev_page_path").alias("from_path"), F.col("page_path").alias("to_path")).agg(
        F.count(F.lit(1)).alias("transitions"), _distinct_count("session_id").alias("sessions"))


def top_clients_daily(base: DataFrame, k: int = 10) -> DataFrame:
    counts = base.where(F.col("client_id").isNotNull()).groupBy("event_date", "client_id").agg(
        F.count(F.lit(1)).alias("rows"))
    ranked = top_k(counts, ["event_date"], [F.col("rows").desc(), F.col("client_id").asc()], k)
    return ranked.select("event_date", F.col("rank").cast("int"), "client_id", "rows")


def engagement_time_by_page(base: DataFrame) -> DataFrame:
    eng = F.expr("array_min(transform(filter(event_params, p -> p.key = 'engagement_time_msec' "
                 "AND p.value.int_value IS NOT NULL), p -> p.value.int_value))")
    per_event = (base.select("event_id", eng.alias("_eng"), bag_lookup("event_params", "page_location").alias("_loc"))
                 .groupBy("event_id").agg(F.min("_eng").alias("_eng"), F.min("_loc").alias("_loc"))
                 .where(F.col("_eng").isNotNull()))
    return per_event.groupBy(page_path("_loc").alias("page_path")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("_eng").cast("long").alias("total_engagement_ms")).select(
        "page_path", "events", "total_engagement_ms",
        (F.col("total_engagement_ms") / F.col("events")).alias("avg_engagement_ms"))


def item_funnel(base: DataFrame) -> DataFrame:
    entries = (base.select("event_id", "event_name", F.posexplode("items").alias("pos", "item"))
               .select("event_id", "event_name", "pos", F.col("item.item_id").alias("item_id"),
                       F.col("item.quantity").alias("quantity"))
               .distinct().where(F.col("item_id").isNotNull()))

    def events_named(name: str):
        return F.count_distinct(F.when(F.col("event_name") == name, F.col("event_id")))

    return entries.groupBy("item_id").agg(
        events_named("view_item").alias("viewed"), events_named("add_to_cart").alias("carted"),
        events_named("purchase").alias("purchased"),
        F.coalesce(F.sum(F.when(F.col("event_name") == "purchase", F.col("quantity"))), F.lit(0))
        .cast("long").alias("purchased_quantity"))


def user_properties_long(base: DataFrame) -> DataFrame:
    return base.select("event_id", "event_date", "client_id", "user_id",
                       F.explode_outer("user_properties").alias("p")).select(
        "event_id", "event_date", "client_id", "user_id", F.col("p.key").alias("property_key"),
        param_value(F.col("p.value")).alias("property_value"))


def purchase_items(base: DataFrame) -> DataFrame:
    return (base.where(F.col("event_name") == "purchase")
            .select("event_id", "event_date", F.col("ecommerce.transaction_id").alias("transaction_id"),
                    F.posexplode("items").alias("item_index", "item"))
            .select("event_id", "event_date", "transaction_id", F.col("item_index").cast("int"),
                    F.col("item.item_id").alias("item_id"), F.col("item.quantity").alias("quantity")))


def search_terms(base: DataFrame) -> DataFrame:
    raw_term = F.expr("get(filter(event_params, p -> p.key = 'search_term' "
                      "AND p.value.string_value IS NOT NULL), 0).value.string_value")
    searches = (base.where(F.col("event_name") == "view_search_results")
                .select("event_id", "client_id", raw_term.alias("_raw")).where(F.col("_raw").isNotNull()))
    terms = searches.withColumn("term", normalise_term("_raw")).where(F.col("term") != "")
    return terms.groupBy("term").agg(F.count_distinct("event_id").alias("searches"),
                                     _distinct_count("client_id").alias("clients"))


def consent_daily(base: DataFrame) -> DataFrame:
    return base.groupBy("event_date", F.col("privacy_info.analytics_storage").alias("analytics_storage")).agg(
        F.count(F.lit(1)).alias("events"), _distinct_count("client_id").alias("clients"),
        F.count_if(F.col("client_id").isNull()).alias("anonymous_rows"))


def promote_custom_params(base: DataFrame,
                          keys=("engagement_time_msec", "page_title", "search_term", "percent_scrolled")) -> DataFrame:
    return base.select("event_id", "event_date", *[bag_lookup("event_params", k).alias(k) for k in keys])


def logged_in_flag(base: DataFrame) -> DataFrame:
    return base.select("event_id", "event_date", "user_id", is_logged_in("user_id").alias("is_logged_in"))


def identity_components(base: DataFrame) -> DataFrame:
    logged = base.where(F.col("client_id").isNotNull() & is_logged_in("user_id")).select("client_id", "user_id")
    labels = bipartite_components(logged, "client_id", "user_id")
    clients = base.where(F.col("client_id").isNotNull()).select("client_id").distinct()
    comp = (clients.join(labels, on="client_id", how="left")
            .select("client_id", F.coalesce("label", "client_id").alias("component")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_clients"))
    users = (logged.distinct().join(comp, on="client_id").groupBy("component")
             .agg(F.count_distinct("user_id").alias("component_users")))
    return (comp.join(sizes, on="component").join(users, on="component", how="left")
            .select("client_id", "component", "component_clients",
                    F.coalesce("component_users", F.lit(0)).cast("long").alias("component_users")))


def stitched_sessions(sessions: DataFrame, base: DataFrame) -> DataFrame:
    """Session mart rows with the person each session's client belongs to.

    The person is the client's identity component (clients linked through shared login ids),
    so one person's sessions from several browsers share it. ``person_clients`` is the size of
    that component. Components have one row per client, so the join is one-to-one per session.
    """
    people = identity_components(base).select("client_id", F.col("component").alias("person_id"),
                                              F.col("component_clients").alias("person_clients"))
    return sessions.join(people, on="client_id", how="left").select(
        "session_id", "client_id", "person_id", "person_clients", "session_date", "session_initiated",
        "landing_page", "exit_page", "traffic_source", "traffic_medium", "traffic_campaign")


def param_value_conflicts(params: DataFrame,
                          keys=("ga_session_id", "page_location", "page_referrer", "click_element_url")) -> DataFrame:
    return (params.where(F.col("param_key").isin(*keys) & F.col("param_value").isNotNull())
            .groupBy("event_id", "param_key")
            .agg(F.count_distinct("param_value").alias("n_values"), F.min("param_value").alias("chosen"))
            .where(F.col("n_values") >= 2))


def sessionless_events(wide: DataFrame) -> DataFrame:
    return wide.where(F.col("session_id").isNull()).groupBy("event_date", "event_name").agg(
        F.count(F.lit(1)).alias("events"), _distinct_count("client_id").alias("clients"))


def approx_daily_clients(base: DataFrame, rsd: float = 0.01) -> DataFrame:
    return base.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("client_id", rsd).cast("double").alias("clients"))


def approx_page_clients(mart: DataFrame, rsd: float = 0.01) -> DataFrame:
    views = mart.where(F.col("event_name") == "page_view").select("page_path", "event_id", "client_id").distinct()
    return views.groupBy("page_path").agg(
        F.count("event_id").alias("views"),
        F.approx_count_distinct("client_id", rsd).cast("double").alias("clients"))


def page_path_daily_views(mart: DataFrame) -> DataFrame:
    return mart.where(F.col("event_name") == "page_view").groupBy("event_date", "page_path").agg(
        F.count_distinct("event_id").alias("views"), _distinct_count("session_id").alias("sessions"))


def outbound_click_hosts(mart: DataFrame) -> DataFrame:
    return mart.where(F.col("link_click_target").isNotNull()).groupBy(
        "event_date", url_host("link_click_target").alias("target_host")).agg(
        F.count_distinct("event_id").alias("clicks"))


# --- the same reports written as DuckDB SQL over the raw export, to cross-check them --------------

TOP_CLIENTS_DAILY_SQL = f"""
WITH counts AS (
  SELECT {EVENT_DATE_SQL_DUCKDB} AS event_date, user_pseudo_id AS client_id, count(*) AS rows
  FROM export_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2)
SELECT event_date, rank, client_id, rows FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY event_date ORDER BY rows DESC, client_id) AS INTEGER) AS rank
  FROM counts)
WHERE rank <= 10
"""

CONSENT_DAILY_SQL = f"""
SELECT {EVENT_DATE_SQL_DUCKDB} AS event_date, privacy_info.analytics_storage AS analytics_storage,
       count(*) AS events, count(DISTINCT user_pseudo_id) AS clients,
       count(*) FILTER (WHERE user_pseudo_id IS NULL) AS anonymous_rows
FROM export_events GROUP BY 1, 2
"""

LOGGED_IN_FLAG_SQL = f"""
SELECT {EVENT_KEY_SQL_DUCKDB} AS event_id, {EVENT_DATE_SQL_DUCKDB} AS event_date, user_id,
       coalesce(user_id <> '0', false) AS is_logged_in
FROM export_events
"""

PURCHASE_ITEMS_SQL = f"""
WITH b AS (
  SELECT {EVENT_KEY_SQL_DUCKDB} AS event_id, {EVENT_DATE_SQL_DUCKDB} AS event_date,
         ecommerce.transaction_id AS transaction_id, items
  FROM export_events WHERE event_name = 'purchase'),
e AS (
  SELECT event_id, event_date, transaction_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_index,
         unnest(items) AS item
  FROM b)
SELECT event_id, event_date, transaction_id, item_index, item.item_id AS item_id, item.quantity AS quantity FROM e
"""

ECOMMERCE_TRANSACTIONS_SQL = f"""
WITH b AS (
  SELECT {EVENT_KEY_SQL_DUCKDB} AS event_id, make_timestamp(event_timestamp) AS event_timestamp,
         user_pseudo_id AS client_id, ecommerce.transaction_id AS transaction_id,
         ecommerce.purchase_revenue AS revenue
  FROM export_events WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY event_timestamp, event_id) AS rn FROM b),
n AS (SELECT transaction_id, count(DISTINCT event_id) AS purchase_events FROM b GROUP BY 1)
SELECT r.transaction_id, r.event_id AS first_event_id, r.event_timestamp AS first_time, r.client_id, r.revenue,
       n.purchase_events
FROM ranked r JOIN n USING (transaction_id) WHERE r.rn = 1
"""

ITEM_FUNNEL_SQL = f"""
WITH b AS (SELECT {EVENT_KEY_SQL_DUCKDB} AS event_id, event_name, items FROM export_events),
e0 AS (SELECT event_id, event_name, generate_subscripts(items, 1) AS pos, unnest(items) AS item FROM b),
e AS (SELECT DISTINCT event_id, event_name, pos, item.item_id AS item_id, item.quantity AS quantity
      FROM e0 WHERE item.item_id IS NOT NULL)
SELECT item_id,
       count(DISTINCT CASE WHEN event_name = 'view_item' THEN event_id END) AS viewed,
       count(DISTINCT CASE WHEN event_name = 'add_to_cart' THEN event_id END) AS carted,
       count(DISTINCT CASE WHEN event_name = 'purchase' THEN event_id END) AS purchased,
       CAST(coalesce(sum(CASE WHEN event_name = 'purchase' THEN quantity END), 0) AS BIGINT) AS purchased_quantity
FROM e GROUP BY item_id
"""

USER_PROPERTIES_LONG_SQL = f"""
WITH b AS (
  SELECT {EVENT_KEY_SQL_DUCKDB} AS event_id, {EVENT_DATE_SQL_DUCKDB} AS event_date, user_pseudo_id AS client_id,
         user_id, user_properties
  FROM export_events),
e AS (SELECT event_id, event_date, client_id, user_id, unnest(user_properties) AS p FROM b)
SELECT event_id, event_date, client_id, user_id, p.key AS property_key,
       coalesce(p.value.string_value, CAST(p.value.int_value AS VARCHAR), CAST(p.value.float_value AS VARCHAR),
                CAST(p.value.double_value AS VARCHAR)) AS property_value
FROM e
UNION ALL
SELECT event_id, event_date, client_id, user_id, NULL, NULL FROM b
WHERE user_properties IS NULL OR len(user_properties) = 0
"""

ENGAGED_SESSIONS_DAILY_SQL = f"""
WITH b AS (
  SELECT {EVENT_KEY_SQL_DUCKDB} AS event_id, {EVENT_DATE_SQL_DUCKDB} AS event_date, event_timestamp, event_name,
         list_min(list_transform(list_filter(event_params, lambda p: p.key = 'ga_session_id'),
           lambda p: coalesce(p.value.string_value, CAST(p.value.int_value AS VARCHAR),
                              CAST(p.value.float_value AS VARCHAR), CAST(p.value.double_value AS VARCHAR))))
           || '-' || user_pseudo_id AS session_id,
         coalesce(len(list_filter(event_params, lambda p: p.key = 'session_engaged'
           AND coalesce(p.value.string_value, CAST(p.value.int_value AS VARCHAR)) = '1')) > 0, false) AS engaged,
         coalesce(list_sum(list_transform(list_filter(event_params, lambda p: p.key = 'engagement_time_msec'
           AND p.value.int_value IS NOT NULL), lambda p: p.value.int_value)), 0) AS ms
  FROM export_events),
e AS (
  SELECT session_id, event_id, arg_min_null(event_date, (event_timestamp, event_date)) AS event_date,
         min(event_timestamp) AS ts,
         arg_min_null(event_name, event_timestamp) AS event_name, bool_or(engaged) AS engaged, max(ms) AS ms
  FROM b WHERE session_id IS NOT NULL GROUP BY 1, 2),
s AS (
  SELECT session_id, arg_min_null(event_date, (ts, event_id)) AS session_date, bool_or(engaged) AS flag, sum(ms) AS ms,
         count(*) FILTER (WHERE event_name = 'page_view') AS views
  FROM e GROUP BY 1)
SELECT session_date, count(*) AS sessions,
       count(*) FILTER (WHERE flag OR ms >= 10000 OR views >= 2) AS engaged_sessions,
       count(*) FILTER (WHERE flag OR ms >= 10000 OR views >= 2) / count(*) AS engagement_rate,
       sum(ms) / count(*) / 1000.0 AS avg_engagement_s
FROM s GROUP BY 1
"""

DEVICE_GEO_SESSIONS_SQL = f"""
WITH {M.SESSIONS_CTE_DUCKDB}
SELECT device_type, country, count(*) AS sessions, count(DISTINCT client_id) AS clients FROM s GROUP BY 1, 2
"""

EXIT_PAGE_REPORT_SQL = f"""
WITH {M.SESSIONS_CTE_DUCKDB}
SELECT CASE WHEN regexp_matches(exit_page, '{PAGE_PATH_PATTERN}')
            THEN regexp_extract(exit_page, '{PAGE_PATH_PATTERN}', 1) END AS exit_path,
       count(*) AS sessions, count(DISTINCT client_id) AS clients
FROM s GROUP BY 1
"""

_PATH_DUCKDB = ("CASE WHEN regexp_matches({c}, '" + PAGE_PATH_PATTERN + "') "
                "THEN regexp_extract({c}, '" + PAGE_PATH_PATTERN + "', 1) END")

PAGE_TRANSITIONS_SQL = f"""
WITH {M.MART_CTE_DUCKDB},
v AS (SELECT DISTINCT session_id, event_timestamp, event_id, page_path FROM m
      WHERE event_name = 'page_view' AND session_id IS NOT NULL),
p AS (SELECT session_id, lag(page_path) OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id) AS from_path,
             page_path AS to_path,
             row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id) AS n
      FROM v)
SELECT from_path, to_path, count(*) AS transitions, count(DISTINCT session_id) AS sessions FROM p WHERE n > 1
GROUP BY 1, 2
"""

PAGE_PATH_DAILY_VIEWS_SQL = f"""
WITH {M.MART_CTE_DUCKDB}
SELECT event_date, page_path, count(DISTINCT event_id) AS views, count(DISTINCT session_id) AS sessions
FROM m WHERE event_name = 'page_view' GROUP BY 1, 2
"""

OUTBOUND_CLICK_HOSTS_SQL = f"""
WITH {M.MART_CTE_DUCKDB}
SELECT event_date,
       CASE WHEN regexp_matches(link_click_target, '://([^/?#:]*)')
            THEN lower(regexp_extract(link_click_target, '://([^/?#:]*)', 1)) END AS target_host,
       count(DISTINCT event_id) AS clicks
FROM m WHERE link_click_target IS NOT NULL GROUP BY 1, 2
"""

CLIENT_ACQUISITION_SQL = f"""
WITH {M.SESSIONS_CTE_DUCKDB},
r AS (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY session_initiated, session_id) AS rn,
             count(*) OVER (PARTITION BY client_id) AS n FROM s)
SELECT client_id, n AS sessions, session_id AS first_session_id, session_date AS first_session_date,
       traffic_source, traffic_medium, traffic_campaign
FROM r WHERE rn = 1
"""

LANDING_PAGE_REPORT_SQL = f"""
WITH {M.SESSIONS_CTE_DUCKDB},
e AS (SELECT session_id, count(DISTINCT event_id) AS events FROM w WHERE session_id IS NOT NULL GROUP BY 1)
SELECT {_PATH_DUCKDB.format(c="landing_page")} AS landing_path, count(*) AS sessions,
       count(DISTINCT client_id) AS clients, count(*) FILTER (WHERE events = 1) AS single_event_sessions
FROM s JOIN e USING (session_id) GROUP BY 1
"""

SESSION_EVENT_FUNNEL_SQL = f"""
WITH {M.SESSIONS_CTE_DUCKDB},
f AS (SELECT session_id, bool_or(event_name = 'view_item') AS v, bool_or(event_name = 'add_to_cart') AS c,
             bool_or(event_name = 'begin_checkout') AS b, bool_or(event_name = 'purchase') AS p
      FROM w WHERE session_id IS NOT NULL GROUP BY 1)
SELECT session_date, count(*) AS sessions, count(*) FILTER (WHERE v) AS with_view_item,
       count(*) FILTER (WHERE c) AS with_add_to_cart, count(*) FILTER (WHERE b) AS with_begin_checkout,
       count(*) FILTER (WHERE p) AS with_purchase
FROM s JOIN f USING (session_id) GROUP BY 1
"""

MIDNIGHT_SESSIONS_SQL = f"""
WITH {M.SESSIONS_CTE_DUCKDB},
d AS (SELECT session_id, min(event_date) AS first_date, max(event_date) AS last_date,
             count(DISTINCT event_date) AS n_dates
      FROM w WHERE session_id IS NOT NULL GROUP BY 1)
SELECT session_id, client_id, first_date, last_date, n_dates FROM s JOIN d USING (session_id) WHERE n_dates > 1
"""

SESSION_SHARING_SOURCE_SQL = f"""
WITH {M.SESSIONS_CTE_DUCKDB}
SELECT session_id, landing_page,
       CASE WHEN regexp_matches(landing_page, '[?&]share=([^&#]*)')
            THEN regexp_extract(landing_page, '[?&]share=([^&#]*)', 1) END AS sharing_source
FROM s
"""

ENGAGEMENT_TIME_BY_PAGE_SQL = f"""
WITH b AS (
  SELECT {EVENT_KEY_SQL_DUCKDB} AS event_id,
         list_min(list_transform(list_filter(event_params, lambda p: p.key = 'engagement_time_msec'
                  AND p.value.int_value IS NOT NULL), lambda p: p.value.int_value)) AS eng,
         list_min(list_transform(list_filter(event_params, lambda p: p.key = 'page_location'),
                  lambda p: coalesce(p.value.string_value, CAST(p.value.int_value AS VARCHAR),
                                     CAST(p.value.float_value AS VARCHAR), CAST(p.value.double_value AS VARCHAR))))
           AS loc
  FROM export_events),
e AS (SELECT event_id, min(eng) AS eng, min(loc) AS loc FROM b GROUP BY 1 HAVING min(eng) IS NOT NULL)
SELECT {_PATH_DUCKDB.format(c="loc")} AS page_path, count(*) AS events, CAST(sum(eng) AS BIGINT) AS total_engagement_ms,
       sum(eng) / count(*) AS avg_engagement_ms
FROM e GROUP BY 1
"""

PROMOTE_CUSTOM_PARAMS_SQL = f"""
SELECT {EVENT_KEY_SQL_DUCKDB} AS event_id, {EVENT_DATE_SQL_DUCKDB} AS event_date,
       {M._bag_min_duckdb('engagement_time_msec')} AS engagement_time_msec,
       {M._bag_min_duckdb('page_title')} AS page_title,
       {M._bag_min_duckdb('search_term')} AS search_term,
       {M._bag_min_duckdb('percent_scrolled')} AS percent_scrolled
FROM export_events
"""

FIRST_TOUCH_REVENUE_SQL = f"""
WITH {M.SESSIONS_CTE_DUCKDB},
t0 AS (
  SELECT {EVENT_KEY_SQL_DUCKDB} AS event_id, event_timestamp AS ts, ecommerce.transaction_id AS transaction_id,
         ecommerce.purchase_revenue AS revenue
  FROM export_events WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL),
t AS (SELECT transaction_id, arg_min_null(event_id, (ts, event_id)) AS first_event_id,
             arg_min_null(revenue, (ts, event_id)) AS revenue
      FROM t0 GROUP BY 1),
es AS (SELECT event_id, min(session_id) AS session_id FROM w WHERE session_id IS NOT NULL GROUP BY 1),
owned AS (SELECT es.session_id, sum(t.revenue) AS revenue FROM t JOIN es ON t.first_event_id = es.event_id GROUP BY 1)
SELECT traffic_source, traffic_medium, traffic_campaign, count(*) AS sessions,
       count(owned.session_id) AS purchase_sessions, coalesce(sum(owned.revenue), 0.0) AS revenue
FROM s LEFT JOIN owned USING (session_id) GROUP BY 1, 2, 3
"""

PIVOT_VALUE_CONFLICTS_SQL = f"""
WITH {M.PARAMS_CTE_DUCKDB},
v AS (SELECT event_id, p.key AS param_key,
             coalesce(p.value.string_value, CAST(p.value.int_value AS VARCHAR), CAST(p.value.float_value AS VARCHAR),
                      CAST(p.value.double_value AS VARCHAR)) AS param_value
      FROM params WHERE p.key IN ('ga_session_id', 'page_location', 'page_referrer', 'click_element_url'))
SELECT event_id, param_key, count(DISTINCT param_value) AS n_values, min(param_value) AS chosen
FROM v WHERE param_value IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT param_value) >= 2
"""

# White space as Python's str.split() sees it, for the normalised search term.
_WHITESPACE_CLASS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

SEARCH_TERMS_SQL = f"""
WITH b AS (
  SELECT {EVENT_KEY_SQL_DUCKDB} AS event_id, user_pseudo_id AS client_id,
         list_filter(event_params, lambda p: p.key = 'search_term' AND p.value.string_value IS NOT NULL)[1]
           .value.string_value AS raw
  FROM export_events WHERE event_name = 'view_search_results'),
t AS (SELECT event_id, client_id,
             lower(trim(regexp_replace(nfc_normalize(raw), '{_WHITESPACE_CLASS}', ' ', 'g'))) AS term
      FROM b WHERE raw IS NOT NULL)
SELECT term, count(DISTINCT event_id) AS searches, count(DISTINCT client_id) AS clients FROM t
WHERE term <> '' GROUP BY 1
"""

CLIENT_RETENTION_WEEKLY_SQL = f"""
WITH {M.SESSIONS_CTE_DUCKDB},
wk AS (SELECT DISTINCT client_id, CAST(date_trunc('week', session_date) AS DATE) AS week FROM s),
f AS (SELECT client_id, min(week) AS cohort_week FROM wk GROUP BY 1),
a AS (SELECT cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS week_offset,
             count(*) AS clients
      FROM wk JOIN f USING (client_id) GROUP BY 1, 2),
z AS (SELECT cohort_week, count(*) AS cohort_clients FROM f GROUP BY 1)
SELECT cohort_week, week_offset, clients, cohort_clients, clients / cohort_clients AS retention
FROM a JOIN z USING (cohort_week)
"""

ECOMMERCE_DAILY_REVENUE_SQL = f"""
WITH b AS (
  SELECT {EVENT_KEY_SQL_DUCKDB} AS event_id, {EVENT_DATE_SQL_DUCKDB} AS event_date, event_timestamp,
         user_pseudo_id AS client_id, event_value_in_usd AS usd, ecommerce.transaction_id AS transaction_id
  FROM export_events WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL),
t AS (
  SELECT transaction_id, arg_min_null(event_date, (event_timestamp, event_id, event_date)) AS event_date,
         arg_min_null(client_id, (event_timestamp, event_id, event_date)) AS client_id,
         arg_min_null(usd, (event_timestamp, event_id, event_date)) AS usd
  FROM b GROUP BY 1)
SELECT event_date, count(*) AS transactions, coalesce(sum(usd), 0.0) AS revenue_usd,
       count(DISTINCT client_id) AS purchasing_clients, avg(usd) AS avg_order_value_usd
FROM t GROUP BY 1
"""
