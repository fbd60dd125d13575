"""Activity of clients, of people, and of logged-in users.

A client is a browser or device. People are clients that shared logins link, and users are logins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.flags import is_logged_in
from tidemark.functions.keys import EVENT_DATE_SQL_DUCKDB, bag_lookup
from tidemark.operators.touch import first_last
from tidemark.plans import models as M
from tidemark.plans.reports import ECOMMERCE_TRANSACTIONS_SQL, ecommerce_transactions, identity_components


def _active_days(base: DataFrame) -> DataFrame:
    """One row per client and day with an event of that client."""
    return base.select("client_id", "event_date").where("client_id is not null and event_date is not null").distinct()


def rolling_active_clients(base: DataFrame, spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Per calendar day, the clients active in the ``spans`` days that end with it, and the share of the
    longest span's clients that came on the day itself (``stickiness``).

    A client that comes on a day counts from then on until the span has passed or it comes again. So each
    visit day is one arrival and one departure per span, and a running sum over the days, of which there is
    one row each, gives exact counts without copying a visit to all days it counts for.
    """
    again = F.lead("event_date").over(Window.partitionBy("client_id").orderBy("event_date"))
    visits = _active_days(base).withColumn("again", again)

    def change(day, amounts):
        return F.struct(day.alias("event_date"), *[F.lit(a).alias(f"in_{n}") for n, a in zip(spans, amounts)])

    moves = [change(F.col("event_date"), [1] * len(spans))]
    moves += [change(F.least(F.date_add("event_date", n), "again"), [-(m == n) for m in spans]) for n in spans]
    changes = visits.select(F.inline(F.array(*moves))).groupBy("event_date").agg(*[F.sum(f"in_{n}").alias(f"in_{n}") for n in spans])
    days = base.agg(F.min("event_date").alias("a"), F.max("event_date").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("event_date"))
    so_far = Window.orderBy("event_date")  # at most one row per day
    counts = days.join(changes, "event_date", "left").select(
        "event_date", *[F.coalesce(F.sum(f"in_{n}").over(so_far), F.lit(0)).alias(f"active_{n}d") for n in spans])
    longest = F.col(f"active_{max(spans)}d")
    return counts.withColumn("stickiness", F.when(longest > 0, F.col(f"active_{min(spans)}d") / longest))


def person_daily_activity(base: DataFrame) -> DataFrame:
    """Per day, active clients, the people behind them, and clients per person.

    Clients linked by a login on any day are one person on every day.
    """
    people = identity_components(base).select("client_id", "component")
    per_person = _active_days(base).join(people, "client_id").groupBy("event_date", "component").agg(F.count(F.lit(1)).alias("clients"))
    return per_person.groupBy("event_date").agg(F.sum("clients").alias("active_clients"), F.count(F.lit(1)).alias("active_people")).withColumn(
        "clients_per_person", F.col("active_clients") / F.col("active_people"))


USER_TRAITS = ("customer_tier", "newsletter_opt_in")


def _latest_trait(key: str):
    """The value last set for a property; of several set at one time the smallest."""
    value = bag_lookup("user_properties", key)
    newest_first = F.struct(F.coalesce(-F.unix_micros("event_timestamp"), F.lit(2**63 - 1)), value)
    return F.min_by(value, F.when(value.isNotNull(), newest_first)).alias(key)


def users_mart(base: DataFrame, traits: Sequence[str] = USER_TRAITS) -> DataFrame:
    """One row per login: activity, first traffic, last country and device, revenue and current properties.

    A transaction belongs to the logins on its first send. All groupings aggregate before they shuffle, so
    one login may hold any share of the events.
    """
    users = base.where(is_logged_in("user_id"))
    activity = first_last(
        M.events_wide(users), ["user_id"], M.session_order(),
        {c: c for c in ("traffic_source", "traffic_medium", "traffic_campaign")}, {c: c for c in ("country", "device_type")},
        [F.min("event_timestamp").alias("first_seen"), F.max("event_timestamp").alias("last_seen"),
         F.count_distinct("client_id").alias("clients"), F.count_distinct("session_id").alias("sessions")])
    # Event keys hash the time and then the name, so only events with such names can have a purchase's key.
    buyers = users.where(F.col("event_name").startswith("purchase")).select(F.col("event_id").alias("first_event_id"), "user_id").distinct()
    bought = ecommerce_transactions(base).join(buyers, "first_event_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("revenue").alias("revenue"))
    current = users.groupBy("user_id").agg(*[_latest_trait(t) for t in traits])
    return activity.join(bought, "user_id", "left").join(current, "user_id", "left").select(
        "user_id", "first_seen", "last_seen", "clients", "sessions", "traffic_source", "traffic_medium", "traffic_campaign",
        "country", "device_type", F.coalesce("transactions", F.lit(0).cast("long")).alias("transactions"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"), *traits)


# --- the same computations in DuckDB SQL over the raw export, to cross-check them -----------------

ROLLING_ACTIVE_CLIENTS_SQL = f"""
WITH b AS (SELECT {EVENT_DATE_SQL_DUCKDB} AS day, user_pseudo_id AS client FROM export_events),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS event_date FROM b),
v AS (SELECT DISTINCT day, client FROM b WHERE client IS NOT NULL),
n AS (
  SELECT event_date, count(DISTINCT client) FILTER (WHERE day = event_date) AS active_1d,
         count(DISTINCT client) FILTER (WHERE day > event_date - 7) AS active_7d, count(DISTINCT client) AS active_28d
  FROM days LEFT JOIN v ON day <= event_date AND day > event_date - 28 GROUP BY event_date)
SELECT *, CASE WHEN active_28d > 0 THEN active_1d / active_28d END AS stickiness FROM n
"""

_TRAIT_DUCKDB = "first(v ORDER BY t DESC, v) FILTER (WHERE k = '{0}') AS {0}"
USERS_MART_SQL = f"""
WITH {M.WIDE_CTE_DUCKDB},
o AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id, {M._REST_ASC}) AS rf,
         row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC, event_id DESC, {M._REST_DESC}) AS rl
  FROM w WHERE user_id <> '0'),
a AS (
  SELECT user_id, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
         count(DISTINCT client_id) AS clients, count(DISTINCT session_id) AS sessions,
         max(traffic_source) FILTER (WHERE rf = 1) AS traffic_source, max(traffic_medium) FILTER (WHERE rf = 1) AS traffic_medium,
         max(traffic_campaign) FILTER (WHERE rf = 1) AS traffic_campaign,
         max(country) FILTER (WHERE rl = 1) AS country, max(device_type) FILTER (WHERE rl = 1) AS device_type
  FROM o GROUP BY user_id),
tx AS ({ECOMMERCE_TRANSACTIONS_SQL}),
r AS (
  SELECT user_id, count(*) AS transactions, sum(revenue) AS revenue
  FROM tx JOIN (SELECT DISTINCT event_id, user_id FROM o) ON event_id = first_event_id GROUP BY user_id),
e AS (SELECT user_id, event_timestamp AS t, unnest(user_properties) AS p FROM export_events WHERE user_id <> '0'),
p AS (
  SELECT user_id, t, p.key AS k, coalesce(p.value.string_value, CAST(p.value.int_value AS VARCHAR),
         CAST(p.value.float_value AS VARCHAR), CAST(p.value.double_value AS VARCHAR)) AS v FROM e),
c AS (SELECT user_id, {", ".join(_TRAIT_DUCKDB.format(t) for t in USER_TRAITS)} FROM p WHERE v IS NOT NULL GROUP BY user_id)
SELECT a.*, coalesce(transactions, 0) AS transactions, coalesce(revenue, 0.0) AS revenue, {", ".join(USER_TRAITS)}
FROM a LEFT JOIN r USING (user_id) LEFT JOIN c USING (user_id)
"""
