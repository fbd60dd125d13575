"""Activity of clients, people and users against plain counts, over invented events."""

import datetime as dt
import random

from export_rows import DAY_US, MAR10_LOCAL_US, p, raw_df, row
from tidemark.plans import models as M
from tidemark.plans import people as PE
from tidemark.sinks import publish as P


def _event(day, client, user=None, name="page_view", second=0, **extra):
    return row(MAR10_LOCAL_US + (day - 10) * DAY_US + second * 1_000_000, name, client, [p("ga_session_id", i=day)],
               suffix=(dt.date(2024, 3, 1) + dt.timedelta(day - 1)).strftime("%Y%m%d"), user_id=user, **extra)


def test_rolling_clients_equal_counts_over_days(spark):
    draw = random.Random(3)
    visits = [(draw.choice([1, 2, 5, 20, 45, draw.randrange(1, 60)]), draw.choice(["a", "b", "c", None])) for _ in range(40)] + [(75, None)]
    got = PE.rolling_active_clients(M.base_events(raw_df(spark, [_event(*v) for v in visits + visits[:5]])))
    days = range(min(d for d, _ in visits), 76)
    count = lambda day, n: len({c for d, c in visits if c and day - n < d <= day})
    want = [(dt.date(2024, 3, 1) + dt.timedelta(d - 1), count(d, 1), count(d, 7), count(d, 28),
             count(d, 1) / count(d, 28) if count(d, 28) else None) for d in days]
    assert sorted(tuple(r) for r in got.collect()) == want


def test_people_are_linked_by_logins_of_any_day(spark):
    rows = [_event(1, "a"), _event(1, "b"), _event(1, "c"), _event(1, None, "u"), _event(2, "a", "u"), _event(3, "b", "u"), _event(3, "c", "0"), _event(4, None)]
    got = PE.person_daily_activity(M.base_events(raw_df(spark, rows + rows)))
    assert sorted((r[0].day, *r[1:]) for r in got.collect()) == [(1, 3, 2, 1.5), (2, 1, 1, 1.0), (3, 2, 2, 1.0)]


def test_user_mart_takes_the_latest_traits_and_first_sends(spark, scratch):
    tier = lambda *v: {"user_properties": [p("customer_tier", s=x) for x in v]}
    buy = lambda t, r: {"ecommerce": {"transaction_id": t, "purchase_revenue": r}}
    rows = [_event(1, "a", "u", **tier("gold")), _event(2, "b", "u", **tier("silver", "basic")), _event(3, "b", "u", **tier(None)),
            _event(4, "b", "u", "purchase", **buy("t1", 5.0)), _event(5, "b", "v", "purchase", **buy("t1", 5.0)),
            _event(6, "b", "v", "purchase", **buy("t2", None)), _event(7, "b", "0"), _event(8, "b")]
    users = PE.users_mart(M.base_events(raw_df(spark, rows + rows)))
    got = P.publish_users(spark, users, scratch, env="people_test")
    fields = ["clients", "sessions", "transactions", "revenue", "customer_tier", "newsletter_opt_in"]
    assert {r.user_id: tuple(r[f] for f in fields) for r in got.collect()} == {"u": (2, 4, 1, 5.0, "basic", None), "v": (1, 2, 1, 0.0, None, None)}
    assert all(f.metadata.get("comment") for f in got.schema.fields)
