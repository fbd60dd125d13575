"""Visits, scroll depth and campaign revenue against plain versions, over invented events."""

import datetime as dt
import random

from export_rows import MAR10_LOCAL_US, p, raw_df, row
from tidemark.operators.asof import latest_before
from tidemark.plans import models as M
from tidemark.plans import visits as V

MINUTE = 60_000_000
EPOCH = dt.datetime(1970, 1, 1)


def _at(minutes):
    return EPOCH + dt.timedelta(microseconds=MAR10_LOCAL_US + int(minutes * MINUTE))


def _us(time):
    return (time - EPOCH) // dt.timedelta(microseconds=1)


def test_visits_end_after_thirty_idle_minutes(spark):
    session = lambda s: [p("ga_session_id", i=s)] if s else []
    event = lambda m, name="page_view", client="1.1", s=None: row(MAR10_LOCAL_US + int(m * MINUTE), name, client, session(s))
    rows = [event(0, s=5), event(0, s=5), event(29), event(59, "scroll"), event(89.5, s=6), event(200, s=6), event(200, "click", s=7), event(1, client=None)]
    got = {tuple(r) for r in V.gap_sessions(M.base_events(raw_df(spark, rows))).collect()}
    assert got == {("1.1", _at(0), _at(59), 3, 2, 1, 2), ("1.1", _at(89.5), _at(89.5), 1, 1, 1, 0), ("1.1", _at(200), _at(200), 2, 1, 2, 0)}


def test_visits_equal_a_walk_over_sorted_events(spark):
    draw = random.Random(5)
    rows = [row(MAR10_LOCAL_US + draw.randrange(3000) * MINUTE, draw.choice(["page_view", "scroll"]), f"c.{draw.randrange(6)}",
                [p("ga_session_id", i=draw.randrange(4))] if draw.random() < 0.7 else []) for _ in range(400)]
    base = M.base_events(raw_df(spark, rows))
    events = sorted({(r.client_id, r.event_timestamp, r.event_id, r.event_name, r.session_id) for r in M.events_wide(base).collect()}, key=lambda e: e[:3])
    want, last = [], None
    for client, time, _, name, session in events:
        if last is None or last[0] != client or time - last[1] > dt.timedelta(minutes=30):
            want.append([client, time, time, 0, 0, set(), 0])
        visit, last = want[-1], (client, time)
        visit[2], visit[3], visit[4] = time, visit[3] + 1, visit[4] + (name == "page_view")
        visit[5] |= {session} - {None}
        visit[6] += session is None
    assert {tuple(r) for r in V.gap_sessions(base).collect()} == {(*v[:5], len(v[5]), v[6]) for v in want}


def test_latest_state_before_each_event(spark):
    draw = random.Random(1)
    time = lambda: _at(draw.randrange(4000))
    states = [(draw.choice(["a", "b", None]), time(), i) for i in range(150)]
    events = [(draw.choice(["a", "b", None, "z"]), time(), i) for i in range(200)]
    got = latest_before(spark.createDataFrame(events, "g string, at timestamp, n int"), spark.createDataFrame(states, "g string, at timestamp, key int"),
                        ["g"], "at", ["key"], slot_seconds=3600).collect()
    want = {(g, at, n): max(((s, k) for h, s, k in states if h == g and s <= at), default=None) for g, at, n in events}
    assert {(r.g, r.at, r.n): tuple(r.state) if r.state else None for r in got} == want and len(got) == len(events)


def test_scrolls_count_for_the_latest_view_of_their_page(spark):
    page = lambda path: p("page_location", s=f"https://shop.example{path}")
    view = lambda m, path, client="1.1": row(MAR10_LOCAL_US + m * MINUTE, "page_view", client, [page(path)])
    scroll = lambda m, path, depth, client="1.1": row(MAR10_LOCAL_US + m * MINUTE, "scroll", client, [page(path), p("percent_scrolled", i=depth)])
    rows = [view(0, "/a"), view(0, "/a"), scroll(1, "/a", 50), scroll(2, "/a", 90), view(3, "/a"), scroll(3, "/a", 25), view(1500, "/a"),
            scroll(0, "/b", 90), view(1, "/b"), scroll(4000, "/b", 80), scroll(5, "/b", 90, "2.2"), scroll(5, "/b", 90, None), view(6, "/b", None),
            row(MAR10_LOCAL_US, "page_view", "1.1", [])]
    got = {r.page_path: tuple(r)[1:] for r in V.scroll_depth_by_page(M.base_events(raw_df(spark, rows))).collect()}
    assert got == {"/a": (3, 2 / 3, 1 / 3, 1 / 3, 1 / 3), "/b": (2, 0.5, 0.5, 0.5, 0.0), None: (1, 0.0, 0.0, 0.0, 0.0)}


def test_revenue_is_shared_by_visits_of_thirty_days(spark):
    day = 1440
    visits = [("1.1", _at(0), "spring"), ("1.1", _at(day), "spring"), ("1.1", _at(2 * day), "Spring"), ("1.1", _at(40 * day), None), ("2.2", _at(0), "x")]
    buys = [("t1", "1.1", _at(2 * day), 90.0), ("t2", "1.1", _at(31 * day), 10.0), ("t3", "1.1", _at(33 * day), 7.0), ("t4", None, _at(1), 5.0),
            ("t5", "2.2", _at(30 * day), None), ("t6", "2.2", _at(30 * day + 1), 2.0), ("t7", "2.2", _at(-1), 1.0)]
    got = V.campaign_revenue_attribution(
        spark.createDataFrame(buys, "transaction_id string, client_id string, first_time timestamp, revenue double"),
        spark.createDataFrame(visits, "client_id string, session_initiated timestamp, traffic_referrer string"))
    assert {tuple(r) for r in got.collect()} == {("spring", 2, 65.0), ("Spring", 2, 35.0), ("x", 1, 0.0), (None, 4, 15.0)}
