import datetime as dt

from export_rows import DAY_US, MAR10_LOCAL_US, p, raw_df, row
from tidemark.plans import models as M
from tidemark.plans import reports as RP

T0 = MAR10_LOCAL_US + 3_600_000_000


def _sid(i):
    return p("ga_session_id", i=i)


def _rows():
    a, b, c = "1.1", "2.2", "3.3"
    return [
        # Session 1 (day 10): engaged by flag only.
        row(T0, "page_view", a, [_sid(1), p("session_engaged", s="1")]),
        # Session 2 (day 10): 4 s + 7 s of engagement (11 s), one page view; a repeated row counts once.
        row(T0 + 1, "user_engagement", b, [_sid(2), p("engagement_time_msec", i=4000)]),
        row(T0 + 1, "user_engagement", b, [_sid(2), p("engagement_time_msec", i=4000)]),
        row(T0 + 2, "user_engagement", b, [_sid(2), p("engagement_time_msec", i=7000)]),
        row(T0 + 3, "page_view", b, [_sid(2)]),
        # Session 3 (starts day 11, runs into day 12): two page views.
        row(T0 + DAY_US, "page_view", c, [_sid(3)], suffix="20240311"),
        row(T0 + 2 * DAY_US, "page_view", c, [_sid(3)], suffix="20240312"),
        # Session 4 (day 11): one page view, 9 s: not engaged; flag '0' does not count.
        row(T0 + DAY_US + 5, "page_view", a, [_sid(4), p("engagement_time_msec", i=9000),
                                              p("session_engaged", s="0")], suffix="20240311"),
        # Events without a session are left out.
        row(T0 + 9, "page_view", a, [p("session_engaged", s="1")]),
    ]


def test_engaged_sessions_daily_by_hand(spark):
    got = {r.session_date: (r.sessions, r.engaged_sessions, r.engagement_rate, r.avg_engagement_s)
           for r in RP.engaged_sessions_daily(M.base_events(raw_df(spark, _rows()))).collect()}
    assert got == {dt.date(2024, 3, 10): (2, 2, 1.0, 5.5), dt.date(2024, 3, 11): (2, 1, 0.5, 4.5)}


def test_session_funnel_counts_each_session_once_per_step(spark):
    rows = [row(T0, "view_item", "1.1", [_sid(1)]), row(T0 + 1, "view_item", "1.1", [_sid(1)]),
            row(T0 + 2, "purchase", "1.1", [_sid(1)]), row(T0 + 3, "add_to_cart", "2.2", [_sid(1)]),
            row(T0 + 4, "purchase", "2.2", [])]
    wide = M.events_wide(M.base_events(raw_df(spark, rows)))
    got = [r.asDict() for r in RP.session_event_funnel(wide).collect()]
    assert got == [{"session_date": dt.date(2024, 3, 10), "sessions": 2, "with_view_item": 1, "with_add_to_cart": 1,
                    "with_begin_checkout": 0, "with_purchase": 1}]


def test_channels_and_components_on_sample_tables(spark, data_dir):
    from test_operators import _union_find_labels
    from tidemark.functions.flags import is_logged_in
    from tidemark.operators.channels import UNMATCHED
    from tidemark.plans import jobs as J
    from tidemark.sources.export import read_table

    for sample in ("sf0.001", "odd"):
        folder = f"{data_dir}/{sample}"
        rules = sorted((r.priority, r.rule_id, r.match_field, r.match_type, r.pattern, r.channel)
                       for r in read_table(spark, folder, "channel_rules").collect())

        def norm(v):
            return None if v is None else v.strip(" \t\n\x0b\f\r").lower()

        def channel(s):
            values = {"source": norm(s.traffic_source), "medium": norm(s.traffic_medium),
                      "campaign": norm(s.traffic_campaign)}
            for _, rule_id, field, mtype, pattern, ch in rules:
                v, pat = values.get(field), norm(pattern)
                if v is None or pat is None:
                    continue
                if {"exact": v == pat, "suffix": v.endswith(pat), "contains": pat in v}.get(mtype, False):
                    return ch, rule_id
            return UNMATCHED, None

        got = J.session_acquisition_channel(spark, folder).collect()
        assert got and all((r.acquisition_channel, r.rule_id) == channel(r) for r in got)

        base = J._base(spark, folder)
        edges = [(r.client_id, r.user_id) for r in
                 base.where(base.client_id.isNotNull() & is_logged_in("user_id")).select("client_id", "user_id")
                 .distinct().collect()]
        labels = _union_find_labels(edges)
        comp = {r.client_id: r.component for r in J.identity_components(spark, folder).collect()}
        assert all(comp[c] == labels.get(c, c) for c in comp)
        assert set(comp) == {r.client_id for r in base.where(base.client_id.isNotNull()).select("client_id")
                             .distinct().collect()}


def test_daily_revenue_counts_a_resent_transaction_once(spark):
    def buy(ts, client, tx, usd, suffix="20240310"):
        return row(ts, "purchase", client, [_sid(1)], suffix=suffix, event_value_in_usd=usd,
                   ecommerce={"transaction_id": tx, "purchase_revenue": usd})

    rows = [buy(T0, "1.1", "t1", 20.0), buy(T0 + 5, "1.1", "t1", 20.0),          # sent twice
            buy(T0 + 1, "2.2", "t2", 10.0), buy(T0 + 2, "2.2", "t3", None),        # no value
            buy(T0 + DAY_US - 10, "3.3", "t4", 5.0, suffix="20240311"),           # exported a day later
            buy(T0 + DAY_US + 1, "3.3", "t4", 7.0, suffix="20240311"),            # its resend
            row(T0 + 3, "purchase", "4.4", [_sid(1)])]                            # no transaction id
    got = {r.event_date: (r.transactions, r.revenue_usd, r.purchasing_clients, r.avg_order_value_usd)
           for r in RP.ecommerce_daily_revenue(M.base_events(raw_df(spark, rows))).collect()}
    assert got == {dt.date(2024, 3, 10): (3, 30.0, 2, 15.0), dt.date(2024, 3, 11): (1, 5.0, 1, 5.0)}


def test_engagement_by_channel_adds_up_to_the_daily_totals(spark, data_dir):
    from pyspark.sql import functions as F
    from tidemark.plans import jobs as J

    for sample in ("sf0.001", "odd"):
        folder = f"{data_dir}/{sample}"
        by_channel = J.session_engagement_by_channel(spark, folder)
        sessions = {r.session_id: r for r in J.sessions_mart_view(spark, folder).collect()}
        labels = {r.session_id: r.acquisition_channel for r in J.session_acquisition_channel(spark, folder).collect()}
        measures = {r.session_id: r for r in RP.session_engagement(J._base(spark, folder)).collect()}
        want = {}
        for sid, s in sessions.items():
            m = measures.get(sid)
            key = (s.session_date, labels[sid])
            n, e, ms = want.get(key, (0, 0, 0))
            want[key] = (n + 1, e + int(bool(m and m.engaged)), ms + (m.engagement_ms if m else 0))
        got = {(r.session_date, r.acquisition_channel): (r.sessions, r.engaged_sessions,
                                                         round(r.avg_engagement_s * r.sessions * 1000))
               for r in by_channel.collect()}
        assert got == want
        assert by_channel.agg(F.sum("sessions")).first()[0] == len(sessions)


def test_revenue_by_channel_adds_up_to_daily_revenue(spark, data_dir):
    from tidemark.plans import jobs as J

    for sample in ("sf0.001", "odd"):
        folder = f"{data_dir}/{sample}"
        daily = {r.event_date: (r.transactions, round(r.revenue_usd, 6))
                 for r in J.ecommerce_daily_revenue(spark, folder).collect()}
        summed = {}
        for r in J.revenue_by_channel(spark, folder).collect():
            n, usd = summed.get(r.event_date, (0, 0.0))
            summed[r.event_date] = (n + r.transactions, usd + r.revenue_usd)
        assert {d: (n, round(usd, 6)) for d, (n, usd) in summed.items()} == daily


def test_stitched_sessions_share_a_person_across_clients(spark):
    rows = [row(T0, "page_view", "1.1", [_sid(1)], user_id="u1"),
            row(T0 + 1, "page_view", "2.2", [_sid(2)], user_id="u1"),
            row(T0 + 2, "page_view", "2.2", [_sid(3)], user_id="0"),
            row(T0 + 3, "page_view", "3.3", [_sid(4)])]
    base = M.base_events(raw_df(spark, rows))
    got = {r.session_id: (r.person_id, r.person_clients)
           for r in RP.stitched_sessions(M.sessions_mart(M.events_wide(base)), base).collect()}
    assert got == {"1-1.1": ("1.1", 2), "2-2.2": ("1.1", 2), "3-2.2": ("1.1", 2), "4-3.3": ("3.3", 1)}


def test_approximate_clients_per_page_and_day(spark, data_dir):
    from tidemark.plans import jobs as J

    folder = f"{data_dir}/sf0.001"
    views = J.events_mart_build(spark, folder).where("event_name = 'page_view'").select("page_path", "event_id", "client_id").collect()
    pages = {r.page_path: (r.views, r.clients) for r in J.approx_page_clients(spark, folder).collect()}
    assert set(pages) == {v.page_path for v in views}
    for path, (n, clients) in pages.items():
        assert n == len({v.event_id for v in views if v.page_path == path})
        exact = len({v.client_id for v in views if v.page_path == path} - {None})
        assert abs(clients - exact) <= 0.05 * exact
    days = J.approx_daily_clients(spark, folder).collect()
    base = J.base_events_build(spark, folder).select("event_date", "client_id").collect()
    for r in days:
        exact = len({b.client_id for b in base if b.event_date == r.event_date} - {None})
        assert r.events == sum(b.event_date == r.event_date for b in base) and abs(r.clients - exact) <= 0.05 * exact
