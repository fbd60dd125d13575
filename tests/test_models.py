import datetime as dt

from pyspark.sql import functions as F

from export_rows import DAY_US, MAR10_LOCAL_US, p, raw_df, row
from tidemark import schema as S
from tidemark.plans import models as M
from tidemark.sources.export import read_export

T0 = MAR10_LOCAL_US + 3_600_000_000


def _session_rows():
    """Two clients, a session crossing midnight, a timestamp tie, a sessionless event, a repeat."""
    a, b = "111.1700000000", "222.1700000000"
    loc = "https://shop.example.com"
    geo_us = {"continent": "Americas", "sub_continent": None, "country": "United States", "region": None,
              "metro": None, "city": None}
    geo_ca = dict(geo_us, country="Canada")
    dev = {"category": "mobile", "operating_system": "iOS", "web_info": {"browser": "Safari"}}
    ts = {"name": "spring", "medium": "Email ", "source": "newsletter"}
    rows = [
        row(T0, "session_start", a, [p("ga_session_id", i=1), p("page_location", s=f"{loc}/land?utm_content=x")],
            geo=geo_us, device=dev, traffic_source=ts),
        row(T0, "page_view", a, [p("ga_session_id", i=1), p("page_location", s=f"{loc}/land?utm_content=x")],
            geo=geo_us, device=dev, traffic_source=ts),
        row(T0 + 5_000_000, "click", a, [p("ga_session_id", i=1), p("click_element_url", s="https://out.example/")],
            geo=geo_ca, device=dev, traffic_source=ts),
        row(MAR10_LOCAL_US + DAY_US + 60_000_000, "page_view", a,
            [p("ga_session_id", i=1), p("page_location", s=f"{loc}/late")], suffix="20240311",
            geo=geo_ca, device=dev, traffic_source=ts),
        row(T0 + 1, "page_view", b, [p("ga_session_id", i=9), p("page_location", s=f"{loc}/b")]),
        row(T0 + 1, "page_view", b, [p("ga_session_id", i=9), p("page_location", s=f"{loc}/b")]),
        row(T0 + 2, "scroll", b, [p("ga_session_id", i=9)]),
        row(T0 + 3, "page_view", b, [p("page_location", s=f"{loc}/nosession")]),
        row(T0 + 4, "page_view", None, [p("ga_session_id", i=9), p("page_location", s=f"{loc}/anon")]),
        row(T0 + 6, "page_view", b, [p("ga_session_id", i=9), p("page_location", s=f"{loc}/b2"),
                                     p("page_location", s=f"{loc}/a2")]),
        row(T0 + 7, "page_view", b, None),
    ]
    return rows


def test_base_keeps_every_row_and_types_dates(spark):
    rows = _session_rows()
    base = M.base_events(raw_df(spark, rows))
    assert base.count() == len(rows)
    assert base.schema.simpleString() == S.BASE_EVENTS.simpleString()
    r = base.where(F.col("event_name") == "scroll").first()
    assert r.event_date == dt.date(2024, 3, 10) and r.client_id == "222.1700000000"


def test_params_unnest_with_one_row_for_empty_bags(spark):
    rows = _session_rows() + [row(T0 + 8, params=[])]
    params = M.event_params(M.base_events(raw_df(spark, rows)))
    assert params.count() == sum(max(len(r["event_params"] or []), 1) for r in rows)
    assert params.where(F.col("param_key").isNull()).count() == 2


def test_wide_from_bags_equals_pivot_of_params(spark, data_dir):
    for folder in (f"{data_dir}/odd", f"{data_dir}/sf0.001"):
        base = M.base_events(read_export(spark, f"{folder}/export_events.parquet"))
        direct = M.events_wide(base)
        pivoted = M.events_wide_from_params(M.event_params(base))
        assert direct.exceptAll(pivoted).isEmpty() and pivoted.exceptAll(direct).isEmpty()


def _order(r):
    rest = [c for c in S.EVENTS_WIDE.names if c not in ("event_timestamp", "event_id")]
    key = [r["event_timestamp"], r["event_id"]]
    for c in rest:
        key += [r[c] is None, "" if r[c] is None else r[c]]
    return key


def _brute_sessions(wide_rows):
    by = {}
    for r in wide_rows:
        if r["session_id"] is not None:
            by.setdefault(r["session_id"], []).append(r)
    out = {}
    for sid, rs in by.items():
        rs = sorted(rs, key=_order)
        f, l = rs[0], rs[-1]
        out[sid] = {
            "session_id": sid, "client_id": f["client_id"], "continent": l["continent"], "country": l["country"],
            "device_type": l["device_type"], "browser": l["browser"], "operating_system": l["operating_system"],
            "session_date": f["event_date"], "session_initiated": f["event_timestamp"],
            "landing_page": f["page_location"], "exit_page": l["page_location"],
            "traffic_source": f["traffic_source"], "traffic_campaign": f["traffic_campaign"],
            "traffic_medium": f["traffic_medium"], "traffic_referrer": f["traffic_referrer"]}
    return out


def _check_sessions(spark, raw):
    wide = M.events_wide(M.base_events(raw))
    want = _brute_sessions([r.asDict() for r in wide.collect()])
    got = {r.session_id: r.asDict() for r in M.sessions_mart(wide).collect()}
    assert got == want


def test_sessions_match_a_brute_force_rollup(spark, data_dir):
    _check_sessions(spark, raw_df(spark, _session_rows()))
    _check_sessions(spark, read_export(spark, f"{data_dir}/odd/export_events.parquet"))


def test_session_crossing_midnight_is_stored_under_its_first_day(spark):
    sessions = M.sessions_mart(M.events_wide(M.base_events(raw_df(spark, _session_rows()))))
    a = sessions.where(F.col("session_id") == "1-111.1700000000").first()
    assert a.session_date == dt.date(2024, 3, 10)
    assert a.landing_page.endswith("/land?utm_content=x") and a.exit_page.endswith("/late")
    assert a.country == "Canada" and a.traffic_referrer == "x" and a.traffic_medium == "Email "
    assert sessions.count() == 2


def test_pooled_sessions_add_one_row_per_sessionless_client(spark):
    wide = M.events_wide(M.base_events(raw_df(spark, _session_rows())))
    pooled = M.sessions_mart(wide, null_sessions="pooled")
    extra = pooled.where(F.col("session_id").isNull()).collect()
    # The event without a client has no session key either, so it joins the pool.
    assert sorted(extra, key=lambda r: r.client_id or "")[0].client_id is None
    assert sorted(r.client_id or "" for r in extra) == ["", "222.1700000000"]
    assert extra[0].landing_page.endswith("/nosession")


def test_events_mart_starts_at_the_cutover_and_splits_urls(spark):
    rows = _session_rows() + [row(T0 - 10 * DAY_US, params=[p("page_location", s="https://s.example/old")],
                                  suffix="20240228")]
    wide = M.events_wide(M.base_events(raw_df(spark, rows)))
    mart = M.events_mart(wide, M.CUTOVER_DATE)
    assert mart.where(F.col("event_date") < F.lit(M.CUTOVER_DATE)).isEmpty()
    assert M.events_mart(wide).count() == mart.count() + 1
    r = mart.where(F.col("event_name") == "session_start").first()
    assert (r.page_path, r.query_params, r.fragment) == ("/land", "utm_content=x", None)


def test_wide_events_shuffle_their_dimensions_as_one_text_and_get_them_back(spark):
    names = [None, "", "null", 'a "b", [c]', "back\\slash \t \u00e9 \U0001f600"]
    rows = [row(T0 + k, geo={**dict.fromkeys(("sub_continent", "region", "metro", "city")), "continent": name, "country": names[k - 1]})
            for k, name in enumerate(names)]
    base = M.base_events(raw_df(spark, rows * 2))
    wide = M.events_wide(base)
    keys = {r.event_id for r in base.collect()}
    got = {(r.event_timestamp.microsecond, r.continent, r.country, r.browser) for r in wide.collect()}
    assert got == {(k, name, names[k - 1], None) for k, name in enumerate(names)}
    assert wide.count() == len(names) and {r.event_id for r in wide.collect()} == keys
    node = wide._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "RepartitionByExpression":
        node = node.children().apply(0)
    shuffled = {node.output().apply(k).name() for k in range(node.output().size())}
    assert "_dims" in shuffled and not shuffled & {"event_id", "continent", "country", "browser", "traffic_source"}
