import hashlib
import random
import re

from pyspark.sql import functions as F

from export_rows import p, raw_df, row
from tidemark.functions import urls as U
from tidemark.functions.flags import is_logged_in, session_key
from tidemark.functions.keys import NULL_SENTINEL, bag_lookup, event_key
from tidemark.functions.text import normalise_term


def _value_text(v):
    for slot in ("string_value", "int_value", "float_value", "double_value"):
        if v is not None and v[slot] is not None:
            return str(v[slot])
    return None


def _expected_key(r):
    items = []
    for e in r["event_params"] or []:
        text = _value_text(e["value"])
        if e["key"] is not None and text is not None:
            items.append(f"{e['key']}::{text}")
    parts = [r["event_timestamp"], r["event_name"], r["user_pseudo_id"], "; ".join(items)]
    joined = "-".join(NULL_SENTINEL if x is None else str(x) for x in parts)
    return hashlib.md5(joined.encode()).hexdigest()


def test_event_key_matches_a_plain_md5(spark):
    rows = [
        row(1, params=[p("page_location", s="https://a.example/x"), p("ga_session_id", i=17)]),
        row(1, params=[p("ga_session_id", i=17), p("page_location", s="https://a.example/x")]),
        row(2, client=None, params=[p("value", f=4.5), p("campaign_id")]),
        row(3, params=[]),
        row(3, params=None),
        row(4, params=[{"key": None, "value": None}, p("rating", d=0.25), p("x", s="")]),
    ]
    got = [r[0] for r in raw_df(spark, rows).select(event_key()).collect()]
    assert got == [_expected_key(r) for r in rows]
    # Parameter order is part of the key; empty and NULL bags share one.
    assert got[0] != got[1] and got[3] == got[4]


URLS = [
    "https://Shop.Example.com:8443/Products/Blue-Shirt?utm_content=a%20b&share=email#reviews",
    "http://shop.example.com/",
    "shop.example.com/cart;jsessionid=9?x=1",
    "https://shop.example.com/search?",
    "https://shop.example.com/a/b&c?utm_content=&utm_content=second#",
    "https://shop.example.com/caf%C3%A9/ünï?share=&gclid=" + "z" * 1200,
    "/relative/path?q=1",
    "",
    None,
]


def _first(pattern, s):
    if s is None:
        return None
    m = re.search(pattern, s)
    return m.group(1) if m else None


def _after(s, ch):
    if s is None or ch not in s:
        return None
    return s.split(ch, 1)[1]


def test_url_parts_follow_their_patterns(spark):
    df = spark.createDataFrame([(u,) for u in URLS], "url string")
    got = df.select(U.page_path("url"), U.query_params("url"), U.url_fragment("url"), U.utm_content("url"),
                    U.sharing_source("url"), U.url_host("url")).collect()
    for u, g in zip(URLS, got):
        q = _after(u, "?")
        host = _first(U.HOST_PATTERN, u)
        want = (_first(U.PAGE_PATH_PATTERN, u), None if q is None else q.split("#", 1)[0], _after(u, "#"),
                _first(U.UTM_CONTENT_PATTERN, u), _first(U.SHARE_PATTERN, u), None if host is None else host.lower())
        assert tuple(g) == want, u


def test_home_page_has_no_path_and_empty_parts_stay_empty(spark):
    df = spark.createDataFrame([("https://shop.example.com/?#",)], "url string")
    r = df.select(U.page_path("url"), U.query_params("url"), U.url_fragment("url")).first()
    assert tuple(r) == (None, "", "")


def test_login_flag_and_session_key(spark):
    df = spark.createDataFrame([("u1", "7", "c"), ("0", None, "c"), (None, "7", None), ("", "7", "c")],
                               "user_id string, sid string, client_id string")
    got = df.select(is_logged_in("user_id"), session_key("sid")).collect()
    assert [tuple(r) for r in got] == [(True, "7-c"), (False, None), (False, None), (True, "7-c")]


def test_search_terms_are_normalised(spark):
    df = spark.createDataFrame([("  Blue\tShirt  ",), ("café",), (None,), ("   ",)], "t string")
    got = [r[0] for r in df.select(normalise_term("t")).collect()]
    assert got == ["blue shirt", "café", None, ""]


def test_url_parts_on_random_urls(spark):
    import random

    rng = random.Random(11)
    pieces = ["http://", "https://", "HTTP://", "shop.Example.com", ":8080", "/", "/a", "/Ünï", "%C3%A9", "?", "#",
              "&", ";", "=", "utm_content=", "share=", "x", "utm_content=v", "share=mail", "::", "-", ".", " "]
    urls = ["".join(rng.choice(pieces) for _ in range(rng.randrange(0, 9))) for _ in range(600)]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = df.select(U.page_path("url"), U.query_params("url"), U.url_fragment("url"), U.utm_content("url"),
                    U.sharing_source("url"), U.url_host("url")).collect()
    for u, g in zip(urls, got):
        q = _after(u, "?")
        host = _first(U.HOST_PATTERN, u)
        want = (_first(U.PAGE_PATH_PATTERN, u), None if q is None else q.split("#", 1)[0], _after(u, "#"),
                _first(U.UTM_CONTENT_PATTERN, u), _first(U.SHARE_PATTERN, u), None if host is None else host.lower())
        assert tuple(g) == want, u


def test_page_path_takes_linear_time_and_follows_its_pattern(spark):
    rng = random.Random(12)
    parts = ["https://", "shop.example", "/", "a", "-", ".", "?", "#", ";", "&", "ü", " ", ":8080", "x/y"]
    urls = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(4_000)]
    # A long token after a home page was once tried from each of its letters.
    urls += ["https://shop.example/?gclid=" + "aB3" * 100_000, "https://shop.example/cart?gclid=" + "x" * 300_000]
    got = [r[0] for r in spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i long, url string").orderBy("i").select(U.page_path("url")).collect()]
    rule = re.compile(U.PAGE_PATH_PATTERN)
    assert got[:-2] == [m.group(1) if (m := rule.search(u)) else None for u in urls[:-2]]
    assert got[-2:] == [None, "/cart"]


def test_parameters_are_found_by_their_exact_key(spark):
    keys = ["a", "it's", "back\\slash", "a\\'b"]
    df = raw_df(spark, [row(1, params=[p(k, s=f"value of {k}") for k in keys])])
    assert list(df.select(*[bag_lookup("event_params", k) for k in keys]).first()) == [f"value of {k}" for k in keys]
