import random

from pyspark.sql import functions as F

from tidemark.operators.channels import UNMATCHED, label_channels
from tidemark.operators.components import bipartite_components, connected_components
from tidemark.operators.ranking import top_k
from tidemark.operators.touch import first_last, ordering_fields, ordering_key


def _union_find_labels(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for left, right in edges:
        a, b = find(("L", left)), find(("R", right))
        if a != b:
            parent[a] = b
    groups = {}
    for left, _ in edges:
        groups.setdefault(find(("L", left)), set()).add(left)
    return {left: min(g) for g in groups.values() for left in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(f"c{rng.randrange(300):03d}", f"u{rng.randrange(120):03d}") for _ in range(260)]
    # A long chain that needs many rounds, plus a repeated edge and a NULL end.
    edges += [(f"k{i:03d}", f"v{i:03d}") for i in range(40)] + [(f"k{i + 1:03d}", f"v{i:03d}") for i in range(39)]
    edges += [edges[0]]
    df = spark.createDataFrame(edges + [(None, "u001"), ("c001", None)], "client_id string, user_id string")
    got = {r.client_id: r.label for r in bipartite_components(df, "client_id", "user_id").collect()}
    assert got == _union_find_labels(edges)


def test_long_chains_in_any_order_are_one_component(spark):
    ids = list(range(400))
    random.Random(3).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])) + [(900, 901), (5, 5), (None, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert got == {i: 0 for i in ids} | {900: 900, 901: 900}


RULES = [
    (1, 1, "medium", "exact", " Email", "email"),
    (2, 2, "source", "suffix", ".gov", "government"),
    (2, 3, "source", "contains", "GOOGLE", "search"),
    (3, 4, "campaign", "contains", "social", "social"),
    (9, 5, "medium", "exact", "(none)", "direct"),
]


def _brute_channel(source, medium, campaign):
    values = {"source": source, "medium": medium, "campaign": campaign}
    best = None
    for priority, rule_id, field, mtype, pattern, channel in RULES:
        v = values[field]
        if v is None:
            continue
        v, pat = v.strip().lower(), pattern.strip().lower()
        hit = {"exact": v == pat, "suffix": v.endswith(pat), "contains": pat in v}[mtype]
        if hit and (best is None or (priority, rule_id) < best[:2]):
            best = (priority, rule_id, channel)
    return (UNMATCHED, None) if best is None else (best[2], best[1])


def test_channel_rules_match_a_brute_force_scan(spark):
    rules = spark.createDataFrame(RULES, "priority int, rule_id long, match_field string, match_type string, "
                                         "pattern string, channel string")
    sessions = [("google.gov", "EMAIL ", None), ("www.Google.com", "organic", None), ("x.gov", None, "spring"),
                ("news.GOV ", "cpc", "Social-Push"), (None, None, None), ("bing", "(none)", "(not set)"),
                ("a", "b", "c")]
    df = spark.createDataFrame(sessions, "traffic_source string, traffic_medium string, traffic_campaign string")
    got = [(r.acquisition_channel, r.rule_id) for r in label_channels(df, rules).collect()]
    assert got == [_brute_channel(*s) for s in sessions]


def test_top_k_keeps_k_rows_per_group_with_a_stable_tie_break(spark):
    rows = [("d1", f"c{i}", n) for i, n in enumerate([5, 5, 5, 3, 1])] + [("d2", "c9", 2)]
    df = spark.createDataFrame(rows, "day string, client string, n long")
    got = top_k(df, ["day"], [F.col("n").desc(), F.col("client").asc()], 2).orderBy("day", "rank").collect()
    assert [(r.day, r.client, r.rank) for r in got] == [("d1", "c0", 1), ("d1", "c1", 2), ("d2", "c9", 1)]


def test_first_last_takes_values_from_the_order_that_holds_them(spark):
    df = spark.createDataFrame([("a", 1, "x", None), ("a", 1, "y", "p"), ("a", 2, "x", None), ("b", 5, "z", None)], "g string, ts int, id string, page string")
    order, columns = ordering_key(["ts", "id"], ["page"]), ({"landing": "page", "id": "id"}, {"exit": "page", "left": "ts"})
    plain = first_last(df, ["g"], order, *columns)
    held = first_last(df, ["g"], order, *columns, held=ordering_fields(["ts", "id"], ["page"]))
    assert held.schema == plain.schema and sorted(map(str, held.collect())) == sorted(map(str, plain.collect()))


def test_first_last_orders_nulls_last_and_breaks_ties(spark):
    rows = [("s", 1, "b", "p1"), ("s", 1, "a", None), ("s", 2, "z", "p3"), ("s", 2, "z", None), ("t", 5, "q", None)]
    df = spark.createDataFrame(rows, "g string, ts long, id string, page string")
    out = first_last(df, ["g"], ordering_key(["ts", "id"], ["page"]), {"landing": "page"}, {"exit": "page"})
    got = {r.g: (r.landing, r.exit) for r in out.collect()}
    assert got == {"s": (None, None), "t": (None, None)}
    out2 = first_last(df, ["g"], ordering_key(["ts"], ["page"]), {"landing": "page"}, {"exit": "page"})
    got2 = {r.g: (r.landing, r.exit) for r in out2.collect()}
    # Equal times: a present page sorts before a missing one.
    assert got2 == {"s": ("p1", None), "t": (None, None)}


def _brute_pairs(rows):
    by = {}
    for g, ts, key, v in rows:
        by.setdefault(g, []).append((ts, key, v))
    out = []
    for g, rs in by.items():
        rs.sort()
        out += [(g, b[0], b[1], b[2], a[2]) for a, b in zip(rs, rs[1:])]
    return sorted(out, key=str)


def test_consecutive_pairs_split_a_hot_group_over_partitions(spark):
    from tidemark.operators.sequence import consecutive_pairs

    rng = random.Random(3)
    # One group holds most rows; others are small, one has a single row, one a NULL value.
    rows = [("hot", rng.randrange(1000), f"e{i:04d}", f"/p{rng.randrange(5)}") for i in range(400)]
    rows += [(f"g{k}", rng.randrange(50), f"f{k}{i}", f"/q{i}") for k in range(20) for i in range(k % 4)]
    rows += [("solo", 1, "s", "/s"), ("nul", 1, "n1", None), ("nul", 2, "n2", "/x")]
    df = spark.createDataFrame(rows, "g string, ts long, key string, v string")
    out = consecutive_pairs(df, ["g"], ["ts", "key"], ["v"], partitions=7)
    got = sorted(((r.g, r.ts, r.key, r.v, r.prev_v) for r in out.collect()), key=str)
    assert got == _brute_pairs(rows)
