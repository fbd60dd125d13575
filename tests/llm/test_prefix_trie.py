"""The trie of conversations against one built from plain prefixes. All turns are invented."""

import hashlib
import random
import re

import pytest

from tidemark.llm.prefix_trie import build_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(talks):
    """``talks``: conversation id to its turns (role, text)."""
    nodes = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    children = {}
    for prefix in nodes:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    leaves, saved = {}, {}
    for prefix in sorted(nodes, key=len, reverse=True):
        below = children.get(prefix, [])
        words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        leaves[prefix] = sum(leaves[b] for b in below) or 1
        saved[prefix] = (len(nodes[prefix]) - 1) * words + sum(saved[b] for b in below)
    for prefix, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if len(talks[c]) == len(prefix))
        yield (min(members), len(prefix), min(nodes[prefix[:-1]]) if prefix else None, len(members), len(children.get(prefix, [])),
               leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest())


def rows_of(talks):
    return [(c, i, *turn) for c, turns in talks.items() for i, turn in enumerate(turns)]


@pytest.mark.parametrize("shard_turns", [1, 40, 50_000])
def test_trie_equals_plain_prefixes(spark, shard_turns):
    draw = random.Random(shard_turns)
    turns = [("user", "hello there"), ("assistant", "hello there"), ("user", ""), ("assistant", "a\tb\nc é"), ("", "user")]
    talks = {draw.randrange(-9000, 40_000): [draw.choice(turns) for _ in range(draw.randrange(6))] for _ in range(400)}
    talks |= {50_000 + i: [turns[0], turns[3]] for i in range(300)}
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = build_trie(spark.createDataFrame(rows_of(talks), SCHEMA).repartition(5), ids, shard_turns)
    order = lambda r: (r[1], r[0], r[7], str(r))
    assert sorted(map(tuple, got.collect()), key=order) == sorted(expected(talks), key=order)


def test_odd_rows(spark):
    rows = [(1, None, "user", "a b"), (1, 0, None, None), (1, 0, None, None), (None, 0, "user", "x"), (2, 5, "user", "a b")]
    table = spark.createDataFrame([(*r, 7, "z") for r in rows], SCHEMA + ", depth long, path string")
    talks = {1: [("user", "a b"), ("", ""), ("", "")], 2: [("user", "a b")]}
    assert sorted(map(str, map(tuple, build_trie(table).collect()))) == sorted(map(str, expected(talks)))
    assert build_trie(table.where("false")).collect() == []


def test_a_long_conversation(spark):
    talks = {i: [("user", f"turn {k}") for k in range(3000)] + [("user", str(i))] for i in (4, 9)}
    got = build_trie(spark.createDataFrame(rows_of(talks), SCHEMA)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected(talks)))
