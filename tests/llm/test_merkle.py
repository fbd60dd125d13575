"""The manifest against a plain recursive one, over invented rows."""

import hashlib

import numpy as np
import pytest

from tidemark.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received long"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, n_chars):
    values = (row[0], row[1], row[2], n_chars, row[4])
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def build(nodes):
    """Levels from ``nodes`` up to the root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def expected(rows):
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in langs:
        by_lang[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[3])))
        trees[lang] = build([leaf(r, r[3]) for r in by_lang[lang]])
    top = build([trees[lang][-1][0] for lang in langs])
    for k, lang in enumerate(langs):
        for i, row in enumerate(by_lang[lang]):
            node, siblings = leaf(row, row[5]), []
            for levels, at in ((trees[lang], i), (top, k)):
                for level in levels[:-1]:
                    run = level[at // 2 * 2:at // 2 * 2 + 2]
                    siblings += [s for j, s in enumerate(run) if j != at % 2]
                    run[at % 2] = node
                    node, at = sha(*run), at // 2
            root = top[-1][0]
            yield (row[0], leaf(row, row[3]), trees[lang][-1][0], root, sha(*siblings), node, node == root)


def rows_of(n, lang):
    return [(i * 3, "s", lang, i, f"text {i} é", i + (i % 7 == 0)) for i in range(n)]


@pytest.mark.parametrize("bits", [2, 12])
def test_manifest_equals_a_plain_one(spark, bits):
    rows = rows_of(37, "en") + rows_of(16, "de") + rows_of(1, "fr") + rows_of(5, None)
    rows += [(None, None, "en", None, None, None), (3, "s", "en", 1, "same key", 1), (3, "s", "en", 1, "same key", 1), (900, "", "", 0, "", 0)]
    got = merkle.prove_rows(spark.createDataFrame(rows, SCHEMA).repartition(4), {"n_chars": "received"}, bits).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=key) == sorted(expected(rows), key=key)


def test_rows_as_they_are_are_verified_and_none_give_none(spark):
    docs = spark.createDataFrame([(1, "a", "en", 2, "x" * 300_000, 0)], SCHEMA)
    row = merkle.prove_rows(docs).first()
    assert row.verified and row.leaf == row.subroot == row.root and row.proof_sha256 == sha()
    assert merkle.prove_rows(docs.where("false")).collect() == []


def test_states_equal_the_hash_function():
    digests = np.frombuffer(b"".join(hashlib.sha256(bytes([i])).digest() for i in range(5)), ">u4").astype(np.uint32).reshape(5, 8).T
    ends = merkle.finished(merkle.advanced(merkle.fresh(5), merkle.as_text(digests)), 1)
    assert [bytes(c).hex() for c in ends.T.astype(">u4")] == [sha(hashlib.sha256(bytes([i])).hexdigest()) for i in range(5)]
