import hashlib
import re

from pyspark.sql import functions as F

from tidemark.llm import exact_dedup as D

ROWS = [(1, "a b"), (2, "a  b"), (3, "ab\n"), (4, None), (5, ""), (6, " \t\r\x0b\x0c\n"), (7, "a b"), (8, "AB"), (9, "x" * 50_000), (10, "x" * 50_000), (None, "lone")]


def test_decisions_match_brute_force(docs):
    got = {r.doc_id: r for r in D.duplicate_decisions(docs(ROWS)).collect()}
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    assert len(got) == len(ROWS)
    for plain, members in groups.items():
        best = min(members)[1]
        for _, doc_id in members:
            row = got[doc_id]
            assert (row.keep_id, row.group_size, row.kept) == (best, len(members), doc_id == best)
            assert row.text_sha256 == hashlib.sha256(plain.encode()).hexdigest()


def test_many_runs_merge_to_one(spark):
    rows = spark.range(3_000, numPartitions=37).select(F.col("id").alias("doc_id"), (F.col("id") % 7).cast("string").alias("text"))
    kept = D.duplicate_decisions(rows, bits=1).where("kept").select("doc_id", "group_size").collect()
    assert sorted(r.doc_id for r in kept) == list(range(7)) and sum(r.group_size for r in kept) == 3_000


def test_repeated_rows_and_clashing_columns(docs):
    rows = docs([(1, "a"), (1, "a"), (2, "a"), (3, "b")]).withColumn("digest", F.lit("mine")).withColumn("kept", F.lit(0))
    assert sorted((r.doc_id, r.text, r.digest, r.kept) for r in D.drop_duplicates(rows).collect()) == [(1, "a", "mine", 0), (3, "b", "mine", 0)]
    assert D.duplicate_decisions(docs([])).count() == 0


def test_rows_without_an_id_or_with_a_repeated_one_stay(docs):
    rows = docs([(None, "abc"), (7, "abc"), (None, "lone"), (None, "other"), (8, "one"), (8, "two")])
    assert sorted(r.text for r in D.drop_duplicates(rows).collect()) == ["abc", "lone", "one", "other", "two"]
