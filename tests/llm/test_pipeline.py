import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture
def folder(spark, scratch):
    """Write the tables that the pipeline reads."""
    def write(documents, benchmark):
        for name, rows, schema in (("documents", documents, "doc_id long, text string"), ("benchmark", benchmark, "item_id long, text string"),
                                   ("labels", [], "doc_id long, toxic int")):
            spark.createDataFrame(rows, schema).withColumn("digest", F.lit("extra")).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def test_copies_and_benchmark_items_go_and_clean_documents_stay(spark, folder):
    rng = random.Random(6)
    prose = lambda n: " ".join(f"{rng.choice('bcdfgh')}{rng.randrange(4_000)}" for _ in range(n))
    rows = [(i, prose(rng.randint(30, 300))) for i in range(40)]
    item, long = prose(40), prose(400)
    rows += [(100, rows[3][1].replace(" ", "\n", 5)), (101, long), (102, long + " end"), (103, f"{prose(50)} {item} {prose(50)}"), (104, None), (105, "é")]
    kept = {r.doc_id: bytes(r.decoded).decode() for r in corpus_pipeline.run(spark, folder(rows, [(1, item)])).collect()}
    texts = dict(rows)
    assert len({3, 100} & set(kept)) == 1 and len({101, 102} & set(kept)) == 1
    assert set(kept) - {3, 100, 101, 102} == set(texts) - {3, 100, 101, 102, 103}
    assert all(text == (texts[i] or "") for i, text in kept.items())


def test_rows_without_an_id_or_with_a_repeated_one(spark, folder):
    rng = random.Random(7)
    texts = [" ".join(f"{rng.choice('bcdfgh')}{rng.randrange(4_000)}" for _ in range(60)) for _ in range(6)]
    rows = [(None, texts[0]), (7, texts[0]), (None, texts[1]), (8, texts[2]), (8, texts[3]), (None, f"{texts[4]} {texts[5]}"), (8, texts[5])]
    kept = corpus_pipeline.run(spark, folder(rows, [(1, texts[5])])).collect()
    assert sorted(bytes(r.decoded).decode() for r in kept) == sorted(texts[:4])


def test_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).count() == 0
