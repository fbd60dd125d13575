import random

from pyspark.sql import functions as F

from tidemark.llm import decontaminate, language_id, toxicity


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = language_id.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) and all(0 <= r.score <= 1 for r in rows)


def test_languages_without_letters_or_labels(spark):
    rows = [(i, "the cat and the dog" if i % 2 else "der Hund und die Katze", "en" if i % 2 else "de") for i in range(40)]
    rows += [(100, None, "en"), (101, "12 34", "en"), (102, "the dog", None), (103, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(table).collect()}
    assert [got[i] for i in (0, 1, 100, 101, 102, 103)] == ["de", "en", "und", "und", "en", "und"]
    none = language_id.identify_languages(table.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {r.lang_pred for r in none} == {"und"}


def test_codewords_differ_in_several_bits():
    for n in (4, 6, 9, 40):
        codes = language_id.codewords(n)
        assert min((codes[i] != codes[j]).sum() for i in range(n) for j in range(i)) >= 4


def test_toxic_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = toxicity.score_toxicity(docs, labels).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == k] for k in (1, 0))
    above = sum(t > c for t in toxic for c in clean) / len(toxic) / len(clean)
    assert above >= 0.9 and sum(s >= 0.3 for s in clean) <= 0.05 * len(clean)


def test_toxicity_without_labels(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs([(1, "a"), (2, None), (None, "")]), labels).collect()
    assert [(r.score, r.predicted) for r in rows] == [(0.0, 0)] * 3
    assert toxicity.drop_toxic(docs([(1, "a"), (1, "a")]), labels).count() == 2


def test_planted_benchmark_items(spark, docs):
    rng = random.Random(8)
    prose = lambda n: [f"{rng.choice('bcdfgh')}{rng.randrange(4_000)}" for _ in range(n)]
    items = [(i, " ".join(prose(rng.randint(15, 60)))) for i in range(30)]
    rows, planted = [(1_000, None), (1_001, "")], set()
    for i in range(200):
        text = prose(rng.randint(0, 300))
        if i % 4 == 0:
            item, words = items[i % 30]
            words = words.split()
            if i % 8 == 0:  # a paraphrase: a few words left out
                words = [w for k, w in enumerate(words) if k % 7]
            at = rng.randint(0, len(text))
            text[at:at] = words
            planted.add((i, item))
        rows.append((i, " ".join(text)))
    benchmark = spark.createDataFrame([*items, items[0], (99, None), (98, "")], "item_id long, text string")
    got = decontaminate.find_leaks(docs(rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == planted and len(got) == len(planted)
    assert decontaminate.drop_leaks(docs(rows), benchmark).count() == len(rows) - len({d for d, _ in planted})
    assert decontaminate.find_leaks(docs([]), benchmark).count() == 0


def test_long_benchmark_items(spark, docs):
    rng = random.Random(9)
    prose = lambda n: [f"{rng.choice('bcdfgh')}{rng.randrange(4_000)}" for _ in range(n)]
    items = {1: prose(400), 2: prose(9_000), 3: prose(200)}
    rows = [(i, prose(300)) for i in range(20)]
    rows += [(100 + i, prose(130) + item + prose(90)) for i, item in items.items()]
    rows += [(200, prose(50) + [w for k, w in enumerate(items[1]) if k % 7] + prose(50)), (201, prose(100) + items[1][:100] + prose(100))]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    got = decontaminate.find_leaks(docs([(i, " ".join(text)) for i, text in rows]), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(101, 1), (102, 2), (103, 3), (200, 1)]
