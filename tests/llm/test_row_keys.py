from pyspark.sql import functions as F

from tidemark.llm.row_keys import sifted, without_rows


def test_exactly_the_named_rows_go(spark):
    rows = spark.range(5_000, numPartitions=7).select((F.col("id") * 8_589_934_592).alias("key"), F.lit("x").alias("text"))
    dropped = rows.where("key % 3 = 0").select("key")
    assert {r.key for r in without_rows(rows, dropped, "key").collect()} == {k << 33 for k in range(5_000) if k % 3}
    assert without_rows(rows, dropped.limit(0), "key").count() == 5_000
    assert without_rows(rows, rows, "key").count() == 0


def test_texts_of_other_rows_are_not_shuffled(spark):
    rows = spark.range(5_000, numPartitions=7).select(F.col("id").alias("key"), F.lit("x").alias("text"))
    clear, doubtful = sifted(rows, spark.createDataFrame([(7,), (70,)], "key long"), "key")
    plan = clear._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert clear.columns == ["key", "text"] and clear.count() + doubtful.count() == 5_000 and doubtful.count() < 50
