"""Places of rows in sorted groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.workspace import stored


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``position`` (from 0) and ``total``: each row's place in its group and the rows of the group.

    Rows are dealt by range of (group, ``order``), so a group may span any number of tasks; rows that
    tie are dealt apart as well, in no set order. ``group`` must not be null. ``rows`` should be a
    written table, since it is read twice.
    """
    by = [group, *order, "_tie"]
    placed = stored(rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by)
                    .withColumn("_run", F.spark_partition_id()).withColumn("_step", F.monotonically_increasing_id()).drop("_tie"), "placed")
    runs = placed.groupBy(group, "_run").agg(F.min("_step").alias("_first"), F.count("*").alias("_rows"))
    of_group = Window.partitionBy(group)  # at most one row per task
    before = F.sum("_rows").over(of_group.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(group, "_run", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(of_group).alias("total"))
    return placed.join(runs, [group, "_run"]).withColumn("position", F.col("_step") + F.col("_shift")).drop("_run", "_step", "_shift")
