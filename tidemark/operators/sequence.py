"""Each row paired with the row before it in its group, without a per-group window.

``lag`` over a window partitioned by the group sends a whole group to one task, so one very
large group (a crawler's session, say) would be sorted by a single task. Here the rows are
instead range-partitioned on the group *and* order columns, so a large group is cut across
several partitions, and numbered in sorted order. A row's predecessor is then the row numbered
just before it; for the first row of a partition it is the last row of the nearest non-empty
partition before it. Two joins on the row number, which is unique, finish the pairing. Only the
per-partition boundaries, one row per partition, are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.workspace import shared_root

_PART, _RID, _PREV = "_seq_part", "_seq_rid", "_seq_prev_rid"


def consecutive_pairs(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                      carry: Sequence[str], partitions: int | None = None, prefix: str = "prev_") -> DataFrame:
    """Rows that have a predecessor in their group, with the predecessor's ``carry`` columns.

    Output: ``group_cols``, ``order_cols``, ``carry`` and ``<prefix><carry>`` of the row before.
    Order columns must make the order total within a group (add a unique key as the last one).
    The first row of each group is not returned.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    shared_root(spark)  # registers the shared checkpoint folder when the session names none
    # The numbering must not change between the reads below, so it is materialised once.
    ranked = (df.select(*keys, *[c for c in carry if c not in keys])
              .repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_RID, F.monotonically_increasing_id())
              .checkpoint())
    bounds = ranked.groupBy(_PART).agg(F.min(_RID).alias("_first"), F.max(_RID).alias("_last"))
    # At most one row per partition, so this global window and the broadcast stay small.
    jumps = (bounds.select(F.col("_first").alias(_RID), F.lag("_last").over(Window.orderBy(_PART)).alias(_PREV))
             .where(F.col(_PREV).isNotNull()))
    with_prev = (ranked.join(F.broadcast(jumps), on=_RID, how="left")
                 .withColumn(_PREV, F.coalesce(F.col(_PREV), F.col(_RID) - 1)))
    before = ranked.select(F.col(_RID).alias(_PREV), *[F.col(c).alias(f"_seq_g{i}") for i, c in enumerate(group_cols)],
                           *[F.col(c).alias(f"{prefix}{c}") for c in carry])
    same_group = F.lit(True)
    for i, c in enumerate(group_cols):
        same_group = same_group & F.col(c).eqNullSafe(F.col(f"_seq_g{i}"))
    return (with_prev.join(before, on=_PREV).where(same_group)
            .select(*keys, *[c for c in carry if c not in keys], *[f"{prefix}{c}" for c in carry]))
