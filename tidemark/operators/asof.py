"""As-of join: each event with the latest state at or before its time in the same group.

A group may be very large, so time is cut into slots and only one slot of a group is sorted in one
task. What holds at the beginning of a slot is the latest state of the slots before it, of which a
group has one row each, however many rows it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, states: DataFrame, by: Sequence[str], time: str, key: Sequence[str],
                  slot_seconds: int = 21_600) -> DataFrame:
    """All rows of ``events`` with ``state``, a struct of ``time`` and ``key`` of the latest row of ``states``.

    Both tables have the group columns ``by`` (NULL equals NULL) and the timestamp ``time``, not NULL; of
    states at the same time the one with the greatest ``key`` counts. Without a state it is NULL.
    """
    state = F.struct(time, *key).alias("state")
    known = states.select(*by, time, state)
    asked = events.select(*by, time, F.struct(*events.columns).alias("_event"))
    slot = F.floor(F.unix_seconds(time) / slot_seconds)
    rows = known.unionByName(asked, allowMissingColumns=True).withColumn("_slot", slot)
    earlier = Window.partitionBy(*by).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*by, "_slot").agg(F.max("state").alias("state")).withColumn("state", F.max("state").over(earlier)).where("state is not null")
    # A carried state has no time of its own and comes first in its slot; states come before events of the same time.
    so_far = (Window.partitionBy(*by, "_slot").orderBy(F.col(time).asc_nulls_first(), F.col("_event").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.unionByName(carried, allowMissingColumns=True).withColumn("state", F.max("state").over(so_far))
            .where("_event is not null").select("_event.*", "state"))
