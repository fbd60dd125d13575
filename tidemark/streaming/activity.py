"""Activity in the last half hour, kept current from landing intraday files.

Events may arrive hours after they happened and still count in the windows of their own time, so no
watermark could say when a window is final. Each micro-batch stores what its events contribute, by hour, and
counts anew only the hours that these events can reach. The size of a batch's work follows the hours it
touches, not the length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tidemark.functions.dates import MICROS_PER_HOUR
from tidemark.plans import models as M
from tidemark.sinks import tables as T
from tidemark.streaming.refresh import BATCH_COL, StreamLayout, read_export_stream

# Hours are numbered from 1970 (UTC), so that partitions don't depend on the session's time zone.
HOUR = "hour"
_SEEN = StructType([StructField("event_id", StringType()), StructField("event_timestamp", TimestampType()),
                    StructField("event_name", StringType()), StructField("client_id", StringType()),
                    StructField(HOUR, IntegerType()), StructField(BATCH_COL, LongType())])
ACTIVITY = StructType([StructField("window_end", TimestampType()), StructField("events", LongType()),
                       StructField("page_views", LongType()), StructField("active_clients", LongType())])


def _hour(time: str):
    return F.floor(F.unix_micros(time) / F.lit(MICROS_PER_HOUR)).cast("int")


def activity_windows(events: DataFrame) -> DataFrame:
    """Distinct events, page views and clients per half hour, for half hours that end at every full five minutes.

    An event counts in a window from its start on and before its end. Rows that repeat count once.
    """
    seen = events.select("event_id", "event_timestamp", "event_name", "client_id").distinct()
    view = F.when(F.col("event_name") == "page_view", F.col("event_id"))
    return seen.groupBy(F.window("event_timestamp", "30 minutes", "5 minutes").alias("w")).agg(
        F.count_distinct("event_id").alias("events"), F.count_distinct(view).alias("page_views"),
        F.count_distinct("client_id").alias("active_clients")).select(F.col("w.end").alias("window_end"), "events", "page_views", "active_clients")


def _update(spark: SparkSession, batch: DataFrame, batch_id: int, layout: StreamLayout) -> None:
    received, windows = layout.path("_activity_events"), layout.path("activity")
    rows = M.base_events(batch).select("event_id", "event_timestamp", "event_name", "client_id").where("event_timestamp is not null").distinct()
    # A batch that runs again has the same id and replaces what its first run stored.
    (rows.withColumn(HOUR, _hour("event_timestamp")).withColumn(BATCH_COL, F.lit(batch_id).cast("long")).hint("rebalance", HOUR)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(HOUR, BATCH_COL).parquet(received))
    stored = spark.read.schema(_SEEN).parquet(received)
    touched = {r[0] for r in stored.where(F.col(BATCH_COL) == batch_id).select(HOUR).distinct().collect()}  # one per hour
    if not touched:
        return
    ends = touched | {h + 1 for h in touched}        # hours in which a window with such an event ends
    needed = ends | {h - 1 for h in ends}            # hours in which those windows begin
    fresh = activity_windows(stored.where(F.col(HOUR).isin(sorted(needed)))).withColumn(HOUR, _hour("window_end"))
    T.overwrite_partitions(spark, fresh.where(F.col(HOUR).isin(sorted(ends))), windows, HOUR)


def run_activity_stream(spark: SparkSession, landing: str, layout: StreamLayout, max_files_per_trigger: int | None = None) -> None:
    """Take up every landed file not yet in the checkpoint, then stop. :func:`read_activity` reads the result."""
    query = (read_export_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
             .writeStream.foreachBatch(lambda batch, batch_id: _update(spark, batch, batch_id, layout))
             .option("checkpointLocation", layout.checkpoint("activity"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_activity(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """One row per window with an event: window_end, events, page_views, active_clients."""
    return T.read_stored(spark, layout.path("activity"), ACTIVITY)
