"""Where jobs keep the tables and checkpoints they write.

A job's tables go under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), which
every executor can reach and which survives the loss of any one of them. In local mode a session
without one uses its warehouse folder; on a cluster that folder may be local to one machine, so the
job stops with a message. Each run takes a fresh sub-folder and never removes one.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUNS = "tidemark-runs"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: the checkpoint folder, else (in local mode) the warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(f"{root.rstrip('/')}/_checkpoints")
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``."""
    return f"{shared_root(spark)}/{_RUNS}/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new run folder and read it back, which cuts its lineage."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
