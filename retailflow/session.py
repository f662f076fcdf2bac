"""Session settings and shared folders.

Jobs never create their own session; ``build_session`` is for the command
line and for tests. ``work_folder`` gives jobs that must write (exports,
published tables, streaming state) a place under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``, so that every executor sees it
and a lost executor's work can be redone.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans
# joins and shuffle sizes from real statistics and splits skewed join
# partitions; broadcast stays behind Spark's size check.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, shuffle_partitions: int | None = None, **conf: str
) -> SparkSession:
    """A session with the settings above; ``master`` and partitions only when given.

    Under ``spark-submit`` leave ``master`` out so the cluster's settings apply.
    """
    builder = SparkSession.builder.appName("retailflow")
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, or an error if none is set."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return folder


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the checkpoint folder."""
    return os.path.join(checkpoint_folder(spark), "retailflow", f"{name}-{uuid.uuid4().hex}")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows from a new table in the shared checkpoint folder.

    They survive lost executors, are computed once, and Spark knows their size before it
    picks a join.
    """
    folder = work_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)
