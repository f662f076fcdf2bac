"""Running a streaming aggregate into a result table that survives restarts.

A streaming query keeps its source offsets and its aggregation state in a
checkpoint folder. ``publish_versions`` writes each micro-batch's complete
result into its own folder named by the batch id, so a batch replayed after
a failure overwrites its own folder instead of adding rows twice; readers
take the newest version with ``latest_version``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

VERSION = "batch"


def single_file_source(path: str) -> str:
    """A glob pattern matching exactly one file.

    File stream sources watch a folder or a glob pattern; bracketing the
    last character of a file name turns the name into a pattern that
    matches only that file.
    """
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def publish_versions(result: str, report: Callable[[DataFrame], DataFrame] = lambda rows: rows):
    """A ``foreachBatch`` function that writes each batch's rows, or a report over them, to ``result/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        report(batch).write.mode("overwrite").parquet(os.path.join(result, f"{VERSION}={batch_id}"))

    return write


def latest_version(spark: SparkSession, result: str) -> DataFrame:
    """The rows of the newest batch written by ``publish_versions``."""
    versions = spark.read.parquet(result)
    newest = versions.agg(F.max(VERSION)).scalar()
    return versions.where(F.col(VERSION) == newest).drop(VERSION)


def run_complete(
    aggregate: DataFrame, checkpoint: str, result: str, name: str | None = None, report: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> StreamingQuery:
    """Run a streaming aggregate until the source has nothing new, publishing full results or a `report` over them."""
    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish_versions(result, report))
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query
