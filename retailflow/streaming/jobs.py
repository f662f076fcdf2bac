"""Streaming jobs: daily revenue and status counts kept current, and continuous line ingest.

Every job resumes from its checkpoint: offsets say which source files were
taken, and the state store holds what was counted, so a restart neither
loses nor double-counts data. Re-delivered rows are removed with streaming
de-duplication on the row key (state grows with the number of distinct
keys; a RocksDB state store keeps it on disk at scale). There is no event
time to bound lateness, so a line that arrives months after its order still
updates its order's day.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import model
from ..functions import calendar
from ..model import MONEY_SUM
from ..session import work_folder
from ..sources import order_lines, read_table, table_path
from ..plans import status_log
from ..plans.line_export import ORDER_LINES_PARSED_SQL
from .runner import latest_version, run_complete, single_file_source


def _stream(spark: SparkSession, source: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def daily_revenue_updates(lines: DataFrame, orders: DataFrame, orders_unique: bool = False) -> DataFrame:
    """Streaming daily line count and exact revenue from a stream of order lines.

    ``orders`` is a static lookup of order id and date; lines of missing
    orders drop out at the join. The lookup is joined again in every
    micro-batch, so at scale pass a table that is already one row per order
    (for example from ``publish_retail_tables``) with ``orders_unique`` to
    skip de-duplicating it each time.
    """
    fresh = lines.select("order_item_id", "order_item_order_id", "order_item_subtotal").dropDuplicates(
        ["order_item_id"]
    )
    lookup = orders.select("order_id", "order_date")
    if not orders_unique:
        lookup = lookup.groupBy("order_id").agg(F.max("order_date").alias("order_date"))
    joined = fresh.join(lookup, F.col("order_item_order_id") == F.col("order_id"))
    return joined.groupBy(calendar.day().alias("order_date")).agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("order_item_subtotal").alias("exact_revenue")
    )


def stream_daily_revenue_into(
    spark: SparkSession,
    items_source: str,
    orders: DataFrame,
    checkpoint: str,
    result: str,
    max_files_per_trigger: int | None = None,
    orders_unique: bool = False,
) -> DataFrame:
    """Consume all new order-line files, update the daily result table, and return its rows.

    Orders with repeated rows are made unique once, before the stream starts.
    """
    if not orders_unique:
        orders = orders.groupBy("order_id").agg(F.max("order_date").alias("order_date")).checkpoint()
    lines = _stream(spark, items_source, model.ORDER_ITEMS, max_files_per_trigger)
    run_complete(daily_revenue_updates(lines, orders, orders_unique=True), checkpoint, result)
    current = latest_version(spark, result)
    return current.select(
        "order_date", "item_count", F.round("exact_revenue", 2).cast(MONEY_SUM).alias("revenue")
    )


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue kept current while order lines arrive as a stream."""
    base = work_folder(spark, "stream_daily_revenue")
    return stream_daily_revenue_into(
        spark,
        single_file_source(table_path(folder, "order_items")),
        read_table(spark, folder, "retail_orders"),
        os.path.join(base, "checkpoint"),
        os.path.join(base, "result"),
    )


STREAM_DAILY_REVENUE_SQL = """
with i as (select distinct * from order_items), o as (select distinct order_id, order_date from retail_orders)
select cast(o.order_date as date) as order_date, count(*) as item_count,
       cast(round(sum(i.order_item_subtotal), 2) as decimal(28,2)) as revenue
from i join o on o.order_id = i.order_item_order_id group by 1
"""


def stream_status_counts_into(
    spark: SparkSession,
    orders_source: str,
    checkpoint: str,
    result: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume all new order files, update distinct-order counts per status, and return them."""
    orders = _stream(spark, orders_source, model.ORDERS, max_files_per_trigger)
    counts = (
        orders.select("order_id", "order_status")
        .dropDuplicates(["order_id"])
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    run_complete(counts, checkpoint, result)
    return latest_version(spark, result).select("order_status", "order_count")


def stream_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of distinct orders per status while orders arrive as a stream."""
    base = work_folder(spark, "stream_status_counts")
    return stream_status_counts_into(
        spark,
        single_file_source(table_path(folder, "retail_orders")),
        os.path.join(base, "checkpoint"),
        os.path.join(base, "result"),
    )


STREAM_STATUS_COUNTS_SQL = """
select order_status, count(*) as order_count
from (select distinct order_id, order_status from retail_orders) group by 1
"""


def ingest_order_lines_into(
    spark: SparkSession,
    lines_source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parse new raw line files into the typed target table, once per distinct row.

    Valid rows are de-duplicated across the whole stream and appended to
    ``target`` by the file sink, whose commit log makes each row appear once
    even if a batch is retried. Rejected lines go to ``quarantine`` with
    their reason. Returns the target table as readers see it.
    """
    lines = _stream(spark, lines_source, model.ORDER_ITEM_LINES, max_files_per_trigger)
    parsed = order_lines.parse_lines(lines, strict=True)
    valid = order_lines.valid_rows(parsed).dropDuplicates(order_lines.FIELDS)
    rejected = order_lines.rejected_lines(parsed)
    for frame, path, name in ((valid, target, "valid"), (rejected, quarantine, "rejected")):
        query = (
            frame.writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", os.path.join(checkpoint, name))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return spark.read.schema(model.ORDER_ITEMS).parquet(target)


def stream_ingest_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously parse the raw order-line feed into a typed, de-duplicated table."""
    base = work_folder(spark, "stream_ingest_order_items")
    return ingest_order_lines_into(
        spark,
        single_file_source(table_path(folder, "order_item_lines")),
        os.path.join(base, "target"),
        os.path.join(base, "quarantine"),
        os.path.join(base, "checkpoint"),
    )


STREAM_INGEST_ORDER_ITEMS_SQL = "select distinct * from (" + ORDER_LINES_PARSED_SQL + ")"


def stream_product_sales_into(
    spark: SparkSession, deliveries: str, checkpoint: str, result: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consume all new deliveries, update each product's lines, units and revenue, and return them.

    A line that is delivered again counts once. Lines are forgotten seven days after their
    arrival, which bounds the state; a repeat after that counts again.
    """
    lines = _stream(spark, deliveries, model.ORDER_ITEM_DELIVERIES, max_files_per_trigger)
    # Watermarks need an instant. Only differences of arrival times matter, so any time zone will do.
    lines = lines.withColumn("arrived_at", F.col("arrived_at").cast("timestamp")).withWatermark("arrived_at", "7 days")
    fresh = lines.dropDuplicatesWithinWatermark(order_lines.FIELDS).where(F.col("order_item_product_id").isNotNull())
    sales = fresh.groupBy(F.col("order_item_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum("order_item_quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("order_item_subtotal"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )
    run_complete(sales, checkpoint, result)
    return latest_version(spark, result)


def stream_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's units and revenue, kept current while order lines are delivered as a stream."""
    base = work_folder(spark, "stream_product_sales")
    return stream_product_sales_into(
        spark, single_file_source(table_path(folder, "order_item_deliveries")), os.path.join(base, "checkpoint"), os.path.join(base, "result")
    )


STREAM_PRODUCT_SALES_SQL = """
select order_item_product_id as product_id, count(*) as line_count,
       cast(coalesce(sum(order_item_quantity), 0) as bigint) as units, cast(coalesce(sum(order_item_subtotal), 0) as decimal(28,2)) as revenue
from (select distinct order_item_id, order_item_order_id, order_item_product_id, order_item_quantity, order_item_subtotal,
             order_item_product_price from order_item_deliveries)
where order_item_product_id is not null group by 1
"""


def stream_stall_alerts_into(
    spark: SparkSession, log: str, checkpoint: str, result: str, stall_hours: int = 72, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consume all new log entries, then publish the alerts that follow from the log so far, and return them.

    State is one status per order and minute. Every batch publishes the whole set of
    alerts as a new version: those that the log has passed appear without a new change of
    their order, and those that late entries disprove are gone. A restart repeats at most
    the version of the batch that was cut off.
    """
    changes = _stream(spark, log, model.ORDER_STATUS_CHANGES, max_files_per_trigger).where(F.col("order_status").isNotNull())
    latest = changes.groupBy("order_id", "changed_at").agg(F.max(F.struct("change_id", "order_status")).alias("last"))
    known = latest.select("order_id", "changed_at", "last.*")
    run_complete(known, checkpoint, result, report=partial(status_log.stalls, hours=stall_hours))
    return latest_version(spark, result)


def stream_stall_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders left unfinished in one status for over three days, while the status log arrives as a stream."""
    base = work_folder(spark, "stream_stall_alerts")
    return stream_stall_alerts_into(
        spark, single_file_source(table_path(folder, "order_status_changes")), os.path.join(base, "checkpoint"), os.path.join(base, "result")
    )


STREAM_STALL_ALERTS_SQL = f"""
with {status_log.KEPT_CHANGES_SQL}
select order_id, s as order_status, changed_at as since, changed_at + interval 72 hour as alert_at, until as ended_at
from h where s in ('PENDING_PAYMENT', 'PENDING', 'PROCESSING', 'ON_HOLD', 'PAYMENT_REVIEW')
  and coalesce(until, (select max(changed_at) from c)) > changed_at + interval 72 hour
"""
