"""Reports over the hourly deliveries of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendar
from ..operators import split_join
from ..sources import tables


def late_line_report(spark: SparkSession, folder: str, min_days: int = 14) -> DataFrame:
    """Lines whose order is dated at least `min_days` before the usual day of their export.

    A line belongs to the export that delivered it first. The usual day of an export is the
    latest day for which over half of its lines have an order of that day or a later one.
    It comes from line counts per day, so a very large export is never put in order.
    """
    t = tables(spark, folder)
    first = t.raw("order_item_deliveries").groupBy("order_item_id").agg(
        F.min_by(F.struct("export_id", "order_item_order_id"), F.struct("arrived_at", "delivery_id")).alias("_first")
    ).select("order_item_id", "_first.*")
    orders = t.orders("order_id", "order_date")
    lines = split_join(first, orders, "order_item_order_id", "order_id").select(
        "order_item_id", "export_id", calendar.day().alias("order_day")
    )
    per_day = lines.groupBy("export_id", "order_day").agg(F.count(F.lit(1)).alias("_lines"))
    export = Window.partitionBy("export_id")
    since = F.sum("_lines").over(export.orderBy(F.col("order_day").desc()))
    usual = (
        per_day.withColumn("_since", since).withColumn("_all", F.sum("_lines").over(export))
        .where(F.col("_since") * 2 > F.col("_all"))
        .groupBy(F.col("export_id").alias("_export")).agg(F.max("order_day").alias("usual_day"))
    )
    late = split_join(lines, usual, "export_id", "_export").withColumn("days_late", F.datediff("usual_day", "order_day"))
    return late.where(F.col("days_late") >= min_days).select("order_item_id", "export_id", "order_day", "usual_day", "days_late")


LATE_LINE_REPORT_SQL = """
with f as (select order_item_id, arg_min((export_id, order_item_order_id), (arrived_at, delivery_id)) as x
           from order_item_deliveries group by 1),
l as (select f.order_item_id, x[1] as export_id, o.order_date::date as order_day
      from f join (select distinct order_id, order_date from retail_orders) o on o.order_id = x[2]),
d as (select a.export_id, a.order_day, (select count(*) from l b where b.export_id = a.export_id and b.order_day >= a.order_day) as since
      from (select distinct export_id, order_day from l) a),
u as (select d.export_id, max(order_day) as usual_day
      from d join (select export_id, count(*) as n from l group by 1) c using (export_id) where 2 * since > n group by 1)
select l.order_item_id, l.export_id, l.order_day, u.usual_day, cast(u.usual_day - l.order_day as integer) as days_late
from l join u using (export_id) where u.usual_day - l.order_day >= 14
"""


def latest_before(events: DataFrame, key: str, at: str, changes: DataFrame, changes_key: str, changed_at: str, value: str) -> DataFrame:
    """For each distinct `key` and `at` of `events`, the latest of `changes` up to then: `_key`, `_at`, `value`, `changed_at`.

    `changes` has one row per key and time. Both sides go through one window per key that
    carries the latest change forward. It holds one row per distinct time, however many
    events share it. Keys and times without an earlier change get nulls.
    """
    asked = events.select(F.col(key).alias("_key"), F.col(at).alias("_at")).distinct().withColumn("_change", F.lit(None).cast(
        changes.select(F.struct(value, changed_at)).schema[0].dataType
    ))
    known = changes.select(F.col(changes_key).alias("_key"), F.col(changed_at).alias("_at"), F.struct(value, changed_at).alias("_change"))
    rows = known.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)))
    upto = Window.partitionBy("_key").orderBy("_at", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = rows.withColumn("_change", F.last("_change", ignorenulls=True).over(upto)).where("_asked")
    return carried.select("_key", "_at", f"_change.{value}", f"_change.{changed_at}")


def delivered_line_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery of an order line with the status its order held when it arrived."""
    t = tables(spark, folder)
    lines = t.unique("order_item_deliveries", "delivery_id", "order_item_id", "order_item_order_id", "arrived_at")
    changes = t.raw("order_status_changes").where(F.col("order_status").isNotNull()).groupBy("order_id", "changed_at").agg(
        F.max_by("order_status", "change_id").alias("order_status")
    )
    status = latest_before(lines, "order_item_order_id", "arrived_at", changes, "order_id", "changed_at", "order_status")
    same = (F.col("order_item_order_id") == F.col("_key")) & (F.col("arrived_at") == F.col("_at"))
    return lines.join(status, same & (F.xxhash64("order_item_order_id") == F.xxhash64("_key"))).select(
        "delivery_id", "order_item_id", F.col("order_item_order_id").alias("order_id"), "arrived_at", "order_status",
        F.col("changed_at").alias("last_changed_at"),
    )


DELIVERED_LINE_STATUS_SQL = """
with d as (select distinct delivery_id, order_item_id, order_item_order_id as order_id, arrived_at from order_item_deliveries),
c as (select order_id, changed_at, arg_max(order_status, change_id) as order_status
      from order_status_changes where order_status is not null group by 1, 2)
select d.*, c.order_status, c.changed_at as last_changed_at
from d asof left join c on d.order_id = c.order_id and d.arrived_at >= c.changed_at
"""
