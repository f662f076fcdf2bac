"""Daily revenue kept current export by export, with a record of how each export changed it.

The record is the only thing that has to be kept: it tells which exports were applied and
what each day's revenue was after them. The published table is derived from it, so a run
that stopped halfway is completed by the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import model
from ..functions import calendar
from ..operators import split_join
from ..session import work_folder
from ..sources import tables

RECORD = "export_id long, order_date date, new_lines long, revenue_before decimal(28,2), revenue_after decimal(28,2), turn long"


def _record(spark: SparkSession, folder: str) -> DataFrame:
    """Day changes of all applied exports. An export that changed no day has one row without a day."""
    return spark.read.schema(RECORD).parquet(folder)


def apply_exports(spark: SparkSession, source: str, record: str, published: str, most_exports: int | None = None) -> int:
    """Apply the next exports in order of arrival, all if `most_exports` is None; returns how many there were.

    `record` and `published` are folders that grow over all runs: the record of changes,
    and daily revenue with one partition per day, of which only changed days are rewritten.
    """
    t = tables(spark, source)
    spark.createDataFrame([], RECORD).write.mode("append").parquet(record)  # so that the first run can read it
    done = _record(spark, record)
    deliveries = t.unique("order_item_deliveries", "delivery_id", "export_id", "arrived_at", "order_item_id", "order_item_order_id", "order_item_subtotal")
    exports = deliveries.groupBy("export_id").agg(F.min("arrived_at").alias("arrived")).orderBy("arrived", "export_id")
    # One row per export, of which there is one an hour; numbering them needs no other rows.
    turns = exports.select(F.col("export_id").alias("_export"), F.row_number().over(Window.orderBy("arrived", "export_id")).cast("long").alias("turn"))
    applied = done.agg(F.coalesce(F.max("turn"), F.lit(0))).first()[0]
    last = turns.agg(F.max("turn")).first()[0] or 0
    upto = last if most_exports is None else min(last, applied + most_exports)
    if upto > applied:
        first = split_join(deliveries, turns.where(F.col("turn") <= upto), "export_id", "_export").groupBy("order_item_id").agg(
            F.min_by(F.struct("export_id", "turn", "order_item_order_id", "order_item_subtotal"), F.struct("turn", "delivery_id")).alias("_line")
        ).select("_line.*").where(F.col("turn") > applied)
        orders = t.orders("order_id", "order_date").select("order_id", calendar.day().alias("order_date"))
        changes = split_join(first, orders, "order_item_order_id", "order_id").groupBy("export_id", "turn", "order_date").agg(
            F.count(F.lit(1)).alias("new_lines"), F.coalesce(F.sum("order_item_subtotal"), F.lit(0)).cast(model.MONEY_SUM).alias("_added")
        )
        before = done.where("order_date is not null").groupBy(F.col("order_date").alias("_day")).agg(F.max_by("revenue_after", "turn").alias("_known"))
        in_turn = Window.partitionBy("order_date").orderBy("turn")
        after = (F.coalesce("_known", F.lit(0)) + F.sum("_added").over(in_turn)).cast(model.MONEY_SUM)
        new = changes.join(before, F.col("order_date") == F.col("_day"), "left").withColumn("revenue_after", after).select(
            "export_id", "order_date", "new_lines", (F.col("revenue_after") - F.col("_added")).cast(model.MONEY_SUM).alias("revenue_before"), "revenue_after", "turn"
        )
        mark = turns.where(F.col("turn") == upto).select(F.col("_export").alias("export_id"), "turn")
        new.unionByName(mark, allowMissingColumns=True).write.mode("append").parquet(record)  # appears as a whole or not at all
    publish(spark, record, published, applied)
    return upto - applied


def publish(spark: SparkSession, record: str, published: str, since: int) -> None:
    """Rewrite the days that changed after export number `since`, or that the published table lacks or shows otherwise."""
    now = _record(spark, record).where("order_date is not null").groupBy("order_date").agg(
        F.max_by("revenue_after", "turn").alias("revenue"), F.sum("new_lines").alias("line_count"), F.max("turn").alias("turn")
    )
    spark.createDataFrame([], "revenue decimal(28,2), line_count long, turn long, order_date date").write.mode("append").partitionBy("order_date").parquet(published)
    shown = spark.read.schema("revenue decimal(28,2), line_count long, turn long, order_date date").parquet(published)
    current = shown.select(F.col("order_date").alias("_day"), F.col("turn").alias("_shown"))
    stale = now.join(current, (F.col("order_date") == F.col("_day")) & (F.col("turn") == F.col("_shown")), "left_anti").checkpoint()
    stale.repartition("order_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_date").parquet(published)


def daily_revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How every export of order lines changed the revenue of each day, while daily revenue is kept published."""
    base = work_folder(spark, "daily_revenue")
    record = os.path.join(base, "record")
    apply_exports(spark, folder, record, os.path.join(base, "published"))
    return _record(spark, record).where("order_date is not null").drop("turn")


DAILY_REVENUE_RESTATEMENTS_SQL = """
with d as (select distinct * from order_item_deliveries),
e as (select export_id, row_number() over (order by min(arrived_at), export_id) as turn from d group by 1),
f as (select order_item_id, arg_min({'e': d.export_id, 't': turn, 'o': order_item_order_id, 's': order_item_subtotal}, (turn, delivery_id)) as x
      from d join e on e.export_id = d.export_id group by 1),
n as (select x.e as export_id, x.t as turn, o.order_date::date as order_date, count(*) as new_lines, coalesce(sum(x.s), 0) as added
      from f join (select distinct order_id, order_date from retail_orders) o on o.order_id = x.o group by 1, 2, 3)
select export_id, order_date, new_lines,
       cast(sum(added) over w - added as decimal(28,2)) as revenue_before, cast(sum(added) over w as decimal(28,2)) as revenue_after
from n window w as (partition by order_date order by turn)
"""
