"""What the shop knew of a customer when an order came in, for models that must not see the future."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendar
from ..model import MONEY_SUM
from ..operators import split_join
from ..sources import tables

#: Statuses of orders that brought nothing.
LOST = ("CANCELED", "SUSPECTED_FRAUD")


def customer_history_at_order(spark: SparkSession, folder: str) -> DataFrame:
    """For every order of a known customer, that customer's earlier orders as they stood when its day began.

    All that happens to a customer is totalled per day first: orders, their revenue, and
    orders that become lost or stop being so. One window per customer then runs over days,
    of which there are few, however many orders a customer has.
    """
    t = tables(spark, folder)
    orders = t.orders("order_id", "order_customer_id", "order_date").where(F.col("order_customer_id").isNotNull()).select(
        "order_id", F.col("order_customer_id").alias("customer_id"), calendar.day().alias("order_day")
    )
    revenue = t.items("order_item_id", "order_item_order_id", "order_item_subtotal").groupBy(F.col("order_item_order_id").alias("_order")).agg(
        F.sum("order_item_subtotal").alias("revenue")
    )
    placed = orders.join(revenue, F.col("order_id") == F.col("_order"), "left").groupBy("customer_id", F.col("order_day").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )

    # An order's last change of a day shows from the next day on, and from the day after the order at the earliest.
    known = t.raw("order_status_changes").where(F.col("order_status").isNotNull())
    last = known.groupBy(F.col("order_id").alias("_order"), F.date_add(F.to_date("changed_at"), 1).alias("day")).agg(
        F.max_by("order_status", F.struct("changed_at", "change_id")).isin(*LOST).cast("int").alias("lost")
    )
    before = F.coalesce(F.lag("lost").over(Window.partitionBy("_order").orderBy("day")), F.lit(0))
    steps = last.withColumn("step", F.col("lost") - before).where("step != 0")
    lost = orders.join(steps, F.col("order_id") == F.col("_order")).groupBy(
        "customer_id", F.greatest("day", F.date_add("order_day", 1)).alias("day")
    ).agg(F.sum("step").alias("lost"))

    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [placed, lost]).groupBy("customer_id", "day").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders", "revenue", "lost"))
    )
    in_time = Window.partitionBy("customer_id").orderBy("day")
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    history = days.select(
        F.col("customer_id").alias("_customer"), F.col("day").alias("_day"), F.coalesce(F.sum("orders").over(earlier), F.lit(0)).alias("earlier_orders"),
        F.datediff("day", F.max(F.when(F.col("orders") > 0, F.col("day"))).over(earlier)).alias("days_since_last"),
        F.coalesce(F.sum("revenue").over(earlier), F.lit(0)).cast(MONEY_SUM).alias("earlier_revenue"), F.sum("lost").over(in_time).alias("earlier_lost"),
        F.col("orders").alias("_orders"),
    ).where("_orders > 0")
    columns = ["earlier_orders", "days_since_last", "earlier_revenue", "earlier_lost"]
    return split_join(
        orders.withColumn("_at", F.struct("customer_id", "order_day")), history.select(F.struct(F.col("_customer").alias("customer_id"), F.col("_day").alias("order_day")).alias("_of"), *columns), "_at", "_of"
    ).select("order_id", "customer_id", "order_day", *columns)


CUSTOMER_HISTORY_AT_ORDER_SQL = """
with o as (select distinct order_id, order_customer_id as customer_id, order_date::date as order_day from retail_orders where order_customer_id is not null),
r as (select order_item_order_id as order_id, sum(order_item_subtotal) as revenue from (select distinct * from order_items) group by 1),
p as (select o.*, coalesce(r.revenue, 0) as revenue from o left join r using (order_id)),
c as (select order_id, changed_at, arg_max(order_status, change_id) as s from order_status_changes where order_status is not null group by 1, 2),
pairs as (select a.order_id, b.order_id as other, b.order_day as other_day, b.revenue, a.order_day
          from o a join p b on a.customer_id = b.customer_id and b.order_day < a.order_day),
stood as (select pairs.*, c.s from pairs asof left join c on pairs.other = c.order_id and pairs.order_day::timestamp > c.changed_at)
select o.order_id, o.customer_id, o.order_day, count(other) as earlier_orders, cast(o.order_day - max(other_day) as integer) as days_since_last,
       cast(coalesce(sum(revenue), 0) as decimal(28,2)) as earlier_revenue, count(*) filter (s in ('CANCELED', 'SUSPECTED_FRAUD')) as earlier_lost
from o left join stood on stood.order_id = o.order_id group by 1, 2, 3
"""
