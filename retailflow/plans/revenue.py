"""Revenue over time: per day, per month, and the best orders and products of each day.

All of these join order lines to orders. Lines are summed per order *before*
the join, which shrinks the larger side to one row per order and lets partial
aggregation absorb any hot order. Every status counts; lines whose order is
missing drop out at the inner join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendar, money, status
from ..model import MONEY_SUM
from ..operators import top_n_per_group
from ..sources import tables

OID, SUB = "order_item_order_id", "order_item_subtotal"


def order_totals(t: tables.RetailTables) -> DataFrame:
    """One row per order id on the lines: line count, units, exact and rounded revenue."""
    items = t.items("order_item_id", OID, "order_item_quantity", SUB)
    return items.groupBy(F.col(OID).alias("order_id")).agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("order_item_quantity").alias("units"),
        money.exact_sum(SUB).alias("exact_revenue"),
        money.revenue(SUB).alias("revenue"),
    )


def orders_with_totals(t: tables.RetailTables) -> DataFrame:
    """Orders that have lines, with their day and totals."""
    orders = t.orders("order_id", "order_date")
    return orders.join(order_totals(t), "order_id").withColumn("day", calendar.day("order_date"))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines and revenue of every day with sales."""
    per_order = orders_with_totals(tables(spark, folder))
    return per_order.groupBy(F.col("day").alias("order_date")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("item_count").cast("bigint").alias("item_count"),
        F.round(F.sum("exact_revenue"), 2).cast(MONEY_SUM).alias("revenue"),
    )


DAILY_REVENUE_SQL = """
with i as (select distinct * from order_items), o as (select distinct * from retail_orders)
select cast(o.order_date as date) as order_date,
       count(distinct o.order_id) as order_count,
       count(*) as item_count,
       cast(round(sum(i.order_item_subtotal), 2) as decimal(28,2)) as revenue
from i join o on o.order_id = i.order_item_order_id
group by 1
"""


def top_orders_per_day(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Each day's orders ranked 1 to n by revenue, ties at the cut kept."""
    per_order = orders_with_totals(tables(spark, folder)).select(
        "order_id", F.col("day").alias("order_date"), "item_count", "revenue"
    )
    best = top_n_per_group(per_order, "order_date", F.col("revenue").desc(), n, "revenue_rank")
    return best.select("order_id", "order_date", "item_count", "revenue", "revenue_rank")


TOP_ORDERS_PER_DAY_SQL = """
with i as (select distinct * from order_items), o as (select distinct * from retail_orders),
per_order as (
  select o.order_id, cast(o.order_date as date) as order_date, count(*) as item_count,
         cast(round(sum(i.order_item_subtotal), 2) as decimal(28,2)) as revenue
  from o join i on o.order_id = i.order_item_order_id
  group by 1, 2),
r as (select *, cast(rank() over (partition by order_date order by revenue desc nulls last) as integer) as revenue_rank
      from per_order)
select * from r where revenue_rank <= 5
"""


def orders_above_daily_average(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose revenue is at least the mean order revenue of their day.

    The comparison is exact: revenue * orders >= sum of revenues, in
    decimals, so an order equal to the mean is kept.
    """
    per_order = orders_with_totals(tables(spark, folder)).select(
        "order_id", F.col("day").alias("order_date"), "revenue"
    )
    days = per_order.groupBy("order_date").agg(
        F.sum("revenue").alias("_day_sum"), F.count("revenue").alias("_day_n")
    )
    joined = per_order.join(days, "order_date")
    return joined.where(F.col("revenue") * F.col("_day_n") >= F.col("_day_sum")).select(
        "order_id",
        "order_date",
        "revenue",
        (F.col("_day_sum").cast("double") / F.col("_day_n")).alias("daily_average"),
    )


ORDERS_ABOVE_DAILY_AVERAGE_SQL = """
with i as (select distinct * from order_items), o as (select distinct * from retail_orders),
per_order as (
  select o.order_id, cast(o.order_date as date) as order_date,
         cast(round(sum(i.order_item_subtotal), 2) as decimal(28,2)) as revenue
  from o join i on o.order_id = i.order_item_order_id group by 1, 2),
d as (select order_date, sum(revenue) as s, count(revenue) as n from per_order group by 1)
select p.order_id, p.order_date, p.revenue, cast(d.s as double) / d.n as daily_average
from per_order p join d using (order_date)
where p.revenue * d.n >= d.s
"""


def lines_per_order_product(t: tables.RetailTables) -> DataFrame:
    """Units and revenue of each order and product, under the names of the line's columns.

    A very large order shrinks to one row per product before it meets the orders.
    """
    items = t.items("order_item_id", OID, "order_item_product_id", "order_item_quantity", SUB)
    return items.groupBy(OID, "order_item_product_id").agg(
        F.sum("order_item_quantity").alias("order_item_quantity"), money.exact_sum(SUB).alias(SUB)
    )


def _lines_with_day_and_product(t: tables.RetailTables) -> DataFrame:
    items = lines_per_order_product(t)
    orders = t.orders("order_id", "order_date")
    products = t.products("product_id", "product_name")
    return items.join(orders, F.col(OID) == F.col("order_id")).join(
        products, F.col("order_item_product_id") == F.col("product_id")
    )


def top_products_per_day(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Each day's product names ranked 1 to n by revenue; names that repeat merge."""
    lines = _lines_with_day_and_product(tables(spark, folder))
    per_name = lines.groupBy(calendar.day("order_date").alias("order_date"), "product_name").agg(
        money.revenue(SUB).alias("revenue")
    )
    best = top_n_per_group(per_name, "order_date", F.col("revenue").desc(), n, "revenue_rank")
    return best.select("order_date", "product_name", "revenue", "revenue_rank")


TOP_PRODUCTS_PER_DAY_SQL = """
with i as (select distinct * from order_items), o as (select distinct * from retail_orders),
g as (
  select cast(o.order_date as date) as order_date, p.product_name,
         cast(round(sum(i.order_item_subtotal), 2) as decimal(28,2)) as revenue
  from i join o on o.order_id = i.order_item_order_id
         join products p on p.product_id = i.order_item_product_id
  group by 1, 2),
r as (select *, cast(rank() over (partition by order_date order by revenue desc nulls last) as integer) as revenue_rank from g)
select * from r where revenue_rank <= 5
"""


def monthly_best_seller(spark: SparkSession, folder: str, first: int = 201307, last: int = 201407) -> DataFrame:
    """The product name with the most units in each month from ``first`` to ``last``, ties kept."""
    t = tables(spark, folder)
    items = lines_per_order_product(t)
    orders = t.orders("order_id", "order_date").where(calendar.in_months(first, last))
    products = t.products("product_id", "product_name")
    lines = items.join(orders, F.col(OID) == F.col("order_id")).join(
        products, F.col("order_item_product_id") == F.col("product_id")
    )
    per_name = lines.groupBy(calendar.year_month().alias("year_month"), "product_name").agg(
        F.sum("order_item_quantity").cast("bigint").alias("units")
    )
    best = top_n_per_group(per_name, "year_month", F.col("units").desc(), 1, "units_rank")
    return best.select("year_month", "product_name", "units", "units_rank")


MONTHLY_BEST_SELLER_SQL = """
with i as (select distinct * from order_items), o as (select distinct * from retail_orders),
g as (
  select cast(year(o.order_date) * 100 + month(o.order_date) as bigint) as year_month, p.product_name,
         cast(sum(i.order_item_quantity) as bigint) as units
  from i join o on o.order_id = i.order_item_order_id
         join products p on p.product_id = i.order_item_product_id
  where year(o.order_date) * 100 + month(o.order_date) between 201307 and 201407
  group by 1, 2),
r as (select *, cast(rank() over (partition by year_month order by units desc nulls last) as integer) as units_rank from g)
select * from r where units_rank <= 1
"""


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each month and its change from the calendar month before."""
    per_order = orders_with_totals(tables(spark, folder))
    months = per_order.groupBy(calendar.year_month().alias("year_month")).agg(
        F.round(F.sum("exact_revenue"), 2).cast(MONEY_SUM).alias("revenue")
    )
    # The previous calendar month as a key, joined rather than taken with
    # lag(), so a month without sales gives a null and not an older month.
    prev_key = F.when(F.col("year_month") % 100 == 1, F.col("year_month") - 89).otherwise(
        F.col("year_month") - 1
    )
    prev = months.select(
        F.col("year_month").alias("_prev_month"), F.col("revenue").alias("previous_revenue")
    )
    joined = months.join(prev, prev_key == F.col("_prev_month"), "left")
    growth = F.when(
        F.col("previous_revenue") != 0,
        (F.col("revenue") - F.col("previous_revenue")).cast("double") / F.col("previous_revenue").cast("double"),
    )
    return joined.select("year_month", "revenue", "previous_revenue", growth.alias("growth"))


MONTHLY_REVENUE_GROWTH_SQL = """
with i as (select distinct * from order_items), o as (select distinct * from retail_orders),
m as (
  select cast(year(o.order_date) * 100 + month(o.order_date) as bigint) as year_month,
         cast(round(sum(i.order_item_subtotal), 2) as decimal(28,2)) as revenue
  from i join o on o.order_id = i.order_item_order_id group by 1)
select m.year_month, m.revenue, p.revenue as previous_revenue,
       case when p.revenue <> 0 then cast((m.revenue - p.revenue) as double) / cast(p.revenue as double) end as growth
from m left join m p
  on p.year_month = case when m.year_month % 100 = 1 then m.year_month - 89 else m.year_month - 1 end
"""


def monthly_department_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of every department in every month."""
    t = tables(spark, folder)
    items = lines_per_order_product(t)
    orders = t.orders("order_id", "order_date")
    # The catalogue tables are small and fixed; Spark broadcasts them after
    # checking their size against its broadcast threshold.
    catalogue = (
        t.products("product_id", "product_category_id")
        .join(t.categories("category_id", "category_department_id"),
              F.col("product_category_id") == F.col("category_id"))
        .join(t.departments(), F.col("category_department_id") == F.col("department_id"))
        .select("product_id", "department_id", "department_name")
    )
    lines = items.join(catalogue, F.col("order_item_product_id") == F.col("product_id")).join(
        orders, F.col(OID) == F.col("order_id")
    )
    return lines.groupBy(
        calendar.year_month().alias("year_month"), "department_id", "department_name"
    ).agg(money.revenue(SUB).alias("revenue"))


MONTHLY_DEPARTMENT_REVENUE_SQL = """
with i as (select distinct * from order_items), o as (select distinct * from retail_orders)
select cast(year(o.order_date) * 100 + month(o.order_date) as bigint) as year_month,
       d.department_id, d.department_name,
       cast(round(sum(i.order_item_subtotal), 2) as decimal(28,2)) as revenue
from i join o on o.order_id = i.order_item_order_id
       join products p on p.product_id = i.order_item_product_id
       join categories c on c.category_id = p.product_category_id
       join departments d on d.department_id = c.category_department_id
group by 1, 2, 3
"""


def basket_size_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Average lines, units and revenue per order for every day."""
    per_order = orders_with_totals(tables(spark, folder))
    return per_order.groupBy(F.col("day").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("item_count").alias("avg_lines"),
        F.avg(F.coalesce(F.col("units"), F.lit(0)).cast("double")).alias("avg_units"),
        (F.sum(F.coalesce("exact_revenue", F.lit(0))).cast("double") / F.count(F.lit(1))).alias(
            "avg_revenue"
        ),
    )


BASKET_SIZE_PER_DAY_SQL = """
with i as (select distinct * from order_items), o as (select distinct * from retail_orders),
per_order as (
  select o.order_id, cast(o.order_date as date) as order_date, count(*) as lines,
         coalesce(sum(i.order_item_quantity), 0) as units,
         coalesce(sum(i.order_item_subtotal), 0) as revenue
  from o join i on o.order_id = i.order_item_order_id group by 1, 2)
select order_date, count(*) as orders, avg(lines) as avg_lines, avg(units) as avg_units,
       cast(sum(revenue) as double) / count(*) as avg_revenue
from per_order group by 1
"""


def product_rolling_units(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Units of each product per sales day, and over the ``days`` days ending that day.

    Lines are summed per (product, day) first, so the window runs over at
    most one row per calendar day of a product, however many lines the
    product has; the frame is a range of calendar days, so days without
    sales count as zero.
    """
    t = tables(spark, folder)
    items = lines_per_order_product(t).where(F.col("order_item_product_id").isNotNull())
    orders = t.orders("order_id", "order_date")
    lines = items.join(orders, F.col(OID) == F.col("order_id"))
    per_day = lines.groupBy(
        F.col("order_item_product_id").alias("product_id"), calendar.day().alias("order_date")
    ).agg(F.coalesce(F.sum("order_item_quantity"), F.lit(0)).cast("bigint").alias("units"))
    day_number = F.datediff("order_date", F.lit("1970-01-01").cast("date"))
    frame = Window.partitionBy("product_id").orderBy(day_number).rangeBetween(-(int(days) - 1), 0)
    return per_day.withColumn("rolling_units", F.sum("units").over(frame))


PRODUCT_ROLLING_UNITS_SQL = """
with i as (select distinct * from order_items where order_item_product_id is not null),
o as (select distinct order_id, order_date from retail_orders),
d as (select i.order_item_product_id as product_id, cast(o.order_date as date) as order_date,
             cast(coalesce(sum(i.order_item_quantity), 0) as bigint) as units
      from i join o on o.order_id = i.order_item_order_id group by 1, 2)
select a.product_id, a.order_date, a.units, cast(sum(b.units) as bigint) as rolling_units
from d a join d b on a.product_id = b.product_id and b.order_date between a.order_date - 6 and a.order_date
group by 1, 2, 3
"""


def weekly_revenue_by_status_group(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per ISO week (Monday start) and status group.

    Statuses are cleaned first (case, blanks, tabs, spaces for '_'), then
    grouped as finished, pending or lost; anything else, null included, is
    'unknown'. Only orders with lines count; revenue is rounded half up.
    """
    t = tables(spark, folder)
    orders = t.orders("order_id", "order_date", "order_status")
    per_order = orders.join(order_totals(t), "order_id")
    group = status.bucket(status.normalized("order_status"), status.STATUS_GROUP_RULES, "unknown")
    week = F.to_date(F.date_trunc("week", F.to_date("order_date")))
    return per_order.groupBy(week.alias("week_start"), group.alias("status_group")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.round(F.sum("exact_revenue"), 2).cast(MONEY_SUM).alias("revenue"),
    )


WEEKLY_REVENUE_BY_STATUS_GROUP_SQL = """
with i as (select distinct * from order_items), o as (select distinct * from retail_orders),
po as (select o.order_id, o.order_date, o.order_status, sum(i.order_item_subtotal) as r
       from o join i on o.order_id = i.order_item_order_id group by 1, 2, 3),
n as (select *, regexp_replace(upper(trim(order_status, ' 	')), '[ 	]+', '_', 'g') as s from po)
select cast(date_trunc('week', cast(order_date as date)) as date) as week_start,
  case when s in ('COMPLETE', 'CLOSED') then 'finished'
       when s in ('PENDING', 'PENDING_PAYMENT', 'PROCESSING', 'ON_HOLD', 'PAYMENT_REVIEW') then 'pending'
       when s in ('CANCELED', 'SUSPECTED_FRAUD') then 'lost' else 'unknown' end as status_group,
  count(*) as orders, cast(round(sum(r), 2) as decimal(28,2)) as revenue
from n group by 1, 2
"""


def basket_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the orders whose lines reach a department, and how many mix departments.

    Lines are reduced to distinct (order, department) pairs first (partial
    aggregation), then counted per order, so an order with many lines costs
    one row per department it touches. Lines whose product, category or
    department is unknown are left out; every status counts.
    """
    t = tables(spark, folder)
    items = t.items("order_item_id", OID, "order_item_product_id")
    catalogue = t.products("product_id", "product_category_id").join(
        t.categories("category_id", "category_department_id"),
        F.col("product_category_id") == F.col("category_id"),
    ).join(t.departments("department_id"), F.col("category_department_id") == F.col("department_id"))
    pairs = (
        items.join(catalogue, F.col("order_item_product_id") == F.col("product_id"))
        .select(F.col(OID).alias("order_id"), "department_id")
        .distinct()
    )
    per_order = pairs.groupBy("order_id").agg(F.count(F.lit(1)).alias("_departments"))
    dated = per_order.join(t.orders("order_id", "order_date"), "order_id")
    months = dated.groupBy(calendar.year_month().alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("_departments") > 1, 1)).alias("mixed_orders"),
    )
    return months.withColumn("mixed_share", F.col("mixed_orders") / F.col("orders"))


BASKET_CATEGORY_MIX_SQL = """
with i as (select distinct * from order_items), o as (select distinct order_id, order_date from retail_orders),
p as (select distinct i.order_item_order_id as order_id, c.category_department_id as d
      from i join products pr on pr.product_id = i.order_item_product_id
             join categories c on c.category_id = pr.product_category_id
             join departments d on d.department_id = c.category_department_id),
po as (select order_id, count(*) as n from p group by 1)
select cast(year(o.order_date) * 100 + month(o.order_date) as bigint) as year_month, count(*) as orders,
       count(*) filter (where po.n > 1) as mixed_orders, (count(*) filter (where po.n > 1)) / count(*) as mixed_share
from po join o using (order_id) group by 1
"""


def revenue_with_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and customers by month, department and category, with subtotals for each level and the grand total.

    An order is counted at each level on its first row there, and so is a customer. Sums of
    these marks per month and category are a small table, from which all levels are built,
    so no task has to hold the ids of every level.
    """
    t = tables(spark, folder)
    lines = t.items("order_item_id", "order_item_order_id", "order_item_product_id", "order_item_subtotal")
    per_product = lines.groupBy("order_item_order_id", "order_item_product_id").agg(F.sum("order_item_subtotal").alias("_revenue"))
    shelves = (
        t.products("product_id", "product_category_id")
        .join(t.categories(), F.col("product_category_id") == F.col("category_id"))
        .join(t.departments(), F.col("category_department_id") == F.col("department_id"))
    )
    orders = t.orders("order_id", "order_date", "order_customer_id")
    levels = ["year_month", "department_id", "department_name", "category_id", "category_name"]
    sizes = (5, 3, 1, 0)

    def firsts(key: str, name: str) -> dict[str, Column]:
        """For each level, 1 on the first row that `key` has in a group of it, else 0."""
        before = lambda n: F.lag(F.struct(F.lit(0), *levels[:n])).over(Window.partitionBy(key).orderBy(*levels))
        new = {n: ~before(n).eqNullSafe(F.struct(F.lit(0), *levels[:n])) for n in sizes}
        return {f"{name}{n}": (F.col(key).isNotNull() & first).cast("long") for n, first in new.items()}

    rows = (
        per_product.join(shelves, F.col("order_item_product_id") == F.col("product_id"))
        .join(orders, F.col("order_item_order_id") == F.col("order_id"))
        .select("order_id", "order_customer_id", calendar.year_month().alias("year_month"), *levels[1:], "_revenue")
    )
    totals = lambda *names: [F.sum(f"{name}{n}").alias(f"{name}{n}") for name in names for n in sizes]
    per_customer = rows.withColumns(firsts("order_id", "_orders")).groupBy("order_customer_id", *levels).agg(F.sum("_revenue").alias("_revenue"), *totals("_orders"))
    per_shelf = per_customer.withColumns(firsts("order_customer_id", "_customers")).groupBy(*levels).agg(F.sum("_revenue").alias("_revenue"), *totals("_orders", "_customers"))

    level = (F.lit(3) - F.grouping("year_month") - F.grouping("department_id") - F.grouping("category_id")).cast("int")
    report = per_shelf.groupingSets([[F.col(c) for c in levels[:n]] for n in sizes], *levels).agg(
        level.alias("level"), F.coalesce(F.sum("_revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"), *totals("_orders", "_customers"), F.count(F.lit(1)).alias("_rows"),
    )
    at_level = lambda name: F.element_at(F.array(*(f"{name}{n}" for n in reversed(sizes))), F.col("level") + 1)
    return report.where("_rows > 0").select("level", *levels, "revenue", at_level("_orders").alias("order_count"), at_level("_customers").alias("customer_count"))


REVENUE_WITH_SUBTOTALS_SQL = """
with i as (select distinct * from order_items), o as (select distinct * from retail_orders),
l as (select year(order_date) * 100 + month(order_date) as year_month, department_id, department_name, category_id, category_name,
             order_item_subtotal as s, order_id, order_customer_id as cid
      from i join o on order_id = order_item_order_id join products on product_id = order_item_product_id
      join categories on category_id = product_category_id join departments on department_id = category_department_id)
select cast(3 - grouping(year_month) - grouping(department_id) - grouping(category_id) as integer) as level,
       year_month, department_id, department_name, category_id, category_name,
       cast(coalesce(sum(s), 0) as decimal(28,2)) as revenue, count(distinct order_id) as order_count, count(distinct cid) as customer_count
from l group by grouping sets ((year_month, department_id, department_name, category_id, category_name),
                               (year_month, department_id, department_name), (year_month), ())
having count(*) > 0
"""
