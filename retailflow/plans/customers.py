"""Customer and city reports: best customers, summaries, cohorts and city revenue.

Revenue is first summed per order and then per customer, and only the small
per-customer result meets the customer table. Grouping by city relies on
partial aggregation, which matters because one city holds about a third of
all customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendar
from ..model import CUSTOMERS, MONEY_SUM
from ..operators import split_join, top_k, top_n_per_group, with_group_values
from ..sources import files, tables
from .revenue import order_totals

CUST = "order_customer_id"


def customer_totals(t: tables.RetailTables) -> DataFrame:
    """Exact revenue per ordering customer id, over orders that have lines."""
    orders = t.orders("order_id", CUST).where(F.col(CUST).isNotNull())
    per_order = orders.join(order_totals(t), "order_id")
    return per_order.groupBy(F.col(CUST).alias("customer_id")).agg(
        F.sum("exact_revenue").alias("_exact")
    )


def _rounded(col: str = "_exact") -> Column:
    return F.round(col, 2).cast(MONEY_SUM)


def top_customers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most revenue; ties to the lower id."""
    t = tables(spark, folder)
    customers = t.customers("customer_id", "customer_fname", "customer_lname")
    named = customer_totals(t).join(customers, "customer_id").select(
        "customer_id",
        F.concat_ws(" ", "customer_fname", "customer_lname").alias("customer_name"),
        _rounded().alias("revenue"),
    )
    return top_k(named, [F.col("revenue").desc(), F.col("customer_id")], k)


TOP_CUSTOMERS_SQL = """
with i as (select distinct * from order_items), o as (select distinct * from retail_orders),
c as (select distinct * from customers)
select c.customer_id, concat_ws(' ', c.customer_fname, c.customer_lname) as customer_name,
       cast(round(sum(i.order_item_subtotal), 2) as decimal(28,2)) as revenue
from i join o on o.order_id = i.order_item_order_id join c on c.customer_id = o.order_customer_id
group by 1, 2 order by revenue desc nulls last, customer_id limit 10
"""


def top_customers_per_state(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The ``n`` customers with the most revenue in each state, ties at the cut kept."""
    t = tables(spark, folder)
    customers = t.customers("customer_id", "customer_state")
    per_customer = customer_totals(t).join(customers, "customer_id").select(
        "customer_state", "customer_id", _rounded().alias("revenue")
    )
    best = top_n_per_group(per_customer, "customer_state", F.col("revenue").desc(), n, "revenue_rank")
    return best.select("customer_state", "customer_id", "revenue", "revenue_rank")


TOP_CUSTOMERS_PER_STATE_SQL = """
with i as (select distinct * from order_items), o as (select distinct * from retail_orders),
c as (select distinct * from customers),
g as (select c.customer_state, c.customer_id, cast(round(sum(i.order_item_subtotal), 2) as decimal(28,2)) as revenue
      from i join o on o.order_id = i.order_item_order_id join c on c.customer_id = o.order_customer_id
      group by 1, 2),
r as (select *, cast(rank() over (partition by customer_state order by revenue desc nulls last) as integer) as revenue_rank from g)
select * from r where revenue_rank <= 3
"""


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's order count, first and last order day, and revenue."""
    t = tables(spark, folder)
    orders = t.orders("order_id", "order_date", CUST).where(F.col(CUST).isNotNull())
    per_order = orders.join(order_totals(t), "order_id", "left")
    per_customer = per_order.groupBy(F.col(CUST).alias("customer_id")).agg(
        F.count(F.lit(1)).alias("_orders"),
        F.min(calendar.day()).alias("first_order_day"),
        F.max(calendar.day()).alias("last_order_day"),
        F.sum("exact_revenue").alias("_exact"),
    )
    customers = t.customers("customer_id")
    joined = customers.join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id",
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("order_count"),
        "first_order_day",
        "last_order_day",
        F.coalesce(_rounded(), F.lit(0).cast(MONEY_SUM)).alias("revenue"),
    )


CUSTOMER_ORDER_SUMMARY_SQL = """
with i as (select distinct * from order_items), o as (select distinct * from retail_orders),
c as (select distinct customer_id from customers),
po as (select o.order_id, o.order_customer_id, o.order_date, sum(i.order_item_subtotal) as rev
       from o left join i on o.order_id = i.order_item_order_id group by 1, 2, 3),
pc as (select order_customer_id, count(*) as n, min(cast(order_date as date)) as f, max(cast(order_date as date)) as l,
              sum(rev) as rev from po group by 1)
select c.customer_id, coalesce(pc.n, 0) as order_count, pc.f as first_order_day, pc.l as last_order_day,
       cast(coalesce(round(pc.rev, 2), 0) as decimal(28,2)) as revenue
from c left join pc on pc.order_customer_id = c.customer_id
"""


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose id appears on no order."""
    t = tables(spark, folder)
    ordering = t.raw("retail_orders").select(F.col(CUST).alias("_cid")).distinct()
    customers = t.customers("customer_id", "customer_city", "customer_state")
    return customers.join(ordering, F.col("customer_id") == F.col("_cid"), "left_anti")


CUSTOMERS_WITHOUT_ORDERS_SQL = """
select distinct customer_id, customer_city, customer_state from customers
where customer_id not in (select order_customer_id from retail_orders where order_customer_id is not null)
"""


def customer_running_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's spending per order day and the running total to date.

    The window runs over a customer's order days (one row per day after the
    aggregation), never over raw lines.
    """
    t = tables(spark, folder)
    orders = t.orders("order_id", "order_date", CUST).where(F.col(CUST).isNotNull())
    per_order = orders.join(order_totals(t), "order_id")
    per_day = per_order.groupBy(
        F.col(CUST).alias("customer_id"), calendar.day().alias("order_day")
    ).agg(F.coalesce(F.sum("exact_revenue"), F.lit(0)).cast(MONEY_SUM).alias("day_revenue"))
    w = Window.partitionBy("customer_id").orderBy("order_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_day.withColumn(
        "running_revenue", F.sum("day_revenue").over(w).cast("decimal(38,2)")
    )


CUSTOMER_RUNNING_SPEND_SQL = """
with i as (select distinct * from order_items), o as (select distinct * from retail_orders),
d as (select o.order_customer_id as customer_id, cast(o.order_date as date) as order_day,
             cast(coalesce(sum(i.order_item_subtotal), 0) as decimal(28,2)) as day_revenue
      from i join o on o.order_id = i.order_item_order_id where o.order_customer_id is not null group by 1, 2)
select *, cast(sum(day_revenue) over (partition by customer_id order by order_day
        rows between unbounded preceding and current row) as decimal(38,2)) as running_revenue
from d
"""


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-order monthly cohort that orders again k months later."""
    t = tables(spark, folder)
    orders = t.orders("order_id", "order_date", CUST).where(F.col(CUST).isNotNull())
    active = orders.select(
        F.col(CUST).alias("customer_id"), calendar.year_month().alias("year_month")
    ).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("year_month").alias("cohort_month"))

    def months(ym: Column) -> Column:
        return F.floor(ym / 100) * 12 + ym % 100

    offsets = active.join(cohorts, "customer_id").select(
        "cohort_month",
        (months(F.col("year_month")) - months(F.col("cohort_month"))).cast("int").alias("months_since"),
    )
    counts = offsets.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


CUSTOMER_COHORT_RETENTION_SQL = """
with a as (select distinct order_customer_id as c, year(order_date) * 100 + month(order_date) as ym
           from retail_orders where order_customer_id is not null),
h as (select c, min(ym) as cm from a group by 1),
s as (select cm, count(*) as n from h group by 1),
k as (select h.cm, cast((a.ym // 100) * 12 + a.ym % 100 - ((h.cm // 100) * 12 + h.cm % 100) as integer) as ms, count(*) as act
      from a join h using (c) group by 1, 2)
select cast(k.cm as bigint) as cohort_month, k.ms as months_since, s.n as cohort_size, k.act as active_customers,
       k.act / s.n as retention
from k join s using (cm)
"""


def city_revenue_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of every customer city exactly as stored; no row limit."""
    t = tables(spark, folder)
    customers = t.customers("customer_id", "customer_city")
    per_city = customer_totals(t).join(customers, "customer_id").groupBy("customer_city").agg(
        F.sum("_exact").alias("_exact")
    )
    return per_city.select("customer_city", _rounded().alias("revenue"))


CITY_REVENUE_SQL = """
with i as (select distinct * from order_items), o as (select distinct * from retail_orders),
c as (select distinct * from customers)
select c.customer_city, cast(round(sum(i.order_item_subtotal), 2) as decimal(28,2)) as revenue
from i join o on o.order_id = i.order_item_order_id join c on c.customer_id = o.order_customer_id
group by 1
"""


def city_revenue(
    spark: SparkSession, folder: str, table: str = "avrotbl", database: str = "default"
) -> DataFrame:
    """City revenue, published as a managed Snappy Avro table (replaced on rerun) and read back."""
    name = files.publish_avro_table(city_revenue_rows(spark, folder), table, database)
    return spark.table(name)


def top_cities(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` cities with the most revenue; ties by city name."""
    return top_k(
        city_revenue_rows(spark, folder), [F.col("revenue").desc(), F.col("customer_city")], k
    )


TOP_CITIES_SQL = f"""
select * from ({CITY_REVENUE_SQL}) order by revenue desc nulls last, customer_city nulls first limit 5
"""


def repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's ordering customers who had already ordered in an earlier month."""
    t = tables(spark, folder)
    orders = t.orders("order_id", "order_date", CUST).where(F.col(CUST).isNotNull())
    active = orders.select(
        F.col(CUST).alias("customer_id"), calendar.year_month().alias("year_month")
    ).distinct()
    first = active.groupBy("customer_id").agg(F.min("year_month").alias("_first"))
    flagged = active.join(first, "customer_id")
    months = flagged.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("_first") < F.col("year_month"), 1)).alias("returning_customers"),
    )
    return months.withColumn("repeat_rate", F.col("returning_customers") / F.col("customers"))


REPEAT_CUSTOMER_RATE_SQL = """
with a as (select distinct order_customer_id as c, cast(year(order_date) * 100 + month(order_date) as bigint) as ym
           from retail_orders where order_customer_id is not null),
f as (select c, min(ym) as fm from a group by 1)
select a.ym as year_month, count(*) as customers, count(*) filter (where f.fm < a.ym) as returning_customers,
       count(*) filter (where f.fm < a.ym) / count(*) as repeat_rate
from a join f using (c) group by 1
"""


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each ordering customer's revenue in the first 90 and 365 days after the first order, and in total.

    The first order day counts every order of the customer, with or without
    lines; windows are [first day, first day + 90 days) and likewise for
    365. Orders are totalled per customer and day first, so a customer has
    few rows however many orders there are.
    """
    t = tables(spark, folder)
    orders = t.orders("order_id", "order_date", CUST).where(F.col(CUST).isNotNull())
    per_day = orders.join(order_totals(t), "order_id", "left").groupBy(CUST, calendar.day().alias("_day")).agg(
        F.sum("exact_revenue").alias("exact_revenue")
    )
    with_first = with_group_values(per_day, CUST, first_order_day=F.min("_day"))
    age = F.datediff("_day", "first_order_day")

    def within(days: int) -> Column:
        total = F.sum(F.when(age < days, F.col("exact_revenue")))
        return F.coalesce(F.round(total, 2), F.lit(0)).cast(MONEY_SUM)

    return with_first.groupBy(F.col(CUST).alias("customer_id"), "first_order_day").agg(
        within(90).alias("revenue_90d"),
        within(365).alias("revenue_365d"),
        F.coalesce(F.round(F.sum("exact_revenue"), 2), F.lit(0)).cast(MONEY_SUM).alias("revenue_total"),
    )


CUSTOMER_LIFETIME_VALUE_SQL = """
with i as (select distinct * from order_items), o as (select distinct * from retail_orders where order_customer_id is not null),
po as (select o.order_id, o.order_customer_id as c, cast(o.order_date as date) as d, sum(i.order_item_subtotal) as r
       from o left join i on o.order_id = i.order_item_order_id group by 1, 2, 3),
f as (select c, min(d) as first_day from po group by 1)
select po.c as customer_id, f.first_day as first_order_day,
  cast(coalesce(round(sum(case when po.d - f.first_day < 90 then po.r end), 2), 0) as decimal(28,2)) as revenue_90d,
  cast(coalesce(round(sum(case when po.d - f.first_day < 365 then po.r end), 2), 0) as decimal(28,2)) as revenue_365d,
  cast(coalesce(round(sum(po.r), 2), 0) as decimal(28,2)) as revenue_total
from po join f using (c) group by 1, 2
"""


#: What analysts see instead of emails and passwords.
MASK = "XXXXXXXXX"


def masked_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer once, email and password masked, and every city under its most frequent spelling.

    Cities are the same if they are equal in lower case and without white space around them.
    Of equally frequent spellings the first by code points is taken.
    """
    customers = tables(spark, folder).customers()
    city = F.regexp_replace("customer_city", r"(?U)^\s+|\s+$", "")
    customers = customers.withColumn("customer_city", city).withColumn("_city", F.lower("customer_city"))
    spellings = customers.groupBy("_city", "customer_city").agg(F.count(F.lit(1)).alias("_n"))
    names = spellings.groupBy(F.col("_city").alias("_key")).agg(
        F.min_by("customer_city", F.struct(-F.col("_n"), "customer_city")).alias("_name")
    )
    named = split_join(customers, names, "_city", "_key", "left")
    changed = {"customer_email": F.lit(MASK), "customer_password": F.lit(MASK), "customer_city": F.col("_name")}
    return named.select(*[changed.get(c, F.col(c)).alias(c) for c in CUSTOMERS.fieldNames()])


def customers_for_analysts(
    spark: SparkSession, folder: str, table: str = "customers_for_analysts", database: str = "default"
) -> DataFrame:
    """The masked customers, published as a table that a rerun replaces."""
    return spark.table(files.save_table(masked_customers(spark, folder), database, table))


CUSTOMERS_FOR_ANALYSTS_SQL = """
with c as (select distinct * replace (trim(customer_city, e' \\t\\n\\r') as customer_city) from customers),
s as (select lower(customer_city) as k, customer_city as name, count(*) as n from c group by 1, 2),
b as (select k, name from s qualify row_number() over (partition by k order by n desc, name) = 1)
select c.* replace ('XXXXXXXXX' as customer_email, 'XXXXXXXXX' as customer_password, b.name as customer_city)
from c left join b on b.k = lower(c.customer_city)
"""
