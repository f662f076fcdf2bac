"""Catalogue reports: best sellers per category, departments, products and prices.

The catalogue tables (products, categories, departments) have a fixed size
that does not grow with sales, so Spark's size check lets it broadcast them
and the large order-line side is never shuffled to meet them. Category and
product names are grouped exactly as stored: two products sharing a name are
one group, as in the shop's reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar, money
from ..model import MONEY_SUM
from ..operators import ranked, top_k, top_n_per_group, with_group_values
from ..sources import tables
from .revenue import lines_per_order_product

OID, PID, SUB = "order_item_order_id", "order_item_product_id", "order_item_subtotal"


def _lines_with_category(t: tables.RetailTables, with_department: bool = False) -> DataFrame:
    items = t.items("order_item_id", PID, SUB)
    catalogue = t.products("product_id", "product_name", "product_category_id").join(
        t.categories(), F.col("product_category_id") == F.col("category_id")
    )
    if with_department:
        catalogue = catalogue.join(
            t.departments(), F.col("category_department_id") == F.col("department_id")
        )
    return items.join(catalogue, F.col(PID) == F.col("product_id"))


def _revenue_per_category_and_name(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines_with_category(tables(spark, folder))
    return lines.groupBy("category_name", "product_name").agg(money.revenue(SUB).alias("revenue"))


def category_best_sellers(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Products at the top ``n`` revenue levels (dense rank) of each category name."""
    per_name = _revenue_per_category_and_name(spark, folder)
    best = top_n_per_group(
        per_name, "category_name", F.col("revenue").desc(), n, "revenue_rank", "dense_rank"
    )
    return best.select("category_name", "product_name", "revenue", "revenue_rank")


_CATEGORY_NAME_REVENUE = """
with i as (select distinct * from order_items),
g as (
  select c.category_name, p.product_name,
         cast(round(sum(i.order_item_subtotal), 2) as decimal(28,2)) as revenue
  from i join products p on p.product_id = i.order_item_product_id
         join categories c on c.category_id = p.product_category_id
  group by 1, 2)
"""

CATEGORY_BEST_SELLERS_SQL = _CATEGORY_NAME_REVENUE + """,
r as (select *, cast(dense_rank() over (partition by category_name order by revenue desc nulls last) as integer)
      as revenue_rank from g)
select * from r where revenue_rank <= 2
"""


def gap_to_category_leader(spark: SparkSession, folder: str) -> DataFrame:
    """Each product name's revenue gap to the best seller of its category name."""
    per_name = _revenue_per_category_and_name(spark, folder)
    with_leader = with_group_values(
        per_name, "category_name", null_safe=True, leader_revenue=F.max("revenue")
    )
    return with_leader.select(
        "category_name",
        "product_name",
        "revenue",
        "leader_revenue",
        (F.col("leader_revenue") - F.col("revenue")).cast("decimal(29,2)").alias("gap"),
    )


GAP_TO_CATEGORY_LEADER_SQL = _CATEGORY_NAME_REVENUE + """
select category_name, product_name, revenue,
       max(revenue) over (partition by category_name) as leader_revenue,
       cast(max(revenue) over (partition by category_name) - revenue as decimal(29,2)) as gap
from g
"""


def category_share_of_department(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's revenue and its share of its department's revenue."""
    lines = _lines_with_category(tables(spark, folder), with_department=True)
    per_category = lines.groupBy("department_id", "category_id", "category_name").agg(
        money.exact_sum(SUB).alias("revenue")
    )
    with_dept = with_group_values(
        per_category, "department_id", department_revenue=F.sum("revenue").cast(MONEY_SUM)
    )
    share = F.when(
        F.col("department_revenue") != 0,
        F.col("revenue").cast("double") / F.col("department_revenue").cast("double"),
    )
    return with_dept.select(
        "department_id", "category_id", "category_name", "revenue", "department_revenue",
        share.alias("share"),
    )


CATEGORY_SHARE_OF_DEPARTMENT_SQL = """
with i as (select distinct * from order_items),
g as (
  select d.department_id, c.category_id, c.category_name,
         cast(sum(i.order_item_subtotal) as decimal(28,2)) as revenue
  from i join products p on p.product_id = i.order_item_product_id
         join categories c on c.category_id = p.product_category_id
         join departments d on d.department_id = c.category_department_id
  group by 1, 2, 3),
t as (select *, cast(sum(revenue) over (partition by department_id) as decimal(28,2)) as department_revenue from g)
select *, case when department_revenue <> 0 then cast(revenue as double) / cast(department_revenue as double) end as share
from t
"""


def top_departments(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` departments with the most revenue; ties to the lower id."""
    lines = _lines_with_category(tables(spark, folder), with_department=True)
    per_dept = lines.groupBy("department_id", "department_name").agg(
        money.revenue(SUB).alias("revenue")
    )
    return top_k(per_dept, [F.col("revenue").desc(), F.col("department_id")], k)


TOP_DEPARTMENTS_SQL = """
with i as (select distinct * from order_items)
select d.department_id, d.department_name, cast(round(sum(i.order_item_subtotal), 2) as decimal(28,2)) as revenue
from i join products p on p.product_id = i.order_item_product_id
       join categories c on c.category_id = p.product_category_id
       join departments d on d.department_id = c.category_department_id
group by 1, 2 order by revenue desc nulls last, department_id limit 5
"""


def top_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most revenue; lines of missing orders are left out."""
    t = tables(spark, folder)
    items = lines_per_order_product(t)
    order_ids = t.orders("order_id")
    per_product = (
        items.join(order_ids, F.col(OID) == F.col("order_id"))
        .groupBy(PID)
        .agg(money.exact_sum(SUB).alias("_exact"))
    )
    # Products are summed before meeting the catalogue, so the product that
    # is on a tenth of all lines costs one row per task after partial
    # aggregation.
    named = per_product.join(
        t.products("product_id", "product_name"), F.col(PID) == F.col("product_id")
    ).select(
        "product_id", "product_name", F.round("_exact", 2).cast(MONEY_SUM).alias("revenue")
    )
    return top_k(named, [F.col("revenue").desc(), F.col("product_id")], k)


TOP_PRODUCTS_SQL = """
with i as (select distinct * from order_items), o as (select distinct order_id from retail_orders)
select p.product_id, p.product_name, cast(round(sum(i.order_item_subtotal), 2) as decimal(28,2)) as revenue
from i join o on o.order_id = i.order_item_order_id join products p on p.product_id = i.order_item_product_id
group by 1, 2 order by revenue desc nulls last, product_id limit 10
"""


def category_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Products charged at another unit price than their list price, per month of their orders.

    Lines are counted per order, product and price first, so neither a very large order nor
    a best-seller reaches the joins line by line.
    """
    t = tables(spark, folder)
    paid = F.col("order_item_product_price")
    items = t.items("order_item_id", OID, PID, "order_item_product_price").where(paid.isNotNull())
    items = items.groupBy(OID, PID, "order_item_product_price").agg(F.count(F.lit(1)).alias("_lines"))
    products = t.products("product_id", "product_category_id", "product_price").where(F.col("product_price").isNotNull())
    lines = items.join(t.orders("order_id", "order_date"), F.col(OID) == F.col("order_id")).join(
        products, F.col(PID) == F.col("product_id")
    )
    changed = F.when(paid != F.col("product_price"), F.col("_lines")).otherwise(0)
    months = lines.groupBy(
        calendar.year_month().alias("year_month"), "product_id", "product_category_id", "product_price"
    ).agg(
        F.sum("_lines").alias("line_count"), F.sum(changed).alias("changed_lines"),
        F.min(paid).alias("lowest_price"), F.max(paid).alias("highest_price"),
    )
    return months.where("changed_lines > 0")


CATEGORY_PRICE_CHANGES_SQL = """
with i as (select distinct * from order_items), o as (select distinct * from retail_orders)
select cast(year(o.order_date) * 100 + month(o.order_date) as bigint) as year_month, p.product_id, p.product_category_id,
       p.product_price, count(*) as line_count,
       count(*) filter (where i.order_item_product_price <> p.product_price) as changed_lines,
       min(i.order_item_product_price) as lowest_price, max(i.order_item_product_price) as highest_price
from i join o on o.order_id = i.order_item_order_id join products p on p.product_id = i.order_item_product_id
where i.order_item_product_price is not null and p.product_price is not null
group by 1, 2, 3, 4 having changed_lines > 0
"""


def price_text(price: str = "product_price") -> Column:
    """A price written with two decimals and no grouping, for text-order comparisons."""
    return F.abs(F.col(price)).cast("string")


def category_price_list(spark: SparkSession, folder: str) -> DataFrame:
    """Priced products of each category by price compared as text, highest first."""
    products = tables(spark, folder).products(
        "product_id", "product_category_id", "product_price"
    ).where(F.col("product_price").isNotNull())
    listed = ranked(
        products, "product_category_id", [price_text().desc(), F.col("product_id")],
        "position", "row_number",
    )
    return listed.select("product_category_id", "product_id", "product_price", "position")


CATEGORY_PRICE_LIST_SQL = """
select product_category_id, product_id, product_price,
       cast(row_number() over (partition by product_category_id
            order by cast(abs(product_price) as varchar) desc, product_id) as integer) as position
from products where product_price is not null
"""


def top_priced_products(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most expensive products by list price; ties to the lower id."""
    products = tables(spark, folder).products("product_id", "product_name", "product_price")
    priced = products.where(F.col("product_price").isNotNull())
    return top_k(priced, [F.col("product_price").desc(), F.col("product_id")], k)


TOP_PRICED_PRODUCTS_SQL = """
select product_id, product_name, product_price from products where product_price is not null
order by product_price desc, product_id limit 5
"""


def top_priced_products_text(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` products whose price sorts highest as text (99.99 before 1999.99)."""
    products = tables(spark, folder).products("product_id", "product_name", "product_price")
    priced = products.where(F.col("product_price").isNotNull())
    return top_k(priced, [price_text().desc(), F.col("product_id")], k)


TOP_PRICED_PRODUCTS_TEXT_SQL = """
select product_id, product_name, product_price from products where product_price is not null
order by cast(abs(product_price) as varchar) desc, product_id limit 5
"""


def priced_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products that have a list price (0.00 included)."""
    return tables(spark, folder).products().where(F.col("product_price").isNotNull())


PRICED_PRODUCTS_SQL = "select * from products where product_price is not null"


def products_never_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue products that appear on no order line."""
    t = tables(spark, folder)
    # Distinct product ids first: partial aggregation shrinks every task to
    # at most one row per product, so the anti join meets a small set.
    sold = t.raw("order_items").select(F.col(PID).alias("_sold")).distinct()
    products = t.products("product_id", "product_category_id", "product_name", "product_price")
    return products.join(sold, F.col("product_id") == F.col("_sold"), "left_anti")


PRODUCTS_NEVER_SOLD_SQL = """
select product_id, product_category_id, product_name, product_price from products
where product_id not in (select order_item_product_id from order_items where order_item_product_id is not null)
"""
