"""Data quality: counts of the known problems in the raw retail tables.

Each table is checked in one aggregation pass that computes all of its
counts at once; the per-table results are turned into one row per check.
Lookups against other tables use their distinct keys, which are small next
to the tables being checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import KNOWN_STATUSES
from ..operators import split_join
from ..sources import tables


def _as_rows(stats: DataFrame) -> DataFrame:
    return stats.unpivot([], stats.columns, "check_name", "problem_count")


def _repeated(raw: DataFrame, key: str, name: str) -> DataFrame:
    # Rows minus distinct rows; rows that share the key are copies.
    per_key = raw.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg((F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias(name))


def retail_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """One row per named check with the number of problem rows."""
    t = tables(spark, folder)
    customer_ids = t.customers("customer_id").select(F.col("customer_id").alias("_cust"))
    orders = split_join(t.orders("order_id", "order_customer_id", "order_status"), customer_ids, "order_customer_id", "_cust", "left")
    order_checks = orders.agg(
        F.count(F.when(F.col("order_status").isNull(), 1)).alias("orders_null_status"),
        F.count(
            F.when(F.col("order_status").isNotNull() & ~F.col("order_status").isin(*KNOWN_STATUSES), 1)
        ).alias("orders_odd_status"),
        F.count(
            F.when(F.col("order_customer_id").isNotNull() & F.col("_cust").isNull(), 1)
        ).alias("orders_unknown_customer"),
        F.count(F.when(F.col("order_customer_id").isNull(), 1)).alias("orders_null_customer"),
    )
    order_ids = t.orders("order_id").select(F.col("order_id").alias("_order"))
    product_ids = t.products("product_id").select(F.col("product_id").alias("_product"))
    items = t.items("order_item_id", "order_item_order_id", "order_item_product_id", "order_item_subtotal")
    items = split_join(items, order_ids, "order_item_order_id", "_order", "left")
    items = split_join(items, product_ids, "order_item_product_id", "_product", "left")
    item_checks = items.agg(
        F.count(F.when(F.col("_order").isNull(), 1)).alias("items_orphan"),
        F.count(
            F.when(F.col("order_item_product_id").isNotNull() & F.col("_product").isNull(), 1)
        ).alias("items_unknown_product"),
        F.count(F.when(F.col("order_item_product_id").isNull(), 1)).alias("items_null_product"),
        F.count(F.when(F.col("order_item_subtotal").isNull(), 1)).alias("items_null_subtotal"),
    )
    product_checks = t.products("product_id", "product_price").agg(
        F.count(F.when(F.col("product_price").isNull(), 1)).alias("products_null_price")
    )
    parts = [
        _repeated(t.raw("retail_orders"), "order_id", "orders_repeated_rows"),
        _repeated(t.raw("order_items"), "order_item_id", "items_repeated_rows"),
        _repeated(t.raw("customers"), "customer_id", "customers_repeated_rows"),
        order_checks,
        item_checks,
        product_checks,
    ]
    result = _as_rows(parts[0])
    for part in parts[1:]:
        result = result.unionByName(_as_rows(part))
    return result.select("check_name", F.col("problem_count").cast("bigint"))


RETAIL_DATA_QUALITY_SQL = """
with o as (select distinct * from retail_orders), i as (select distinct * from order_items),
c as (select distinct * from customers)
select 'orders_repeated_rows' as check_name, (select count(*) from retail_orders) - (select count(*) from o) as problem_count
union all select 'items_repeated_rows', (select count(*) from order_items) - (select count(*) from i)
union all select 'customers_repeated_rows', (select count(*) from customers) - (select count(*) from c)
union all select 'orders_null_status', (select count(*) from o where order_status is null)
union all select 'orders_odd_status', (select count(*) from o where order_status is not null and order_status not in
  ('COMPLETE', 'CLOSED', 'PENDING_PAYMENT', 'PENDING', 'PROCESSING', 'ON_HOLD', 'SUSPECTED_FRAUD', 'CANCELED', 'PAYMENT_REVIEW'))
union all select 'orders_unknown_customer', (select count(*) from o where order_customer_id is not null
  and order_customer_id not in (select customer_id from customers where customer_id is not null))
union all select 'orders_null_customer', (select count(*) from o where order_customer_id is null)
union all select 'items_orphan', (select count(*) from i where not exists
  (select 1 from retail_orders r where r.order_id = i.order_item_order_id))
union all select 'items_unknown_product', (select count(*) from i where order_item_product_id is not null
  and order_item_product_id not in (select product_id from products where product_id is not null))
union all select 'items_null_product', (select count(*) from i where order_item_product_id is null)
union all select 'items_null_subtotal', (select count(*) from i where order_item_subtotal is null)
union all select 'products_null_price', (select count(*) from products where product_price is null)
"""
