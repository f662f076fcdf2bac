"""Approximate statistics with bounded memory per task.

Distinct customers use HyperLogLog++, revenue quantiles Spark's percentile
sketch and frequent products its frequent-items sketch; each merges small
per-task summaries instead of shuffling the values themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar
from ..model import MONEY_SUM
from ..sources import tables
from .revenue import order_totals


def approx_distinct_customers_per_month(
    spark: SparkSession, folder: str, relative_error: float = 0.01
) -> DataFrame:
    """Estimated distinct ordering customers in each month (HyperLogLog++)."""
    orders = tables(spark, folder).raw("retail_orders").select("order_date", "order_customer_id")
    return orders.groupBy(calendar.year_month().alias("year_month")).agg(
        F.approx_count_distinct("order_customer_id", relative_error).cast("double").alias("approx_customers")
    )


def approx_order_revenue_quantiles(
    spark: SparkSession, folder: str, accuracy: int = 10000
) -> DataFrame:
    """Exact order count and approximate median and 90th percentile of order revenue per month.

    The sketch's rank error is at most orders / ``accuracy``, and it always
    returns one of the observed revenues.
    """
    t = tables(spark, folder)
    per_order = (
        t.orders("order_id", "order_date")
        .join(order_totals(t), "order_id")
        .where(F.col("exact_revenue").isNotNull())
    )
    quantiles = F.percentile_approx("exact_revenue", [0.5, 0.9], accuracy)
    months = per_order.groupBy(calendar.year_month().alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"), quantiles.alias("_q")
    )
    return months.select(
        "year_month",
        "orders",
        F.get("_q", 0).cast(MONEY_SUM).alias("p50"),
        F.get("_q", 1).cast(MONEY_SUM).alias("p90"),
    )


def approx_top_products(spark: SparkSession, folder: str, threshold: float = 0.01) -> DataFrame:
    """Products on at least ``threshold`` of all order lines (repeats included), with line counts.

    Two passes with bounded memory, however many products exist. First,
    Spark's frequent-items sketch (at most 1 / support counters per task,
    merged into one small array) finds every product above half the
    threshold, plus possibly a few below it. Then only those candidates,
    at most 2 / threshold of them, are counted exactly and kept when they
    reach the threshold. The counts are exact, and no product at or above
    the threshold can be missed.
    """
    pid = "order_item_product_id"
    lines = tables(spark, folder).raw("order_items").select(pid).where(F.col(pid).isNotNull())
    sketch = lines.stat.freqItems([pid], float(threshold) / 2)
    candidates = sketch.select(F.col(f"{pid}_freqItems")).scalar()
    counts = (
        lines.where(F.array_contains(candidates, F.col(pid)))
        .groupBy(F.col(pid).alias("product_id"))
        .agg(F.count(F.lit(1)).alias("approx_lines"))
    )
    # The line total is a scalar subquery, computed once for the filter.
    total = lines.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_lines") >= F.lit(float(threshold)) * total)
