"""Forecast of weekly product sales for stock planning."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar
from ..sources import tables
from .revenue import lines_per_order_product

#: Weeks forecast, and the spans in weeks over which a mean may be taken.
HORIZON, SPANS = 4, (1, 2, 4, 8, 13)


def _full_weeks(first: date, last: date) -> tuple[date, date]:
    """The Mondays of the first and the last week whose days all lie between two dates."""
    return first + timedelta(days=-first.weekday() % 7), last - timedelta(days=(last.weekday() + 1) % 7 + 6)


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each product in the last four full weeks and the next four, with a forecast of each.

    A forecast is the mean of the product's units over the weeks before. How many weeks is
    decided once for all products: the span that would have done best in the four weeks
    before the tested ones, so a test week never influences its own forecast. Weeks run from
    Monday to Sunday. Products first sold in or after the tested weeks have no rows.
    """
    t = tables(spark, folder)
    orders = t.orders("order_id", "order_date")
    ends = orders.agg(F.min(calendar.day()).alias("first"), F.max(calendar.day()).alias("last")).first()
    # Without orders any week will do, since there are no products either.
    first, last = _full_weeks(ends["first"] or date(1970, 1, 5), ends["last"] or date(1970, 1, 11))
    week = timedelta(weeks=1)
    test = last - (HORIZON - 1) * week
    trial, future = test - HORIZON * week, last + week

    sold = lines_per_order_product(t).where(F.col("order_item_product_id").isNotNull())
    sold = sold.join(orders, F.col("order_item_order_id") == F.col("order_id"))
    day, units = calendar.day(), F.col("order_item_quantity")

    def between(start: date, end: date) -> Column:
        return F.coalesce(F.sum(F.when((day >= F.lit(start)) & (day < F.lit(end)), units)), F.lit(0)).cast("bigint")

    def mean_before(origin: date, span: int) -> Column:
        start = max(first, origin - span * week)
        return between(start, origin) / max(1, (origin - start).days // 7)

    products = sold.groupBy(F.col("order_item_product_id").alias("product_id")).agg(
        F.sum(F.when(day < F.lit(test), units)).alias("before"),
        *[between(start + k * week, start + (k + 1) * week).alias(f"{name}_{k}") for name, start in (("trial", trial), ("test", test)) for k in range(HORIZON)],
        *[mean_before(origin, span).alias(f"{name}_mean_{span}") for name, origin in (("trial", trial), ("test", test), ("future", future)) for span in SPANS],
    ).where("before > 0").checkpoint()

    errors = products.agg(*[
        F.sum(sum(((F.col(f"trial_{k}") - F.col(f"trial_mean_{span}")) ** 2 for k in range(HORIZON)), F.lit(0.0))).alias(str(span)) for span in SPANS
    ]).first()
    best = min(SPANS, key=lambda span: errors[str(span)] or 0.0)
    rows = [
        F.struct(F.lit(start + k * week).alias("week_start"), actual.cast("bigint").alias("actual_units"), F.col(f"{name}_mean_{best}").alias("forecast_units"))
        for name, start in (("test", test), ("future", future))
        for k in range(HORIZON)
        for actual in [F.col(f"test_{k}") if name == "test" else F.lit(None)]
    ]
    return products.select("product_id", F.explode(F.array(*rows)).alias("row")).select("product_id", "row.*")
