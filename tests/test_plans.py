"""The physical plans have the shape that keeps reports fast on large data."""

import pytest
from conftest import data_dir

from retailflow.plans import catalog, customers, items, line_export, orders, quality, revenue


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    revenue.daily_revenue, revenue.top_orders_per_day, revenue.orders_above_daily_average,
    revenue.top_products_per_day, revenue.monthly_best_seller, revenue.monthly_revenue_growth,
    items.item_revenue_share, items.top_item_gap, items.items_running_window,
    items.cheapest_item_per_order, catalog.category_best_sellers, catalog.gap_to_category_leader,
    catalog.top_products, catalog.top_departments, catalog.products_never_sold,
    customers.top_customers, customers.city_revenue_rows, customers.customer_cohort_retention,
    orders.orders_without_items, orders.order_status_string_parts, orders.order_date_parts,
    line_export.order_revenue_count_from_text, quality.retail_data_quality,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_no_python_rows_and_no_cartesian_product(spark, report):
    plan = _plan(report(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.mark.parametrize(
    "report", [revenue.top_orders_per_day, revenue.top_products_per_day, catalog.category_best_sellers,
               customers.top_customers_per_state], ids=lambda f: f.__name__,
)
def test_top_n_per_group_limits_before_the_shuffle(spark, report):
    assert "WindowGroupLimit" in _plan(report(spark, data_dir("sf0.001")))


@pytest.mark.parametrize(
    "report", [catalog.top_products, catalog.top_departments, customers.top_customers, customers.top_cities,
               catalog.top_priced_products], ids=lambda f: f.__name__,
)
def test_top_k_does_not_sort_everything(spark, report):
    assert "TakeOrderedAndProject" in _plan(report(spark, data_dir("sf0.001")))


def test_month_range_reaches_the_parquet_scan(spark):
    plan = _plan(orders.order_month_range(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(order_date" in plan and "LessThan(order_date" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(revenue.daily_revenue(spark, data_dir("sf0.001")))
    assert "order_item_product_price" not in plan
    assert "order_status" not in plan


def test_subtotals_copy_small_totals_only(spark):
    """Levels are built from totals, so order lines are not copied for each level and each count."""
    plan = revenue.revenue_with_subtotals(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.split("\n")
    expands = [k for k, line in enumerate(lines) if "Expand [" in line]
    assert len(expands) == 1
    assert lines[expands[0] + 1].lstrip(" +-:").startswith("Aggregate [year_month")
