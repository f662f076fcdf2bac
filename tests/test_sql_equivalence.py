"""Every report that also exists as a SQL statement gives the same rows as DuckDB over the same files."""

import importlib

import pytest
from conftest import data_dir
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_city_revenue_rows(spark, folder):
    from retailflow.plans import customers

    path = data_dir(folder)
    assert_same(customers.city_revenue_rows(spark, path), path, customers.CITY_REVENUE_SQL)


@pytest.mark.parametrize("report", ["stream_daily_revenue", "stream_status_counts", "stream_ingest_order_items", "stream_product_sales", "stream_stall_alerts"])
def test_streams_match_duckdb(spark, report):
    from retailflow.streaming import jobs

    path = data_dir("odd")
    assert_same(getattr(jobs, report)(spark, path), path, getattr(jobs, report.upper() + "_SQL"))
