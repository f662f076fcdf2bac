"""Approximate statistics stay within their stated error of the exact answers."""

import math

import pytest
from conftest import data_dir
from oracle import duck

from retailflow.plans import approx


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = {r.year_month: r.approx_customers for r in approx.approx_distinct_customers_per_month(spark, path).collect()}
    exact = dict(duck(path).execute(
        "select year(order_date) * 100 + month(order_date), count(distinct order_customer_id) "
        "from retail_orders group by 1"
    ).fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revenue_quantiles_are_observed_values_near_the_target_rank(spark, folder):
    path = data_dir(folder)
    rows = approx.approx_order_revenue_quantiles(spark, path).collect()
    revenues = duck(path).execute(
        """with i as (select distinct * from order_items), o as (select distinct * from retail_orders)
           select year(o.order_date) * 100 + month(o.order_date), sum(i.order_item_subtotal) as r
           from i join o on o.order_id = i.order_item_order_id group by o.order_id, 1 having r is not null"""
    ).fetchall()
    by_month: dict = {}
    for month, r in revenues:
        by_month.setdefault(month, []).append(r)
    assert {r.year_month for r in rows} == set(by_month)
    for row in rows:
        values = sorted(by_month[row.year_month])
        n = len(values)
        assert row.orders == n
        for p, v in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "quantile must be an observed order revenue"
            assert min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_products_complete_and_accurate(spark, folder):
    path = data_dir(folder)
    got = {r.product_id: r.approx_lines for r in approx.approx_top_products(spark, path).collect()}
    exact = dict(duck(path).execute(
        "select order_item_product_id, count(*) from order_items "
        "where order_item_product_id is not null group by 1"
    ).fetchall())
    m = sum(exact.values())
    assert {p for p, c in exact.items() if c >= 0.01 * m} <= set(got)
    for p, c in got.items():
        assert exact[p] >= 0.005 * m
        assert abs(c - exact[p]) <= 0.001 * m


def test_stratified_sample_is_reproducible_and_near_the_fraction(spark):
    from retailflow.plans import orders

    path = data_dir("sf0.01")
    first = orders.stratified_order_sample(spark, path, seed=7)
    again = orders.stratified_order_sample(spark, path, seed=7)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    kept = dict(first.groupBy("order_status").count().collect())
    strata = dict(
        spark.read.parquet(f"{path}/retail_orders.parquet").select("order_id", "order_status")
        .distinct().groupBy("order_status").count().collect()
    )
    for status, n in strata.items():
        if n >= 1000:
            assert abs(kept.get(status, 0) - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    assert first.select("order_id").distinct().count() == first.count()


def test_frequent_products_boundary(spark, scratch):
    from decimal import Decimal as D

    from fixtures import TABLES, write_tables

    # Made-up lines: product 1 on exactly 1% of 1000 lines, product 2 just under,
    # product 3 on 40%, the rest on one line each.
    products = [1] * 10 + [2] * 9 + [3] * 400
    products += list(range(100, 100 + 1000 - len(products)))
    lines = [(i, i, p, 1, D("1.00"), D("1.00")) for i, p in enumerate(products, start=1)]
    folder = write_tables(spark, scratch, {**TABLES, "order_items": lines})
    got = {r.product_id: r.approx_lines for r in approx.approx_top_products(spark, folder).collect()}
    assert got == {1: 10, 3: 400}
