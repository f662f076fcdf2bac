"""Reports on the tiny edge data set, with answers worked out by hand."""

from decimal import Decimal as D

import pytest
from fixtures import write_tables

from retailflow.plans import catalog, customers, items, orders, revenue


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("edge")))


def test_top_orders_per_day_keeps_ties(spark, edge):
    rows = revenue.top_orders_per_day(spark, edge, n=1).collect()
    assert sorted(r.order_id for r in rows) == [1, 2, 5, 6, 7]
    assert {r.revenue for r in rows if r.order_id in (1, 2)} == {D("100.00")}


def test_orders_above_daily_average_keeps_equal(spark, edge):
    rows = revenue.orders_above_daily_average(spark, edge).collect()
    assert sorted(r.order_id for r in rows) == [1, 2, 5, 6, 7]


def test_top_products_per_day_merges_names(spark, edge):
    rows = revenue.top_products_per_day(spark, edge, n=1).collect()
    got = sorted((str(r.order_date), r.product_name, r.revenue) for r in rows)
    assert got == [
        ("2013-07-01", "Ball", D("10.00")),
        ("2014-02-01", "Ball", D("114.50")),
        ("2014-07-31", "Clip", D("0.00")),
        ("2014-08-01", "Net", D("30.00")),
    ]


def test_item_revenue_share_rounds_half_up(spark, edge):
    shares = {r.order_item_id: r.share for r in items.item_revenue_share(spark, edge).collect()}
    assert shares == {1: 0.75, 2: 0.26, 3: 0.4, 4: 0.4, 5: 0.2, 6: 1.0, 7: 1.0, 8: None, 9: 1.0, 10: 1.0}


def test_dominant_items(spark, edge):
    rows = items.dominant_items(spark, edge).collect()
    assert sorted(r.order_item_id for r in rows) == [1, 6, 7, 9, 10]


def test_top_item_gap(spark, edge):
    gaps = {r.order_item_id: r.gap for r in items.top_item_gap(spark, edge).collect()}
    assert gaps == {
        1: D("49.00"), 3: D("0.00"), 4: D("20.00"), 6: D("0.00"), 7: D("0.00"),
        8: D("0.00"), 9: D("0.00"), 10: D("0.00"),
    }


def test_category_best_sellers_dense_rank(spark, edge):
    rows = catalog.category_best_sellers(spark, edge).collect()
    got = sorted((r.category_name, r.product_name, r.revenue, r.revenue_rank) for r in rows)
    assert got == [
        ("Accessories", "Clip", D("20.00"), 2),
        ("Accessories", "Rope, 10m", D("25.50"), 1),
        ("Accessories", "Strap", D("25.50"), 1),
        ("Balls", "Ball", D("124.50"), 1),
        ("Balls", "Net", D("75.00"), 2),
    ]


def test_gap_to_category_leader(spark, edge):
    gaps = {r.product_name: r.gap for r in catalog.gap_to_category_leader(spark, edge).collect()}
    assert gaps == {"Clip": D("5.50"), "Net": D("49.50"), "Ball": D("0.00"), "Strap": D("0.00"),
                    "Rope, 10m": D("0.00")}


def test_monthly_best_seller_keeps_ties(spark, edge):
    rows = revenue.monthly_best_seller(spark, edge).collect()
    got = sorted((r.year_month, r.product_name, r.units) for r in rows)
    assert got == [(201307, "Ball", 1), (201402, "Ball", 2), (201402, "Clip", 2), (201407, "Clip", 1)]


def test_top_customers(spark, edge):
    rows = customers.top_customers(spark, edge).collect()
    assert [(r.customer_id, r.customer_name, r.revenue) for r in rows] == [
        (1, "Sam Vale", D("130.00")), (2, "Sam Vale", D("110.00")), (3, "Kit", D("25.50"))
    ]


def test_top_products_leave_out_missing_orders(spark, edge):
    rows = catalog.top_products(spark, edge).collect()
    assert [(r.product_id, r.revenue) for r in rows] == [
        (100, D("84.50")), (102, D("70.00")), (101, D("40.00")), (103, D("25.50")),
        (104, D("25.50")), (105, D("20.00")),
    ]


def test_top_departments_include_missing_orders(spark, edge):
    rows = catalog.top_departments(spark, edge).collect()
    assert [(r.department_name, r.revenue) for r in rows] == [("Fitness", D("225.00")), ("Outdoors", D("45.50"))]


def test_city_revenue_rows_merge_states(spark, edge):
    rows = customers.city_revenue_rows(spark, edge).collect()
    assert sorted((r.customer_city, r.revenue) for r in rows) == [("Alton", D("240.00")), ("Brook", D("25.50"))]


def test_complete_orders_in_month(spark, edge):
    rows = orders.complete_orders_in_month(spark, edge).collect()
    assert sorted(r.order_id for r in rows) == [1, 2, 4]


def test_orders_left_join_items(spark, edge):
    rows = orders.orders_left_join_items(spark, edge).collect()
    assert len(rows) == 10
    assert [r.order_item_id for r in rows if r.order_id == 4] == [None]


def test_one_order_total_and_cheapest_line(spark, edge):
    total = items.order_total_of_one_order(spark, edge).collect()
    assert [(r.order_id, r.revenue, r.item_count) for r in total] == [(2, D("100.00"), 3)]
    cheapest = items.cheapest_item_of_one_order(spark, edge).collect()
    assert [(r.order_item_id, r.order_item_subtotal) for r in cheapest] == [(5, D("20.00"))]
    missing = items.cheapest_item_of_one_order(spark, edge, order_id=4).collect()
    assert [tuple(r) for r in missing] == [(None, 4, None, None, None, None)]


def test_price_orders_as_number_and_text(spark, edge):
    by_number = [r.product_id for r in catalog.top_priced_products(spark, edge).collect()]
    by_text = [r.product_id for r in catalog.top_priced_products_text(spark, edge).collect()]
    assert by_number == [102, 101, 100, 103, 104]
    assert by_text == [100, 103, 104, 102, 101]
    listed = {r.product_id: r.position for r in catalog.category_price_list(spark, edge).collect()}
    assert 106 not in listed
    assert (listed[100], listed[102], listed[101]) == (1, 2, 3)
