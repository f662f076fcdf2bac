"""Parsing raw lines and writing/reading every file format without changing values."""

import datetime as dt
import os
from decimal import Decimal as D

from retailflow import model
from retailflow.sources import order_lines

# Made-up export lines covering each way a line can be bad.
RAW_LINES = [
    "1,10,100,2,59.98,29.99",
    " 2 , 10 , 101 , 1 , 5.00 , 5.00\r",
    "3,11,,1,,7.50",
    "",
    "   ",
    "# export truncated",
    "order_item_id,order_item_order_id,order_item_product_id,order_item_quantity,order_item_subtotal,order_item_product_price",
    "4,12,102",
    "5,12,103,1,5.00,5.00,EXTRA",
    "6,12,104,1,N/A,5.00",
    "x7,12,104,1,5.00,5.00",
    "8,12,104,1,5.001,5.00",
    "9,12,104,99999999999,5.00,5.00",
]


def test_parse_lines_types_and_reasons(spark):
    lines = spark.createDataFrame([(x,) for x in RAW_LINES], model.ORDER_ITEM_LINES)
    parsed = order_lines.parse_lines(lines)
    valid = sorted(tuple(r) for r in order_lines.valid_rows(parsed).collect())
    assert valid == [
        (1, 10, 100, 2, D("59.98"), D("29.99")),
        (2, 10, 101, 1, D("5.00"), D("5.00")),
        (3, 11, None, 1, None, D("7.50")),
    ]
    reasons = [r.reason for r in order_lines.rejected_lines(parsed).collect()]
    assert sorted(reasons) == sorted(
        ["blank", "blank", "comment", "header", "field_count", "field_count", "bad_number",
         "bad_id", "bad_number", "bad_number"]
    )
    assert parsed.count() == len(RAW_LINES)


def test_loose_parse_checks_only_what_revenue_needs(spark):
    lines = spark.createDataFrame([("1,10,abc,1,5.00,5.00",), ("2,10,1,1,N/A,5.00",)], model.ORDER_ITEM_LINES)
    strict = order_lines.valid_rows(order_lines.parse_lines(lines, strict=True)).count()
    loose = order_lines.valid_rows(order_lines.parse_lines(lines, strict=False)).collect()
    assert strict == 0
    assert [(r.order_item_id, r.order_item_product_id) for r in loose] == [(1, None)]


# Made-up orders with text that formats tend to damage.
ODD_ORDERS = [
    (1, dt.datetime(2014, 2, 1, 0, 0, 0), 5, " COMPLETE"),
    (2, dt.datetime(2014, 2, 1, 15, 7, 0), None, "complete\t"),
    (3, dt.datetime(2013, 7, 1), 7, None),
    (3, dt.datetime(2013, 7, 1), 7, None),
    (4, dt.datetime(2014, 3, 9, 23, 59, 59), 8, "Ünïcode, \"quoted\" ✓"),
]


def _orders(spark):
    return spark.createDataFrame(ODD_ORDERS, model.ORDERS)


def _same(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
