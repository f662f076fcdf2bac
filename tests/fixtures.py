"""A tiny retail data set with the edge cases the reports must get right.

All rows are made up for the tests: products that share a name, prices that
sort differently as text, a missing price, customers sharing a full name and
a city name across states, an order without lines, tied top lines, a 0.745
share, a zero order total and a line whose order does not exist.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from retailflow import model


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


DEPARTMENTS = [(1, "Fitness"), (2, "Outdoors"), (3, "Dormant")]

CATEGORIES = [(10, 1, "Balls"), (11, 1, "Accessories"), (20, 2, "Accessories"), (30, 3, "Unsold")]

PRODUCTS = [
    (100, 10, "Ball", None, D("99.99"), "a.png"),
    (101, 10, "Ball", None, D("199.99"), "b.png"),
    (102, 10, "Net", None, D("1999.99"), "c.png"),
    (103, 11, "Strap", None, D("25.50"), "d.png"),
    (104, 20, "Rope, 10m", None, D("25.50"), "e.png"),
    (105, 20, "Clip", None, D("10.00"), "f.png"),
    (106, 30, "Ghost", None, None, "g.png"),
]

CUSTOMERS = [
    (1, "Sam", "Vale", "x", "x", "1 Elm St", "Alton", "TX", "00725"),
    (2, "Sam", "Vale", "x", "x", "2 Oak St", "Alton", "IL", "62002"),
    (3, "Kit", None, "x", "x", "3 Ash St", "Brook", "IN", "47922"),
    (4, "Lee", "Moss", "x", "x", "4 Fir St", "Cove", "OR", "97824"),
]

ORDERS = [
    (1, ts("2014-02-01 00:00:00"), 1, "COMPLETE"),
    (2, ts("2014-02-01 00:00:00"), 2, "CLOSED"),
    (3, ts("2014-02-01 00:00:00"), 3, "PENDING_PAYMENT"),
    (4, ts("2014-02-01 00:00:00"), 1, "COMPLETE"),
    (5, ts("2013-07-01 00:00:00"), 2, "CANCELED"),
    (6, ts("2014-07-31 00:00:00"), 3, "COMPLETE"),
    (7, ts("2014-08-01 00:00:00"), 1, "CLOSED"),
]

ORDER_ITEMS = [
    (1, 1, 100, 1, D("74.50"), D("74.50")),
    (2, 1, 103, 1, D("25.50"), D("25.50")),
    (3, 2, 101, 1, D("40.00"), D("40.00")),
    (4, 2, 102, 1, D("40.00"), D("40.00")),
    (5, 2, 105, 2, D("20.00"), D("10.00")),
    (6, 3, 104, 1, D("25.50"), D("25.50")),
    (7, 5, 100, 1, D("10.00"), D("10.00")),
    (8, 6, 105, 1, D("0.00"), D("0.00")),
    (9, 7, 102, 1, D("30.00"), D("30.00")),
    (10, 99, 102, 1, D("5.00"), D("5.00")),
]

TABLES = {
    "retail_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "categories": CATEGORIES,
    "departments": DEPARTMENTS,
    "order_item_lines": [],
}


def write_tables(spark, folder: str, tables: dict | None = None) -> str:
    """Write the given rows (default: the edge data set) as Parquet tables in ``folder``."""
    for name, rows in (tables or TABLES).items():
        df = spark.createDataFrame(rows, model.SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
