"""Compare a Spark result with the same question asked of DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = (
    "retail_orders", "order_items", "order_item_lines", "customers",
    "products", "categories", "departments", "order_item_deliveries", "order_status_changes",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01")) if v.as_tuple().exponent >= -2 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows(values) -> list:
    return sorted((_norm(tuple(r)) for r in values), key=repr)


def assert_same(df, folder: str, sql: str) -> None:
    got = rows(df.collect())
    want = rows(duck(folder).execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if got != want:
        got_set, want_set = set(got), set(want)
        extra = [r for r in got if r not in want_set][:3]
        missing = [r for r in want if r not in got_set][:3]
        raise AssertionError(f"differs: extra {extra}, missing {missing}")
