"""Calendar keys derived from the order timestamp.

Periods are written so that they reach the Parquet scan: a month range is a
half-open timestamp range on ``order_date`` (pushed down as min/max filters),
and the ``year_month`` key is computed from the timestamp only for grouping.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month(ts: str | Column = "order_date") -> Column:
    """year * 100 + month, as bigint (201402 for February 2014)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(c) * 100 + F.month(c)).cast("bigint")


def day(ts: str | Column = "order_date") -> Column:
    """Calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def month_start(ym: int) -> dt.datetime:
    """Midnight on the first day of month ``ym`` (yyyyMM)."""
    return dt.datetime(ym // 100, ym % 100, 1)


def next_month_start(ym: int) -> dt.datetime:
    y, m = divmod(ym, 100)
    return dt.datetime(y + m // 12, m % 12 + 1, 1)


def in_months(first: int, last: int, ts: str = "order_date") -> Column:
    """``ts`` lies in months ``first`` to ``last`` (yyyyMM), both included.

    Expressed as [start of first, start of the month after last) so that
    Spark pushes it to the Parquet reader as a range filter.
    """
    lo = F.lit(month_start(first).isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(next_month_start(last).isoformat(sep=" ")).cast("timestamp_ntz")
    return (F.col(ts) >= lo) & (F.col(ts) < hi)
