"""Exact money arithmetic on ``decimal`` columns.

Money stays decimal from the scan to the result, so totals do not depend on
the order in which partitions are added up, and rounding is half up as the
shop's reports expect (1.005 -> 1.01).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..model import MONEY_SUM


def revenue(subtotal: str | Column = "order_item_subtotal") -> Column:
    """Sum of subtotals rounded half up to cents, nulls skipped."""
    return F.round(F.sum(subtotal), 2).cast(MONEY_SUM)


def exact_sum(subtotal: str | Column = "order_item_subtotal") -> Column:
    """Unrounded sum of subtotals as ``decimal(28,2)``."""
    return F.sum(subtotal).cast(MONEY_SUM)


def ratio_half_up(num: str, den: str, places: int = 2) -> Column:
    """``num / den`` rounded half up (away from zero) to ``places`` decimals, as double.

    ``num`` and ``den`` name decimal columns. Decimal division in Spark rounds
    its quotient to a fixed scale, so rounding that result again could turn
    0.74999999 into 0.75. This stays exact: for q = |num| / |den|,
    round_half_up(q, p) = floor((2 * 10^p * |num| + |den|) / (2 * |den|)) / 10^p,
    and SQL ``div`` is an exact integral division. Null when either side is
    null or the denominator is zero.
    """
    scale = 10**places
    n, d = f"`{num}`", f"`{den}`"
    steps = f"((abs({n}) * {2 * scale} + abs({d})) div (abs({d}) * 2))"
    return F.expr(
        f"CASE WHEN {d} = 0 THEN NULL "
        f"ELSE CAST({steps} * sign({n}) * sign({d}) AS DOUBLE) / {scale}.0 END"
    )
