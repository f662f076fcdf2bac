"""Order status buckets.

A rule set is an ordered list of (label, statuses); the first rule whose
statuses contain the order status gives the label, and anything else,
including a null status, gets the default. Statuses match exactly as stored,
so 'complete' or ' CLOSED' fall through to the default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = Sequence[tuple[str, Sequence[str]]]

# Finished orders are OVER, orders awaiting payment are PENDING.
OVER_RULES: Rules = (("OVER", ("CLOSED", "COMPLETE")), ("PENDING", ("PENDING_PAYMENT",)))
# Only COMPLETE counts as COMPLETED; orders awaiting payment are PENDING.
COMPLETED_RULES: Rules = (("COMPLETED", ("COMPLETE",)), ("PENDING", ("PENDING_PAYMENT",)))
# An alternative rule set naming COMPLETED and CLOSED as OVER, CANCELED as PENDING.
ALT_RULES: Rules = (("OVER", ("COMPLETED", "CLOSED")), ("PENDING", ("CANCELED",)))
# The SQL bucket: CLOSED and COMPLETE are COMPLETED, PENDING_PAYMENT is PENDING.
SQL_BUCKET_RULES: Rules = (("COMPLETED", ("CLOSED", "COMPLETE")), ("PENDING", ("PENDING_PAYMENT",)))


def bucket(status: str | Column, rules: Rules, default: str = "NONE") -> Column:
    """The label of the first matching rule, else ``default``."""
    col = F.col(status) if isinstance(status, str) else status
    expr = None
    for label, statuses in rules:
        cond = col.isin(*statuses)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def bucket_sql(status: str, rules: Rules, default: str = "NONE") -> str:
    """The same bucket as a SQL ``CASE`` expression, for ``selectExpr`` and ``where``."""
    arms = " ".join(
        "WHEN `{}` IN ({}) THEN '{}'".format(status, ", ".join(f"'{s}'" for s in statuses), label)
        for label, statuses in rules
    )
    return f"CASE {arms} ELSE '{default}' END"


def normalized(status: str | Column = "order_status") -> Column:
    """The status in upper case, blanks and tabs trimmed, inner blanks as '_' ('Pending payment ' -> 'PENDING_PAYMENT')."""
    col = F.col(status) if isinstance(status, str) else status
    trimmed = F.trim(col, F.lit(" \t"))
    return F.regexp_replace(F.upper(trimmed), r"[ \t]+", "_")


# Lifecycle group of each status the shop system writes: sold, still open, or lost.
STATUS_GROUP_RULES: Rules = (
    ("finished", ("COMPLETE", "CLOSED")),
    ("pending", ("PENDING", "PENDING_PAYMENT", "PROCESSING", "ON_HOLD", "PAYMENT_REVIEW")),
    ("lost", ("CANCELED", "SUSPECTED_FRAUD")),
)
