"""Group-level values attached to rows, and the arg-min of a group.

Attaching a group total to each row could be a window over the group, but a
window holds a whole group in one task. ``with_group_values`` aggregates
instead (partial aggregation inside each task, so a hot group shrinks to one
row per task before the shuffle) and joins the small result back on the
group key and its hash. Spark splits a skewed join partition only if the
shuffle comes right before the join; the hash asks for that shuffle, where the
aggregate's own would otherwise be reused, so one very large group is spread
over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_group_values(
    df: DataFrame, group: str | Sequence[str], null_safe: bool = False, **aggregates: Column
) -> DataFrame:
    """Join each row to aggregates of its group, e.g. ``order_revenue=F.sum(...)``.

    With ``null_safe`` a null key is a group of its own, as in ``groupBy``;
    otherwise rows with a null key are dropped.
    """
    keys = [group] if isinstance(group, str) else list(group)
    # The group keys are renamed on the aggregate side so that the join
    # condition never compares a column with itself.
    renamed = {k: f"_group_{i}" for i, k in enumerate(keys)}
    totals = df.groupBy(*[F.col(k).alias(r) for k, r in renamed.items()]).agg(
        *[c.alias(n) for n, c in aggregates.items()]
    )
    cond = [
        F.col(k).eqNullSafe(F.col(r)) if null_safe else F.col(k) == F.col(r)
        for k, r in renamed.items()
    ]
    cond.append(F.xxhash64(*renamed) == F.xxhash64(*renamed.values()))
    return df.join(totals, cond, "inner").drop(*renamed.values())


def split_join(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str, how: str = "inner") -> DataFrame:
    """Join rows to a lookup with one row per key, so that Spark can split a key with very many rows."""
    same = (F.col(key) == F.col(lookup_key)) & (F.xxhash64(key) == F.xxhash64(lookup_key))
    return df.join(lookup, same, how)


def lowest_per_group(
    df: DataFrame, group: str, value: str, tie_break: str
) -> DataFrame:
    """One row per group: the row with the lowest non-null ``value``; ties to the lowest ``tie_break``.

    ``min_by`` over a struct is a single aggregation with partial results
    per task, so no group is ever gathered in one place.
    """
    others = list(df.columns)
    picked = (
        df.where(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.min_by(F.struct(*others), F.struct(value, tie_break)).alias("_row"))
    )
    return picked.select("_row.*")
