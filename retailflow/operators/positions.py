"""Row positions within groups of any size.

A window numbers a group's rows in one task, so one very large group would make that task
do most of the work. Here rows are sorted by ranges of group and order, which cuts a
large group into pieces, and the pieces' row counts give every row its position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

#: Spark numbers the rows of a partition from its number times 2 ** 33.
_PARTITION_BITS = 33


def numbered(rows: DataFrame, order: Sequence[Column], group: str | None = None) -> DataFrame:
    """`rows` with `position`, counted from 0 within the group in the given order, `group_rows` and `group_start`.

    Rows are sorted by ranges, so the tasks share a large group. What each task holds of
    each group is counted, and these few counts turn row numbers into positions.
    `group_start` is a number of the group; numbers ascend with the group, null first.
    Without `group` all rows are one. Rows equal in `order` may swap their positions.
    """
    of = F.col(group) if group else F.lit(0)
    keys = {f"key{k}": column for k, column in enumerate(order)}
    sort = [F.col("of"), *(F.col(name) for name in keys)]
    keyed = rows.select(F.struct("*").alias("row"), of.alias("of"), *(column.alias(name) for name, column in keys.items()))
    lines = stored(
        keyed.repartitionByRange(*sort).sortWithinPartitions(*sort).select("row", "of", F.monotonically_increasing_id().alias("line")), "in-order"
    )
    piece = F.shiftright("line", _PARTITION_BITS)
    runs = lines.groupBy(F.col("of").alias("run_of"), piece.alias("piece")).agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy("run_of")
    earlier = whole.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    runs = stored(runs.select(
        "run_of", "piece", "first", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
        F.sum("rows").over(whole).alias("group_rows"), F.min("first").over(whole).alias("group_start"),
    ), "runs")
    return lines.join(runs, F.col("of").eqNullSafe(F.col("run_of")) & (piece == F.col("piece"))).select(
        "row.*", (F.col("line") - F.col("first") + F.col("before")).alias("position"), "group_rows", "group_start"
    )
