"""Ranking operators: best rows per group, top k, positions in a group.

``top_n_per_group`` compares the rank with a literal, which lets Spark plan a
``WindowGroupLimit`` on both sides of the shuffle: each task keeps only the
best n rows (plus ties) of every group before anything is exchanged, so a hot
group cannot flood one task. ``top_k`` keeps ``orderBy`` next to ``limit``,
which Spark runs as ``TakeOrderedAndProject`` (a bounded heap per task, never
a full sort).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANKERS = {
    "rank": F.rank,
    "dense_rank": F.dense_rank,
    "row_number": F.row_number,
}


def _cols(cols: str | Column | Sequence[str | Column]) -> list[str | Column]:
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def ranked(
    df: DataFrame,
    group: str | Column | Sequence[str | Column],
    order: str | Column | Sequence[str | Column],
    name: str = "rank",
    method: str = "rank",
) -> DataFrame:
    """Add ``name``, the rank of each row within its group by ``order``.

    ``method`` is ``rank`` (gaps after ties: 1, 1, 3), ``dense_rank``
    (1, 1, 2) or ``row_number`` (1, 2, 3; give a unique order).
    """
    w = Window.partitionBy(*_cols(group)).orderBy(*_cols(order))
    return df.withColumn(name, _RANKERS[method]().over(w))


def top_n_per_group(
    df: DataFrame,
    group: str | Column | Sequence[str | Column],
    order: str | Column | Sequence[str | Column],
    n: int,
    name: str = "rank",
    method: str = "rank",
) -> DataFrame:
    """Rows whose rank within their group is at most ``n``; ties at the cut are kept."""
    return ranked(df, group, order, name, method).where(F.col(name) <= F.lit(int(n)))


def top_k(df: DataFrame, order: str | Column | Sequence[str | Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; give ``order`` a unique tie-breaker."""
    return df.orderBy(*_cols(order)).limit(int(k))
