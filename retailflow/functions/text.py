"""String pieces of a text column, all counted in Unicode code points.

Used to pull codes out of status values: a two-character prefix, the text
after the third 'E' from the right, the part before the first '_', and so on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prefix(col: str, n: int = 2) -> Column:
    """The first ``n`` characters."""
    return F.substring(col, 1, n)


def after_nth_from_right(col: str, delim: str = "E", n: int = 3) -> Column:
    """Text after the ``n``-th ``delim`` counted from the right; the whole text if there are fewer."""
    return F.substring_index(col, delim, -n)


def first_split_part(col: str, delim: str = "_") -> Column:
    """Text before the first ``delim``; the whole text if there is none."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in delim)
    return F.get(F.split(col, pattern), 0)


def repeated(col: str, times: int = 3) -> Column:
    """The value written as text ``times`` times (6 -> '666')."""
    return F.repeat(F.col(col).cast("string"), times)
