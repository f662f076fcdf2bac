"""Drop boilerplate lines: lines that stand on a large share of the pages of their own site.

Menus, notices and footers repeat across a site but not across the web, so a line's
frequency is taken relative to its site. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import texts
from retailflow.session import stored

#: A line is boilerplate if more than this share of the site's pages has it ...
BOILERPLATE_RATIO = 0.1
#: ... and at least this many pages, since on a site of few pages every line has a large share.
LEAST_PAGES = 5


def _line_key(line: Column) -> Column:
    """Lines that differ only in blanks around them are the same; blank lines have no key."""
    line = F.trim(line)
    return F.when(line != "", F.xxhash64(line))


def boilerplate_lines(pages: DataFrame, ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The keys of each site's boilerplate lines, from `pages` (site, text).

    A page counts once for each of its lines, however often it repeats the line. A site
    has fewer than (lines a page) / `ratio` such lines, whatever its size.
    """
    totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    keys = F.array_distinct(F.transform(F.split("text", "\n"), _line_key))
    holders = pages.select("site", F.explode(keys).alias("line")).where("line is not null").groupBy("site", "line").count()
    return (
        holders.where(F.col("count") >= least_pages)
        .join(totals.withColumnRenamed("site", "of"), F.col("site").eqNullSafe(F.col("of")))
        .where(F.col("count") > ratio * F.col("pages"))
        .groupBy("site").agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate(
    pages: DataFrame, site: str = "site", text: str = "text", ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES,
    count: str | None = "lines_removed",
) -> DataFrame:
    """`pages` with the boilerplate lines cut from the column `text`, and their number in a new column `count`, if named.

    All rows and all other columns stay; `count` must not be one of them. A null text stays null and removes nothing, an
    empty one stays empty; pages of a null site form a site of their own. Repeated rows
    count as separate pages. The boilerplate keys are written to the shared checkpoint
    folder first: Spark then knows their size, broadcasts them if they are small, and
    else joins by site, splitting large ones.
    """
    if count in pages.columns:
        raise ValueError(f"there is a column {count} already; name another for the number of removed lines")
    found = stored(boilerplate_lines(pages.select(F.col(site).alias("site"), F.col(text).alias("text")), ratio, least_pages), "boilerplate")
    # The row is kept as one value, so its columns can have any names.
    rows = pages.select(F.struct(*pages.columns).alias("row")).join(found, F.col("row")[site].eqNullSafe(F.col("site")), "left")
    old = F.col("row")[text]
    lines = F.split(old, "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("boilerplate", _line_key(line)), F.lit(False)))
    rows = rows.select("row", F.when(F.col("boilerplate").isNotNull(), kept).alias("kept"))
    rows = rows.select("row", "kept", F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).alias("removed"))
    new = F.when(F.col("removed") > 0, F.array_join("kept", "\n")).otherwise(old)
    columns = [(new if name == text else F.col("row")[name]).alias(name) for name in pages.columns]
    return rows.select(*columns, *([F.col("removed").alias(count)] if count else []))


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the boilerplate lines of its source."""
    docs = texts.documents(spark, folder).select("doc_id", "source", "text")
    return drop_boilerplate(docs, site="source").select("doc_id", "source", "lines_removed", "text")
