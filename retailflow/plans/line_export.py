"""Reports over the raw comma-separated export of order lines.

The export is parsed once against the declared order-line schema
(``sources.order_lines``). Bad lines never stop a job: they go to a side
output with the reason they were set aside, so that the people who produce
the export can fix it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import money
from ..session import work_folder
from ..sources import order_lines, tables

IID, OID, SUB = "order_item_id", "order_item_order_id", "order_item_subtotal"


def _parse(spark: SparkSession, folder: str, strict: bool) -> DataFrame:
    return order_lines.parse_lines(tables(spark, folder).lines(), strict=strict)


def _parse_once(spark: SparkSession, folder: str, strict: bool) -> DataFrame:
    """Parsed lines from a table written for this run, for jobs with more than one output."""
    path = work_folder(spark, "order_lines_parsed")
    _parse(spark, folder, strict).write.parquet(path)
    return spark.read.parquet(path)


def order_lines_parsed(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """Typed order-line rows of every valid line, repeats kept.

    Rejected lines are written with their reason to ``rejects`` (a new
    folder under the checkpoint folder when not given).
    """
    parsed = _parse_once(spark, folder, strict=True)
    target = rejects or work_folder(spark, "order_lines_rejected")
    order_lines.rejected_lines(parsed).write.mode("overwrite").parquet(target)
    return order_lines.valid_rows(parsed)


def order_revenue_from_text(spark: SparkSession, folder: str, reject_counts: str | None = None) -> DataFrame:
    """Unrounded revenue of each order in the raw export; rejected lines counted by reason."""
    parsed = _parse_once(spark, folder, strict=False)
    target = reject_counts or work_folder(spark, "order_lines_reject_counts")
    counts = order_lines.rejected_lines(parsed).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
    counts.write.mode("overwrite").parquet(target)
    rows = order_lines.valid_rows(parsed).distinct()
    return rows.groupBy(F.col(OID).alias("order_id")).agg(money.exact_sum(SUB).alias("revenue"))


_PARSED_TEXT_SQL = """
with l as (select regexp_replace(line, '\\r$', '') as t from order_item_lines),
p as (select string_split(t, ',') as f from l),
c as (select len(f) as n,
        trim(f[1], ' \t') as a, trim(f[2], ' \t') as b, trim(f[3], ' \t') as c3,
        trim(f[4], ' \t') as d, trim(f[5], ' \t') as e, trim(f[6], ' \t') as g from p),
v as (select * from c where n = 6
        and regexp_full_match(a, '[+-]?[0-9]+') and regexp_full_match(b, '[+-]?[0-9]+')
        and (e = '' or regexp_full_match(e, '[+-]?[0-9]+(\\.[0-9]{0,2})?'))),
r as (select distinct cast(a as bigint) as iid, cast(b as bigint) as oid,
        try_cast(nullif(c3, '') as bigint) as pid, try_cast(nullif(d, '') as integer) as q,
        cast(nullif(e, '') as decimal(18,2)) as s, try_cast(nullif(g, '') as decimal(18,2)) as pr from v)
"""

ORDER_REVENUE_FROM_TEXT_SQL = _PARSED_TEXT_SQL + """
select oid as order_id, cast(sum(s) as decimal(28,2)) as revenue from r group by 1
"""


def order_revenue_count_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's unrounded revenue and distinct valid line count, in one pass over the export."""
    rows = order_lines.valid_rows(_parse(spark, folder, strict=False)).distinct()
    return rows.groupBy(F.col(OID).alias("order_id")).agg(
        money.exact_sum(SUB).alias("revenue"), F.count(F.lit(1)).alias("item_count")
    )


ORDER_REVENUE_COUNT_FROM_TEXT_SQL = _PARSED_TEXT_SQL + """
select oid as order_id, cast(sum(s) as decimal(28,2)) as revenue, count(*) as item_count from r group by 1
"""


def order_lines_concatenated(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's valid raw lines, exactly as stored, joined in item id order.

    The concatenated text is the result, so an order's lines meet in one
    task; repeated raw lines are removed first.
    """
    parsed = _parse(spark, folder, strict=False).where(F.col("valid"))
    distinct_lines = parsed.select(IID, OID, "raw_line").distinct()
    grouped = distinct_lines.groupBy(F.col(OID).alias("order_id")).agg(
        F.sort_array(F.collect_list(F.struct(IID, "raw_line"))).alias("_lines")
    )
    return grouped.select(
        "order_id", F.array_join(F.transform("_lines", lambda x: x["raw_line"]), "").alias("lines")
    )


ORDER_LINES_CONCATENATED_SQL = """
with l as (select distinct line, regexp_replace(line, '\\r$', '') as t from order_item_lines),
p as (select line, string_split(t, ',') as f from l),
v as (select line, len(f) as n, trim(f[1], ' \t') as a, trim(f[2], ' \t') as b, trim(f[5], ' \t') as e from p),
ok as (select cast(a as bigint) as iid, cast(b as bigint) as oid, line from v
       where n = 6 and regexp_full_match(a, '[+-]?[0-9]+') and regexp_full_match(b, '[+-]?[0-9]+')
         and (e = '' or regexp_full_match(e, '[+-]?[0-9]+(\\.[0-9]{0,2})?')))
select oid as order_id, string_agg(line, '' order by iid, line) as lines from ok group by 1
"""


ORDER_LINES_PARSED_SQL = """
with l as (select regexp_replace(line, '\\r$', '') as t from order_item_lines),
p as (select string_split(t, ',') as f from l),
c as (select len(f) as n,
        trim(f[1], ' \t') as a, trim(f[2], ' \t') as b, trim(f[3], ' \t') as c3,
        trim(f[4], ' \t') as d, trim(f[5], ' \t') as e, trim(f[6], ' \t') as g from p)
select cast(a as bigint) as order_item_id, cast(b as bigint) as order_item_order_id,
       cast(nullif(c3, '') as bigint) as order_item_product_id, cast(nullif(d, '') as integer) as order_item_quantity,
       cast(nullif(e, '') as decimal(18,2)) as order_item_subtotal, cast(nullif(g, '') as decimal(18,2)) as order_item_product_price
from c where n = 6
  and regexp_full_match(a, '[+-]?[0-9]+') and regexp_full_match(b, '[+-]?[0-9]+')
  and (c3 = '' or regexp_full_match(c3, '[+-]?[0-9]+'))
  and (d = '' or (regexp_full_match(d, '[+-]?[0-9]+') and try_cast(d as integer) is not null))
  and (e = '' or regexp_full_match(e, '[+-]?[0-9]+(\\.[0-9]{0,2})?'))
  and (g = '' or regexp_full_match(g, '[+-]?[0-9]+(\\.[0-9]{0,2})?'))
"""


def line_export_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """For each order in the raw export: its lines there and in the line table, and those only one side has.

    Both sides are grouped together on all fields, which counts repeats once and finds the
    matches in a single shuffle without a join.
    """
    exported = order_lines.valid_rows(_parse(spark, folder, strict=True)).withColumn("_table", F.lit(0))
    stored = tables(spark, folder).raw("order_items").withColumn("_table", F.lit(1))
    rows = exported.unionByName(stored).groupBy(*order_lines.FIELDS).agg(
        F.max("_table").alias("_table"), F.max(1 - F.col("_table")).alias("_export")
    )
    counts = rows.groupBy(F.col(OID).alias("order_id")).agg(
        F.sum("_table").alias("table_lines"), F.sum("_export").alias("export_lines"),
        F.sum(1 - F.col("_export")).alias("missing_lines"), F.sum(1 - F.col("_table")).alias("extra_lines"),
    )
    return counts.where("export_lines > 0")


LINE_EXPORT_RECONCILIATION_SQL = f"""
with e as (select distinct * from ({ORDER_LINES_PARSED_SQL})), t as (select distinct * from order_items),
n as (select order_item_order_id as id, count(*) as n from e group by 1),
m as (select order_item_order_id as id, count(*) as n from t group by 1),
missing as (select order_item_order_id as id, count(*) as n from (select * from t except select * from e) group by 1),
extra as (select order_item_order_id as id, count(*) as n from (select * from e except select * from t) group by 1)
select n.id as order_id, coalesce(m.n, 0) as table_lines, n.n as export_lines,
       coalesce(missing.n, 0) as missing_lines, coalesce(extra.n, 0) as extra_lines
from n left join m using (id) left join missing using (id) left join extra using (id)
"""
