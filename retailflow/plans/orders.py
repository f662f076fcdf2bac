"""Order-level reports: statuses, labels, text renderings, calendar facts, periods,
orders without lines, lines without orders, and a reproducible sample.

Repeated order rows count once. Period filters are half-open timestamp
ranges so that the Parquet reader skips row groups outside the period.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar, dates, status, text
from ..model import KNOWN_STATUSES, ORDER_ITEMS, ORDERS
from ..operators import split_join
from ..sources import tables

ORDER_COLUMNS = ORDERS.fieldNames()
OID = "order_item_order_id"


def _orders(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return tables(spark, folder).orders(*(columns or ORDER_COLUMNS))


def orders_per_status(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders per status value exactly as stored (null is one group)."""
    orders = _orders(spark, folder, "order_id", "order_status")
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))


ORDERS_PER_STATUS_SQL = """
select order_status, count(*) as order_count
from (select distinct order_id, order_status from retail_orders) group by 1
"""


def completed_orders_sql_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Orders in the COMPLETED bucket of the SQL rule set, with the label."""
    orders = _orders(spark, folder, "order_id", "order_status")
    labelled = orders.selectExpr(
        "order_id", "order_status",
        f"{status.bucket_sql('order_status', status.SQL_BUCKET_RULES)} AS status",
    )
    return labelled.where("status = 'COMPLETED'")


COMPLETED_ORDERS_SQL_BUCKET_SQL = """
select distinct order_id, order_status, 'COMPLETED' as status from retail_orders
where order_status in ('CLOSED', 'COMPLETE')
"""


def order_status_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with the labels of three status rule sets."""
    orders = _orders(spark, folder, "order_id", "order_status")
    return orders.select(
        "order_id",
        "order_status",
        status.bucket("order_status", status.OVER_RULES).alias("label_over"),
        status.bucket("order_status", status.COMPLETED_RULES).alias("label_completed"),
        status.bucket("order_status", status.ALT_RULES).alias("label_alt"),
    )


ORDER_STATUS_LABELS_SQL = """
select distinct order_id, order_status,
  case when order_status in ('CLOSED', 'COMPLETE') then 'OVER' when order_status = 'PENDING_PAYMENT' then 'PENDING' else 'NONE' end as label_over,
  case when order_status = 'COMPLETE' then 'COMPLETED' when order_status = 'PENDING_PAYMENT' then 'PENDING' else 'NONE' end as label_completed,
  case when order_status in ('COMPLETED', 'CLOSED') then 'OVER' when order_status = 'CANCELED' then 'PENDING' else 'NONE' end as label_alt
from retail_orders
"""


def order_status_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Two rows per order: element 0 holds its status, element 1 the text '1'."""
    orders = _orders(spark, folder, "order_id", "order_status")
    pairs = orders.select(
        "order_id", F.posexplode(F.array(F.col("order_status"), F.lit("1"))).alias("element", "value")
    )
    return pairs.select("order_id", F.col("element").cast("int"), "value")


ORDER_STATUS_PAIRS_SQL = """
with o as (select distinct order_id, order_status from retail_orders)
select order_id, 0 as element, order_status as value from o
union all select order_id, 1 as element, '1' as value from o
"""


def order_text_line(spark: SparkSession, folder: str) -> DataFrame:
    """Each order as 'status,date,customer,status'; null if any part is null."""
    orders = _orders(spark, folder)
    line = F.concat(
        "order_status", F.lit(","), dates.ntz_text("order_date"), F.lit(","),
        F.col("order_customer_id").cast("string"), F.lit(","), "order_status",
    )
    return orders.select("order_id", line.alias("textdata"))


ORDER_TEXT_LINE_SQL = """
select distinct order_id,
  order_status || ',' || strftime(order_date, '%Y-%m-%d %H:%M:%S') || ',' || cast(order_customer_id as varchar)
  || ',' || order_status as textdata
from retail_orders
"""


def order_status_string_parts(spark: SparkSession, folder: str) -> DataFrame:
    """String pieces of each order status: case, prefix, suffix, positions, splits and repeats."""
    orders = _orders(spark, folder, "order_id", "order_status")
    step1 = orders.select(
        "order_id",
        "order_status",
        F.upper("order_status").alias("status_upper"),
        F.lower("order_status").alias("status_lower"),
        text.prefix("order_status", 2).alias("sub"),
        text.after_nth_from_right("order_status", "E", 3).alias("sub_ind"),
    )
    step2 = step1.select(
        "*",
        F.instr("sub_ind", "E").alias("instr_val"),
        text.first_split_part("order_status", "_").alias("split_val"),
        F.concat_ws("|", "order_status", "sub").alias("concat_val"),
    )
    return step2.withColumn("repeat_val", text.repeated("instr_val", 3))


ORDER_STATUS_STRING_PARTS_SQL = """
with o as (select distinct order_id, order_status from retail_orders),
s as (select order_id, order_status, upper(order_status) as status_upper, lower(order_status) as status_lower,
        substring(order_status, 1, 2) as sub,
        array_to_string(string_split(order_status, 'E')[-3:], 'E') as sub_ind
      from o)
select *, cast(instr(sub_ind, 'E') as integer) as instr_val, string_split(order_status, '_')[1] as split_val,
       concat_ws('|', order_status, sub) as concat_val, repeat(cast(instr(sub_ind, 'E') as varchar), 3) as repeat_val
from s
"""


def order_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar facts of each order's date: parts, formats, shifted dates, month arithmetic."""
    orders = _orders(spark, folder, "order_id", "order_date")
    return orders.select("order_id", *dates.date_parts("order_date"))


ORDER_DATE_PARTS_SQL = """
with o as (select distinct order_id, order_date from retail_orders),
d as (select order_id, order_date, cast(order_date as date) as dy,
             cast(cast(order_date as date) - interval 1 month as date) as mb from o)
select order_id, dy as order_day, cast(year(order_date) as integer) as year, cast(month(order_date) as integer) as month,
  cast(dayofyear(order_date) as integer) as day_of_year, strftime(order_date, '%Y%m') as year_month,
  strftime(order_date, '%Y-%m-%d %p %I:%H:%M') as clock_text,
  cast(dy - 1 as date) as day_before, cast(dy + 1 as date) as day_after, mb as month_before,
  round((year(order_date) * 12 + month(order_date)) - (year(mb) * 12 + month(mb))
        + case when day(order_date) = day(mb) or (dy = last_day(dy) and mb = last_day(mb)) then 0
               else ((day(order_date) - day(mb)) * 86400 + epoch(order_date) - epoch(cast(dy as timestamp))) / (31 * 86400.0) end, 8)
    as months_between,
  cast(dy + cast(8 - isodow(dy) as integer) as date) as next_monday, last_day(dy) as month_end,
  cast(date_trunc('year', dy) as timestamp) as year_start
from d
"""


def order_age_days(spark: SparkSession, folder: str) -> DataFrame:
    """How many days ago each order was placed, measured from today's date."""
    orders = _orders(spark, folder, "order_id", "order_date")
    return orders.select("order_id", *dates.days_since("order_date"))


def _with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumn("year_month", calendar.year_month())


def order_month_range(spark: SparkSession, folder: str, first: int = 201307, last: int = 201407) -> DataFrame:
    """Orders placed in months ``first`` to ``last`` (yyyyMM), both included."""
    orders = _orders(spark, folder).where(calendar.in_months(first, last))
    return _with_year_month(orders)


ORDER_MONTH_RANGE_SQL = """
select distinct *, cast(year(order_date) * 100 + month(order_date) as bigint) as year_month from retail_orders
where year(order_date) * 100 + month(order_date) between 201307 and 201407
"""


def orders_excluding_edge_months(
    spark: SparkSession,
    folder: str,
    first: int = 201307,
    last: int = 201407,
    excluded: Sequence[int] = (201307, 201407),
) -> DataFrame:
    """Orders of the month range minus the listed months."""
    in_range = order_month_range(spark, folder, first, last)
    return in_range.where(~F.col("year_month").isin(*[int(m) for m in excluded]))


ORDERS_EXCLUDING_EDGE_MONTHS_SQL = f"""
select * from ({ORDER_MONTH_RANGE_SQL}) where year_month not in (201307, 201407)
"""


def complete_orders_in_month(
    spark: SparkSession,
    folder: str,
    statuses: Sequence[str] = ("COMPLETE", "CLOSED"),
    month: int = 201402,
) -> DataFrame:
    """Orders with one of ``statuses`` (exact match) placed in ``month`` (yyyyMM)."""
    orders = _orders(spark, folder)
    return orders.where(F.col("order_status").isin(*statuses) & calendar.in_months(month, month))


COMPLETE_ORDERS_IN_MONTH_SQL = """
select distinct * from retail_orders
where order_status in ('COMPLETE', 'CLOSED')
  and order_date >= timestamp '2014-02-01 00:00:00' and order_date < timestamp '2014-03-01 00:00:00'
"""


def orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that have no order lines at all."""
    t = tables(spark, folder)
    with_lines = t.raw("order_items").select(F.col(OID).alias("_oid")).distinct()
    return t.orders(*ORDER_COLUMNS).join(with_lines, F.col("order_id") == F.col("_oid"), "left_anti")


ORDERS_WITHOUT_ITEMS_SQL = """
select distinct * from retail_orders
where order_id not in (select order_item_order_id from order_items where order_item_order_id is not null)
"""


def orphan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose order id matches no order (or is null)."""
    t = tables(spark, folder)
    order_ids = t.orders("order_id")
    items = t.items(*ORDER_ITEMS.fieldNames())
    return split_join(items, order_ids, OID, "order_id", "left_anti")


ORPHAN_ORDER_ITEMS_SQL = """
select distinct * from order_items i
where not exists (select 1 from retail_orders o where o.order_id = i.order_item_order_id)
"""


def orders_left_join_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its lines' subtotals; orders without lines keep one row of nulls.

    The two kinds of orders are joined apart: Spark can split an order with very many
    lines in an inner join, but not where the lines are the optional side.
    """
    t = tables(spark, folder)
    orders = t.orders("order_id", "order_status")
    items = t.items("order_item_id", OID, "order_item_subtotal")
    with_lines = t.raw("order_items").select(F.col(OID).alias("_oid")).distinct()
    joined = orders.join(items, F.col("order_id") == F.col(OID)).drop(OID)
    without = orders.join(with_lines, F.col("order_id") == F.col("_oid"), "left_anti")
    return joined.unionByName(without, allowMissingColumns=True).select(
        "order_id", "order_status", "order_item_id", "order_item_subtotal"
    )


ORDERS_LEFT_JOIN_ITEMS_SQL = """
with o as (select distinct order_id, order_status from retail_orders),
i as (select distinct order_item_id, order_item_order_id, order_item_subtotal from order_items)
select o.order_id, o.order_status, i.order_item_id, i.order_item_subtotal
from o left join i on o.order_id = i.order_item_order_id
"""


def keep_with_probability(keys: Sequence[str], fraction: Column, seed: int) -> Column:
    """True for a row with probability ``fraction``, decided by a hash of ``keys`` and ``seed``.

    Unlike ``rand``, the decision depends only on the row's key, so the same
    seed keeps the same rows however the data is partitioned or retried.
    """
    bits = F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys]).bitwiseAND(F.lit((1 << 53) - 1))
    return (bits.cast("double") / F.lit(float(1 << 53))) < fraction


def stratified_order_sample(
    spark: SparkSession,
    folder: str,
    fraction: float = 0.1,
    seed: int = 42,
    fractions: Mapping[str, float] | None = None,
) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the orders of every status.

    Each distinct order is kept on its own with its stratum's probability
    (``fractions`` may set one per status value), so strata of any size are
    sampled in parallel without collecting them anywhere.
    """
    orders = _orders(spark, folder)
    per_status = F.lit(float(fraction))
    if fractions:
        mapping = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
        per_status = F.coalesce(F.element_at(mapping, F.col("order_status")), per_status)
    return orders.where(keep_with_probability(["order_id"], per_status, seed))


def normalized_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders per status after fixing case, blanks, tabs and spaces for '_'.

    ``known`` tells whether the cleaned value is one the shop system writes,
    so what remains unknown after cleaning is visible at a glance.
    """
    orders = _orders(spark, folder, "order_id", "order_status")
    cleaned = orders.select("order_id", status.normalized("order_status").alias("status"))
    counts = cleaned.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))
    return counts.withColumn("known", F.col("status").isin(*KNOWN_STATUSES))


NORMALIZED_STATUS_COUNTS_SQL = """
with o as (select distinct order_id, order_status from retail_orders),
c as (select order_id, regexp_replace(upper(trim(order_status, ' 	')), '[ 	]+', '_', 'g') as status from o)
select status, count(*) as order_count,
  status in ('COMPLETE', 'CLOSED', 'PENDING_PAYMENT', 'PENDING', 'PROCESSING', 'ON_HOLD', 'SUSPECTED_FRAUD',
             'CANCELED', 'PAYMENT_REVIEW') as known
from c group by 1
"""
