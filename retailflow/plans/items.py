"""Reports over order lines alone: shares, gaps, running values, groups and summaries.

These use ``order_items`` without consulting orders, so lines whose order
does not exist are included. Repeated lines count once. Values of a whole
order (its revenue, its top subtotal) are aggregated and joined back rather
than computed with a window over the order, so one very large order is
pre-aggregated inside each task instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import money
from ..model import MONEY, MONEY_SUM, ORDER_ITEMS
from ..operators import lowest_per_group, numbered, with_group_values
from ..sources import tables

IID, OID, PID = "order_item_id", "order_item_order_id", "order_item_product_id"
QTY, SUB, PRICE = "order_item_quantity", "order_item_subtotal", "order_item_product_price"
ITEM_COLUMNS = ORDER_ITEMS.fieldNames()


def _distinct_items(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return tables(spark, folder).items(*(columns or ITEM_COLUMNS))


def _shares(spark: SparkSession, folder: str) -> DataFrame:
    items = _distinct_items(spark, folder, IID, OID, SUB)
    with_total = with_group_values(items, OID, order_revenue=money.revenue(SUB))
    return with_total.select(
        F.col(OID).alias("order_id"),
        IID,
        F.col(SUB).alias("subtotal"),
        "order_revenue",
        money.ratio_half_up("order_item_subtotal", "order_revenue").alias("share"),
    )


def item_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's share of its order's revenue, rounded half up to 2 places."""
    return _shares(spark, folder)


ITEM_REVENUE_SHARE_SQL = """
with i as (select distinct * from order_items),
t as (select order_item_order_id, round(sum(order_item_subtotal), 2) as r from i group by 1)
select i.order_item_order_id as order_id, i.order_item_id, i.order_item_subtotal as subtotal,
       cast(t.r as decimal(28,2)) as order_revenue,
       case when t.r <> 0 then
         cast(((abs(i.order_item_subtotal * 100)::hugeint * 200 + abs(t.r * 100)::hugeint)
               // (abs(t.r * 100)::hugeint * 2)) * sign(i.order_item_subtotal) * sign(t.r) as double) / 100.0
       end as share
from i join t using (order_item_order_id)
"""


def dominant_items(spark: SparkSession, folder: str, min_share: float = 0.75) -> DataFrame:
    """Lines whose rounded share of their order is at least ``min_share``."""
    return _shares(spark, folder).where(F.col("share") >= F.lit(float(min_share)))


DOMINANT_ITEMS_SQL = f"select * from ({ITEM_REVENUE_SHARE_SQL}) where share >= 0.75"


def top_item_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's top line(s) by subtotal and how far each leads the next line.

    Lines are ordered by subtotal (nulls as 0.00) descending, then id. For a
    top line, the next line is another top line with a higher id if there
    is one (gap 0), else the best line below the top; with no next line both
    the next subtotal and the gap are 0.00, so a one-line order shows 0.00.
    Two per-order aggregates give everything needed, so no order is ever
    gathered in one task.
    """
    items = _distinct_items(spark, folder, IID, OID, SUB)
    filled = F.coalesce(F.col(SUB), F.lit(0).cast(MONEY))
    with_top = with_group_values(items, OID, _top=F.max(SUB)).withColumn("_filled", filled)
    # The value every top line shows once nulls count as zero.
    with_top = with_top.withColumn("_top_filled", F.coalesce("_top", F.lit(0).cast(MONEY)))
    at_top = F.col("_filled") == F.col("_top_filled")
    summary = with_top.groupBy(F.col(OID).alias("_oid")).agg(
        F.max(F.when(at_top, F.col(IID))).alias("_last_top_id"),
        F.max(F.when(F.col("_filled") < F.col("_top_filled"), F.col("_filled"))).alias("_below"),
    )
    top_lines = with_top.where(F.col("_top").isNull() | (F.col(SUB) == F.col("_top")))
    # Another hash than in the join above. With the same one the few top lines would stay where
    # that join left them, and then Spark can't split a large order there.
    joined = top_lines.join(summary, (F.col(OID) == F.col("_oid")) & (F.hash(OID) == F.hash("_oid")))
    followed_by_top = F.col(IID) < F.col("_last_top_id")
    has_next = followed_by_top | F.col("_below").isNotNull()
    next_sub = F.when(followed_by_top, F.col("_top_filled")).otherwise(F.col("_below"))
    # A line with nothing after it shows 0.00 as its next subtotal and gap.
    zero = F.lit(0).cast(MONEY)
    return joined.select(
        F.col(OID).alias("order_id"),
        IID,
        F.col("_filled").alias("subtotal"),
        F.when(has_next, next_sub).otherwise(zero).cast(MONEY).alias("next_subtotal"),
        F.when(has_next, F.col("_filled") - next_sub).otherwise(zero).cast("decimal(19,2)").alias("gap"),
        F.lit(1).alias("subtotal_rank"),
    )


TOP_ITEM_GAP_SQL = """
with i as (select distinct * from order_items),
r as (select *, rank() over (partition by order_item_order_id order by order_item_subtotal desc nulls last) as rk
      from i),
f as (select *, coalesce(order_item_subtotal, 0.00) as s from r),
l as (select *, lead(s) over (partition by order_item_order_id order by s desc, order_item_id asc) as nx from f)
select order_item_order_id as order_id, order_item_id,
       cast(s as decimal(18,2)) as subtotal, cast(coalesce(nx, 0.00) as decimal(18,2)) as next_subtotal,
       cast(coalesce(s - nx, 0.00) as decimal(19,2)) as gap, cast(rk as integer) as subtotal_rank
from l where rk = 1
"""


def items_running_window(spark: SparkSession, folder: str) -> DataFrame:
    """Running total, running average and ranks of each order's lines by product id descending.

    Lines are first summed per (order, product): lines that share a product
    share every running value, so the window then runs over one row per
    distinct product of an order, and the result is joined back to lines.
    """
    items = _distinct_items(spark, folder, IID, OID, PID, SUB)
    per_product = items.groupBy(F.col(OID).alias("_oid"), F.col(PID).alias("_pid")).agg(
        F.sum(SUB).alias("_s"), F.count(SUB).alias("_c"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("_oid").orderBy(F.col("_pid").desc_nulls_last())
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_product.select(
        "_oid",
        "_pid",
        F.sum("_s").over(upto).cast(MONEY_SUM).alias("running_sum"),
        (F.sum("_s").over(upto).cast("double") / F.sum("_c").over(upto)).alias("running_avg"),
        (F.sum("_n").over(upto) - F.col("_n") + 1).cast("int").alias("product_rank"),
        F.row_number().over(w).alias("product_dense_rank"),
    )
    joined = items.join(running, (F.col(OID) == F.col("_oid")) & F.col(PID).eqNullSafe(F.col("_pid")))
    return joined.select(
        F.col(OID).alias("order_id"), IID, PID,
        "running_sum", "running_avg", "product_rank", "product_dense_rank",
    )


ITEMS_RUNNING_WINDOW_SQL = """
with i as (select distinct * from order_items)
select order_item_order_id as order_id, order_item_id, order_item_product_id,
  cast(sum(order_item_subtotal) over w as decimal(28,2)) as running_sum,
  cast(sum(order_item_subtotal) over w as double) / nullif(count(order_item_subtotal) over w, 0) as running_avg,
  cast(rank() over w as integer) as product_rank,
  cast(dense_rank() over w as integer) as product_dense_rank
from i
window w as (partition by order_item_order_id order by order_item_product_id desc nulls last
             range between unbounded preceding and current row)
"""


def _line_struct() -> Column:
    return F.struct(IID, PID, QTY, SUB, PRICE)


def order_item_groups(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of each order gathered into one record, sorted by line id.

    The list is the result itself, so each order's lines meet in one task;
    an order holds one basket of lines.
    """
    items = _distinct_items(spark, folder)
    return items.groupBy(F.col(OID).alias("order_id")).agg(
        F.count(F.lit(1)).alias("item_count"),
        F.array_sort(F.collect_list(_line_struct())).alias("items"),
    )


ORDER_ITEM_GROUPS_SQL = """
with i as (select distinct * from order_items)
select order_item_order_id as order_id, count(*) as item_count,
  list({'order_item_id': order_item_id, 'order_item_product_id': order_item_product_id,
        'order_item_quantity': order_item_quantity, 'order_item_subtotal': order_item_subtotal,
        'order_item_product_price': order_item_product_price} order by order_item_id) as items
from i group by 1
"""


def order_items_by_subtotal_list(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's lines as one list, highest subtotal first, nulls last, ties by id."""
    items = _distinct_items(spark, folder)
    # Sorting a struct sorts by its fields in order: null flag, negated
    # subtotal, id, then the line itself.
    keyed = F.struct(
        F.col(SUB).isNull().alias("k1"), (-F.col(SUB)).alias("k2"), F.col(IID).alias("k3"),
        _line_struct().alias("line"),
    )
    grouped = items.groupBy(F.col(OID).alias("order_id")).agg(
        F.sort_array(F.collect_list(keyed)).alias("_keyed")
    )
    return grouped.select("order_id", F.transform("_keyed", lambda x: x["line"]).alias("items"))


ORDER_ITEMS_BY_SUBTOTAL_LIST_SQL = """
with i as (select distinct * from order_items)
select order_item_order_id as order_id,
  list({'order_item_id': order_item_id, 'order_item_product_id': order_item_product_id,
        'order_item_quantity': order_item_quantity, 'order_item_subtotal': order_item_subtotal,
        'order_item_product_price': order_item_product_price}
       order by order_item_subtotal desc nulls last, order_item_id asc) as items
from i group by 1
"""


def order_items_by_subtotal_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its position 1, 2, 3 ... in its order by subtotal descending, nulls last, ties by id."""
    in_order = numbered(_distinct_items(spark, folder, IID, OID, SUB), [F.col(SUB).isNull(), -F.col(SUB), F.col(IID)], OID)
    return in_order.select(F.col(OID).alias("order_id"), IID, SUB, (F.col("position") + 1).cast("int").alias("position"))


ORDER_ITEMS_BY_SUBTOTAL_ROWS_SQL = """
with i as (select distinct * from order_items)
select order_item_order_id as order_id, order_item_id, order_item_subtotal,
  cast(row_number() over (partition by order_item_order_id
       order by order_item_subtotal desc nulls last, order_item_id) as integer) as position
from i
"""


def cheapest_item_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """For every order, its whole line with the lowest subtotal; ties to the lowest id."""
    return lowest_per_group(_distinct_items(spark, folder), OID, SUB, IID)


CHEAPEST_ITEM_PER_ORDER_SQL = """
with i as (select distinct * from order_items where order_item_subtotal is not null),
r as (select *, row_number() over (partition by order_item_order_id order by order_item_subtotal, order_item_id) as rn from i)
select order_item_id, order_item_order_id, order_item_product_id, order_item_quantity,
       order_item_subtotal, order_item_product_price from r where rn = 1
"""


def cheapest_item_of_one_order(spark: SparkSession, folder: str, order_id: int = 2) -> DataFrame:
    """The whole line with the lowest subtotal in one order; all-null but the id if it has none."""
    items = _distinct_items(spark, folder).where(F.col(OID) == F.lit(int(order_id)))
    best = lowest_per_group(items, OID, SUB, IID)
    wanted = spark.range(1).select(F.lit(int(order_id)).cast("bigint").alias("_want"))
    joined = wanted.join(best, F.col("_want") == F.col(OID), "left")
    return joined.select(
        IID, F.col("_want").alias(OID), PID, QTY, SUB, PRICE
    )


CHEAPEST_ITEM_OF_ONE_ORDER_SQL = """
with i as (select distinct * from order_items where order_item_order_id = 2 and order_item_subtotal is not null),
b as (select * from i order by order_item_subtotal, order_item_id limit 1)
select b.order_item_id, cast(2 as bigint) as order_item_order_id, b.order_item_product_id,
       b.order_item_quantity, b.order_item_subtotal, b.order_item_product_price
from (select 1) one left join b on true
"""


def order_total_of_one_order(spark: SparkSession, folder: str, order_id: int = 2) -> DataFrame:
    """Unrounded revenue and line count of one order (null revenue if it has no lines)."""
    items = _distinct_items(spark, folder, IID, OID, SUB).where(F.col(OID) == F.lit(int(order_id)))
    return items.agg(
        F.lit(int(order_id)).cast("bigint").alias("order_id"),
        money.exact_sum(SUB).alias("revenue"),
        F.count(F.lit(1)).alias("item_count"),
    )


ORDER_TOTAL_OF_ONE_ORDER_SQL = """
with i as (select distinct * from order_items where order_item_order_id = 2)
select cast(2 as bigint) as order_id, cast(sum(order_item_subtotal) as decimal(28,2)) as revenue,
       count(*) as item_count from i
"""


def filled_null_item_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines with every missing numeric value replaced by zero."""
    return _distinct_items(spark, folder).fillna(0)


FILLED_NULL_ITEM_VALUES_SQL = """
select distinct coalesce(order_item_id, 0) as order_item_id, coalesce(order_item_order_id, 0) as order_item_order_id,
  coalesce(order_item_product_id, 0) as order_item_product_id, coalesce(order_item_quantity, 0) as order_item_quantity,
  coalesce(order_item_subtotal, 0.00) as order_item_subtotal,
  coalesce(order_item_product_price, 0.00) as order_item_product_price
from (select distinct * from order_items)
"""


def items_per_order_product(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and unrounded revenue of each (order, product) pair."""
    items = _distinct_items(spark, folder, IID, OID, PID, QTY, SUB)
    return items.groupBy(F.col(OID).alias("order_id"), F.col(PID).alias("product_id")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(QTY).cast("bigint").alias("units"),
        money.exact_sum(SUB).alias("revenue"),
    )


ITEMS_PER_ORDER_PRODUCT_SQL = """
select order_item_order_id as order_id, order_item_product_id as product_id, count(*) as line_count,
       cast(sum(order_item_quantity) as bigint) as units, cast(sum(order_item_subtotal) as decimal(28,2)) as revenue
from (select distinct * from order_items) group by 1, 2
"""


def item_subtotal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, minimum, maximum, average and total of the distinct lines' subtotals."""
    items = _distinct_items(spark, folder, IID, SUB)
    return items.agg(
        F.count(SUB).alias("subtotal_count"),
        F.min(SUB).alias("min_subtotal"),
        F.max(SUB).alias("max_subtotal"),
        (F.sum(SUB).cast("double") / F.count(SUB)).alias("avg_subtotal"),
        money.exact_sum(SUB).alias("total_subtotal"),
    )


ITEM_SUBTOTAL_SUMMARY_SQL = """
select count(order_item_subtotal) as subtotal_count, min(order_item_subtotal) as min_subtotal,
       max(order_item_subtotal) as max_subtotal,
       cast(sum(order_item_subtotal) as double) / nullif(count(order_item_subtotal), 0) as avg_subtotal,
       cast(sum(order_item_subtotal) as decimal(28,2)) as total_subtotal
from (select distinct * from order_items)
"""


def count_orders_with_items(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders on the lines, line rows with repeats, and distinct lines."""
    raw = tables(spark, folder).raw("order_items")
    # One row per distinct line (a line id always belongs to one order),
    # carrying how often it was repeated; then one small global aggregate.
    per_line = raw.groupBy(IID, OID).agg(F.count(F.lit(1)).alias("_copies"))
    return per_line.agg(
        F.count_distinct(OID).alias("distinct_orders"),
        F.sum("_copies").cast("bigint").alias("line_rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
    )


COUNT_ORDERS_WITH_ITEMS_SQL = """
select (select count(distinct order_item_order_id) from order_items) as distinct_orders,
       (select count(*) from order_items) as line_rows,
       (select count(*) from (select distinct * from order_items)) as distinct_lines
"""


def ordered_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct order ids that appear on order lines."""
    raw = tables(spark, folder).raw("order_items")
    return raw.select(F.col(OID).alias("order_id")).where(F.col("order_id").isNotNull()).distinct()


ORDERED_ORDER_IDS_SQL = """
select distinct order_item_order_id as order_id from order_items where order_item_order_id is not null
"""


def item_price_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose subtotal is not quantity x unit price, or whose unit price is not the list price."""
    t = tables(spark, folder)
    items = t.items(IID, PID, QTY, SUB, PRICE)
    products = t.products("product_id", "product_price")
    joined = items.join(products, F.col(PID) == F.col("product_id"), "left")
    subtotal_mismatch = F.coalesce(F.col(SUB) != F.col(QTY) * F.col(PRICE), F.lit(False))
    price_mismatch = F.coalesce(F.col("product_price") != F.col(PRICE), F.lit(False))
    flagged = joined.select(
        IID, PID, PRICE, "product_price",
        subtotal_mismatch.alias("subtotal_mismatch"),
        price_mismatch.alias("price_mismatch"),
    )
    return flagged.where(F.col("subtotal_mismatch") | F.col("price_mismatch"))


ITEM_PRICE_MISMATCHES_SQL = """
with i as (select distinct * from order_items),
f as (
  select i.order_item_id, i.order_item_product_id, i.order_item_product_price, p.product_price,
    coalesce(i.order_item_subtotal <> i.order_item_quantity * i.order_item_product_price, false) as subtotal_mismatch,
    coalesce(p.product_price <> i.order_item_product_price, false) as price_mismatch
  from i left join products p on p.product_id = i.order_item_product_id)
select * from f where subtotal_mismatch or price_mismatch
"""
