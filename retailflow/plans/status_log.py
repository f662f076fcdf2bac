"""Reports over the log of order status changes: history, daily backlog and stalled orders.

Log entries may be repeated, written late, or lack a status. An entry without a status is
ignored. Nothing depends on the order in which the log was written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import split_join
from ..sources import files, tables

#: Statuses of orders that still wait for something.
OPEN_STATUSES = ("PENDING_PAYMENT", "PENDING", "PROCESSING", "ON_HOLD", "PAYMENT_REVIEW")


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    """Log entries with a status. Repeats stay: the reports take maxima, which repeats don't change."""
    return tables(spark, folder).raw("order_status_changes").where(F.col("order_status").isNotNull())


def status_history(changes: DataFrame) -> DataFrame:
    """The periods in which each order held a status, from its log entries (change_id, order_id, changed_at, order_status).

    Of entries at the same time the last written one counts. An order has at most one row
    for each minute of the log when its rows are put in order, however often it was logged.
    """
    known = changes.where(F.col("order_status").isNotNull())
    times = known.groupBy("order_id", "changed_at").agg(F.max_by("order_status", "change_id").alias("order_status"))
    in_time = Window.partitionBy("order_id").orderBy("changed_at")
    changed = times.withColumn("_before", F.lag("order_status").over(in_time)).where(
        ~F.col("order_status").eqNullSafe(F.col("_before"))
    )
    periods = changed.withColumn("valid_to", F.lead("changed_at").over(in_time))
    return periods.select(
        "order_id", "order_status", F.col("changed_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def order_status_history(
    spark: SparkSession, folder: str, table: str = "order_status_history", database: str = "default"
) -> DataFrame:
    """Which status each order held and from when to when, published as a table that a rerun replaces."""
    return spark.table(files.save_table(status_history(tables(spark, folder).raw("order_status_changes")), database, table))


ORDER_STATUS_HISTORY_SQL = """
with c as (select distinct * from order_status_changes where order_status is not null),
t as (select order_id, changed_at, arg_max(order_status, change_id) as s from c group by 1, 2),
p as (select *, lag(s) over (partition by order_id order by changed_at) as before from t),
k as (select * from p where s is distinct from before)
select order_id, s as order_status, changed_at as valid_from,
       lead(changed_at) over (partition by order_id order by changed_at) as valid_to, valid_to is null as is_current
from k
"""


def status_backlog_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders stood in each status at the end of every calendar day of the log.

    Each order's last status of a day counts one in from that day and one out on the day
    of its next entry. Running totals of these steps give the counts, so no order is
    repeated for the days on which nothing happened to it.
    """
    changes = _changes(spark, folder).withColumn("day", F.to_date("changed_at"))
    last = changes.groupBy("order_id", "day").agg(
        F.max_by("order_status", F.struct("changed_at", "change_id")).alias("order_status")
    )
    until = F.lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    steps = last.withColumn("_until", until).select(
        "order_status",
        F.explode(F.array(
            F.struct(F.col("day"), F.lit(1).alias("step")), F.struct(F.col("_until").alias("day"), F.lit(-1).alias("step"))
        )).alias("_at"),
    )
    steps = steps.where(F.col("_at.day").isNotNull()).groupBy("order_status", F.col("_at.day").alias("day")).agg(
        F.sum("_at.step").alias("step")
    )
    by_day = Window.partitionBy("order_status").orderBy("day")
    after_log = F.date_add(changes.agg(F.max("day")).scalar(), 1)
    levels = steps.select(
        "order_status", "day", F.sum("step").over(by_day).alias("order_count"),
        F.coalesce(F.lead("day").over(by_day), after_log).alias("_next"),
    )
    days = F.explode(F.sequence("day", F.date_sub("_next", 1)))
    return levels.where("order_count > 0").select(days.alias("day"), "order_status", "order_count")


STATUS_BACKLOG_PER_DAY_SQL = """
with c as (select distinct * from order_status_changes where order_status is not null),
days as (select cast(unnest(generate_series(min(changed_at)::date, max(changed_at)::date, interval 1 day)) as date) as day from c),
last as (select order_id, changed_at::date as day, arg_max(order_status, (changed_at, change_id)) as s from c group by 1, 2),
held as (select *, lead(day) over (partition by order_id order by day) as until from last)
select d.day, h.s as order_status, count(*) as order_count
from days d join held h on h.day <= d.day and (h.until is null or d.day < h.until)
group by 1, 2
"""


def _clock_seconds(time: Column) -> Column:
    """Seconds since 1970 of a clock time, without regard to time zones or daylight saving."""
    days = F.datediff(time, F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.date_part(F.lit("SECOND"), time)


def stalled_orders(
    spark: SparkSession, folder: str, open_statuses: Sequence[str] = OPEN_STATUSES
) -> DataFrame:
    """Orders whose last status is an open one, with the full hours since then by the session's clock."""
    last = _changes(spark, folder).groupBy("order_id").agg(
        F.max_by(F.struct("order_status", "changed_at"), F.struct("changed_at", "change_id")).alias("_last")
    )
    waiting = last.where(F.col("_last.order_status").isin(*open_statuses)).select(
        "order_id", "_last.order_status", F.col("_last.changed_at").alias("last_changed_at"), F.localtimestamp().alias("as_of")
    )
    hours = F.floor((_clock_seconds(F.col("as_of")) - _clock_seconds(F.col("last_changed_at"))) / 3600)
    return waiting.withColumn("hours_waiting", hours.cast("bigint"))


def status_step_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long orders take from each status to the next: steps, exact median and 90th percentile, and the longest.

    Steps are counted per length first. Percentiles come from running totals over these
    counts, so a frequent pair of statuses is never sorted as a whole.
    """
    history = status_history(_changes(spark, folder))
    following = F.lead("order_status").over(Window.partitionBy("order_id").orderBy("valid_from"))
    seconds = _clock_seconds(F.col("valid_to")) - _clock_seconds(F.col("valid_from"))
    steps = history.withColumn("to_status", following).where(F.col("to_status").isNotNull())
    lengths = steps.groupBy(F.col("order_status").alias("from_status"), "to_status", F.floor(seconds / 60).cast("bigint").alias("minutes")).count()
    pair = Window.partitionBy("from_status", "to_status")
    placed = lengths.withColumn("_upto", F.sum("count").over(pair.orderBy("minutes"))).withColumn("_all", F.sum("count").over(pair))
    at = lambda tenths: F.min(F.when(F.col("_upto") * 10 >= F.col("_all") * tenths, F.col("minutes")))
    return placed.groupBy("from_status", "to_status").agg(
        F.sum("count").alias("step_count"), at(5).alias("median_minutes"), at(9).alias("p90_minutes"), F.max("minutes").alias("longest_minutes")
    )


KEPT_CHANGES_SQL = """
c as (select distinct * from order_status_changes where order_status is not null),
t as (select order_id, changed_at, arg_max(order_status, change_id) as s from c group by 1, 2),
p as (select *, lag(s) over (partition by order_id order by changed_at) as before from t),
k as (select order_id, changed_at, s from p where s is distinct from before),
h as (select *, lead(changed_at) over w as until, lead(s) over w as nxt from k window w as (partition by order_id order by changed_at))
"""

STATUS_STEP_TIMES_SQL = f"""
with {KEPT_CHANGES_SQL},
m as (select s, nxt, cast(floor(epoch(until - changed_at) / 60) as bigint) as minutes from h where nxt is not null),
r as (select *, row_number() over (partition by s, nxt order by minutes) as rn, count(*) over (partition by s, nxt) as n from m)
select s as from_status, nxt as to_status, max(n) as step_count, max(minutes) filter (rn = (n + 1) // 2) as median_minutes,
       max(minutes) filter (rn = (9 * n + 9) // 10) as p90_minutes, max(minutes) as longest_minutes
from r group by 1, 2
"""


def overlapping_holds(spark: SparkSession, folder: str, bin_days: int = 7) -> DataFrame:
    """Pairs of one customer's orders that were on hold at the same time, with the time they share.

    Time is cut into bins. A hold stands in every bin it reaches, and meets the holds that
    start in that bin. Two holds overlap just if the earlier one covers the later one's
    start, so each pair is found once, without comparing all holds of a customer.
    """
    t = tables(spark, folder)
    orders = t.orders("order_id", "order_customer_id").where(F.col("order_customer_id").isNotNull()).withColumnRenamed("order_id", "_order")
    holds = split_join(status_history(_changes(spark, folder)).where("order_status = 'ON_HOLD'"), orders, "order_id", "_order").select(
        F.col("order_customer_id").alias("customer_id"), "order_id", "valid_from", "valid_to"
    )
    bin_of = lambda time: F.floor(F.datediff(time, F.lit("1970-01-01").cast("date")) / bin_days)
    last = _changes(spark, folder).agg(F.max(bin_of(F.col("changed_at")))).scalar()
    later = holds.select("customer_id", bin_of(F.col("valid_from")).alias("bin"), F.struct("valid_from", "order_id", "valid_to").alias("later"))
    reached = F.explode(F.sequence(bin_of(F.col("valid_from")), F.coalesce(bin_of(F.col("valid_to")), last)))
    earlier = holds.select(F.col("customer_id").alias("_customer"), reached.alias("_bin"), F.struct("valid_from", "order_id", "valid_to").alias("earlier"))
    start = F.struct("later.valid_from", "later.order_id") > F.struct("earlier.valid_from", "earlier.order_id")
    covered = F.col("earlier.valid_to").isNull() | (F.col("earlier.valid_to") > F.col("later.valid_from"))
    pairs = later.join(earlier, (F.col("customer_id") == F.col("_customer")) & (F.col("bin") == F.col("_bin")) & start & covered)
    return pairs.where(F.col("later.order_id") != F.col("earlier.order_id")).select(
        "customer_id", F.least("later.order_id", "earlier.order_id").alias("order_a"), F.greatest("later.order_id", "earlier.order_id").alias("order_b"),
        F.col("later.valid_from").alias("overlap_from"), F.least("later.valid_to", "earlier.valid_to").alias("overlap_to"),
    )


OVERLAPPING_HOLDS_SQL = f"""
with {KEPT_CHANGES_SQL},
o as (select distinct order_id, order_customer_id as customer_id from retail_orders where order_customer_id is not null),
d as (select * from h join o using (order_id) where s = 'ON_HOLD')
select a.customer_id, a.order_id as order_a, b.order_id as order_b, greatest(a.changed_at, b.changed_at) as overlap_from,
       least(a.until, b.until) as overlap_to
from d a join d b on a.customer_id = b.customer_id and a.order_id < b.order_id
 and (b.until is null or a.changed_at < b.until) and (a.until is null or b.changed_at < a.until)
"""


def stalls(changes: DataFrame, hours: int, open_statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Stays of orders in an open status for longer than `hours`, as far as the log (see `status_history`) goes."""
    now = changes.agg(F.max("changed_at")).withColumnRenamed("max(changed_at)", "_now")
    alert_at = F.col("valid_from") + F.make_dt_interval(hours=F.lit(hours))
    stays = status_history(changes).where(F.col("order_status").isin(*open_statuses)).withColumn("alert_at", alert_at)
    return stays.join(F.broadcast(now), F.coalesce("valid_to", "_now") > F.col("alert_at")).select(
        "order_id", "order_status", F.col("valid_from").alias("since"), "alert_at", F.col("valid_to").alias("ended_at")
    )
