"""Status log, forecast and delivery stream: laws and small cases worked out by hand. All rows are made up."""

import datetime as dt
import os
from decimal import Decimal as D

from conftest import data_dir
from oracle import duck

from retailflow import model
from retailflow.plans import forecast, status_log
from retailflow.streaming import jobs


def test_history_ignores_repeats_nulls_and_order_of_writing(spark):
    def at(hour):
        return dt.datetime(2014, 5, 1, hour)

    log = [(4, 1, at(9), "CLOSED"), (1, 1, at(1), "PENDING"), (1, 1, at(1), "PENDING"), (2, 1, at(1), "ON_HOLD"),
           (3, 1, at(5), "ON_HOLD"), (5, 1, at(7), None), (6, 2, at(3), "PENDING")]
    rows = status_log.status_history(spark.createDataFrame(log, model.ORDER_STATUS_CHANGES)).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[:1] + r[2:3]) == [
        (1, "ON_HOLD", at(1), at(9), False), (1, "CLOSED", at(9), None, True), (2, "PENDING", at(3), None, True),
    ]


def test_stalled_orders_by_the_clock(spark):
    folder = data_dir("sf0.01")
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = status_log.stalled_orders(spark, folder).collect()
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    last = duck(folder).execute(
        "select order_id, arg_max(order_status, (changed_at, change_id)), max(changed_at) from order_status_changes"
        " where order_status is not null group by 1"
    ).fetchall()
    assert {(r.order_id, r.order_status, r.last_changed_at) for r in rows} == {r for r in last if r[1] in status_log.OPEN_STATUSES}
    assert len({r.as_of for r in rows}) == 1 and before <= rows[0].as_of <= after
    assert all(r.hours_waiting == (r.as_of - r.last_changed_at) // dt.timedelta(hours=1) for r in rows)


def test_forecast_is_no_worse_than_the_last_week(spark):
    folder = data_dir("sf0.01")
    rows = forecast.product_demand_forecast(spark, folder).collect()
    sold = {(p, w): int(u) for p, w, u in duck(folder).execute(
        "select order_item_product_id, date_trunc('week', order_date)::date, sum(order_item_quantity)"
        " from (select distinct * from order_items) i join (select distinct order_id, order_date from retail_orders) o"
        " on order_id = order_item_order_id where order_item_product_id is not null and order_item_quantity is not null group by 1, 2"
    ).fetchall()}
    tested = [r for r in rows if r.actual_units is not None]
    assert len(tested) * 2 == len(rows) and len({(r.product_id, r.week_start) for r in rows}) == len(rows)
    assert all(r.actual_units == sold.get((r.product_id, r.week_start), 0) for r in tested)
    assert all(r.forecast_units >= 0 for r in rows)
    week_before = min(r.week_start for r in tested) - dt.timedelta(weeks=1)
    assert {r.product_id for r in rows} == {p for p, w in sold if w <= week_before}
    naive = sum((r.actual_units - sold.get((r.product_id, week_before), 0)) ** 2 for r in tested)
    assert sum((r.actual_units - r.forecast_units) ** 2 for r in tested) <= naive


def test_forecast_without_orders_is_empty(spark, scratch):
    for name in ("retail_orders", "order_items"):
        spark.createDataFrame([], model.SCHEMAS[name]).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert forecast.product_demand_forecast(spark, scratch).collect() == []


def test_redelivered_lines_count_once_across_restarts(spark, scratch):
    source, checkpoint, result = (os.path.join(scratch, name) for name in ("in", "checkpoint", "result"))
    day, line = dt.datetime(2014, 9, 1), (7, 1, 100, 2, D("20.00"), D("10.00"))
    other, unknown = (8, 1, 100, None, None, D("10.00")), (9, 1, None, 1, D("5.00"), D("5.00"))

    def deliver(name, rows):
        spark.createDataFrame(rows, model.ORDER_ITEM_DELIVERIES).write.parquet(os.path.join(source, name))
        found = jobs.stream_product_sales_into(spark, os.path.join(source, "*"), checkpoint, result)
        return [tuple(r) for r in found.collect()]

    assert deliver("a", [(1, 1, day, *line), (1, 1, day, *line), (2, 1, day, *unknown)]) == [(100, 1, 2, D("20.00"))]
    later = day + dt.timedelta(days=2)
    assert deliver("b", [(3, 2, later, *line), (4, 2, later, *other)]) == [(100, 2, 2, D("20.00"))]
