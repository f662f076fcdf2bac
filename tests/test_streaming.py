"""Streaming jobs: results after a restart equal the batch answers, with re-deliveries."""

import os
from decimal import Decimal as D

from fixtures import ORDER_ITEMS, ORDERS, write_tables

from retailflow import model
from retailflow.streaming import jobs


def _write_part(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _parts(folder):
    """The stream source: every delivery folder written by ``_write_part``."""
    return os.path.join(folder, "*")


def test_daily_revenue_survives_restart_and_redelivery(spark, scratch):
    orders = spark.createDataFrame(ORDERS, model.ORDERS)
    source = os.path.join(scratch, "lines")
    checkpoint, result = os.path.join(scratch, "ck"), os.path.join(scratch, "result")
    # First delivery: half the lines.
    _write_part(spark, source, "part1", ORDER_ITEMS[:5], model.ORDER_ITEMS)
    first = jobs.stream_daily_revenue_into(spark, _parts(source), orders, checkpoint, result)
    assert {str(r.order_date): r.revenue for r in first.collect()} == {"2014-02-01": D("200.00")}
    # After a restart: the rest, plus a re-delivered line that must count once.
    _write_part(spark, source, "part2", ORDER_ITEMS[5:] + ORDER_ITEMS[:1], model.ORDER_ITEMS)
    second = jobs.stream_daily_revenue_into(spark, _parts(source), orders, checkpoint, result)
    got = {str(r.order_date): (r.item_count, r.revenue) for r in second.collect()}
    assert got == {
        "2014-02-01": (6, D("225.50")),
        "2013-07-01": (1, D("10.00")),
        "2014-07-31": (1, D("0.00")),
        "2014-08-01": (1, D("30.00")),
    }
    # A third run with nothing new changes nothing.
    third = jobs.stream_daily_revenue_into(spark, _parts(source), orders, checkpoint, result)
    assert sorted(map(tuple, third.collect())) == sorted(map(tuple, second.collect()))


def test_status_counts_survive_restart(spark, scratch):
    source = os.path.join(scratch, "orders")
    checkpoint, result = os.path.join(scratch, "ck"), os.path.join(scratch, "result")
    _write_part(spark, source, "part1", ORDERS[:3], model.ORDERS)
    jobs.stream_status_counts_into(spark, _parts(source), checkpoint, result)
    _write_part(spark, source, "part2", ORDERS[3:] + ORDERS[:2], model.ORDERS)
    counts = dict(map(tuple, jobs.stream_status_counts_into(spark, _parts(source), checkpoint, result).collect()))
    assert counts == {"COMPLETE": 3, "CLOSED": 2, "PENDING_PAYMENT": 1, "CANCELED": 1}


def test_ingest_writes_each_line_once_across_restarts(spark, scratch):
    source = os.path.join(scratch, "raw")
    target, quarantine = os.path.join(scratch, "target"), os.path.join(scratch, "quarantine")
    checkpoint = os.path.join(scratch, "ck")
    # Made-up export lines, including bad ones and a repeat.
    _write_part(spark, source, "part1", [("1,1,100,1,74.50,74.50",), ("#note",), ("",)], model.ORDER_ITEM_LINES)
    jobs.ingest_order_lines_into(spark, _parts(source), target, quarantine, checkpoint)
    _write_part(spark, source, "part2", [(" 1 , 1 , 100 , 1 , 74.50 , 74.50\r",), ("2,1,103,1,N/A,25.50",),
                                        ("3,2,,1,40.00,40.00",)], model.ORDER_ITEM_LINES)
    rows = jobs.ingest_order_lines_into(spark, _parts(source), target, quarantine, checkpoint).collect()
    assert sorted(tuple(r) for r in rows) == [
        (1, 1, 100, 1, D("74.50"), D("74.50")),
        (3, 2, None, 1, D("40.00"), D("40.00")),
    ]
    reasons = sorted(r.reason for r in spark.read.parquet(quarantine).collect())
    assert reasons == ["bad_number", "blank", "comment"]


def test_edge_tables_stream_like_batch(spark, scratch):
    folder = write_tables(spark, scratch)
    rows = jobs.stream_status_counts(spark, folder).collect()
    assert dict(map(tuple, rows)) == {"COMPLETE": 3, "CLOSED": 2, "PENDING_PAYMENT": 1, "CANCELED": 1}
