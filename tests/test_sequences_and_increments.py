"""Purchase sequences against a plain count, and jobs that get their data in several runs. All rows are made up."""

import datetime as dt
import os
import random

from conftest import data_dir
from oracle import assert_same, rows

from retailflow import model
from retailflow.plans import mining, restatements, status_log
from retailflow.streaming import jobs


def follows(days, sequence):
    at = 0
    for bought in days:
        at += at < len(sequence) and sequence[at] in bought
    return at == len(sequence)


def test_purchase_sequences_match_a_plain_count(spark, scratch):
    own = random.Random(4)
    orders = [(k, dt.datetime(2014, 1, 1 + own.randint(0, 8), own.randint(0, 20)), own.choice([None, *range(1, 21)]), "CLOSED") for k in range(120)]
    lines = [(k, own.randint(0, 125), own.choice([None, 1, 2, 3, 4, 5, own.randint(6, 90)]), 1, None, None) for k in range(260)]
    spark.createDataFrame(orders + orders[:9], model.ORDERS).write.parquet(f"{scratch}/retail_orders.parquet")
    spark.createDataFrame(lines + lines[:9], model.ORDER_ITEMS).write.parquet(f"{scratch}/order_items.parquet")
    bought = {}
    for _, order, item, *_ in lines:
        if item is not None and order < 120 and orders[order][2] is not None:
            bought.setdefault(orders[order][2], {}).setdefault(orders[order][1].date(), set()).add(item)
    customers = [[days[d] for d in sorted(days)] for days in bought.values()]
    for least in (0.15, 0.3):
        want, common, candidates = {}, None, [(p,) for p in range(1, 91)]
        while candidates:
            counts = {s: sum(follows(days, s) for days in customers) for s in candidates}
            frequent = {s: n for s, n in counts.items() if n / len(customers) >= least}
            common = common or [p for p, in frequent]
            want |= {s: n for s, n in frequent.items() if len(s) > 1}
            candidates = [(*s, p) for s in frequent for p in common]
        got = {tuple(r.products): r.customer_count for r in mining.purchase_sequences(spark, scratch, least).collect()}
        assert got == want and want


def test_exports_applied_in_several_runs_give_the_same_record(spark, scratch):
    source, record, published = data_dir("odd"), f"{scratch}/record", f"{scratch}/published"
    assert restatements.apply_exports(spark, source, record, published, 3) == 3
    untouched = {f: os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(published) for f in files if f.endswith(".parquet")}
    assert restatements.apply_exports(spark, source, record, published, 2) == 2
    now = {f for _, _, files in os.walk(published) for f in files}
    assert untouched.keys() & now, "days without new lines keep their files"
    restatements.apply_exports(spark, source, record, published)
    assert restatements.apply_exports(spark, source, record, published) == 0
    done = spark.read.parquet(record).where("order_date is not null").select("export_id", "order_date", "new_lines", "revenue_before", "revenue_after")
    assert_same(done, source, restatements.DAILY_REVENUE_RESTATEMENTS_SQL)
    last = done.groupBy("order_date").agg({"revenue_after": "max"}).count()
    assert spark.read.parquet(published).count() == last


def test_late_log_entries_correct_stall_alerts(spark, scratch):
    day = lambda d, hour=0: dt.datetime(2014, 5, d, hour)
    batches = [
        [(1, 7, day(1), "PENDING"), (2, 8, day(1), "ON_HOLD"), (3, 9, day(5), "COMPLETE")],
        [(4, 7, day(2), "CLOSED"), (5, 8, day(6), "PROCESSING"), (5, 8, day(6), "PROCESSING"), (6, 9, day(6), None)],
    ]
    log, found = f"{scratch}/log", []
    for batch in batches:
        spark.createDataFrame(batch, model.ORDER_STATUS_CHANGES).coalesce(1).write.mode("append").parquet(log)
        alerts = jobs.stream_stall_alerts_into(spark, log, f"{scratch}/checkpoint", f"{scratch}/result")
        found.append({(r.order_id, r.since, r.alert_at, r.ended_at) for r in alerts.collect()})
    assert found[0] == {(7, day(1), day(4), None), (8, day(1), day(4), None)}
    assert found[1] == {(8, day(1), day(4), day(6))}
    again = jobs.stream_stall_alerts_into(spark, log, f"{scratch}/checkpoint", f"{scratch}/result")
    assert rows(again.collect()) == rows(status_log.stalls(spark.read.parquet(log), 72).collect())
