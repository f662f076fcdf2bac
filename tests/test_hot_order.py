"""Per-order reports stay exact when one order holds a third of all lines."""

import os
from decimal import Decimal as D

import pytest
from conftest import data_dir
from oracle import assert_same

from pyspark.sql import functions as F

from retailflow import operators
from retailflow.plans import items, orders, quality


@pytest.fixture(scope="module")
def hot(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hot"))
    odd = data_dir("odd")
    for name in ("retail_orders", "customers", "products", "categories", "departments", "order_item_lines"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(os.path.join(folder, f"{name}.parquet"))
    lines = spark.read.parquet(f"{odd}/order_items.parquet")
    n = lines.count() // 2
    # Made-up lines of one very large order: repeated subtotals (ties), a few
    # nulls, and exact copies of some lines.
    extra = [
        (10_000_000 + i, 424242, 1073, 1 + i % 5, None if i % 997 == 0 else D(f"{(i % 40) * 5 + 4}.99"), D("4.99"))
        for i in range(n)
    ]
    extra += extra[:50]
    hot_lines = spark.createDataFrame(extra, lines.schema)
    lines.unionByName(hot_lines).write.parquet(os.path.join(folder, "order_items.parquet"))
    return folder


@pytest.mark.parametrize(
    "report", ["item_revenue_share", "top_item_gap", "items_running_window", "cheapest_item_per_order"]
)
def test_per_order_reports(spark, hot, report):
    assert_same(getattr(items, report)(spark, hot), hot, getattr(items, report.upper() + "_SQL"))


def test_the_large_order_is_split_in_the_join(spark, hot):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        for report in (items.item_revenue_share, items.top_item_gap, orders.orders_left_join_items, orders.orphan_order_items, quality.retail_data_quality):
            df = report(spark, hot)
            df.collect()
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString(), report.__name__
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_positions_of_the_large_order_are_shared_by_several_tasks(spark, hot):
    assert_same(items.order_items_by_subtotal_rows(spark, hot), hot, items.ORDER_ITEMS_BY_SUBTOTAL_ROWS_SQL)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled", None)
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        lines = spark.read.parquet(f"{hot}/order_items.parquet")
        numbered = operators.numbered(lines, [F.col("order_item_id")], "order_item_order_id")
        piece = F.floor(F.col("group_start") / 2**33)
        large = numbered.where("order_item_order_id = 424242")
        assert large.agg(F.countDistinct("position")).first()[0] == large.count()
        assert large.select(piece).distinct().count() == 1 and len(set(large.rdd.glom().map(len).collect())) > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled") if before is None else spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
