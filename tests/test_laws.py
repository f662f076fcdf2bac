"""Relations that must hold between reports, and stability under repartitioning."""

from decimal import Decimal as D

from conftest import data_dir
from pyspark.sql import functions as F

from retailflow.plans import catalog, customers, items, orders, revenue

ODD = "odd"


def test_left_join_is_inner_plus_orders_without_items(spark):
    folder = data_dir(ODD)
    left = orders.orders_left_join_items(spark, folder).count()
    without = orders.orders_without_items(spark, folder).count()
    inner = orders.orders_left_join_items(spark, folder).where(F.col("order_item_id").isNotNull()).count()
    assert left == inner + without


def test_dominant_items_are_shares(spark):
    folder = data_dir(ODD)
    dominant = items.dominant_items(spark, folder)
    assert dominant.subtract(items.item_revenue_share(spark, folder)).count() == 0


def test_every_category_has_a_leader(spark):
    gaps = catalog.gap_to_category_leader(spark, data_dir(ODD))
    per_category = gaps.groupBy("category_name").agg(
        F.sum(F.when(F.col("gap") == D("0.00"), 1).otherwise(0)).alias("leaders")
    )
    assert per_category.where("leaders = 0").count() == 0


def test_status_counts_add_up_to_distinct_orders(spark):
    folder = data_dir(ODD)
    total = orders.orders_per_status(spark, folder).agg(F.sum("order_count")).first()[0]
    distinct = spark.read.parquet(f"{folder}/retail_orders.parquet").select("order_id").distinct().count()
    assert total == distinct


def test_order_status_pairs_twice_the_orders(spark):
    folder = data_dir(ODD)
    pairs = orders.order_status_pairs(spark, folder).count()
    distinct = spark.read.parquet(f"{folder}/retail_orders.parquet").select("order_id").distinct().count()
    assert pairs == 2 * distinct


def test_distinct_orders_match_ordered_ids(spark):
    folder = data_dir(ODD)
    counts = items.count_orders_with_items(spark, folder).first()
    assert counts.distinct_orders == items.ordered_order_ids(spark, folder).count()


def test_subtotal_lists_hold_every_distinct_line(spark):
    folder = data_dir(ODD)
    lists = items.order_items_by_subtotal_list(spark, folder)
    total = lists.agg(F.sum(F.size("items"))).first()[0]
    assert total == items.count_orders_with_items(spark, folder).first().distinct_lines


def test_department_shares_add_up_to_one(spark):
    shares = catalog.category_share_of_department(spark, data_dir(ODD))
    sums = shares.where("department_revenue > 0").groupBy("department_id").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums.collect())


def test_priced_and_unpriced_products_are_all_products(spark):
    folder = data_dir(ODD)
    priced = catalog.priced_products(spark, folder).count()
    unpriced = spark.read.parquet(f"{folder}/products.parquet").where("product_price is null").count()
    assert priced + unpriced == spark.read.parquet(f"{folder}/products.parquet").count()


def test_top_cities_are_the_head_of_city_revenue(spark):
    folder = data_dir(ODD)
    top = [tuple(r) for r in customers.top_cities(spark, folder).collect()]
    every = sorted(
        (tuple(r) for r in customers.city_revenue_rows(spark, folder).collect()),
        key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is not None, r[0] or ""),
    )
    assert top == every[:5]


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir(ODD)
    before = sorted(map(tuple, revenue.top_orders_per_day(spark, folder).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, revenue.top_orders_per_day(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_cohort_retention_starts_at_one(spark):
    rows = customers.customer_cohort_retention(spark, data_dir(ODD)).where("months_since = 0").collect()
    assert rows and all(r.retention == 1.0 and r.active_customers == r.cohort_size for r in rows)


def test_order_age_uses_one_today(spark):
    ages = orders.order_age_days(spark, data_dir(ODD))
    anchors = ages.select(F.date_add("order_day", F.col("days_ago")).alias("today")).distinct().collect()
    assert len(anchors) == 1
    assert ages.where("not in_past").count() == 0


def test_positions_match_a_window_for_any_group_size(spark):
    from pyspark.sql import Window

    from retailflow.operators import numbered

    # One huge group, many small ones and rows without a group.
    group = F.when(F.col("id") % 3 == 0, F.lit(-1)).when(F.col("id") % 100 > 2, F.col("id") % 1000)
    rows = spark.range(0, 20000).select(group.alias("g"), (F.col("id") % 97).alias("v"), F.col("id").alias("uid"))
    got = numbered(rows.repartition(5), [-F.col("v"), F.col("uid")], "g").select("g", "v", "uid", "position", "group_rows")
    whole = Window.partitionBy("g")
    want = rows.withColumn("position", F.row_number().over(whole.orderBy(F.col("v").desc(), "uid")) - 1).withColumn("n", F.count("*").over(whole))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_calendar_reports_do_not_depend_on_the_session_time_zone(spark):
    folder = data_dir(ODD)
    utc = sorted(map(tuple, orders.order_date_parts(spark, folder).collect()))
    lines = sorted(map(tuple, orders.order_text_line(spark, folder).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        local = sorted(map(tuple, orders.order_date_parts(spark, folder).collect()))
        local_lines = sorted(map(tuple, orders.order_text_line(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local == utc
    assert local_lines == lines
