"""Basket mining: products that are often bought together, or one after another.

Pairs come from Spark's parallel FP-growth, which grows frequent itemsets
from per-item conditional baskets instead of listing every pair of every
basket; only pairs whose products are themselves frequent are ever built.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar
from ..session import stored
from ..sources import tables


def baskets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order with at least one product: the set of its distinct product ids."""
    items = tables(spark, folder).raw("order_items").select(
        "order_item_order_id", "order_item_product_id"
    )
    named = items.where(F.col("order_item_product_id").isNotNull()).distinct()
    return named.groupBy("order_item_order_id").agg(
        F.collect_list("order_item_product_id").alias("items")
    )


def _pairs_with_counts(spark: SparkSession, folder: str, min_support: float):
    """Frequent pairs with the basket counts of each product, and the basket total."""
    basket_sets = baskets(spark, folder).select("items")
    # Mine with a hair lower threshold, then apply the exact one, so that
    # floating-point rounding in the miner's count threshold cannot drop a
    # pair that sits exactly on the boundary.
    model = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9)).fit(basket_sets)
    itemsets = model.freqItemsets
    # The basket count is a scalar subquery: computed once, sent to every task.
    n_baskets = basket_sets.agg(F.count(F.lit(1))).scalar()
    singles = itemsets.where(F.size("items") == 1).select(
        F.get("items", 0).alias("_item"), F.col("freq").alias("_item_orders")
    )
    pairs = itemsets.where(F.size("items") == 2).select(
        F.array_min("items").alias("product_a"),
        F.array_max("items").alias("product_b"),
        F.col("freq").alias("pair_orders"),
    )
    a = singles.select(F.col("_item").alias("product_a"), F.col("_item_orders").alias("_a_orders"))
    b = singles.select(F.col("_item").alias("product_b"), F.col("_item_orders").alias("_b_orders"))
    joined = pairs.join(a, "product_a").join(b, "product_b")
    support = F.col("pair_orders") / n_baskets
    return joined.where(support >= F.lit(float(min_support))), support, n_baskets


def frequent_product_pairs(spark: SparkSession, folder: str, min_support: float = 0.001) -> DataFrame:
    """Product pairs in at least ``min_support`` of baskets, with support and both confidences."""
    pairs, support, _ = _pairs_with_counts(spark, folder, min_support)
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        support.alias("support"),
        (F.col("pair_orders") / F.col("_a_orders")).alias("confidence_ab"),
        (F.col("pair_orders") / F.col("_b_orders")).alias("confidence_ba"),
    )


def product_pair_lift(spark: SparkSession, folder: str, min_support: float = 0.001) -> DataFrame:
    """Lift of each frequent pair: how much more often the two sell together than by chance.

    lift = support(a and b) / (support(a) * support(b)); above 1 the pair is
    bought together more often than independent choices would explain.
    """
    pairs, support, n_baskets = _pairs_with_counts(spark, folder, min_support)
    # As doubles, since products of counts outgrow 64 bits on very large histories.
    a_orders, b_orders = F.col("_a_orders").cast("double"), F.col("_b_orders").cast("double")
    lift = F.col("pair_orders").cast("double") * n_baskets / (a_orders * b_orders)
    return pairs.select("product_a", "product_b", "pair_orders", support.alias("support"), lift.alias("lift"))


FREQUENT_PRODUCT_PAIRS_SQL = """
with b as (select distinct order_item_order_id as o, order_item_product_id as p from order_items
           where order_item_product_id is not null),
n as (select count(distinct o) as n from b),
s as (select p, count(*) as c from b group by 1),
pr as (select x.p as a, y.p as bb, count(*) as c from b x join b y on x.o = y.o and x.p < y.p group by 1, 2)
select pr.a as product_a, pr.bb as product_b, pr.c as pair_orders, pr.c / n.n as support,
       pr.c / sa.c as confidence_ab, pr.c / sb.c as confidence_ba
from pr, n, s sa, s sb where sa.p = pr.a and sb.p = pr.bb and pr.c / n.n >= 0.001
"""


PRODUCT_PAIR_LIFT_SQL = """
with b as (select distinct order_item_order_id as o, order_item_product_id as p from order_items
           where order_item_product_id is not null),
n as (select count(distinct o) as n from b),
s as (select p, count(*) as c from b group by 1),
pr as (select x.p as a, y.p as bb, count(*) as c from b x join b y on x.o = y.o and x.p < y.p group by 1, 2)
select pr.a as product_a, pr.bb as product_b, pr.c as pair_orders, pr.c / n.n as support,
       pr.c * n.n / (sa.c * sb.c) as lift
from pr, n, s sa, s sb where sa.p = pr.a and sb.p = pr.bb and pr.c / n.n >= 0.001
"""


def purchase_sequences(spark: SparkSession, folder: str, min_support: float = 0.05) -> DataFrame:
    """Products that at least `min_support` of all buyers bought one after another, each on a later day than the one before.

    A customer's purchases form a sequence of days, each a set of products, and
    PrefixSpan grows frequent sequences from shorter ones in parallel.
    """
    t = tables(spark, folder)
    lines = t.raw("order_items").select("order_item_order_id", F.col("order_item_product_id").alias("product")).where("product is not null").distinct()
    orders = t.orders("order_id", "order_date", "order_customer_id").where(F.col("order_customer_id").isNotNull())
    bought = lines.join(orders, F.col("order_item_order_id") == F.col("order_id")).select(
        F.col("order_customer_id").alias("customer"), calendar.day().alias("day"), "product"
    )
    bought = stored(bought.distinct(), "purchases")
    buyers = bought.select("customer").distinct().count()
    # No sequence is more frequent than its products, so rare products are left out before sequences are built.
    support = F.col("customers") / F.lit(float(max(buyers, 1)))
    common = bought.groupBy(F.col("product").alias("_product")).agg(F.countDistinct("customer").alias("customers")).where(support >= min_support)
    days = bought.join(common, F.col("product") == F.col("_product")).groupBy("customer", "day").agg(F.collect_set("product").alias("products"))
    sequences = days.groupBy("customer").agg(F.transform(F.array_sort(F.collect_list(F.struct("day", "products"))), lambda d: d["products"]).alias("sequence"))
    rows = sequences.count()
    least = min(1.0, min_support * buyers / rows * (1 - 1e-9)) if rows else 1.0
    found = PrefixSpan(minSupport=least, maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(sequences)
    single = F.forall("sequence", lambda products: F.size(products) == 1)
    return found.where((F.size("sequence") > 1) & single).select(
        F.flatten("sequence").alias("products"), F.col("freq").alias("customer_count"), (F.col("freq") / F.lit(float(max(buyers, 1)))).alias("support")
    ).where(F.col("support") >= min_support)
