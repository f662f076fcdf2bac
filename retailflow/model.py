"""Declared schemas of the raw retail tables.

Every reader in the package uses these schemas; nothing is inferred unless a
caller asks for inference explicitly (``sources.files.read_csv_inferred``).
Money is ``decimal(18,2)`` so that sums and rounding are exact, and the order
date is a timestamp without a time zone, as exported by the shop.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
# Sums of money widen to 28 digits, the type Spark gives sum(decimal(18,2)).
MONEY_SUM = T.DecimalType(28, 2)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("order_customer_id", T.LongType()),
        T.StructField("order_status", T.StringType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_item_order_id", T.LongType()),
        T.StructField("order_item_product_id", T.LongType()),
        T.StructField("order_item_quantity", T.IntegerType()),
        T.StructField("order_item_subtotal", MONEY),
        T.StructField("order_item_product_price", MONEY),
    ]
)

ORDER_ITEM_LINES = T.StructType([T.StructField("line", T.StringType())])

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_fname", T.StringType()),
        T.StructField("customer_lname", T.StringType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("customer_password", T.StringType()),
        T.StructField("customer_street", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("customer_zipcode", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_category_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("product_price", MONEY),
        T.StructField("product_image", T.StringType()),
    ]
)

CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("category_department_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
    ]
)

DEPARTMENTS = T.StructType(
    [
        T.StructField("department_id", T.LongType()),
        T.StructField("department_name", T.StringType()),
    ]
)

ORDER_ITEM_DELIVERIES = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("export_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        *ORDER_ITEMS.fields,
    ]
)

ORDER_STATUS_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("order_status", T.StringType()),
    ]
)

# Table name -> declared schema, in the order the shop exports them.
SCHEMAS: dict[str, T.StructType] = {
    "retail_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_item_lines": ORDER_ITEM_LINES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "categories": CATEGORIES,
    "departments": DEPARTMENTS,
    "order_item_deliveries": ORDER_ITEM_DELIVERIES,
    "order_status_changes": ORDER_STATUS_CHANGES,
}

# Table name -> the column that identifies one entity. Rows that agree on it
# are exact copies of each other, so de-duplicating on it is exact.
KEYS: dict[str, str] = {
    "retail_orders": "order_id",
    "order_items": "order_item_id",
    "customers": "customer_id",
    "products": "product_id",
    "categories": "category_id",
    "departments": "department_id",
    "order_item_deliveries": "delivery_id",
    "order_status_changes": "change_id",
}

# The order statuses the shop system writes, exactly as spelled there.
KNOWN_STATUSES = (
    "COMPLETE",
    "CLOSED",
    "PENDING_PAYMENT",
    "PENDING",
    "PROCESSING",
    "ON_HOLD",
    "SUSPECTED_FRAUD",
    "CANCELED",
    "PAYMENT_REVIEW",
)
