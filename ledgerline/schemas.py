"""Declared schemas of the raw inputs and of the stored clean tables.

Inputs are read with these schemas instead of inferring them: inference
costs an extra pass and lets types drift with the data.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


CUSTOMER_SNAPSHOTS = _struct(
    ("cust_id", LongType()),
    ("created_at", StringType()),
    ("country", StringType()),
    ("region", StringType()),
    ("type", StringType()),
    ("zip", StringType()),
    ("active", StringType()),
)

ORDER_FEED = _struct(
    ("order_id", StringType()),
    ("cust_id", LongType()),
    ("order_time", StringType()),
    ("prod_id", LongType()),
    ("quantity", DoubleType()),
    ("status", StringType()),
)

PRODUCT_CATALOG = _struct(
    ("prod_id", LongType()),
    ("cat_id", LongType()),
    ("prod_name", StringType()),
    ("price", DoubleType()),
    ("currency", StringType()),
)

CATEGORY_TREE = _struct(
    ("cat_id", LongType()),
    ("child", StringType()),
    ("parent", StringType()),
)

CURRENCY_QUOTES = _struct(
    ("pos", LongType()),
    ("date", StringType()),
    ("currency", StringType()),
    ("conversion", DoubleType()),
)

ORDER_DELIVERIES = _struct(
    ("delivery_id", LongType()),
    ("delivered_at", TimestampType()),
    ("order_id", StringType()),
    ("cust_id", LongType()),
    ("order_time", StringType()),
    ("prod_id", LongType()),
    ("quantity", DoubleType()),
    ("status", StringType()),
)

LANDED_FILES = _struct(
    ("file_id", LongType()),
    ("landed_at", TimestampType()),
    ("feed", StringType()),
    ("content", StringType()),
)

# Input name -> declared schema. The five inputs of the daily run come first.
RAW_INPUTS = {
    "customer_snapshots": CUSTOMER_SNAPSHOTS,
    "order_feed": ORDER_FEED,
    "product_catalog": PRODUCT_CATALOG,
    "category_tree": CATEGORY_TREE,
    "currency_quotes": CURRENCY_QUOTES,
    "order_deliveries": ORDER_DELIVERIES,
}
# With the text files that the source systems send.
INPUTS = {**RAW_INPUTS, "landed_files": LANDED_FILES}
DAILY_INPUTS = tuple(list(RAW_INPUTS)[:5])

CLEAN_CUSTOMERS = _struct(
    ("cust_id", LongType()),
    ("created_at", DateType()),
    ("country", StringType()),
    ("region", StringType()),
    ("customer_type", StringType()),
    ("zip", StringType()),
    ("is_active", BooleanType()),
)

CLEAN_CATEGORIES = _struct(
    ("cat_id", LongType()),
    ("category_name", StringType()),
    ("parent_category", StringType()),
    ("category_group", StringType()),
)

CLEAN_PRODUCTS = _struct(
    ("prod_id", LongType()),
    ("cat_id", LongType()),
    ("prod_name", StringType()),
    ("price", DoubleType()),
    ("currency", StringType()),
    ("category_name", StringType()),
    ("category_group", StringType()),
)

CLEAN_RATES = _struct(
    ("rate_date", DateType()),
    ("currency", StringType()),
    ("rate_to_usd", DoubleType()),
)

NORMALIZED_ORDERS = _struct(
    ("order_id", StringType()),
    ("cust_id", LongType()),
    ("order_ts", TimestampNTZType()),
    ("order_date", DateType()),
    ("prod_id", LongType()),
    ("quantity", DoubleType()),
    ("status", StringType()),
)

CLEAN_ORDER_LINES = _struct(
    ("order_id", StringType()),
    ("cust_id", LongType()),
    ("prod_id", LongType()),
    ("order_ts", TimestampNTZType()),
    ("order_date", DateType()),
    ("status", StringType()),
    ("quantity", DoubleType()),
    ("currency", StringType()),
    ("price", DoubleType()),
    ("rate_to_usd", DoubleType()),
    ("unit_price_usd", DoubleType()),
    ("revenue_usd", DoubleType()),
    ("is_faulty", BooleanType()),
    ("fault_reason", StringType()),
    ("is_valid_sale", BooleanType()),
)

CLEAN_TABLES = {
    "customers": CLEAN_CUSTOMERS,
    "categories": CLEAN_CATEGORIES,
    "products": CLEAN_PRODUCTS,
    "currency_rates": CLEAN_RATES,
    "order_lines": CLEAN_ORDER_LINES,
}
