"""Stage three: the seven named metrics over the star schema.

Revenue totals are exact decimal sums of the four-place line amounts,
rounded half away from zero to cents only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import exact_total, to_cents
from ledgerline.operators import dimension_join, duplicate_groups, rank_within, top_k

DEFAULT_GROUP = "Confectionery"
DEFAULT_K = 3


def activity_lines(fact: DataFrame) -> DataFrame:
    """Sound lines with a known status other than 'cancelled' ('created' counts)."""
    return fact.where(~F.col("is_faulty") & (F.col("status") != "cancelled"))


def valid_sales(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("is_valid_sale"))


def order_count() -> F.Column:
    return F.count_distinct("order_id").cast("long").alias("order_count")


def daily_active_users(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct active customers per day and region."""
    active = activity_lines(fact).select("date_key", "customer_id")
    cust = customers.select("customer_id", "region")
    # Distinct (day, customer) first: repeated and product-multiplied lines
    # collapse on the map side before the join and the distinct count.
    # A customer has one region, so each (day, customer) pair counts once.
    pairs = active.distinct().join(cust, "customer_id")
    return (
        pairs.groupBy(F.col("date_key").alias("order_date"), "region")
        .agg(F.count(F.lit(1)).alias("daily_active_users"))
        .orderBy(F.col("order_date").asc_nulls_last(), F.col("region").asc_nulls_last())
    )


def sales_by_product(
    fact: DataFrame, products: DataFrame, product_rows: int | None = None, hot_products: list[tuple] | None = None
) -> DataFrame:
    """Valid-sale lines joined to every product row with the same id.

    With the product row count known, the join is broadcast or salted (see
    :func:`dimension_join`), so a product holding a large share of the lines
    is not one task.
    """
    return dimension_join(valid_sales(fact), products, ["product_id"], "inner", product_rows, hot=hot_products)


def category_revenue_all_groups(
    fact: DataFrame,
    products: DataFrame,
    group: str | None = None,
    product_rows: int | None = None,
    hot_products: list[tuple] | None = None,
) -> DataFrame:
    """Orders, units and revenue per (category_group, category_name)."""
    if group is not None:
        # Filter the product side first: only that group's products meet the lines.
        products = products.where(F.col("category_group") == F.lit(group))
    sales = sales_by_product(fact, products, product_rows, hot_products)
    return (
        sales.groupBy("category_group", "category_name")
        .agg(
            order_count(),
            F.sum("quantity").alias("total_quantity"),
            to_cents(exact_total("revenue_usd")).alias("revenue_usd"),
        )
        .orderBy(F.col("revenue_usd").desc_nulls_last())
    )


def category_revenue(
    fact: DataFrame,
    products: DataFrame,
    group: str = DEFAULT_GROUP,
    product_rows: int | None = None,
    hot_products: list[tuple] | None = None,
) -> DataFrame:
    """Valid sales per category inside one group (exact, case-sensitive match)."""
    return category_revenue_all_groups(fact, products, group, product_rows, hot_products)


def product_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Exact valid revenue per (product_id, product_name, category_name).

    Lines are summed per product id before the join: one row per product
    meets the product table, however many lines a product holds. A sum
    distributes over the repeated product rows an id joins to.
    """
    per_product = valid_sales(fact).groupBy("product_id").agg(exact_total("revenue_usd").alias("_id_total"))
    joined = per_product.join(products.select("product_id", "product_name", "category_name"), "product_id")
    return joined.groupBy("product_id", "product_name", "category_name").agg(F.sum("_id_total").alias("_exact"))


def top_products(fact: DataFrame, products: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k product groups with the largest rounded revenue (ties broken by id)."""
    totals = product_revenue(fact, products).select(
        "product_id", "product_name", "category_name", to_cents("_exact").alias("revenue_usd")
    )
    order = [
        F.col("revenue_usd").desc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
        F.col("category_name").asc_nulls_last(),
    ]
    return top_k(totals, order, k)


def top_products_by_region(fact: DataFrame, products: DataFrame, customers: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Products ranked k or better per region by exact revenue, ties sharing a rank.

    Valid lines are first summed per (customer, product), so a customer or
    product holding many lines is one row per pair before the two joins; a
    sum distributes over the rows a repeated product id joins to, so the
    totals equal summing the joined lines.
    """
    pairs = valid_sales(fact).groupBy("customer_id", "product_id").agg(exact_total("revenue_usd").alias("_pair"))
    joined = pairs.join(products.select("product_id", "product_name"), "product_id")
    joined = joined.join(customers.select("customer_id", "region"), "customer_id")
    totals = joined.groupBy("region", "product_id", "product_name").agg(F.sum("_pair").alias("_exact"))
    ranked = rank_within(totals, ["region"], "_exact", "rank_in_region")
    return (
        ranked.where(F.col("rank_in_region") <= k)
        .select("region", "product_id", "product_name", to_cents("_exact").alias("revenue_usd"), "rank_in_region")
        .orderBy(F.col("region").asc_nulls_last(), "rank_in_region", F.col("product_id").asc_nulls_last())
    )


def customer_sales(fact: DataFrame) -> DataFrame:
    """Per customer: distinct valid orders and exact valid revenue (pre-aggregated
    before meeting the customer table, so a hot customer is one row)."""
    return valid_sales(fact).groupBy("customer_id").agg(
        order_count(), exact_total("revenue_usd").alias("_exact")
    )


def customer_lifetime_value(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Every customer's valid orders and revenue, zero when none."""
    per_customer = customer_sales(fact)
    joined = customers.join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id",
        "region",
        "customer_type",
        F.when(F.col("is_active"), F.lit("active")).otherwise(F.lit("inactive")).alias("customer_status"),
        F.coalesce(F.col("order_count"), F.lit(0)).cast("long").alias("order_count"),
        F.coalesce(to_cents("_exact"), F.lit(0.0)).alias("lifetime_revenue_usd"),
    ).orderBy(F.col("lifetime_revenue_usd").desc_nulls_last())


RAW_LINE_COLUMNS = ["order_id", "cust_id", "order_ts", "prod_id", "quantity", "status"]


def duplicate_orders(raw_feed: DataFrame) -> DataFrame:
    """Lines repeated verbatim in the raw feed; the time stays raw text."""
    # The lines of an order stay together, which makes the shuffle smaller.
    raw = raw_feed.withColumnRenamed("order_time", "order_ts").repartition("order_id", "order_ts", "cust_id")
    return duplicate_groups(raw, RAW_LINE_COLUMNS, "times_seen").orderBy(F.col("order_id").asc_nulls_last())


def faulty_transactions(fact: DataFrame) -> DataFrame:
    """Faulty or cancelled fact lines, with the fault reason."""
    return (
        fact.where(F.col("is_faulty") | (F.col("status") == "cancelled"))
        .select(
            "order_line_id", "order_id", "customer_id", "product_id", "order_ts", "status", "quantity", "fault_reason"
        )
        .orderBy(F.col("order_ts").asc_nulls_last(), F.col("order_line_id"))
    )
