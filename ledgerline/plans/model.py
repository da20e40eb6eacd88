"""Stage two: the star schema (four dimensions and the order-line fact)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import day_name
from ledgerline.operators import are_starts_of, sequential_id, stored_id

FACT_COLUMNS = [
    "order_line_id", "order_id", "customer_id", "product_id", "date_key", "order_ts", "status",
    "quantity", "currency", "unit_price_local", "rate_to_usd", "unit_price_usd", "revenue_usd",
    "is_faulty", "fault_reason", "is_valid_sale",
]

# The fact's columns, without the surrogate key, as SQL over clean order lines.
FACT_OF_LINES = [
    "order_id", "cust_id as customer_id", "prod_id as product_id", "order_date as date_key", "order_ts", "status",
    "quantity", "currency", "price as unit_price_local", "rate_to_usd", "unit_price_usd", "revenue_usd",
    "is_faulty", "fault_reason", "is_valid_sale",
]


def dim_customer(customers: DataFrame) -> DataFrame:
    return customers.select(
        F.col("cust_id").alias("customer_id"),
        "created_at", "country", "region", "customer_type", "zip", "is_active",
    )


def dim_product(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("prod_id").alias("product_id"),
        F.col("prod_name").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        "category_name",
        "category_group",
        F.col("price").alias("list_price"),
        "currency",
    )


def dim_currency_rate(rates: DataFrame) -> DataFrame:
    return rates.select("rate_date", "currency", "rate_to_usd")


def calendar(first: F.Column, last: F.Column) -> F.Column:
    """Every day from ``first`` to ``last``, both included."""
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY")))


def dim_date(order_lines: DataFrame) -> DataFrame:
    """One row per day from the first to the last order day, faulty lines included.

    The bounds are one global min/max aggregate (partial on every task); the
    calendar itself grows with the date span, not with the lines.
    """
    bounds = order_lines.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(calendar(F.col("lo"), F.col("hi")).alias("date_key"))
    return days.select(
        "date_key",
        F.year("date_key").cast("long").alias("year"),
        F.month("date_key").cast("long").alias("month"),
        F.dayofmonth("date_key").cast("long").alias("day"),
        day_name("date_key").alias("day_name"),
    )


def fact_columns(order_lines: DataFrame) -> DataFrame:
    """The fact's columns under warehouse names, without the surrogate key.

    Metrics that never read ``order_line_id`` use this and skip the numbering.
    """
    return order_lines.selectExpr(*FACT_OF_LINES)


def fact_order_line(order_lines: DataFrame, scratch_path: str, starts: DataFrame | None = None) -> DataFrame:
    """The fact with a gap-free ``order_line_id`` in (order_ts, order_id, prod_id)
    order, nulls last, order_id compared as text.

    ``starts`` tells where each file of lines that are stored in this order begins; they
    are then numbered by their places. Lines in other files are sorted for it.
    """
    if starts is not None and are_starts_of(starts, order_lines):
        return stored_id(order_lines, starts, "order_line_id").selectExpr("order_line_id", *FACT_OF_LINES)
    facts = fact_columns(order_lines)
    # Rows tied on the three contract columns are ordered by the rest, so the
    # numbering is repeatable; rows equal on all of these are interchangeable.
    order = [
        F.col(c).asc_nulls_last()
        for c in (
            "order_ts", "order_id", "product_id", "customer_id", "quantity", "status",
            "unit_price_local", "currency", "rate_to_usd",
        )
    ]
    numbered = sequential_id(facts, order, "order_line_id", scratch_path, F.date_trunc("hour", "order_ts"))
    return numbered.select(*FACT_COLUMNS)
