"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import dimension_join
from ledgerline.plans.metrics import valid_sales
from ledgerline.sources.storage import replace_table

SLICE_PRODUCTS = 500
"""An order with more products than this is paired in several tasks."""


def products_bought_together(fact: DataFrame, scratch: str, min_orders: int = 2, slice_products: int = SLICE_PRODUCTS) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` orders, and their lift.

    A pair can't be in more orders than either product, so products in fewer
    orders are dropped before pairs are formed. Pairs are formed order by
    order: the rows of a product that very many orders hold are spread like
    all others. The products of a very large order are cut into slices, and
    each slice meets the whole order in a task of its own.
    """
    items = valid_sales(fact).where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    orders = valid_sales(fact).where("order_id is not null").agg(F.count_distinct("order_id").alias("n")).first()[0]
    items = replace_table(items, f"{scratch}/items")
    sizes = items.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    sizes = replace_table(sizes, f"{scratch}/products")
    n_sizes = sizes.count()
    often = dimension_join(items, sizes.select("product_id"), ["product_id"], "inner", n_sizes)
    slices = often.groupBy("order_id").agg(F.ceil(F.count("*") / slice_products).alias("slices"), F.count("*").alias("products"))
    often = often.join(slices.where("products > 1").drop("products"), "order_id")
    one = often.select("order_id", F.pmod(F.xxhash64("product_id"), "slices").alias("slice"), F.col("product_id").alias("product_a"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice")
    other = often.select("order_id", every, F.col("product_id").alias("product_b"))
    pairs = one.join(other, ["order_id", "slice"]).where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")).where(F.col("orders_together") >= min_orders)
    for side in ("a", "b"):
        named = sizes.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        pairs = dimension_join(pairs, named, [f"product_{side}"], "inner", n_sizes)
    lift = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
