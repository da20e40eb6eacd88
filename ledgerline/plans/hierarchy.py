"""Walking the category tree beyond one hop.

The tree is a small reference table linked by names, possibly with cycles.
Both walks are recursive common table expressions: Spark iterates the
recursive step until no new rows appear, and the visited-path check ends
every cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import exact_total, to_cents
from ledgerline.operators import broadcast_if_small
from ledgerline.plans.cleaning import tasks_for_lines
from ledgerline.plans.metrics import sales_by_product


def parent_map(categories: DataFrame) -> DataFrame:
    """name -> parent, one parent per name (the largest non-null one when rows disagree)."""
    return (
        categories.where(F.col("category_name").isNotNull())
        .groupBy(F.col("category_name").alias("name"))
        .agg(F.max("parent_category").alias("parent"))
    )


_ROOT_WALK = """
WITH RECURSIVE walk(start_name, start_parent, cur, depth, path) AS (
    SELECT category_name, parent_category, parent_category, 1, array(category_name)
    FROM {starts}
    WHERE lower(parent_category) <> 'all'
    UNION ALL
    SELECT w.start_name, w.start_parent, m.parent, w.depth + 1, array_append(w.path, w.cur)
    FROM walk w JOIN {parents} m ON m.name = w.cur
    WHERE NOT array_contains(w.path, w.cur)
      AND m.parent IS NOT NULL
      AND lower(m.parent) <> 'all'
)
SELECT start_name, start_parent, max_by(struct(cur, depth, path), depth) AS last
FROM walk
GROUP BY start_name, start_parent
"""


def category_root_resolution(spark: SparkSession, categories: DataFrame) -> DataFrame:
    """Every category row with its top-level root, the number of parent steps,
    and whether its chain runs into a cycle."""
    parents = parent_map(categories)
    starts = (
        categories.where(F.col("category_name").isNotNull() & F.col("parent_category").isNotNull())
        .select("category_name", "parent_category")
        .distinct()
    )
    walked = spark.sql(_ROOT_WALK, starts=starts, parents=parents)
    ends = walked.select(
        "start_name", "start_parent",
        F.col("last.cur").alias("cur"), F.col("last.depth").alias("depth"), F.col("last.path").alias("path"),
    )
    ends = ends.join(
        parents.select(F.col("name").alias("_name"), F.col("parent").alias("_parent"), F.lit(True).alias("_has_row")),
        F.col("cur") == F.col("_name"),
        "left",
    )
    cycle = F.array_contains("path", F.col("cur"))
    no_row = F.col("_has_row").isNull()
    at_top = F.lower(F.col("_parent")) == "all"
    resolved = ends.select(
        "start_name",
        "start_parent",
        F.when(~cycle & (no_row | at_top), F.col("cur")).alias("root_group"),
        F.when(~cycle & (no_row | at_top), F.col("depth").cast("long")).alias("depth"),
        cycle.alias("in_cycle"),
    )
    rows = categories.select("cat_id", "category_name", "parent_category")
    joined = rows.join(
        resolved,
        rows["category_name"].eqNullSafe(resolved["start_name"])
        & rows["parent_category"].eqNullSafe(resolved["start_parent"]),
        "left",
    )
    top = F.col("category_name").isNotNull() & (F.lower(F.col("parent_category")) == "all")
    return joined.select(
        "cat_id",
        "category_name",
        F.when(top, F.col("category_name")).otherwise(F.col("root_group")).alias("root_group"),
        F.when(top, F.lit(0).cast("long")).otherwise(F.col("depth")).alias("depth"),
        F.coalesce(F.col("in_cycle"), F.lit(False)).alias("in_cycle"),
    )


_ANCESTOR_WALK = """
WITH RECURSIVE chain(start_name, cur, path) AS (
    SELECT name, name, array(name) FROM {parents}
    UNION ALL
    SELECT c.start_name, m.parent, array_append(c.path, m.parent)
    FROM chain c JOIN {parents} m ON m.name = c.cur
    WHERE m.parent IS NOT NULL
      AND lower(m.parent) <> 'all'
      AND NOT array_contains(c.path, m.parent)
)
SELECT start_name, cur AS ancestor FROM chain
"""


def category_ancestors(spark: SparkSession, categories: DataFrame) -> DataFrame:
    """Bridge (start_name, ancestor): each name with itself and every distinct
    name on its parent chain, stopping at 'all', a null or a repeat."""
    return spark.sql(_ANCESTOR_WALK, parents=parent_map(categories))


def category_rollup_revenue(
    spark: SparkSession,
    fact: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    product_rows: int | None = None,
    lines: int | None = None,
) -> DataFrame:
    """Valid revenue per category including all its descendants.

    Lines are partitioned by order once, over as many tasks as their number
    ``lines`` asks for. Each task then reduces them to one row per category and
    order, fans these out over the ancestor bridge, which is as small as the
    tree times its depth, and reduces them to one row per ancestor and order,
    so that an order counts once for each ancestor.
    """
    named = products.where(F.col("category_name").isNotNull())
    sales = sales_by_product(fact, named, product_rows).select("category_name", "order_id", "product_id", "customer_id", "revenue_usd")
    # Lines without an order id only add revenue, so they may lie anywhere.
    part = F.when(F.col("order_id").isNull(), F.pmod(F.xxhash64("product_id", "customer_id"), F.lit(32))).otherwise(0)
    sales = sales.select("category_name", "order_id", part.alias("_part"), "revenue_usd")
    order = ["order_id", "_part"]
    placed = sales.repartition(tasks_for_lines(spark, lines), *order)
    per_order = placed.groupBy("category_name", *order).agg(exact_total("revenue_usd").alias("_rev"))
    bridge = category_ancestors(spark, categories)
    bridge = broadcast_if_small(bridge, bridge.count())  # a few categories may hold all orders
    fanned = per_order.join(bridge, per_order["category_name"] == bridge["start_name"])
    per_ancestor = fanned.groupBy("ancestor", *order).agg(F.sum("_rev").alias("_rev"))
    return per_ancestor.groupBy(F.col("ancestor").alias("category_name")).agg(
        F.count("order_id").alias("order_count"), to_cents(F.sum("_rev")).alias("revenue_usd")
    )
