"""Checks that a load is complete before its result is published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import to_day
from ledgerline.operators import DEFAULT_BROADCAST_ROWS, dimension_join
from ledgerline.plans.cleaning import ORDER_COLUMNS, standardize_orders

DAY = "order_date"
COUNTS = ("feed_lines", "distinct_lines", "catalog_extra", "fact_lines")


class LoadOutOfBalance(ValueError):
    """Order lines were lost or doubled between the feed and the stored fact."""


def feed_to_fact(feed: DataFrame, products: DataFrame, fact: DataFrame, product_rows: int | None = None) -> DataFrame:
    """For each order day, how the raw rows of ``feed`` account for those of the stored ``fact``.

    ``unexplained`` is what the fact has beyond the feed's distinct lines and the
    rows that repeated catalog entries add: negative if lines were lost,
    positive if they were doubled. The expected rows are counted from the feed
    and the products alone, not by the plan that wrote the fact.
    """
    copies = products.groupBy("prod_id").agg((F.count("*") - 1).alias("extra")).where("extra > 0 and prod_id is not null")
    # The day follows from the time, and the lines of an order stay together: both make the shuffle of the lines smaller.
    columns = [name for name in ORDER_COLUMNS if name != DAY]
    lines = standardize_orders(feed).select(*columns).repartition("order_id", "order_ts", "cust_id")
    per_line = lines.groupBy(*columns).agg(F.count("*").alias("times")).withColumn(DAY, to_day("order_ts"))
    counted = per_line.select(DAY, "prod_id", "times", F.lit(1).alias("distinct_lines"))
    if product_rows is None or product_rows > DEFAULT_BROADCAST_ROWS:
        # The join may shuffle these rows: make them fewer first.
        counted = counted.groupBy(DAY, "prod_id").agg(F.sum("times").alias("times"), F.sum("distinct_lines").alias("distinct_lines"))
    known = dimension_join(counted, copies, ["prod_id"], "left", product_rows)
    extra = F.coalesce("extra", F.lit(0)) * F.col("distinct_lines")
    from_feed = known.groupBy(DAY).agg(
        F.sum("times").alias("feed_lines"), F.sum("distinct_lines").alias("distinct_lines"), F.sum(extra).alias("catalog_extra")
    )
    stored = fact.groupBy(F.col("date_key").alias(DAY)).agg(F.count("*").alias("fact_lines"))
    sides = [from_feed, stored]
    padded = [side.select(DAY, *(F.col(c) if c in side.columns else F.lit(0).cast("long").alias(c) for c in COUNTS)) for side in sides]
    days = reduce(DataFrame.unionByName, padded).groupBy(DAY).agg(*(F.sum(name).alias(name) for name in COUNTS))
    return days.select(
        DAY,
        "feed_lines",
        (F.col("feed_lines") - F.col("distinct_lines")).alias("repeats_removed"),
        "catalog_extra",
        "fact_lines",
        (F.col("fact_lines") - F.col("distinct_lines") - F.col("catalog_extra")).alias("unexplained"),
    )


def require_balance(days: DataFrame) -> None:
    """Raise an error that names the days with lines lost or doubled, the worst first."""
    wrong = days.where("unexplained != 0").orderBy(F.desc(F.abs("unexplained")), DAY)
    if worst := wrong.limit(10).collect():
        listed = ", ".join(f"{row[DAY] or 'no date'} ({row['unexplained']:+d})" for row in worst)
        raise LoadOutOfBalance(f"{wrong.count()} order days don't balance: {listed}")
