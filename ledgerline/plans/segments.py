"""Scores customers by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.sizing import broadcast_if_small
from ledgerline.sources.storage import replace_table

SCORES = 5


def rows_below(rows: DataFrame, value: Column, scratch: str) -> DataFrame:
    """For each distinct ``value`` the number of rows with a smaller one: ``value`` and ``below``; null is smallest.

    Rows are counted by value, and the counts sorted over all tasks. A task's
    counts add up among themselves; what the tasks before it hold is added
    from a table with one row for each task.
    """
    counts = rows.groupBy(value.alias("value")).agg(F.count("*").alias("n"))
    ordered = counts.repartitionByRange(F.col("value").asc_nulls_first()).withColumn("part", F.spark_partition_id())
    stored = replace_table(ordered, scratch)
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = stored.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(Window.orderBy("part")).alias("base"))
    inside = stored.withColumn("inside", before(Window.partitionBy("part").orderBy(F.col("value").asc_nulls_first())))
    return inside.join(F.broadcast(parts), "part").select("value", (F.col("inside") + F.col("base")).alias("below"))


def customer_segments(summary: DataFrame, scratch: str) -> DataFrame:
    """Recency, frequency and money scores of every customer in ``summary``, from 1 to 5, the best.

    A score is 1 plus the whole part of 5 w / n, where w of all n customers are
    strictly worse, so equal customers have equal scores. Recency counts the
    days since the last sale, up to the latest sale of all; a customer without
    a dated sale is worst.
    """
    columns = ["customer_id", "last_sale_date", "order_count", "revenue_usd"]
    customers = replace_table(summary.select(*columns), f"{scratch}/customers")
    n, latest = customers.agg(F.count("*"), F.max("last_sale_date")).first()
    scored = customers.withColumn("recency_days", F.datediff(F.lit(latest).cast("date"), "last_sale_date").cast("long"))
    for score, measure in (("recency_score", "last_sale_date"), ("frequency_score", "order_count"), ("monetary_score", "revenue_usd")):
        ranks = replace_table(rows_below(customers, F.col(measure), f"{scratch}/{measure}"), f"{scratch}/{score}")
        ranks = broadcast_if_small(ranks, ranks.count())
        points = (F.lit(1) + F.floor(F.lit(SCORES) * F.col("below") / F.lit(max(n, 1)))).cast("long")
        joined = scored.join(ranks, scored[measure].eqNullSafe(ranks["value"]))
        scored = joined.withColumn(score, points).drop("value", "below")
    return scored.select("customer_id", "recency_days", "order_count", "revenue_usd", "recency_score", "frequency_score", "monetary_score")
