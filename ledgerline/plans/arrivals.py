"""How late order lines arrive, from the text files that brought them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.cleaning import ORDER_COLUMNS, standardize_orders
from ledgerline.sources.landing import accepted_records


def landed_orders(spark: SparkSession, path: str) -> DataFrame:
    """The order records of accepted files below ``path``, each with ``landed_at`` of its file."""
    landed = spark.read.parquet(f"{path}/files").where("accepted").select("file_id", "landed_at")
    return accepted_records(spark, path, "orders").join(landed, "file_id")


def late_arrival_profile(orders: DataFrame) -> DataFrame:
    """How many distinct order lines arrived each number of days after their order day.

    A line arrives on the day (UTC) of the first file that holds it, so a file
    sent again changes nothing. ``cumulative_share`` is the share of dated lines
    that came within ``days_late`` days; lines without a date form a row of
    their own without it. The window runs over one row for each number of days.
    """
    lines = standardize_orders(orders, keep=("landed_at",)).groupBy(*ORDER_COLUMNS).agg(F.min("landed_at").alias("landed_at"))
    days = F.datediff(F.to_date(F.to_utc_timestamp("landed_at", F.current_timezone())), "order_date").cast("long")
    counts = lines.groupBy(days.alias("days_late")).agg(F.count("*").alias("lines"))
    dated = counts.where("days_late is not null")
    so_far = F.sum("lines").over(Window.orderBy("days_late")) / F.sum("lines").over(Window.partitionBy())
    undated = counts.where("days_late is null").withColumn("cumulative_share", F.lit(None).cast("double"))
    return dated.withColumn("cumulative_share", so_far).unionByName(undated)
