"""Customer history as type-2 versions, and analyses that need it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import exact_total, lower_strip, parse_us_date, to_cents, upper_strip, yes_no
from ledgerline.operators import DEFAULT_BROADCAST_ROWS, SALT, split_hot_keys
from ledgerline.plans.metrics import valid_sales

VERSION_FIELDS = ["country", "region", "customer_type", "zip", "is_active"]


def scd2_customer_history(snapshots: DataFrame) -> DataFrame:
    """One version per (customer, snapshot day), valid from that day until the next.

    Fields are standardised but never carried from older snapshots. Several
    snapshots of one day collapse to the one with the largest field values,
    so the choice is repeatable. The window runs per customer over its
    versions only.
    """
    dated = snapshots.select(
        "cust_id",
        parse_us_date("created_at").alias("valid_from"),
        upper_strip("country").alias("country"),
        lower_strip("region").alias("region"),
        lower_strip("type").alias("customer_type"),
        "zip",
        yes_no("active").alias("is_active"),
    ).where(F.col("cust_id").isNotNull() & F.col("valid_from").isNotNull())
    versions = dated.groupBy("cust_id", "valid_from").agg(
        F.max(F.struct(*VERSION_FIELDS)).alias("_v")
    )
    w = Window.partitionBy("cust_id").orderBy("valid_from")
    return versions.select(
        "cust_id",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        *[F.col("_v")[c].alias(c) for c in VERSION_FIELDS],
    ).withColumn("is_current", F.col("valid_to").isNull())


def active_status_changes(history: DataFrame) -> DataFrame:
    w = Window.partitionBy("cust_id").orderBy("valid_from")
    prev = history.select(
        "cust_id", "valid_from", "is_active", F.lag("is_active").over(w).alias("_prev")
    )
    return prev.where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("is_active"))).select(
        "cust_id",
        F.col("valid_from").alias("changed_on"),
        F.col("_prev").alias("from_active"),
        F.col("is_active").alias("to_active"),
    )


def lifetime_value_by_status_at_order(
    fact: DataFrame, history: DataFrame, history_rows: int | None = None, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Valid orders and revenue per customer and active status at order time.

    Lines are first reduced to one row per (customer, day, order) with an
    exact revenue sum, so the dated join to the (few) versions of each
    customer sees far fewer rows than the fact. ``history_rows``, an upper
    bound on the versions (the snapshot count), lets a small history be
    broadcast; with a larger one, customers with many orders are split.
    """
    per_order_day = valid_sales(fact).groupBy("customer_id", "date_key", "order_id").agg(
        exact_total("revenue_usd").alias("_rev")
    )
    versions = history.select(F.col("cust_id").alias("customer_id"), "valid_from", "valid_to", "is_active")
    keys = ["customer_id"]
    if history_rows is not None and history_rows <= broadcast_rows:
        versions = F.broadcast(versions)
    elif history_rows is not None:
        per_order_day, versions = split_hot_keys(per_order_day, versions, keys)
        keys.append(SALT)
    versions = versions.withColumnsRenamed({key: f"_of_{key}" for key in keys})
    in_version = (F.col("date_key") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("date_key") < F.col("valid_to"))
    )
    for key in keys:
        in_version = in_version & (F.col(key) == F.col(f"_of_{key}"))
    dated = per_order_day.join(versions, in_version, "left")
    status = (
        F.when(F.col("is_active").isNull(), F.lit("unknown"))
        .when(F.col("is_active"), F.lit("active"))
        .otherwise(F.lit("inactive"))
    )
    return dated.groupBy("customer_id", status.alias("status_at_order")).agg(
        F.count_distinct("order_id").cast("long").alias("order_count"),
        F.coalesce(to_cents(F.sum("_rev")), F.lit(0.0)).alias("revenue_usd"),
    )
