"""Sales analytics over the star schema, beyond the seven daily metrics.

Every aggregate pre-aggregates on the map side; joins to customer or
product dimensions happen after the fact is reduced to one row per key
wherever the result allows it, so a hot customer or product becomes a
single row before it meets a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import exact_total, to_cents
from ledgerline.operators import dimension_join
from ledgerline.plans.metrics import order_count, sales_by_product, valid_sales

# Relative standard deviation asked of the distinct-count sketches. It keeps
# estimates well inside a 10% error while each sketch stays a few kilobytes.
SKETCH_RSD = 0.01


def _ratio(num, den) -> F.Column:
    """num / den as a double, null when den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def revenue_by_currency(fact: DataFrame) -> DataFrame:
    sales = valid_sales(fact)
    return (
        sales.groupBy("currency")
        .agg(
            order_count(),
            F.sum("quantity").alias("total_quantity"),
            to_cents(exact_total("revenue_usd")).alias("revenue_usd"),
            F.count_if(F.col("revenue_usd").isNull()).cast("long").alias("unpriced_lines"),
        )
        .orderBy(F.col("revenue_usd").desc_nulls_last())
    )


def revenue_by_weekday(fact: DataFrame, dates: DataFrame) -> DataFrame:
    sales = valid_sales(fact).join(dates.select("date_key", "day_name"), "date_key")
    return sales.groupBy("day_name").agg(
        order_count(),
        to_cents(exact_total("revenue_usd")).alias("revenue_usd"),
        F.count_distinct("date_key").cast("long").alias("active_days"),
    )


def monthly_revenue_by_region(fact: DataFrame, customers: DataFrame, customer_rows: int | None = None) -> DataFrame:
    """Valid orders, customers, units and revenue per month and region.

    Lines are first reduced to one row per (customer, month, order), so a
    customer holding many lines meets the customer table as few rows.
    """
    per_order = valid_sales(fact).groupBy(
        "customer_id",
        F.year("date_key").cast("long").alias("year"),
        F.month("date_key").cast("long").alias("month"),
        "order_id",
    ).agg(F.sum("quantity").alias("_units"), exact_total("revenue_usd").alias("_rev"))
    regions = customers.select("customer_id", "region")
    sales = dimension_join(per_order, regions, ["customer_id"], "inner", customer_rows)
    return (
        sales.groupBy("year", "month", "region")
        .agg(
            order_count(),
            F.count_distinct("customer_id").cast("long").alias("customers"),
            F.sum("_units").alias("total_quantity"),
            to_cents(F.sum("_rev")).alias("revenue_usd"),
        )
        .orderBy(
            F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last(), F.col("region").asc_nulls_last()
        )
    )


def segment_revenue(lifetime_value: DataFrame) -> DataFrame:
    total = F.sum(F.col("lifetime_revenue_usd").cast("decimal(18,4)"))
    grouped = lifetime_value.groupBy("customer_type", "customer_status").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("order_count") > 0).cast("long").alias("buyers"),
        F.sum("order_count").cast("long").alias("order_count"),
        total.alias("_total"),
    )
    return grouped.select(
        "customer_type",
        "customer_status",
        "customers",
        "buyers",
        "order_count",
        to_cents("_total").alias("revenue_usd"),
        to_cents(F.col("_total") / F.col("customers")).alias("avg_revenue_usd"),
    )


def top_customers_by_region(lifetime_value: DataFrame, k: int = 10) -> DataFrame:
    buyers = lifetime_value.where(F.col("order_count") > 0)
    w = Window.partitionBy("region").orderBy(F.col("lifetime_revenue_usd").desc_nulls_last())
    ranked = buyers.withColumn("rank_in_region", F.rank().over(w).cast("long"))
    return (
        ranked.where(F.col("rank_in_region") <= k)
        .select("region", "customer_id", "order_count", "lifetime_revenue_usd", "rank_in_region")
        .orderBy(F.col("region").asc_nulls_last(), "rank_in_region", "customer_id")
    )


def order_status_daily(validated: DataFrame) -> DataFrame:
    return validated.groupBy("order_date", "status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_faulty").cast("long").alias("faulty"),
        F.count_if("is_valid_sale").cast("long").alias("valid_sales"),
    )


def cancellation_rate_by_region(fact: DataFrame, customers: DataFrame) -> DataFrame:
    sound = fact.where(~F.col("is_faulty") & F.col("status").isNotNull())
    # Reduce to one row per customer before meeting the customer table.
    per_customer = sound.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col("status") == "cancelled").alias("_cancelled"),
    )
    joined = per_customer.join(customers.select("customer_id", "region"), "customer_id")
    grouped = joined.groupBy("region").agg(
        F.sum("_lines").cast("long").alias("lines"), F.sum("_cancelled").cast("long").alias("cancelled")
    )
    return grouped.withColumn("cancel_rate", _ratio(F.col("cancelled"), F.col("lines")))


def daily_revenue_running_total(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Daily valid revenue on every calendar day with its running total.

    The running sum is a window over the calendar (one row per day, not per
    line), summed exactly and rounded only at the end.
    """
    daily = valid_sales(fact).groupBy("date_key").agg(exact_total("revenue_usd").alias("_day"))
    days = dates.select("date_key").join(daily, "date_key", "left")
    days = days.withColumn("_day", F.coalesce(F.col("_day"), F.lit(0).cast("decimal(28,4)")))
    running = F.sum("_day").over(Window.orderBy("date_key").rowsBetween(Window.unboundedPreceding, 0))
    return days.select(
        "date_key",
        to_cents("_day").alias("revenue_usd"),
        to_cents(running).alias("running_revenue_usd"),
    ).orderBy("date_key")


def order_totals(fact: DataFrame) -> DataFrame:
    valid = F.col("is_valid_sale")
    return fact.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("date_key").alias("first_date"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).cast("long").alias("valid_lines"),
        F.coalesce(F.sum(F.when(valid, F.col("quantity"))), F.lit(0.0)).alias("quantity"),
        F.coalesce(to_cents(exact_total(F.when(valid, F.col("revenue_usd")))), F.lit(0.0)).alias("revenue_usd"),
        F.count_distinct("customer_id").cast("long").alias("customers"),
    )


def customer_order_summary(fact: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = valid_sales(fact).groupBy("customer_id").agg(
        F.min("date_key").alias("first_sale_date"),
        F.max("date_key").alias("last_sale_date"),
        order_count(),
        F.count_distinct(F.trunc("date_key", "month")).cast("long").alias("active_months"),
        F.coalesce(to_cents(exact_total("revenue_usd")), F.lit(0.0)).alias("revenue_usd"),
    )
    known = customers.select("customer_id").distinct()
    return per_customer.join(known, "customer_id").withColumn("is_repeat", F.col("order_count") >= 2)


def monthly_cohort_retention(fact: DataFrame, summary: DataFrame) -> DataFrame:
    cohorts = summary.where("first_sale_date is not null").select("customer_id", F.trunc("first_sale_date", "month").alias("cohort_month"))
    months = valid_sales(fact).where("date_key is not null").select("customer_id", F.trunc("date_key", "month").alias("_month")).distinct()
    active = months.join(cohorts, "customer_id")
    active = active.withColumn(
        "months_since", F.months_between("_month", "cohort_month").cast("long")
    )
    counts = active.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", "cohort_size",
        _ratio(F.col("customers"), F.col("cohort_size")).alias("retention"),
    )


def product_daily_sales(fact: DataFrame) -> DataFrame:
    return valid_sales(fact).groupBy("product_id", "date_key").agg(
        order_count(),
        F.sum("quantity").alias("units"),
        to_cents(exact_total("revenue_usd")).alias("revenue_usd"),
    )


def revenue_share_by_group(fact: DataFrame, products: DataFrame) -> DataFrame:
    # Summed per product id first: one row per product meets the product table.
    per_product = valid_sales(fact).groupBy("product_id").agg(exact_total("revenue_usd").alias("_id_total"))
    joined = per_product.join(products.select("product_id", "category_group"), "product_id")
    groups = joined.groupBy("category_group").agg(
        F.coalesce(F.sum("_id_total"), F.lit(0).cast("decimal(28,4)")).alias("_sum")
    )
    # The grand total is a window over the grouped rows (one per group).
    total = F.sum("_sum").over(Window.partitionBy())
    return groups.select(
        "category_group",
        to_cents("_sum").alias("revenue_usd"),
        _ratio(F.col("_sum"), total).alias("share"),
    )


def approx_daily_active_users(fact: DataFrame, customers: DataFrame, customer_rows: int | None = None) -> DataFrame:
    """Daily active users per region from HyperLogLog++ sketches.

    Sketches merge by register maximum, so the estimate does not depend on
    row order or partitioning, and memory per group stays fixed however
    many lines a day holds.
    """
    active = fact.where(~F.col("is_faulty") & (F.col("status") != "cancelled"))
    joined = dimension_join(
        active.select("date_key", "customer_id"), customers.select("customer_id", "region"),
        ["customer_id"], "inner", customer_rows,
    )
    return (
        joined.groupBy(F.col("date_key").alias("order_date"), "region")
        .agg(F.approx_count_distinct("customer_id", SKETCH_RSD).cast("long").alias("daily_active_users"))
        .orderBy(F.col("order_date").asc_nulls_last(), F.col("region").asc_nulls_last())
    )


def approx_category_order_count(fact: DataFrame, products: DataFrame, product_rows: int | None = None) -> DataFrame:
    sales = sales_by_product(fact, products, product_rows)
    return (
        sales.groupBy("category_group", "category_name")
        .agg(
            F.approx_count_distinct("order_id", SKETCH_RSD).cast("long").alias("order_count"),
            F.sum("quantity").alias("total_quantity"),
            to_cents(exact_total("revenue_usd")).alias("revenue_usd"),
        )
        .orderBy(F.col("revenue_usd").desc_nulls_last())
    )


def customer_purchase_gaps(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Days between a known customer's consecutive valid purchase days.

    One row per customer with valid sales on at least two distinct days:
    the number of purchase days, the first and last, the mean gap (the span
    divided by the number of gaps) and the longest gap. Lines are reduced to
    distinct (customer, day) first, so the per-customer window holds at most
    one row per calendar day, however many lines a customer has.
    """
    days = valid_sales(fact).select("customer_id", "date_key").where(F.col("date_key").isNotNull()).distinct()
    days = days.join(customers.select("customer_id").distinct(), "customer_id")
    w = Window.partitionBy("customer_id").orderBy("date_key")
    gaps = days.withColumn("_gap", F.datediff("date_key", F.lag("date_key").over(w)))
    per_customer = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("date_key").alias("first_purchase"),
        F.max("date_key").alias("last_purchase"),
        F.max("_gap").cast("long").alias("max_gap_days"),
    )
    span = F.datediff("last_purchase", "first_purchase").cast("double")
    return per_customer.where(F.col("purchase_days") >= 2).select(
        "customer_id",
        "purchase_days",
        "first_purchase",
        "last_purchase",
        (span / (F.col("purchase_days") - 1).cast("double")).alias("mean_gap_days"),
        "max_gap_days",
    )
