"""Data-quality findings, exception lists and rate reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import parse_iso_date, upper_strip
from ledgerline.operators import dimension_join, flag_membership
from ledgerline.plans.cleaning import CUSTOMER_PART, ORDER_COLUMNS, CleanLayer, DimensionSizes, RateBook, bad_quantity

log = logging.getLogger(__name__)


def _findings(entity: str, counts: DataFrame) -> DataFrame:
    """One-row frame of named counts -> rows (entity, check, n)."""
    names = counts.columns
    return counts.unpivot([], names, "check", "n").select(
        F.lit(entity).alias("entity"), "check", F.col("n").cast("long").alias("n")
    )


def order_rule_flags(layer: CleanLayer) -> DataFrame:
    """Normalised lines with each fault rule as its own boolean, plus the
    customer's created_at (one join to the customer table, one to product ids)."""
    cust = layer.customers.select(
        F.col("cust_id").alias("_cust_id"), F.col("created_at").alias("_created_at"), F.lit(True).alias("_known_c")
    )
    # What the rules need is worked out before the join, which may shuffle the lines.
    probe = layer.orders.withColumns(
        {"_cust_id": F.col("cust_id"), "missing_cust_id": F.col("cust_id").isNull(), "bad_quantity": bad_quantity("quantity")}
    )
    sizes = layer.sizes
    lines = dimension_join(probe, cust, ["_cust_id"], "left", sizes.customers, hot=sizes.hot_customers, spread=CUSTOMER_PART)
    lines = lines.drop("_cust_id")
    lines = flag_membership(lines, "prod_id", layer.catalog, "prod_id", "_known_p", sizes.catalog, sizes.hot_products)
    return lines.select(
        *ORDER_COLUMNS,
        F.col("_created_at").alias("created_at"),
        "missing_cust_id",
        "bad_quantity",
        (~F.col("missing_cust_id") & F.col("_known_c").isNull()).alias("unknown_customer"),
        (~F.col("_known_p")).alias("unknown_product"),
    )


def before_created(lines: DataFrame) -> F.Column:
    """Order time strictly before midnight of the customer's created_at (never null)."""
    return F.coalesce(F.col("order_ts") < F.col("created_at").cast("timestamp_ntz"), F.lit(False))


def dq_findings(raw_snapshots: DataFrame, raw_feed: DataFrame, layer: CleanLayer, order_lines: DataFrame) -> DataFrame:
    """The ten data-quality counts of the cleaning stage, zeros included."""
    customers = raw_snapshots.agg(
        (
            F.count(F.lit(1))
            - F.count_distinct("cust_id")
            - F.coalesce(F.max(F.col("cust_id").isNull().cast("int")), F.lit(0))
        ).alias("repeated_cust_id")
    )
    currency = F.col("currency")
    products = layer.catalog.agg(
        F.count_if(F.coalesce(upper_strip(currency) != currency, F.lit(False))).alias("currency_normalised")
    )
    unknown_cat = layer.products.agg(F.count_if(F.col("category_name").isNull()).alias("unknown_category"))
    raw_rows = raw_feed.agg(F.count(F.lit(1)).alias("n"))
    clean_rows = layer.orders.agg(F.count(F.lit(1)).alias("n"))
    flags = order_rule_flags(layer)
    rules = flags.agg(
        F.count_if("missing_cust_id").alias("missing_cust_id"),
        F.count_if("bad_quantity").alias("bad_quantity"),
        F.count_if("unknown_customer").alias("unknown_customer"),
        F.count_if("unknown_product").alias("unknown_product"),
        F.count_if(before_created(flags)).alias("before_customer_created"),
    )
    no_rate = order_lines.agg(F.count_if(F.col("rate_to_usd").isNull()).alias("no_rate"))
    # Raw rows minus clean rows, as one sum over the two single-row counts.
    duplicates = raw_rows.unionByName(clean_rows.select((-F.col("n")).alias("n"))).agg(
        F.sum("n").alias("duplicates_removed")
    )
    parts = [
        _findings("customers", customers),
        _findings("products", products),
        _findings("products", unknown_cat),
        _findings("orders", duplicates),
        _findings("orders", rules),
        _findings("orders", no_rate),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rate_conflicts(quotes: DataFrame) -> DataFrame:
    parsed = quotes.select(
        "pos",
        parse_iso_date("date").alias("rate_date"),
        upper_strip("currency").alias("currency"),
        "conversion",
    ).where(F.col("rate_date").isNotNull())
    grouped = parsed.groupBy("rate_date", "currency").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_distinct("conversion").cast("long").alias("distinct_rates"),
        F.min(F.struct("pos", "conversion"))["conversion"].alias("kept_rate"),
        F.min("conversion").alias("min_rate"),
        F.max("conversion").alias("max_rate"),
    )
    return grouped.where(F.col("quotes") > 1)


def orphan_order_lines(layer: CleanLayer) -> DataFrame:
    flags = order_rule_flags(layer)
    return flags.where(F.col("unknown_customer") | F.col("unknown_product")).select(
        "order_id", "cust_id", "prod_id", "order_date", "unknown_customer", "unknown_product"
    )


def orders_before_customer_created(layer: CleanLayer) -> DataFrame:
    cust = layer.customers.select("cust_id", "created_at")
    sizes = layer.sizes
    lines = dimension_join(layer.orders, cust, ["cust_id"], "inner", sizes.customers, hot=sizes.hot_customers, spread=CUSTOMER_PART)
    early = lines.where(F.col("order_ts") < F.col("created_at").cast("timestamp_ntz"))
    return early.select(
        "order_id", "cust_id", "order_ts", "created_at",
        F.datediff("created_at", "order_date").cast("long").alias("days_early"),
    )


def products_without_category(products: DataFrame) -> DataFrame:
    return products.where(F.col("category_name").isNull()).select("prod_id", "cat_id", "prod_name")


def repeated_keys(snapshots: DataFrame, catalog: DataFrame, tree: DataFrame) -> DataFrame:
    def repeats(df: DataFrame, entity: str, key: str) -> DataFrame:
        keyed = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value"))
        return keyed.agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1).select(
            F.lit(entity).alias("entity"), "key_value", "rows"
        )

    return (
        repeats(snapshots, "customer_snapshots", "cust_id")
        .unionByName(repeats(catalog, "product_catalog", "prod_id"))
        .unionByName(repeats(tree, "category_tree", "cat_id"))
    )


def asof_rate_match(order_lines: DataFrame, rates: RateBook) -> DataFrame:
    """For each (currency, order day) of the lines, the quote used to price it."""
    pairs = (
        order_lines.where(F.col("currency").isNotNull() & F.col("order_date").isNotNull())
        .select("currency", "order_date")
        .distinct()
    )
    matched = rates.attach(pairs)
    return matched.select(
        "currency",
        "order_date",
        "rate_date",
        "rate_to_usd",
        F.datediff("order_date", "rate_date").cast("long").alias("days_stale"),
    )


def rate_coverage_report(order_lines_with_rate_date: DataFrame) -> DataFrame:
    lines = order_lines_with_rate_date
    priced = F.col("rate_to_usd").isNotNull()
    stale = F.datediff("order_date", "rate_date")
    return lines.groupBy("currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(priced & (F.col("rate_date") == F.col("order_date"))).cast("long").alias("same_day"),
        F.count_if(priced & (F.col("rate_date") < F.col("order_date"))).cast("long").alias("carried"),
        F.count_if(~priced).cast("long").alias("unpriced"),
        F.max(F.when(priced, stale)).cast("long").alias("max_days_stale"),
    )


def unmatched_quote_days(rates: DataFrame, lines: DataFrame) -> DataFrame:
    """Weekdays between two quotes of a currency that have none, with the older rate and the lines priced with it.

    A quoted null rate is a quote, and is carried on like any other. The window
    runs over quotes, one for each currency and day.
    """
    by_day = Window.partitionBy("currency").orderBy("rate_date")
    quotes = rates.where("currency is not null and rate_date is not null")
    gaps = quotes.withColumn("next", F.lead("rate_date").over(by_day)).where(F.datediff("next", "rate_date") > 1)
    between = F.explode(F.sequence(F.date_add("rate_date", 1), F.date_sub("next", 1), F.expr("INTERVAL 1 DAY")))
    missing = gaps.select("currency", between.alias("missing_day"), F.col("rate_date").alias("carried_from"), "rate_to_usd")
    counts = lines.groupBy("currency", F.col("order_date").alias("missing_day")).agg(F.count("*").alias("order_lines"))
    found = missing.where(F.weekday("missing_day") < 5).join(counts, ["currency", "missing_day"], "left")
    return found.withColumn("order_lines", F.coalesce("order_lines", F.lit(0)).cast("long")).select(
        "currency", "missing_day", "carried_from", "rate_to_usd", "order_lines"
    )


def gap_filled_rate_calendar(rates: RateBook) -> DataFrame:
    return rates.calendar.select(
        "currency", "day", "quote_date", "rate_to_usd", (F.col("day") == F.col("quote_date")).alias("is_quoted")
    )


def dq_expectations(
    customers: DataFrame, products: DataFrame, fact: DataFrame, sizes: DimensionSizes | None = None
) -> DataFrame:
    """Six warehouse tests with their failing-row counts."""
    sizes = sizes or DimensionSizes()

    def not_unique(dim: DataFrame, key: str, test: str) -> DataFrame:
        counts = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        bad = F.col(key).isNull() | (F.col("_n") > 1)
        return counts.agg(F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0)).alias(test))

    checked = flag_membership(fact, "customer_id", customers, "customer_id", "_known_c", sizes.customers, sizes.hot_customers)
    checked = flag_membership(checked, "product_id", products, "product_id", "_known_p", sizes.products, sizes.hot_products)
    fact_tests = checked.agg(
        F.count_if(~F.col("_known_c")).alias("fact_customer_known"),
        F.count_if(~F.col("_known_p")).alias("fact_product_known"),
        F.count_if(F.coalesce(F.col("quantity") <= 0, F.lit(True))).alias("quantity_positive"),
        F.count_if(F.col("rate_to_usd").isNull()).alias("rate_present"),
    )
    parts = [
        not_unique(customers, "customer_id", "customer_id_unique"),
        not_unique(products, "product_id", "product_id_unique"),
        fact_tests,
    ]
    rows = None
    for p in parts:
        r = p.unpivot([], p.columns, "test", "failing")
        rows = r if rows is None else rows.unionByName(r)
    return rows.select("test", F.col("failing").cast("long").alias("failing"), (F.col("failing") == 0).alias("passed"))


def reject_rate_by_day(validated: DataFrame, threshold: float = 0.05) -> DataFrame:
    grouped = validated.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("is_faulty").cast("long").alias("faulty")
    )
    rate = F.col("faulty").cast("double") / F.col("lines").cast("double")
    return grouped.withColumn("reject_rate", rate).withColumn("above_threshold", F.col("reject_rate") > F.lit(threshold))


def alert_on_reject_rate(report: DataFrame, threshold: float) -> list:
    """Log a warning for each day above the threshold and return those days.

    Only the flagged days (at most one row per calendar day) reach the driver.
    """
    days = [r["order_date"] for r in report.where("above_threshold").select("order_date").orderBy("order_date").collect()]
    if days:
        log.warning("reject rate above %.2f%% on %d day(s): %s", threshold * 100, len(days), days)
    return days
