"""Runnable queries: each takes a Spark session and the folder holding the raw
input tables, and returns a DataFrame.

Each function builds its plan from the raw inputs, so the work grows with
the tables. Jobs that store tables write them under the shared folder named
by ``spark.checkpoint.dir`` (see :mod:`ledgerline.sources.storage`).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import (
    analytics,
    arrivals,
    baskets,
    cleaning,
    hierarchy,
    incremental,
    jobs,
    metrics,
    model,
    quarantine,
    reconciliation,
    refresh,
    reports,
    segments,
)
from ledgerline.plans import history as history_plans
from ledgerline.sources import landing
from ledgerline.sources.raw import RawInputs, read_input
from ledgerline.sources.storage import replace_table, workspace
from ledgerline.streaming import jobs as stream_jobs


def _layer(spark: SparkSession, data_dir: str) -> cleaning.CleanLayer:
    return cleaning.CleanLayer.build(RawInputs.load(spark, data_dir))


def _star(spark: SparkSession, data_dir: str):
    layer = _layer(spark, data_dir)
    lines = layer.order_lines()
    return layer, lines, model.fact_columns(lines), model.dim_product(layer.products), model.dim_customer(layer.customers)


# Cleaning -------------------------------------------------------------------

def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_customers(RawInputs.load(spark, data_dir).customer_snapshots)


def clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_categories(RawInputs.load(spark, data_dir).category_tree)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawInputs.load(spark, data_dir)
    return cleaning.clean_products(raw.product_catalog, cleaning.clean_categories(raw.category_tree))


def clean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_rates(RawInputs.load(spark, data_dir).currency_quotes)


def normalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_orders(RawInputs.load(spark, data_dir).order_feed)


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layer(spark, data_dir).validated()


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    layer = _layer(spark, data_dir)
    return cleaning.convert_currency(layer.orders, layer.products, layer.rate_book, layer.sizes)


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layer(spark, data_dir).order_lines()


# Star schema ----------------------------------------------------------------

def _scratch(spark: SparkSession, job: str, data_dir: str) -> str:
    """A folder for one call: its result reads it, also after later calls."""
    return f"{workspace(spark, job, data_dir)}/run-{uuid.uuid4().hex[:12]}"


def _numbered_fact(layer: cleaning.CleanLayer, path: str) -> DataFrame:
    """The fact, from clean lines that are stored first, in its order."""
    lines = jobs.store_ordered_lines(layer, path)
    return model.fact_order_line(lines, f"{path}/numbering", jobs.line_starts(lines.sparkSession, path))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.dim_customer(clean_customers(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.dim_product(clean_products(spark, data_dir))


def dim_currency_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.dim_currency_rate(clean_rates(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.dim_date(_layer(spark, data_dir).order_lines())


def fact_order_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return _numbered_fact(_layer(spark, data_dir), _scratch(spark, "fact_order_line", data_dir))


# Metrics --------------------------------------------------------------------

def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fact, _, customers = _star(spark, data_dir)
    return metrics.daily_active_users(fact, customers)


def category_revenue(spark: SparkSession, data_dir: str, group: str = metrics.DEFAULT_GROUP) -> DataFrame:
    layer, _, fact, products, _ = _star(spark, data_dir)
    return metrics.category_revenue(fact, products, group, layer.sizes.products, layer.sizes.hot_products)


def category_revenue_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    layer, _, fact, products, _ = _star(spark, data_dir)
    return metrics.category_revenue_all_groups(fact, products, None, layer.sizes.products, layer.sizes.hot_products)


def top_products(spark: SparkSession, data_dir: str, k: int = metrics.DEFAULT_K) -> DataFrame:
    _, _, fact, products, _ = _star(spark, data_dir)
    return metrics.top_products(fact, products, k)


def top_products_by_region(spark: SparkSession, data_dir: str, k: int = metrics.DEFAULT_K) -> DataFrame:
    _, _, fact, products, customers = _star(spark, data_dir)
    return metrics.top_products_by_region(fact, products, customers, k)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fact, _, customers = _star(spark, data_dir)
    return metrics.customer_lifetime_value(customers, fact)


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.duplicate_orders(RawInputs.load(spark, data_dir).order_feed)


def faulty_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.faulty_transactions(fact_order_line(spark, data_dir))


# Analytics ------------------------------------------------------------------

def _dates(lines: DataFrame) -> DataFrame:
    return model.dim_date(lines)


def revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fact, _, _ = _star(spark, data_dir)
    return analytics.revenue_by_currency(fact)


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    _, lines, fact, _, _ = _star(spark, data_dir)
    return analytics.revenue_by_weekday(fact, _dates(lines))


def monthly_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    layer, _, fact, _, customers = _star(spark, data_dir)
    return analytics.monthly_revenue_by_region(fact, customers, layer.sizes.customers)


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.segment_revenue(customer_lifetime_value(spark, data_dir))


def top_customers_by_region(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return analytics.top_customers_by_region(customer_lifetime_value(spark, data_dir), k)


def order_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.order_status_daily(_layer(spark, data_dir).validated())


def cancellation_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fact, _, customers = _star(spark, data_dir)
    return analytics.cancellation_rate_by_region(fact, customers)


def daily_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    _, lines, fact, _, _ = _star(spark, data_dir)
    return analytics.daily_revenue_running_total(fact, _dates(lines))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fact, _, _ = _star(spark, data_dir)
    return analytics.order_totals(fact)


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fact, _, customers = _star(spark, data_dir)
    return analytics.customer_order_summary(fact, customers)


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fact, _, customers = _star(spark, data_dir)
    return analytics.monthly_cohort_retention(fact, analytics.customer_order_summary(fact, customers))


def product_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fact, _, _ = _star(spark, data_dir)
    return analytics.product_daily_sales(fact)


def revenue_share_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fact, products, _ = _star(spark, data_dir)
    return analytics.revenue_share_by_group(fact, products)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    layer, _, fact, _, customers = _star(spark, data_dir)
    return analytics.approx_daily_active_users(fact, customers, layer.sizes.customers)


def approx_category_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    layer, _, fact, products, _ = _star(spark, data_dir)
    return analytics.approx_category_order_count(fact, products, layer.sizes.products)


def products_bought_together(spark: SparkSession, data_dir: str, min_orders: int = 2) -> DataFrame:
    _, _, fact, _, _ = _star(spark, data_dir)
    return baskets.products_bought_together(fact, _scratch(spark, "products_bought_together", data_dir), min_orders)


def rfm_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.customer_segments(customer_order_summary(spark, data_dir), _scratch(spark, "rfm_customer_segments", data_dir))


# Reports --------------------------------------------------------------------

def dq_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawInputs.load(spark, data_dir)
    layer = cleaning.CleanLayer.build(raw)
    return reports.dq_findings(raw.customer_snapshots, raw.order_feed, layer, layer.order_lines())


def rate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rate_conflicts(RawInputs.load(spark, data_dir).currency_quotes)


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orphan_order_lines(_layer(spark, data_dir))


def orders_before_customer_created(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orders_before_customer_created(_layer(spark, data_dir))


def products_without_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.products_without_category(clean_products(spark, data_dir))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawInputs.load(spark, data_dir)
    return reports.repeated_keys(raw.customer_snapshots, raw.product_catalog, raw.category_tree)


def asof_rate_match(spark: SparkSession, data_dir: str) -> DataFrame:
    layer = _layer(spark, data_dir)
    return reports.asof_rate_match(layer.order_lines(), layer.rate_book)


def rate_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rate_coverage_report(_layer(spark, data_dir).order_lines(keep_rate_date=True))


def unmatched_quote_days(spark: SparkSession, data_dir: str) -> DataFrame:
    layer = _layer(spark, data_dir)
    return reports.unmatched_quote_days(layer.rates, layer.order_lines())


def gap_filled_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = cleaning.clean_rates(RawInputs.load(spark, data_dir).currency_quotes)
    return reports.gap_filled_rate_calendar(cleaning.RateBook.from_rates(rates))


def dq_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    layer, _, fact, products, customers = _star(spark, data_dir)
    return reports.dq_expectations(customers, products, fact, layer.sizes)


def reject_rate_by_day(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    """Store the report, raise the alert from it, and return it."""
    report = reports.reject_rate_by_day(_layer(spark, data_dir).validated(), threshold)
    report = replace_table(report, workspace(spark, "reject_rate_by_day", data_dir) + "/report")
    reports.alert_on_reject_rate(report, threshold)
    return report


# History and the category tree ---------------------------------------------

def scd2_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history and store it as a table; return the stored table."""
    history = history_plans.scd2_customer_history(RawInputs.load(spark, data_dir).customer_snapshots)
    return replace_table(history, workspace(spark, "scd2_customer_history", data_dir) + "/customer_history")


def active_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    history = history_plans.scd2_customer_history(RawInputs.load(spark, data_dir).customer_snapshots)
    return history_plans.active_status_changes(history)


def lifetime_value_by_status_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawInputs.load(spark, data_dir)
    layer = cleaning.CleanLayer.build(raw)
    fact = model.fact_columns(layer.order_lines())
    history = history_plans.scd2_customer_history(raw.customer_snapshots)
    return history_plans.lifetime_value_by_status_at_order(fact, history, layer.sizes.customers)


def category_root_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.category_root_resolution(spark, clean_categories(spark, data_dir))


def category_rollup_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    layer, _, fact, products, _ = _star(spark, data_dir)
    return hierarchy.category_rollup_revenue(spark, fact, products, layer.categories, layer.sizes.products, layer.sizes.lines)


# Loads and stages -----------------------------------------------------------

def quarantine_faulty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, "quarantine_faulty_lines", data_dir)
    lines = replace_table(_layer(spark, data_dir).order_lines(), f"{ws}/checked_lines")
    return incremental.split_quarantine(lines, f"{ws}/quarantine", f"{ws}/sound_lines")


def incremental_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean lines of the feed, then upsert the deliveries into them."""
    ws = workspace(spark, "incremental_fact_merge", data_dir)
    raw = RawInputs.load(spark, data_dir)
    layer = cleaning.CleanLayer.build(raw)
    days = layer.by_day(ws)
    incremental.store_versioned_lines(days.order_lines(), f"{ws}/order_lines", days.placed)
    return incremental.apply_deliveries(
        spark, layer, raw.deliveries(spark), f"{ws}/order_lines", f"{ws}/staging"
    )


def incremental_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse from the feed, apply the deliveries, and compare each day's revenue."""
    path = _scratch(spark, "incremental_warehouse_refresh", data_dir)
    raw = RawInputs.load(spark, data_dir)
    layer = cleaning.CleanLayer.build(raw)
    days = layer.by_day(path)
    refresh.load_warehouse(days.order_lines(), f"{path}/warehouse", days.placed)
    before = replace_table(spark.read.parquet(f"{path}/warehouse/daily_revenue"), f"{path}/before")
    refresh.refresh_warehouse(spark, layer, raw.deliveries(spark), f"{path}/warehouse")
    return refresh.restatement(before, spark.read.parquet(f"{path}/warehouse/daily_revenue"))


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the feed's faulty lines, then release those that deliveries have mended."""
    path = _scratch(spark, "quarantine_release", data_dir)
    raw = RawInputs.load(spark, data_dir)
    layer = cleaning.CleanLayer.build(raw)
    days = layer.by_day(path)
    quarantine.load_quarantine(days.validated(), path, days.placed)
    return quarantine.release_lines(spark, layer, raw.deliveries(spark), path)


def feed_to_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact, and publish it only if every order day balances with the feed."""
    path = _scratch(spark, "feed_to_fact_reconciliation", data_dir)
    raw = RawInputs.load(spark, data_dir)
    layer = cleaning.CleanLayer.build(raw)
    stored = replace_table(_numbered_fact(layer, path), f"{path}/loaded")
    days = reconciliation.feed_to_fact(raw.order_feed, layer.products, stored, layer.sizes.products)
    days = replace_table(days, f"{path}/balance")
    reconciliation.require_balance(days)
    replace_table(stored, f"{path}/fact_order_line")
    return days


def redelivery_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feed's normalised lines, then append the deliveries' new lines."""
    ws = workspace(spark, "redelivery_append", data_dir)
    raw = RawInputs.load(spark, data_dir)
    incremental.store_lines(cleaning.normalize_orders(raw.order_feed), f"{ws}/order_lines")
    return incremental.append_deliveries(spark, raw.deliveries(spark), f"{ws}/order_lines")


def order_day_backfill(spark: SparkSession, data_dir: str, start: str = "2024-06-01", end: str = "2024-06-30") -> DataFrame:
    ws = workspace(spark, "order_day_backfill", data_dir)
    lines = _layer(spark, data_dir).order_lines()
    return incremental.backfill_days(
        spark, lines, f"{ws}/order_lines", dt.date.fromisoformat(start), dt.date.fromisoformat(end), f"{ws}/staging"
    )


def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.raw_ingest(spark, data_dir, workspace(spark, "raw_ingest", data_dir) + "/landing")


def csv_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the landed text files' records, and list which files were accepted."""
    path = workspace(spark, "csv_text_ingest", data_dir)
    found = landing.ingest_files(read_input(spark, data_dir, "landed_files"), path)
    return found.select("file_id", "feed", "accepted", "rows", "nulls", "characters")


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    path = workspace(spark, "late_arrival_profile", data_dir)
    landing.ingest_files(read_input(spark, data_dir, "landed_files"), path)
    return arrivals.late_arrival_profile(arrivals.landed_orders(spark, path))


def clean_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.clean_layer_build(spark, data_dir, workspace(spark, "clean_layer_build", data_dir) + "/clean")


def clean_layer_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.clean_layer_csv_export(spark, data_dir, workspace(spark, "clean_layer_csv_export", data_dir) + "/csv")


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, "star_schema_load", data_dir)
    jobs.clean_layer_build(spark, data_dir, f"{ws}/clean")
    return jobs.star_schema_load(spark, f"{ws}/clean", f"{ws}/warehouse")


def metrics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, "metrics_run", data_dir)
    jobs.clean_layer_build(spark, data_dir, f"{ws}/clean")
    jobs.star_schema_load(spark, f"{ws}/clean", f"{ws}/warehouse")
    return jobs.metrics_run(spark, f"{ws}/warehouse", data_dir, f"{ws}/metrics")


def daily_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.daily_full_refresh(spark, data_dir, workspace(spark, "daily_full_refresh", data_dir))


# Streaming ------------------------------------------------------------------
# Each call streams the whole input into a new run folder, so the result is
# the final state after the stream; the jobs in ledgerline.streaming.jobs
# take explicit folders and resume from their checkpoints.

def _stored_layer(spark: SparkSession, data_dir: str, run: str) -> cleaning.CleanLayer:
    """Reference data cleaned once for all micro-batches of a stream."""
    return _layer(spark, data_dir).stored(f"{run}/reference")


def streaming_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _scratch(spark, "streaming_order_ingest", data_dir)
    return stream_jobs.order_ingest(spark, data_dir, f"{run}/order_lines", f"{run}/checkpoint")


def streaming_fault_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _scratch(spark, "streaming_fault_alerts", data_dir)
    return stream_jobs.fault_alerts(spark, _stored_layer(spark, data_dir, run), data_dir, f"{run}/alerts", f"{run}/checkpoint")


def streaming_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _scratch(spark, "streaming_daily_active_users", data_dir)
    return stream_jobs.daily_active_users(spark, _stored_layer(spark, data_dir, run), data_dir, run, f"{run}/checkpoint")


def streaming_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _scratch(spark, "streaming_hourly_revenue", data_dir)
    return stream_jobs.hourly_revenue(spark, _stored_layer(spark, data_dir, run), data_dir, run, f"{run}/checkpoint")


def streaming_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _scratch(spark, "streaming_delivery_upsert", data_dir)
    layer = _stored_layer(spark, data_dir, run)
    incremental.store_versioned_lines(layer.order_lines(), f"{run}/order_lines")
    return stream_jobs.delivery_upsert(spark, layer, data_dir, f"{run}/order_lines", f"{run}/checkpoint")


def customer_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fact, _, customers = _star(spark, data_dir)
    return analytics.customer_purchase_gaps(fact, customers)
