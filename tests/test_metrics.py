"""Metric edge cases: ties, customers without sales, exception lists, calendars,
and the gap-free surrogate key.

Every row below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.plans import analytics, metrics, model
from ledgerline.plans.cleaning import CleanLayer
from ledgerline.sources.raw import RawInputs

from helpers import frame

CUSTOMERS = [
    (10, "1/1/2020", "US", "east", "consumer", "1", "y"),
    (11, "1/1/2020", "US", "west", "consumer", "2", "n"),
    (12, "1/1/2020", "US", "east", "enterprise", "3", "y"),
]
CATALOG = [(100 + i, 1, f"P{i}", 1.0, "USD") for i in range(5)]
RATES = [(0, "2024-01-01", "USD", 1.0)]


def build(spark, orders, customers=CUSTOMERS, catalog=CATALOG):
    raw = RawInputs(
        frame(spark, "customer_snapshots", customers),
        frame(spark, "order_feed", orders),
        frame(spark, "product_catalog", catalog),
        frame(spark, "category_tree", [(1, "Sweet", "all")]),
        frame(spark, "currency_quotes", RATES),
    )
    layer = CleanLayer.build(raw)
    lines = layer.order_lines()
    return layer, lines, model.fact_columns(lines), model.dim_product(layer.products), model.dim_customer(layer.customers)


def test_top_products_cuts_ties_while_region_ranks_keep_them(spark):
    orders = [
        ("A-1", 10, "1/2/2024 9:00", 100, 5.0, "paid"),
        ("A-2", 10, "1/2/2024 9:00", 101, 4.0, "paid"),
        ("A-3", 10, "1/2/2024 9:00", 102, 3.0, "paid"),
        ("A-4", 10, "1/2/2024 9:00", 103, 3.0, "paid"),
    ]
    _, _, fact, products, customers = build(spark, orders)
    top = metrics.top_products(fact, products, 3).collect()
    assert [r["product_id"] for r in top] == [100, 101, 102]
    by_region = metrics.top_products_by_region(fact, products, customers, 3).collect()
    assert [(r["product_id"], r["rank_in_region"]) for r in by_region] == [(100, 1), (101, 2), (102, 3), (103, 3)]


def test_lifetime_value_keeps_customers_without_sales(spark):
    orders = [("A-1", 10, "1/2/2024 9:00", 100, 2.0, "paid"), ("A-2", 11, "1/2/2024 9:00", 100, 2.0, "created")]
    _, _, fact, _, customers = build(spark, orders)
    got = {r["customer_id"]: r for r in metrics.customer_lifetime_value(customers, fact).collect()}
    assert got[10]["order_count"] == 1 and got[10]["lifetime_revenue_usd"] == 2.0
    assert got[11]["order_count"] == 0 and got[11]["lifetime_revenue_usd"] == 0.0
    assert got[11]["customer_status"] == "inactive"
    assert got[12]["order_count"] == 0


def test_exceptions_list_sound_cancelled_lines_without_reason(spark, scratch_dir):
    orders = [
        ("A-1", 10, "1/2/2024 9:00", 100, 1.0, "cancelled"),
        ("A-2", 10, "1/2/2024 8:00", 100, 0.0, "paid"),
        ("A-3", 10, "1/2/2024 7:00", 100, 1.0, None),
        ("A-4", 10, "1/2/2024 6:00", 100, 1.0, "paid"),
    ]
    _, lines, _, _, _ = build(spark, orders)
    fact = model.fact_order_line(lines, f"{scratch_dir}/numbering")
    got = [(r["order_id"], r["fault_reason"]) for r in metrics.faulty_transactions(fact).collect()]
    assert got == [("A-002", "non-integer or zero quantity"), ("A-001", None)]


def test_daily_active_users_count_created_lines_but_not_cancelled_or_unknown_status(spark):
    orders = [
        ("A-1", 10, "1/2/2024 9:00", 100, 1.0, "created"),
        ("A-2", 10, "1/2/2024 9:00", 101, 1.0, "paid"),
        ("A-3", 11, "1/2/2024 9:00", 100, 1.0, "cancelled"),
        ("A-4", 12, "1/2/2024 9:00", 100, 1.0, None),
        ("A-5", 12, "1/3/2024 9:00", 100, 1.0, "on hold"),
    ]
    _, _, fact, _, customers = build(spark, orders)
    got = [tuple(r) for r in metrics.daily_active_users(fact, customers).collect()]
    assert got == [(dt.date(2024, 1, 2), "east", 1), (dt.date(2024, 1, 3), "east", 1)]


def test_calendar_spans_all_lines_and_is_empty_without_lines(spark):
    orders = [("A-1", 10, "1/30/2024 9:00", 100, 0.0, "paid"), ("A-2", 99, "2/2/2024 9:00", 100, 1.0, "paid")]
    _, lines, _, _, _ = build(spark, orders)
    days = model.dim_date(lines).collect()
    assert [r["date_key"] for r in days] == [dt.date(2024, 1, 30) + dt.timedelta(d) for d in range(4)]
    assert days[0]["day_name"] == "Tuesday" and days[0]["year"] == 2024 and days[0]["month"] == 1
    assert model.dim_date(lines.where(F.lit(False))).count() == 0


def test_line_ids_are_gap_free_in_time_order(spark, scratch_dir):
    orders = [(f"A-{i}", 10, f"1/{1 + i % 28}/2024 {i % 24}:00", 100 + i % 5, 1.0, "paid") for i in range(300)]
    orders += [(None, None, None, None, None, None)]
    _, lines, _, _, _ = build(spark, orders)
    fact = model.fact_order_line(lines.repartition(7), f"{scratch_dir}/numbering").collect()
    ids = sorted(r["order_line_id"] for r in fact)
    assert ids == list(range(1, len(fact) + 1))
    by_id = sorted(fact, key=lambda r: r["order_line_id"])
    stamps = [r["order_ts"] for r in by_id]
    assert stamps[-1] is None
    assert stamps[:-1] == sorted(stamps[:-1])


def test_duplicate_report_compares_raw_text(spark):
    feed = frame(spark, "order_feed", [
        ("A-5", 1, "1/2/2024 9:00", 2, 1.0, "paid"),
        ("A-5", 1, "1/2/2024 9:00", 2, 1.0, "paid"),
        ("A-005", 1, "1/2/2024 9:00", 2, 1.0, "paid"),
        ("A-5", 1, "1/2/2024 9:00", 2, 1.0, "Paid"),
        (None, None, None, None, None, None),
        (None, None, None, None, None, None),
    ])
    got = [tuple(r) for r in metrics.duplicate_orders(feed).collect()]
    assert got == [("A-5", 1, "1/2/2024 9:00", 2, 1.0, "paid", 2), (None, None, None, None, None, None, 2)]


def test_category_revenue_sums_valid_sales_of_one_group(spark):
    orders = [
        ("A-1", 10, "1/2/2024 9:00", 100, 2.0, "paid"),
        ("A-1", 10, "1/2/2024 9:00", 101, 3.0, "shipped"),
        ("A-2", 11, "1/3/2024 9:00", 100, 4.0, "cancelled"),
        ("A-3", 11, "1/3/2024 9:00", 100, 1.5, "paid"),
        ("A-4", 99, "1/3/2024 9:00", 100, 1.0, "paid"),
    ]
    _, _, fact, products, _ = build(spark, orders)
    found = metrics.category_revenue_all_groups(fact, products, product_rows=5).collect()
    assert len(found) == 1
    assert {"Sweet", 1, 5.0} <= set(found[0])  # the one order, its units and its revenue at a dollar each


def test_retention_leaves_out_sales_without_a_date(spark):
    orders = [
        ("A-1", 10, "1/2/2024 9:00", 100, 2.0, "paid"),
        ("A-2", 10, "3/5/2024 9:00", 100, 1.0, "paid"),
        ("A-3", 10, None, 100, 1.0, "paid"),
        ("A-4", 11, None, 100, 1.0, "paid"),
    ]
    _, _, fact, _, customers = build(spark, orders)
    summary = analytics.customer_order_summary(fact, customers)
    found = analytics.monthly_cohort_retention(fact, summary).orderBy("months_since").collect()
    assert [(row.months_since, row.customers, row.cohort_size) for row in found] == [(0, 1, 1), (2, 1, 1)]
