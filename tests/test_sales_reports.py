"""Sales reports on a few invented sales, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans import analytics, metrics, model, reconciliation, reports
from ledgerline.plans.cleaning import CleanLayer
from ledgerline.sources.raw import RawInputs

from helpers import frame

ORDERS = [
    ("A-1", 1, "1/5/2024 9:00", 10, 2.0, "paid"),
    ("A-1", 1, "1/5/2024 9:00", 11, 1.0, "paid"),
    ("A-2", 2, "1/5/2024 10:00", 10, 1.0, "shipped"),
    ("A-2", 2, "1/5/2024 10:00", 10, 1.0, "SHIPPED"),  # the same line again
    ("A-3", 3, "1/8/2024 9:00", 12, 3.0, "paid"),
    ("A-4", 3, "1/8/2024 9:00", 12, 3.0, "cancelled"),
    ("A-5", 1, "1/9/2024 9:00", 99, 1.0, "paid"),  # an unknown product
]
CATALOG = [(10, 1, "crisps", 2.5, "USD"), (11, 2, "nuts", 4.0, "USD"), (12, 3, "tea", 1.25, "USD"), (12, 3, "tea, new", 1.25, "USD")]
QUOTES = [(0, "2024-01-03", "USD", 1.0), (1, "2024-01-05", "USD", None), (2, "2024-01-10", "USD", 1.0), (3, "2024-01-03", "EUR", 1.5)]


@pytest.fixture(scope="module")
def sales(spark):
    kinds = ["consumer", "consumer", "enterprise", "consumer"]
    raw = RawInputs(
        frame(spark, "customer_snapshots", [(k + 1, "1/1/2023", "US", "east" if k < 3 else "west", kind, "1", "y") for k, kind in enumerate(kinds)]),
        frame(spark, "order_feed", ORDERS),
        frame(spark, "product_catalog", CATALOG),
        frame(spark, "category_tree", [(1, "salty", "snacks"), (2, "shelled", "snacks"), (3, "hot", "drinks")]),
        frame(spark, "currency_quotes", [(0, "2024-01-01", "USD", 1.0)]),
    )
    layer = CleanLayer.build(raw)
    lines = layer.order_lines()
    return raw, layer, lines, model.fact_columns(lines), model.dim_product(layer.products), model.dim_customer(layer.customers)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_category_revenue_keeps_to_its_group(sales):
    *_, fact, products, _ = sales
    snacks = [("snacks", "salty", 2, 3.0, 7.5), ("snacks", "shelled", 1, 1.0, 4.0)]
    found = metrics.category_revenue(fact, products, "snacks")
    assert found.columns == ["category_group", "category_name", "order_count", "total_quantity", "revenue_usd"]
    assert list(map(tuple, found.collect())) == snacks
    # Tea has two catalog rows, so its one line is two in the fact, and each meets both products.
    assert rows(metrics.category_revenue_all_groups(fact, products)) == [("drinks", "hot", 1, 12.0, 15.0), *snacks]


def test_calendar_and_daily_totals(sales):
    _, _, lines, fact, _, _ = sales
    dates = model.dim_date(lines)
    assert [row.date_key.day for row in dates.orderBy("date_key").collect()] == [5, 6, 7, 8, 9]
    first = dates.orderBy("date_key").first().asDict()
    assert (first["year"], first["month"], first["day"], first["day_name"]) == (2024, 1, 5, "Friday")
    assert rows(analytics.revenue_by_weekday(fact, dates)) == [("Friday", 2, 11.5, 1), ("Monday", 1, 7.5, 1)]
    running = analytics.daily_revenue_running_total(fact, dates).collect()
    assert [tuple(row)[1:] for row in running] == [(11.5, 11.5), (0.0, 11.5), (0.0, 11.5), (7.5, 19.0), (0.0, 19.0)]


def test_segments_and_best_customers(sales):
    *_, fact, _, customers = sales
    value = metrics.customer_lifetime_value(customers, fact)
    segments = {(r.customer_type, r.customers, r.buyers, r.order_count, r.revenue_usd, r.avg_revenue_usd) for r in analytics.segment_revenue(value).collect()}
    assert segments == {("consumer", 3, 2, 2, 11.5, 3.83), ("enterprise", 1, 1, 1, 7.5, 7.5)}
    best = analytics.top_customers_by_region(value, 2)
    assert list(map(tuple, best.collect())) == [("east", 1, 1, 9.0, 1), ("east", 3, 1, 7.5, 2)]


def test_lost_lines_stop_the_load(sales):
    raw, layer, _, fact, *_ = sales
    days = reconciliation.feed_to_fact(raw.order_feed, layer.products, fact)
    assert [tuple(row)[1:] for row in days.orderBy("order_date").collect()] == [(4, 1, 0, 3, 0), (2, 0, 2, 4, 0), (1, 0, 0, 1, 0)]
    reconciliation.require_balance(days)
    lost = reconciliation.feed_to_fact(raw.order_feed, layer.products, fact.where("order_id != 'A-003'"))
    with pytest.raises(reconciliation.LoadOutOfBalance, match=r"1 order days.*2024-01-08 \(-2\)"):
        reconciliation.require_balance(lost)


def test_missing_weekdays_carry_the_last_quote(spark, sales):
    schema = "rate_date date, currency string, rate_to_usd double"
    rates = spark.createDataFrame([(dt.date.fromisoformat(day), currency, rate) for _, day, currency, rate in QUOTES], schema)
    found = reports.unmatched_quote_days(rates, sales[2]).collect()
    # The 4th is a Thursday; Friday the 5th has a null quote, which the next Monday and Tuesday carry.
    assert sorted((r.missing_day.day, r.carried_from.day, r.rate_to_usd, r.order_lines) for r in found) == [(4, 3, 1.0, 0), (8, 5, None, 4), (9, 5, None, 0)]
