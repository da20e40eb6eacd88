"""Cleaning rules on small hand-built inputs, including odd rows.

Every row below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.plans import cleaning
from ledgerline.plans.cleaning import CleanLayer, RateBook
from ledgerline.sources.raw import RawInputs

from helpers import frame


def test_latest_snapshot_takes_each_fields_newest_non_null_value(spark):
    snaps = frame(spark, "customer_snapshots", [
        (1, "1/1/2024", "us", "east", "consumer", "00123", "y"),
        (1, "2/1/2024", " US", None, "Enterprise", None, "N"),
        (1, None, None, None, None, None, None),
        (None, "3/1/2024", "FR", "west", "consumer", "1", "y"),
        (2, "1/1/2024", "jp", "North\t", None, None, None),
    ])
    got = {r["cust_id"]: r for r in cleaning.clean_customers(snaps).collect()}
    assert set(got) == {1, 2}
    one = got[1]
    assert one["created_at"] == dt.date(2024, 2, 1)
    assert (one["country"], one["region"], one["customer_type"], one["zip"]) == ("US", "east", "enterprise", "00123")
    assert one["is_active"] is False
    assert got[2]["region"] == "north" and got[2]["is_active"] is False and got[2]["customer_type"] is None


def test_first_quote_in_feed_order_wins(spark):
    quotes = frame(spark, "currency_quotes", [
        (5, "2024-01-02", "yen", 0.0071),
        (9, "2024-01-02", "YEN ", 0.0069),
        (3, "2024-01-03", "EUR", None),
        (4, "2024-01-03", "eur", 1.1),
        (7, None, "EUR", 1.2),
    ])
    got = {(r[0], r[1]): r[2] for r in cleaning.clean_rates(quotes).collect()}
    assert got[(dt.date(2024, 1, 2), "YEN")] == 0.0071
    assert got[(dt.date(2024, 1, 3), "EUR")] is None
    assert got[(None, "EUR")] == 1.2


def test_category_group_is_one_hop(spark):
    tree = frame(spark, "category_tree", [
        (1, "Sweet", "all"), (2, " fudge ", "Sweet"), (3, "praline", "fudge"), (4, "Drinks", " ALL "),
        (5, "orphan", None), (6, None, "Sweet"),
    ])
    got = {r["category_name"]: r["category_group"] for r in cleaning.clean_categories(tree).collect()}
    assert got == {"Sweet": "Sweet", "fudge": "Sweet", "praline": "fudge", "Drinks": "Drinks", "orphan": None, None: "Sweet"}


def small_layer(spark, orders, catalog=None, rates=None, customers=None):
    customers = customers or [(10, "1/1/2020", "US", "east", "consumer", "1", "y")]
    catalog = catalog or [(100, 1, "Toffee", 2.0, "usd"), (101, 1, "Fudge", None, "USD")]
    rates = rates or [(0, "2024-01-02", "USD", 0.9), (1, "2024-01-05", "USD", 0.8), (2, "2024-01-03", "EUR", 1.1)]
    raw = RawInputs(
        frame(spark, "customer_snapshots", customers),
        frame(spark, "order_feed", orders),
        frame(spark, "product_catalog", catalog),
        frame(spark, "category_tree", [(1, "Sweet", "all")]),
        frame(spark, "currency_quotes", rates),
    )
    return raw, CleanLayer.build(raw)


def test_last_rule_in_priority_order_names_the_fault(spark):
    _, layer = small_layer(spark, [
        ("A-1", None, "1/3/2024 10:00", 999, 0.0, "paid"),
        ("A-2", 77, "1/3/2024 10:00", 100, 1.0, "paid"),
        ("A-3", 10, "1/3/2024 10:00", 100, 1.5, "paid"),
        ("A-4", None, "1/3/2024 10:00", 100, 1.0, "paid"),
        ("A-5", 10, "1/3/2024 10:00", None, 1.0, "shipped"),
        ("A-6", 10, "1/3/2024 10:00", 101, 2.0, "shipped"),
        ("A-7", 10, "1/3/2024 10:00", 100, None, "paid"),
        ("A-8", 10, "1/3/2024 10:00", 100, -1.0, None),
        ("A-9", 10, "1/3/2024 10:00", 100, 1.0, "cancelled"),
    ])
    got = {r["order_id"]: (r["is_faulty"], r["fault_reason"], r["is_valid_sale"]) for r in layer.validated().collect()}
    assert got["A-001"] == (True, "prod_id not in product table", False)
    assert got["A-002"] == (True, "cust_id not in customer table", False)
    assert got["A-003"] == (True, "non-integer or zero quantity", False)
    assert got["A-004"] == (True, "missing cust_id", False)
    assert got["A-005"] == (True, "prod_id not in product table", False)
    assert got["A-006"] == (False, None, True)  # a known product with a null price is known
    assert got["A-007"][1] == "non-integer or zero quantity"
    assert got["A-008"] == (True, "non-integer or zero quantity", False)
    assert got["A-009"] == (False, None, False)


def test_as_of_rate_cases(spark):
    _, layer = small_layer(spark, [
        ("A-1", 10, "1/4/2024 9:00", 100, 1.0, "paid"),   # in a gap: rate of 1/2
        ("A-2", 10, "1/9/2024 9:00", 100, 1.0, "paid"),   # after the last quote
        ("A-3", 10, "1/1/2024 9:00", 100, 1.0, "paid"),   # before the first quote
        ("A-4", 10, "1/5/2024 0:00", 100, 3.0, "paid"),   # quoted day
        ("A-5", 10, None, 100, 1.0, "paid"),              # no time
    ], catalog=[(100, 1, "Toffee", 2.0, "usd")])
    got = {r["order_id"]: (r["rate_to_usd"], r["unit_price_usd"], r["revenue_usd"], r["is_valid_sale"])
           for r in layer.order_lines().collect()}
    assert got["A-001"] == (0.9, 1.8, 1.8, True)
    assert got["A-002"] == (0.8, 1.6, 1.6, True)
    assert got["A-003"] == (None, None, None, True)
    assert got["A-004"] == (0.8, 1.6, 4.8, True)
    assert got["A-005"][0] is None


def test_null_quote_is_not_replaced_by_an_older_one(spark):
    _, layer = small_layer(
        spark,
        [("A-1", 10, "1/4/2024 9:00", 100, 1.0, "paid")],
        catalog=[(100, 1, "Toffee", 2.0, "CHF")],
        rates=[(0, "2024-01-02", "CHF", 1.1), (1, "2024-01-03", "CHF", None)],
    )
    row = layer.order_lines().first()
    assert row["rate_to_usd"] is None and row["revenue_usd"] is None and row["is_valid_sale"] is True


def test_repeated_products_multiply_lines_and_standardised_repeats_collapse(spark):
    _, layer = small_layer(
        spark,
        [
            ("A-7", 10, "1/3/2024 9:00", 100, 1.0, "Paid"),
            ("A-007", 10, "1/3/2024 9:00", 100, 1.0, " paid"),
            ("A-7", 10, "1/3/2024 9:00", 100, 2.0, "paid"),
        ],
        catalog=[(100, 1, "Toffee", 2.0, "USD"), (100, 9, "Toffee old", 2.5, "usd")],
    )
    assert layer.orders.count() == 2
    lines = layer.order_lines()
    assert lines.count() == 4
    prices = sorted(r["price"] for r in lines.where(F.col("quantity") == 1.0).collect())
    assert prices == [2.0, 2.5]


def test_rate_book_counts_calendar_days(spark):
    rates = cleaning.clean_rates(frame(spark, "currency_quotes", [
        (0, "2024-01-01", "USD", 1.0), (1, "2024-01-10", "USD", 1.0), (2, "2024-01-05", "EUR", 1.0),
    ]))
    book = RateBook.from_rates(rates)
    assert book.rows == 11
    assert book.calendar.count() == 11
