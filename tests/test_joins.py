"""Dimension joins by broadcast and with hot keys split give the same rows as a plain join.

Every row below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import SALT, dimension_join, split_hot_keys
from ledgerline.plans.cleaning import CleanLayer, DimensionSizes, normalize_orders
from ledgerline.plans.history import lifetime_value_by_status_at_order
from ledgerline.sources.raw import RawInputs

from helpers import bag


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("dim_rows", [None, 3, 10**9])
def test_dimension_join_matches_a_plain_join(spark, how, dim_rows):
    # Key 1 is hot: it holds most fact rows. Key 9 is unknown, None never matches.
    fact = spark.createDataFrame(
        [(1, i) for i in range(200)] + [(2, 0), (9, 0), (None, 0)], "k long, v long"
    )
    dim = spark.createDataFrame([(1, "a"), (1, "a2"), (2, "b"), (None, "n")], "k long, name string")
    expected = bag(fact.join(dim, ["k"], how).collect())
    got = dimension_join(fact, dim, ["k"], how, dim_rows, salt_buckets=8)
    assert bag(got.collect()) == expected


def test_only_hot_keys_are_split(spark):
    fact = spark.createDataFrame([(1, i) for i in range(200)] + [(2, 0), (2, 1), (3, 0)], "k long, v long")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "k long, name string")
    salted_fact, salted_dim = split_hot_keys(fact, dim, ["k"], salt_buckets=8, hot_keys=1)
    assert {r["k"]: r["count"] for r in salted_dim.groupBy("k").count().collect()} == {1: 8, 2: 1, 3: 1, 4: 1}
    buckets = {r[0]: set(r[1]) for r in salted_fact.groupBy("k").agg(F.collect_set(SALT)).collect()}
    assert len(buckets[1]) == 8 and buckets[2] == buckets[3] == {0}


def test_value_by_status_is_the_same_with_hot_customers_split(spark):
    day = dt.date
    fact = spark.createDataFrame(
        [(1, day(2024, 1, d), f"A-{d}", 10.0, True) for d in range(1, 11)]
        + [(2, day(2024, 1, 5), "A-20", 7.5, True), (3, day(2024, 1, 5), "A-30", 1.0, True)],
        "customer_id long, date_key date, order_id string, revenue_usd double, is_valid_sale boolean",
    )
    history = spark.createDataFrame(
        [(1, day(2024, 1, 1), day(2024, 1, 4), True), (1, day(2024, 1, 4), None, False), (2, day(2024, 1, 1), None, True)],
        "cust_id long, valid_from date, valid_to date, is_active boolean",
    )
    expected = {(1, "active", 3, 30.0), (1, "inactive", 7, 70.0), (2, "active", 1, 7.5), (3, "unknown", 1, 1.0)}
    for limit in (10, 0):
        rows = lifetime_value_by_status_at_order(fact, history, 3, broadcast_rows=limit).collect()
        assert {tuple(r) for r in rows} == expected and len(rows) == 4


def test_clean_lines_are_the_same_when_dimensions_are_salted(spark, odd_dir):
    layer = CleanLayer.build(RawInputs.load(spark, odd_dir))
    expected = bag(layer.order_lines().collect())
    huge = DimensionSizes(customers=10**9, catalog=10**9, products=10**9)
    salted = replace(layer, sizes=huge)
    plan = salted.order_lines()._jdf.queryExecution().executedPlan().toString()
    assert "xxhash64" in plan
    assert bag(salted.order_lines().collect()) == expected
    assert bag(salted.validated().collect()) == bag(layer.validated().collect())


def test_frequent_keys_are_counted_once_for_all_joins(spark, odd_dir, monkeypatch):
    raw = RawInputs.load(spark, odd_dir)
    layer = CleanLayer.build(raw)
    expected = bag(layer.order_lines().collect())
    huge = DimensionSizes(10**9, 10**9, 10**9).with_hot_keys(raw.order_feed)
    counts = raw.order_feed.where("cust_id is not null").groupBy("cust_id").count().collect()
    assert huge.hot_customers[0][0] in {row.cust_id for row in counts if row["count"] == max(r["count"] for r in counts)}
    assert DimensionSizes(5, 5, 5).with_hot_keys(raw.order_feed) == DimensionSizes(5, 5, 5)
    monkeypatch.setattr("ledgerline.operators.joins.frequent_keys", lambda *_: pytest.fail("counted again"))
    assert bag(replace(layer, sizes=huge).order_lines().collect()) == expected


def test_lines_are_shuffled_once_for_repeats_and_a_large_customer_table(spark, odd_dir):
    raw = RawInputs.load(spark, odd_dir)
    plain = CleanLayer.build(raw)
    sizes = DimensionSizes(10**9, 5, 5).with_hot_keys(raw.order_feed)
    large = replace(plain, sizes=sizes, orders=normalize_orders(raw.order_feed, sizes.hot_customers))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = large.order_lines()
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert bag(lines.collect()) == bag(plain.order_lines().collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # One for the lines, one for the customers they are joined to.
    assert len([line for line in shuffles if "_customer_part" in line]) == 2
    assert not [line for line in shuffles if "order_id" in line]
