"""How often reports over all order lines shuffle them."""

import re

from ledgerline.plans import metrics, reconciliation

from helpers import frame

# Made-up lines, the first of them three times.
LINES = [("A-1", 7, "1/2/2024 3:04", 5, 1.0, "paid")] * 3 + [("A-1", 7, "1/2/2024 3:04", 6, 1.0, "paid"), (None, None, None, 5, 2.0, "paid")]


def shuffles(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\(([^)]*)", df._jdf.queryExecution().executedPlan().toString())


def test_balance_shuffles_lines_once(spark):
    feed = frame(spark, "order_feed", LINES)
    products = spark.createDataFrame([(5,), (5,), (6,)], "prod_id long")
    fact = spark.sql("select date'2024-01-02' date_key from range(3) union all select null from range(2)")
    days = reconciliation.feed_to_fact(feed, products, fact, 3)
    assert len([keys for keys in shuffles(days) if "order_id" in keys]) == 1
    assert not [keys for keys in shuffles(days) if re.search(r"order_date.*, prod_id", keys)]
    found = {str(row[0]): tuple(row)[1:] for row in days.collect()}
    assert found == {"2024-01-02": (4, 2, 1, 3, 0), "None": (1, 0, 1, 2, 0)}


def test_duplicates_are_found_among_the_lines_of_an_order(spark):
    found = metrics.duplicate_orders(frame(spark, "order_feed", LINES))
    assert [keys.count("#") for keys in shuffles(found)] == [3]
    assert [(row["order_id"], row["times_seen"]) for row in found.collect()] == [("A-1", 3)]
