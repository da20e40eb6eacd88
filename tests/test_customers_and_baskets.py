"""Customer scores and product pairs, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from ledgerline.plans import baskets, segments

FACT = "order_id string, product_id long, quantity double, is_valid_sale boolean"


@pytest.mark.parametrize("slice_products", [500, 3])
def test_pairs_match_a_plain_count(spark, scratch_dir, slice_products):
    rng = random.Random(4)
    rows = [(f"A-{rng.randrange(60)}", rng.choice([1, 1, 2, 3, *range(4, 40)]), 1.0, rng.random() < 0.9) for _ in range(400)]
    rows += [(None, 1, 1.0, True), (None, 2, 1.0, True), ("A-1", None, 1.0, True), ("lone", None, 1.0, True)]
    found = baskets.products_bought_together(spark.createDataFrame(rows, FACT), scratch_dir, 2, slice_products)
    orders = {}
    for order, product, _, valid in rows:
        if order and valid:
            orders.setdefault(order, set()).update({product} - {None})
    single = Counter(product for products in orders.values() for product in products)
    pairs = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    expected = [(a, b, n, single[a], single[b], n * len(orders) / (single[a] * single[b])) for (a, b), n in pairs.items() if n >= 2]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert baskets.products_bought_together(spark.createDataFrame([], FACT), f"{scratch_dir}/none").count() == 0


def test_equal_customers_have_equal_scores(spark, scratch_dir):
    rng = random.Random(5)
    day = dt.date(2024, 6, 1)
    rows = [(k, day - dt.timedelta(days=rng.randrange(9)) if k % 11 else None, rng.randrange(1, 5), rng.randrange(6) / 2) for k in range(97)]
    schema = "customer_id long, last_sale_date date, order_count long, revenue_usd double"
    found = segments.customer_segments(spark.createDataFrame(rows, schema), scratch_dir)
    latest = max(row[1] for row in rows if row[1])
    worst = dt.date(1, 1, 1)
    score = lambda k, own: 1 + 5 * sum((row[k] or worst) < (own or worst) for row in rows) // 97 if k == 1 else 1 + 5 * sum(row[k] < own for row in rows) // 97
    expected = [(c, (latest - d).days if d else None, n, r, score(1, d), score(2, n), score(3, r)) for c, d, n, r in rows]
    assert sorted(map(tuple, found.collect())) == expected
    assert segments.customer_segments(spark.createDataFrame([], schema), f"{scratch_dir}/none").count() == 0
