"""Order lines stored in the fact's order: one shuffle of the lines, and numbers from their places."""

import re
from dataclasses import replace

import pytest
from ledgerline.plans import model
from ledgerline.plans.cleaning import ORDER_COLUMNS, CleanLayer, single_lines
from ledgerline.sources.raw import RawInputs

from helpers import bag, frame


@pytest.fixture(scope="module")
def layer(spark):
    """Made-up lines: repeated ones, some without a time, customer or product, and a product with two catalog rows."""
    times = [f"1/{1 + n % 9}/2024 {n % 24}:{n % 60:02d}" if n % 11 else None for n in range(90)]
    lines = [(f"A-{n % 40}", 1 + n % 7 if n % 13 else None, times[n], 1 + n % 5, float(n % 4), "Paid") for n in range(90)]
    raw = RawInputs(
        customer_snapshots=frame(spark, "customer_snapshots", [(c, "1/5/2024", "de", "east", "consumer", "1", "y") for c in range(1, 6)]),
        order_feed=frame(spark, "order_feed", lines + lines[:30]),
        product_catalog=frame(spark, "product_catalog", [(1, 1, "a", 1.5, "USD"), (2, 1, "b", 2.0, "USD"), (2, 1, "b", 3.0, "USD"), (3, 1, "c", 1.0, "YEN")]),
        category_tree=frame(spark, "category_tree", [(1, "Sweet", "all")]),
        currency_quotes=frame(spark, "currency_quotes", [(0, "2024-01-01", "USD", 1.0)]),
    )
    built = CleanLayer.build(raw)
    # Taken for a larger feed, so that its lines are dealt over several tasks.
    return replace(built, sizes=replace(built.sizes, lines=100_000))


def test_lines_are_shuffled_once_to_be_stored_in_order(layer, scratch_dir):
    plan = layer.ordered_lines(scratch_dir)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange rangepartitioning", plan)) == 1
    assert not re.findall(r"Exchange hashpartitioning\(order_id", plan)


def test_lines_are_single_again_without_their_catalog_rows(layer, scratch_dir):
    lines = layer.order_lines()
    assert bag(single_lines(lines, layer.products, 10).collect()) == bag(layer.orders.select(*ORDER_COLUMNS).collect())
