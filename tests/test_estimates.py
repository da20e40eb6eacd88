"""Sketch-based distinct counts stay within their error bounds."""

from __future__ import annotations

from ledgerline import api


def within(estimate: int, exact: int) -> bool:
    if exact < 20:
        return abs(estimate - exact) <= 2
    return abs(estimate - exact) <= 0.1 * exact


def test_approximate_daily_active_users(spark, odd_dir):
    exact = {(r[0], r[1]): r[2] for r in api.daily_active_users(spark, odd_dir).collect()}
    approx = {(r[0], r[1]): r[2] for r in api.approx_daily_active_users(spark, odd_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(within(approx[k], exact[k]) for k in exact)


def test_approximate_category_order_counts(spark, odd_dir):
    exact = {(r[0], r[1]): tuple(r[2:]) for r in api.category_revenue_all_groups(spark, odd_dir).collect()}
    approx = {(r[0], r[1]): tuple(r[2:]) for r in api.approx_category_order_count(spark, odd_dir).collect()}
    assert approx.keys() == exact.keys()
    for key, (count, quantity, revenue) in exact.items():
        assert within(approx[key][0], count)
        assert approx[key][1:] == (quantity, revenue)
