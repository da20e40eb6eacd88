"""Changes to several stored tables: only what changed is written, and a stop loses nothing."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import cleaning, incremental, publishing, quarantine, refresh
from ledgerline.plans.cleaning import LINE_COLUMNS, CleanLayer
from ledgerline.sources.raw import RawInputs

from helpers import bag, frame

ORDERS = [  # invented lines
    ("A-1", 1, "1/2/2024 9:00", 10, 2.0, "paid"),
    ("A-1", 1, "1/2/2024 9:00", 11, 1.0, "paid"),
    ("A-2", 2, "1/3/2024 9:00", 10, 0.0, "paid"),
    ("A-3", 9, "1/3/2024 9:30", 11, 1.0, "created"),
    ("A-4", 1, "1/4/2024 9:00", 10, 1.0, "shipped"),
    ("A-5", 1, None, 10, 1.0, "shipped"),
    ("A-6", None, "1/5/2024 9:00", 10, 1.0, "shipped"),
]


def layer_of(spark):
    raw = RawInputs(
        frame(spark, "customer_snapshots", [(c, "1/1/2023", "US", "east", "consumer", "01234", "y") for c in (1, 2)]),
        frame(spark, "order_feed", ORDERS),
        frame(spark, "product_catalog", [(10, 1, "crisps", 2.5, "USD"), (11, 1, "nuts", 4.0, "USD")]),
        frame(spark, "category_tree", [(1, "snacks", "all")]),
        frame(spark, "currency_quotes", [(0, "2024-01-01", "USD", 1.0)]),
    )
    return CleanLayer.build(raw)


def delivered(spark, rows):
    times = [dt.datetime(2025, 1, number) for number, *_ in rows]
    return frame(spark, "order_deliveries", [(row[0], time, *row[1:]) for row, time in zip(rows, times)])


def tables(spark, path):
    lines = incremental.read_lines(spark, f"{path}/order_lines", LINE_COLUMNS)
    return [bag(df.collect()) for df in (lines, spark.read.parquet(f"{path}/fact"), spark.read.parquet(f"{path}/daily_revenue"))]


CHANGES = [
    (3, "A-1", 1, "1/2/2024 9:00", 10, 5.0, "paid"),  # another quantity
    (3, "A-4", 1, "1/4/2024 9:00", 10, 1.0, "shipped"),  # as stored
    (4, "A-7", 2, "1/8/2024 9:00", 11, 1.0, "paid"),  # new, on a new day
    (4, "A-5", 1, "1/9/2024 9:00", 10, 1.0, "paid"),  # leaves the undated lines
]


def test_refresh_rewrites_only_restated_days_and_equals_a_rebuild(spark, scratch_dir):
    layer, path = layer_of(spark), f"{scratch_dir}/warehouse"
    refresh.load_warehouse(layer.order_lines(), path)
    before = spark.createDataFrame(spark.read.parquet(f"{path}/daily_revenue").collect(), "order_date date, lines long, revenue_usd double")
    days = refresh.refresh_warehouse(spark, layer, delivered(spark, CHANGES), path)
    assert set(days) == {dt.date(2024, 1, 2), dt.date(2024, 1, 8), dt.date(2024, 1, 9), None}
    assert refresh.refresh_warehouse(spark, layer, delivered(spark, CHANGES), path) == []

    merged = f"{scratch_dir}/merged"
    incremental.store_versioned_lines(layer.order_lines(), merged)
    whole = incremental.apply_deliveries(spark, layer, delivered(spark, CHANGES), merged, f"{merged}_staged")
    rebuilt = f"{scratch_dir}/rebuilt"
    refresh.load_warehouse(whole, rebuilt)
    assert tables(spark, path) == tables(spark, rebuilt)
    report = refresh.restatement(before, spark.read.parquet(f"{path}/daily_revenue"))
    assert sorted((str(r[0] or "none")[-2:], *tuple(r)[1:]) for r in report.collect()) == [
        ("02", 2, 2, 9.0, 16.5), ("03", 2, 2, 0.0, 0.0), ("04", 1, 1, 2.5, 2.5), ("05", 1, 1, 0.0, 0.0),
        ("08", 0, 1, 0.0, 4.0), ("09", 0, 1, 0.0, 2.5), ("ne", 1, 0, 0.0, 0.0),
    ]


def shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line or "REBALANCE" in line]


@pytest.mark.parametrize("most", [500_000, 1])
def test_upsert_shuffles_stored_lines_once(spark, scratch_dir, monkeypatch, most):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", most)  # with 1, days of several lines are split
    layer, path = layer_of(spark), f"{scratch_dir}/lines"
    incremental.store_versioned_lines(layer.order_lines(), path)
    stored = incremental.read_lines(spark, path, refresh.STORED)
    content, _ = incremental.stage_upsert(stored, layer, delivered(spark, CHANGES), f"{scratch_dir}/run")
    assert len(shuffles(content)) == 1 and "order_date" in shuffles(content)[0]
    assert sorted((row.order_id, row.prod_id, row.quantity) for row in content.collect()) == [
        ("A-001", 10, 5.0), ("A-001", 11, 1.0), ("A-004", 10, 1.0), ("A-005", 10, 1.0), ("A-007", 11, 1.0),
    ]


def test_lines_placed_by_day_need_no_large_customer_table(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 1)
    layer = layer_of(spark)
    days = replace(layer, sizes=replace(layer.sizes, catalog=1, products=1)).by_day(scratch_dir, broadcast_rows=1)
    assert [row.cust_id for row in days.sizes.unknown_customers.collect()] == [9]
    moved = [line for line in shuffles(days.order_lines()) if "order_" in line]
    assert days.placed and len(moved) == 1 and "order_date" in moved[0]
    assert bag(days.order_lines().collect()) == bag(layer.order_lines().collect())


def stop_at(monkeypatch, call):
    """Make the publication stop before it replaces its ``call``-th table."""
    real, calls = publishing.put_days, []

    def put(*args):
        calls.append(args)
        if len(calls) == call:
            raise RuntimeError("stopped")
        real(*args)

    monkeypatch.setattr(publishing, "put_days", put)


def test_stopped_refresh_is_finished_by_the_next(spark, scratch_dir, monkeypatch):
    layer, path, whole = layer_of(spark), f"{scratch_dir}/warehouse", f"{scratch_dir}/whole"
    for folder in (path, whole):
        refresh.load_warehouse(layer.order_lines(), folder)
    refresh.refresh_warehouse(spark, layer, delivered(spark, CHANGES), whole)
    with monkeypatch.context() as patched:
        stop_at(patched, 2)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.refresh_warehouse(spark, layer, delivered(spark, CHANGES), path)
    assert tables(spark, path) != tables(spark, whole)
    assert refresh.refresh_warehouse(spark, layer, delivered(spark, CHANGES), path) == []
    assert tables(spark, path) == tables(spark, whole)


MENDED = [
    (3, "A-2", 2, "1/3/2024 9:00", 10, 4.0, "paid"),
    (3, "A-3", 1, "1/3/2024 9:30", 11, 1.0, "paid"),
    (5, "A-3", 9, "1/3/2024 9:30", 11, 1.0, "paid"),  # faulty again
]


def test_release_moves_mended_lines_once_and_survives_a_stop(spark, scratch_dir, monkeypatch):
    layer = layer_of(spark)
    quarantine.load_quarantine(layer.validated(), scratch_dir)
    with monkeypatch.context() as patched:
        stop_at(patched, 2)
        with pytest.raises(RuntimeError, match="stopped"):
            quarantine.release_lines(spark, layer, delivered(spark, MENDED), scratch_dir)
    reviewed = spark.read.parquet(f"{scratch_dir}/reviewed").collect()
    assert sorted((r.order_id, r.quarantined_lines, r.last_delivered_at and r.last_delivered_at.day, r.outcome) for r in reviewed) == [
        ("A-002", 1, 3, "released"), ("A-003", 1, 5, "still faulty"), ("A-006", 1, None, "waiting"),
    ]
    for _ in range(2):
        again = quarantine.release_lines(spark, layer, delivered(spark, MENDED), scratch_dir)
        assert again.where(F.col("outcome") == "released").count() == 0
        left = [r.order_id for r in spark.read.parquet(f"{scratch_dir}/quarantine").orderBy("order_id").collect()]
        sound = [(r.order_id, r.quantity) for r in spark.read.parquet(f"{scratch_dir}/sound").orderBy("order_id", "prod_id").collect()]
        assert left == ["A-003", "A-006"]
        assert sound == [("A-001", 2.0), ("A-001", 1.0), ("A-002", 4.0), ("A-004", 1.0), ("A-005", 1.0)]
