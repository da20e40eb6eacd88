"""Upserts, appends and backfills converge: reruns and reordering change nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import cleaning, incremental
from ledgerline.plans.cleaning import CleanLayer
from ledgerline.sources.raw import RawInputs

from helpers import bag


def test_upsert_is_idempotent_and_order_independent(spark, small_dir, scratch_dir):
    raw = RawInputs.load(spark, small_dir)
    layer = CleanLayer.build(raw)
    deliveries = raw.deliveries(spark)
    ids = sorted(r[0] for r in deliveries.select("delivery_id").distinct().collect())
    early = deliveries.where(F.col("delivery_id") <= ids[len(ids) // 2])
    late = deliveries.where(F.col("delivery_id") > ids[len(ids) // 2])

    once = f"{scratch_dir}/once"
    incremental.store_versioned_lines(layer.order_lines(), once)
    expected = bag(incremental.apply_deliveries(spark, layer, deliveries, once, f"{scratch_dir}/s1").collect())
    again = incremental.apply_deliveries(spark, layer, deliveries, once, f"{scratch_dir}/s1")
    assert bag(again.collect()) == expected

    reordered = f"{scratch_dir}/reordered"
    incremental.store_versioned_lines(layer.order_lines(), reordered)
    incremental.apply_deliveries(spark, layer, late, reordered, f"{scratch_dir}/s2")
    result = incremental.apply_deliveries(spark, layer, early, reordered, f"{scratch_dir}/s2")
    assert bag(result.collect()) == expected


def test_append_adds_each_new_line_once(spark, small_dir, scratch_dir):
    raw = RawInputs.load(spark, small_dir)
    path = f"{scratch_dir}/lines"
    incremental.store_lines(cleaning.normalize_orders(raw.order_feed), path)
    first = incremental.append_deliveries(spark, raw.deliveries(spark), path).count()
    assert first > 0
    assert incremental.append_deliveries(spark, raw.deliveries(spark), path).count() == 0
    stored = spark.read.parquet(path)
    assert stored.count() == stored.dropDuplicates(cleaning.ORDER_COLUMNS).count()


def test_backfill_replaces_only_the_range(spark, small_dir, scratch_dir):
    raw = RawInputs.load(spark, small_dir)
    lines = CleanLayer.build(raw).order_lines()
    path = f"{scratch_dir}/lines"
    start, end = dt.date(2024, 6, 1), dt.date(2024, 6, 30)
    incremental.backfill_days(spark, lines, path, start, end, f"{scratch_dir}/staging")
    # Remove June's lines from the input: the backfill must empty those days
    # and leave every other stored day as it was.
    in_june = F.coalesce(F.col("order_date").between(start, end), F.lit(False))
    outside = spark.read.parquet(path).where(~in_june).count()
    no_june = lines.where(~in_june)
    result = incremental.backfill_days(spark, no_june, path, start, end, f"{scratch_dir}/staging")
    assert result.count() == 0
    assert spark.read.parquet(path).count() == outside
    again = incremental.backfill_days(spark, lines, path, start, end, f"{scratch_dir}/staging")
    assert again.count() == lines.where(F.col("order_date").between(start, end)).count()


def test_stopped_replacement_of_days_is_finished_by_the_next_load(spark, small_dir, scratch_dir, monkeypatch):
    raw = RawInputs.load(spark, small_dir)
    layer = CleanLayer.build(raw)
    whole, path = f"{scratch_dir}/whole", f"{scratch_dir}/stopped"
    for folder in (whole, path):
        incremental.store_versioned_lines(layer.order_lines(), folder)
    expected = bag(incremental.apply_deliveries(spark, layer, raw.deliveries(spark), whole, f"{scratch_dir}/w").collect())

    def stop_after_emptying_days(staged, to, day_col):
        for row in staged.select(day_col).distinct().limit(3).collect():
            spark.createDataFrame([], staged.drop(day_col).schema).write.mode("overwrite").parquet(
                incremental._day_folder(to, row[0])
            )
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "replace_days", stop_after_emptying_days)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.apply_deliveries(spark, layer, raw.deliveries(spark), path, f"{scratch_dir}/s")
    assert bag(incremental.read_lines(spark, path, cleaning.LINE_COLUMNS).collect()) != expected
    result = incremental.apply_deliveries(spark, layer, raw.deliveries(spark), path, f"{scratch_dir}/s")
    assert bag(result.collect()) == expected
