"""Streams whose first batch has nothing to store go on with the next one."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from ledgerline.plans.cleaning import CleanLayer
from ledgerline.sources.raw import RawInputs
from ledgerline.streaming import jobs

from helpers import bag, frame

SOUND = ("A-1", 1, "1/5/2024 9:10", 10, 2.0, "created")  # invented lines
ORDERS = [SOUND, ("A-2", 1, "1/5/2024 9:20", 10, 1.0, "paid"), ("A-3", 1, "1/6/2024 9:00", 10, 0.0, "paid"), ("A-4", 9, None, 10, 1.0, "paid")]
FAULTY = ("A-9", 1, "1/7/2024 9:00", 99, 1.0, "paid")

STREAMS = {
    "ingest": (jobs.order_ingest, []),
    "alerts": (jobs.fault_alerts, [SOUND]),
    "users": (jobs.daily_active_users, [FAULTY]),
    "revenue": (jobs.hourly_revenue, []),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_goes_on_after_a_batch_with_nothing_to_store(spark, scratch_dir, name):
    job, nothing = STREAMS[name]
    raw = RawInputs(
        frame(spark, "customer_snapshots", [(1, "1/1/2023", "US", "east", "consumer", "1", "y")]),
        frame(spark, "order_feed", []),
        frame(spark, "product_catalog", [(10, 1, "crisps", 2.5, "USD")]),
        frame(spark, "category_tree", [(1, "snacks", "all")]),
        frame(spark, "currency_quotes", [(0, "2024-01-01", "USD", 1.0)]),
    )
    layer = [] if name == "ingest" else [CleanLayer.build(raw)]
    results = []
    for run, batches in (("late", [nothing, ORDERS]), ("plain", [ORDERS])):
        source = f"{scratch_dir}/{run}"
        os.makedirs(source)
        for number, rows in enumerate(batches):
            pq.write_table(frame(spark, "order_feed", rows).toArrow(), f"{source}/order_feed-{number}.parquet")
            found = job(spark, *layer, source, f"{scratch_dir}/{run}-stored", f"{scratch_dir}/{run}-progress")
            stored = bag(found.collect())
            assert (stored == []) == (rows is nothing)
        results.append(stored)
    assert results[0] == results[1]
