"""Streams: results equal the batch queries, and a stopped stream resumes from
its checkpoint without losing or repeating lines."""

from __future__ import annotations

import pyarrow.parquet as pq

from ledgerline.plans import cleaning, incremental
from ledgerline.plans.cleaning import CleanLayer
from ledgerline.sources.raw import RawInputs
from ledgerline.streaming import jobs

from helpers import bag


def split_feed(source: str, target: str, parts: int, name: str = "order_feed") -> list[str]:
    """Write the input as ``parts`` files named <name>-<i>.parquet; return their paths."""
    table = pq.read_table(f"{source}/{name}.parquet")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{target}/{name}-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_ingest_resumes_after_a_stop_without_loss_or_repeats(spark, small_dir, scratch_dir):
    import os
    import shutil

    source = f"{scratch_dir}/feed"
    os.makedirs(source)
    staged = f"{scratch_dir}/later"
    os.makedirs(staged)
    paths = split_feed(small_dir, staged, 3)
    for p in paths[:2]:
        shutil.copy(p, source)
    lines, checkpoint = f"{scratch_dir}/lines", f"{scratch_dir}/checkpoint"
    jobs.order_ingest(spark, source, lines, checkpoint, max_files=1)
    shutil.copy(paths[2], source)
    jobs.order_ingest(spark, source, lines, checkpoint, max_files=1)
    # A third run finds nothing new.
    result = jobs.order_ingest(spark, source, lines, checkpoint, max_files=1)
    expected = cleaning.normalize_orders(RawInputs.load(spark, small_dir).order_feed)
    assert bag(result.collect()) == bag(expected.select(*result.columns).collect())


def test_replayed_batches_add_nothing(spark, small_dir, scratch_dir):
    import os

    source = f"{scratch_dir}/feed"
    os.makedirs(source)
    split_feed(small_dir, source, 2)
    lines = f"{scratch_dir}/lines"
    # Two independent checkpoints over the same stored table: the second run
    # replays every batch, as after a lost checkpoint.
    jobs.order_ingest(spark, source, lines, f"{scratch_dir}/c1", max_files=1)
    first = bag(spark.read.parquet(lines).collect())
    jobs.order_ingest(spark, source, lines, f"{scratch_dir}/c2", max_files=1)
    assert bag(spark.read.parquet(lines).collect()) == first


def test_delivery_stream_equals_batch_upsert_and_ignores_replays(spark, small_dir, scratch_dir):
    import os

    raw = RawInputs.load(spark, small_dir)
    layer = CleanLayer.build(raw)
    batch_path = f"{scratch_dir}/batch"
    incremental.store_versioned_lines(layer.order_lines(), batch_path)
    expected = bag(incremental.apply_deliveries(
        spark, layer, raw.deliveries(spark), batch_path, f"{scratch_dir}/batch_staging").collect())

    source = f"{scratch_dir}/deliveries"
    os.makedirs(source)
    split_feed(small_dir, source, 3, "order_deliveries")
    stream_path = f"{scratch_dir}/stream"
    incremental.store_versioned_lines(layer.order_lines(), stream_path)
    jobs.delivery_upsert(spark, layer, source, stream_path, f"{scratch_dir}/c1", max_files=1)
    assert bag(incremental.read_lines(spark, stream_path, incremental.LINE_COLUMNS).collect()) == expected
    # Replaying every delivery from a fresh checkpoint changes nothing.
    result = jobs.delivery_upsert(spark, layer, source, stream_path, f"{scratch_dir}/c2", max_files=1)
    assert bag(result.collect()) == expected


def split_into_folder(source: str, target: str, name: str = "order_feed") -> None:
    """Write the input as the folder <name>.parquet with two part files, as Spark writes tables."""
    import os

    os.makedirs(f"{target}/{name}.parquet")
    table = pq.read_table(f"{source}/{name}.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{target}/{name}.parquet/part-0.parquet")
    pq.write_table(table.slice(half), f"{target}/{name}.parquet/part-1.parquet")


def test_alerts_read_a_feed_stored_as_a_folder(spark, small_dir, scratch_dir):
    split_into_folder(small_dir, f"{scratch_dir}/feed")
    layer = CleanLayer.build(RawInputs.load(spark, small_dir))
    alerts = jobs.fault_alerts(spark, layer, f"{scratch_dir}/feed", f"{scratch_dir}/alerts", f"{scratch_dir}/checkpoint")
    expected = layer.validated().where("is_faulty").select(*alerts.columns)
    assert expected.count() > 0
    assert bag(alerts.collect()) == bag(expected.collect())


def test_ingest_reads_a_feed_stored_as_a_folder(spark, small_dir, scratch_dir):
    split_into_folder(small_dir, f"{scratch_dir}/feed")
    lines = jobs.order_ingest(spark, f"{scratch_dir}/feed", f"{scratch_dir}/lines", f"{scratch_dir}/checkpoint")
    expected = cleaning.normalize_orders(RawInputs.load(spark, small_dir).order_feed)
    assert bag(lines.collect()) == bag(expected.select(*lines.columns).collect())
