"""The staged daily run: a resumed run skips completed stages and reports the
same counts; a rerun replaces outputs instead of appending."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import jobs
from ledgerline.sources.storage import table_exists

from helpers import bag


def test_resumed_run_skips_completed_stages(spark, small_dir, scratch_dir):
    first = bag(jobs.daily_full_refresh(spark, small_dir, scratch_dir).collect())
    assert len(first) == 17
    fact_files = sorted(spark.read.parquet(f"{scratch_dir}/warehouse/fact_order_line").inputFiles())
    resumed = bag(jobs.daily_full_refresh(spark, small_dir, scratch_dir, resume=True).collect())
    assert resumed == first
    # Nothing was rewritten: the stored fact keeps the same files.
    assert sorted(spark.read.parquet(f"{scratch_dir}/warehouse/fact_order_line").inputFiles()) == fact_files


def test_rerun_replaces_outputs(spark, small_dir, scratch_dir):
    clean = f"{scratch_dir}/clean"
    once = jobs.clean_layer_build(spark, small_dir, clean).count()
    twice = jobs.clean_layer_build(spark, small_dir, clean).count()
    assert once == twice == spark.read.parquet(f"{clean}/order_lines").count()
    findings = spark.read.parquet(f"{clean}/dq_findings")
    assert findings.count() == 10


def test_resumed_run_repeats_a_stage_that_was_stopped(spark, small_dir, scratch_dir, monkeypatch):
    whole = bag(jobs.daily_full_refresh(spark, small_dir, f"{scratch_dir}/run").collect())

    def stopped(*_):
        spark.createDataFrame([(1,)], "x int").write.mode("overwrite").parquet(f"{scratch_dir}/run/warehouse/fact_order_line")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "star_schema_load", stopped)
        with pytest.raises(RuntimeError):
            jobs.daily_full_refresh(spark, small_dir, f"{scratch_dir}/run")
    assert bag(jobs.daily_full_refresh(spark, small_dir, f"{scratch_dir}/run", resume=True).collect()) == whole


def test_leftovers_of_a_stopped_write_are_no_table(spark, scratch_dir):
    path = f"{scratch_dir}/stopped"
    os.makedirs(f"{path}/_temporary/0")
    assert not table_exists(spark, path)
    spark.range(1).write.mode("overwrite").parquet(path)
    assert table_exists(spark, path)
