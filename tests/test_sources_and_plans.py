"""Declared schemas are enforced, and plans stay on the JVM without
cartesian products."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerline import api
from ledgerline.plans import jobs
from ledgerline.sources.raw import SchemaMismatch, read_input


def test_renamed_or_retyped_columns_stop_the_read(spark, scratch_dir):
    pq.write_table(pa.table({"cat_id": [1], "name": ["x"], "parent": ["all"]}), f"{scratch_dir}/category_tree.parquet")
    with pytest.raises(SchemaMismatch, match="missing column child"):
        read_input(spark, scratch_dir, "category_tree")
    pq.write_table(pa.table({"cat_id": ["1"], "child": ["x"], "parent": ["all"]}), f"{scratch_dir}/category_tree.parquet")
    with pytest.raises(SchemaMismatch, match="cat_id"):
        read_input(spark, scratch_dir, "category_tree")


def test_raw_ingest_lands_unchanged_copies(spark, odd_dir, scratch_dir):
    counts = {r["table"]: r["rows"] for r in jobs.raw_ingest(spark, odd_dir, f"{scratch_dir}/landing").collect()}
    assert counts["order_feed"] == pq.read_metadata(f"{odd_dir}/order_feed.parquet").num_rows
    landed = spark.read.parquet(f"{scratch_dir}/landing/order_feed")
    original = read_input(spark, odd_dir, "order_feed")
    assert landed.exceptAll(original).count() == 0 and original.exceptAll(landed).count() == 0


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize(
    "name",
    ["clean_order_lines", "daily_active_users", "top_products_by_region", "customer_lifetime_value",
     "dq_findings", "lifetime_value_by_status_at_order", "order_totals"],
)
def test_plans_have_no_python_udfs_or_cartesian_products(spark, small_dir, name):
    plan = getattr(api, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_filters_and_columns_reach_the_parquet_scan(spark, small_dir):
    plan = api.customer_lifetime_value(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(cust_id)]" in plan
    assert "ReadSchema: struct<cust_id:bigint>" in plan


def test_registered_views_answer_sql(spark, small_dir):
    from ledgerline.plans import model
    from ledgerline.plans.cleaning import CleanLayer
    from ledgerline.sources import RawInputs, register_views

    from helpers import bag

    layer = CleanLayer.build(RawInputs.load(spark, small_dir))
    fact = model.fact_columns(layer.order_lines())
    customers = model.dim_customer(layer.customers)
    register_views({"fact_lines": fact, "dim_customer": customers})
    by_sql = spark.sql("SELECT region, COUNT(*) AS customers FROM dim_customer GROUP BY region")
    assert bag(by_sql.collect()) == bag(customers.groupBy("region").count().collect())
    assert spark.table("fact_lines").columns == fact.columns
