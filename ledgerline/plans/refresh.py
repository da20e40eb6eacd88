"""Keeps a stored warehouse current without a full reload.

The warehouse has the clean order lines, the fact and the revenue of each day.
A load of deliveries is carried from the lines to the other two; all three are
published together, and only for days whose content changes.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import exact_total, to_cents
from ledgerline.plans import incremental, publishing
from ledgerline.plans.cleaning import LINE_COLUMNS, CleanLayer
from ledgerline.plans.incremental import DAY, VERSION, day_filter
from ledgerline.plans.model import FACT_OF_LINES
from ledgerline.sources.storage import replace_table

STORED = LINE_COLUMNS + VERSION
FACT = [*FACT_OF_LINES, DAY]


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Lines and valid-sale revenue of each order day; lines without a date form a row of their own."""
    revenue = exact_total(F.when(F.col("is_valid_sale"), F.col("revenue_usd")))
    total = F.coalesce(to_cents(revenue), F.lit(0.0)).alias("revenue_usd")
    return lines.groupBy(DAY).agg(F.count("*").alias("lines"), total)


def load_warehouse(lines: DataFrame, path: str, placed: bool = False) -> None:
    """Store ``lines``, their fact and their daily revenue, replacing what is there.

    ``placed`` says that the lines are already partitioned by order day.
    """
    spark = lines.sparkSession
    incremental.store_versioned_lines(lines, f"{path}/order_lines", placed)
    stored = incremental.read_lines(spark, f"{path}/order_lines", LINE_COLUMNS)
    # Each stored file holds lines of one day, so the fact needs no shuffle by day.
    incremental.write_by_day(stored.selectExpr(*FACT), f"{path}/fact", placed=True)
    replace_table(daily_revenue(stored), f"{path}/daily_revenue")


def _digest(lines: DataFrame, name: str) -> DataFrame:
    """For every day a number that changes with its lines, and one that changes with their versions too."""
    total = lambda columns: F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    return lines.groupBy(DAY).agg(F.struct(F.count("*"), total(LINE_COLUMNS)).alias(f"{name}_lines"), total(STORED).alias(f"{name}_all"))


def refresh_warehouse(spark: SparkSession, layer: CleanLayer, deliveries: DataFrame, path: str) -> list:
    """Apply ``deliveries`` to the warehouse at ``path`` and return the days that were restated.

    The latest delivery of an order and product replaces its stored lines, as
    in :func:`incremental.apply_deliveries`, and only the days that hold
    delivered keys are read whole. A day that ends up as it was is not written. Applying the
    same deliveries again changes nothing, and a stopped call is finished by
    the next one.
    """
    journal = f"{path}/journal"
    publishing.finish(spark, journal)
    run = f"{path}/staged/{uuid.uuid4().hex}"
    stored = incremental.read_lines(spark, f"{path}/order_lines", STORED)
    content, days = incremental.stage_upsert(stored, layer, deliveries, run)
    incremental.write_by_day(content, f"{run}/after", placed=True)
    before, after = stored.where(day_filter(days)), incremental.read_lines(spark, f"{run}/after", STORED)
    old, new = _digest(before, "old"), _digest(after, "new")
    compared = old.join(new, old[DAY].eqNullSafe(new[DAY]), "full").select(
        F.coalesce(old[DAY], new[DAY]).alias(DAY),
        (~F.col("old_lines").eqNullSafe(F.col("new_lines"))).alias("restated"),
        (~F.col("old_all").eqNullSafe(F.col("new_all"))).alias("changed"),
    )
    found = compared.where("changed or restated").collect()
    changed, restated = [row[DAY] for row in found], [row[DAY] for row in found if row["restated"]]
    if not changed:
        return []
    lines = after.where(day_filter(restated))
    kept = spark.read.parquet(f"{path}/daily_revenue").where(~F.coalesce(day_filter(restated), F.lit(False)))
    publishing.publish(
        spark,
        journal,
        {
            f"{path}/order_lines": (publishing.Staged(f"{run}/after", after.schema), changed),
            f"{path}/fact": (publishing.Staged(f"{run}/after", after.schema, FACT), restated),
            f"{path}/daily_revenue": (kept.unionByName(daily_revenue(lines)), None),
        },
    )
    return restated


def restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two states of the daily revenue side by side, one row for each order day in either."""
    names = ("lines", "revenue_usd")
    sides = []
    for side, table in (("before", before), ("after", after)):
        values = [F.col(name).alias(f"{name.removesuffix('_usd')}_{side}") for name in names]
        sides.append(table.select(F.col(DAY).alias(f"{side}_day"), *values))
    joined = reduce(lambda a, b: a.join(b, F.col("before_day").eqNullSafe(F.col("after_day")), "full"), sides)
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("lines_before", "lines_after")]
    sums = [F.coalesce(name, F.lit(0.0)).alias(name) for name in ("revenue_before", "revenue_after")]
    return joined.select(F.coalesce("before_day", "after_day").alias(DAY), *counts, *sums)
