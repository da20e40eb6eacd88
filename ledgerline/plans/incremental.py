"""Incremental loads into day-partitioned order-line storage.

Stored order lines are partitioned by ``order_date``. A load rewrites only
the days it touches (dynamic partition overwrite), so its cost follows the
size of the change, not of the table. Every load is a pure function of the
stored table and the input, so running it again after a stop converges to
the same table.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from ledgerline import schemas

from ledgerline.plans.cleaning import DAY_PART, LINE_COLUMNS, ORDER_COLUMNS, CleanLayer, place_by_day, standardize_orders
from ledgerline.sources.storage import COMPRESSION, replace_days, replace_table, table_exists

DAY = "order_date"
KEY = ["order_id", "prod_id"]
# Stored upserted lines remember the delivery that last wrote their key.
VERSION = ["delivered_at", "delivery_id"]
# What a row is during an upsert: a stored line, a delivered one, or the mark of a key whose stored lines go.
STORED, INCOMING, REPLACED = 0, 1, 2
VERSION_FIELDS = [StructField("delivered_at", TimestampType()), StructField("delivery_id", LongType())]


def day_filter(days: list) -> F.Column:
    """Rows whose day is in ``days``; a None in the list selects undated rows."""
    known = [d for d in days if d is not None]
    cond = F.col(DAY).isin(known) if known else F.lit(False)
    return cond | F.col(DAY).isNull() if None in days else cond


def _day_folder(path: str, day) -> str:
    value = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
    return f"{path}/{DAY}={value}"


def _pending(path: str) -> str:
    """The table that says which staged days still have to reach the table at ``path``."""
    return path.rstrip("/") + "_pending"


PENDING = "staging string, days array<date>, schema string"


def write_by_day(lines: DataFrame, path: str, placed: bool = False) -> None:
    """Write ``lines`` as the whole day-partitioned table at ``path``; ``placed`` lines are already partitioned by day."""
    lines = lines if placed else lines.hint("rebalance", DAY)
    lines.write.mode("overwrite").partitionBy(DAY).parquet(path, compression=COMPRESSION)


def write_days(spark: SparkSession, content: DataFrame, path: str, days: list, staging: str, placed: bool = False) -> None:
    """Make the stored days listed in ``days`` hold exactly ``content``'s rows.

    ``content`` is staged first, because a table cannot be overwritten while
    it is being read. Once all is staged, the replacement is noted as
    pending, so that :func:`finish_days` can repeat it after a stop.
    """
    write_by_day(content, staging, placed)
    note = spark.createDataFrame([(staging, days, content.schema.json())], PENDING)
    note.write.mode("overwrite").parquet(_pending(path))
    finish_days(spark, path)


def finish_days(spark: SparkSession, path: str) -> None:
    """Replace the stored days that are pending, if a write left any.

    A stop while days are replaced may leave some of them missing, so every
    load calls this before it reads the stored table. Days left without rows
    are overwritten with an empty file.
    """
    if not table_exists(spark, _pending(path)):
        return
    for staging, touched, schema in spark.read.schema(PENDING).parquet(_pending(path)).collect():
        put_days(spark, path, staging, touched, schema)
    _forget_pending(spark, path)


def put_days(spark: SparkSession, path: str, staging: str, touched: list, schema: str, columns: list[str] | None = None) -> None:
    """Replace the stored days ``touched`` with what is staged for them.

    ``columns`` are SQL expressions that make the table's columns of the staged ones, if they differ.
    """
    # The schema is given because an empty result writes no files.
    staged = spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(staging).where(day_filter(touched))
    staged = staged.selectExpr(*columns) if columns else staged
    filled = {r[0] for r in staged.select(DAY).distinct().collect()}
    replace_days(staged, path, DAY)
    empty = spark.createDataFrame([], staged.drop(DAY).schema)
    for day in touched:
        if day not in filled:
            empty.write.mode("overwrite").parquet(_day_folder(path, day))


def _forget_pending(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([], PENDING).write.mode("overwrite").parquet(_pending(path))


def store_lines(lines: DataFrame, path: str, placed: bool = False) -> None:
    """Write order lines as a day-partitioned table, replacing all of it."""
    if table_exists(lines.sparkSession, _pending(path)):
        _forget_pending(lines.sparkSession, path)  # those days belong to the table that is replaced
    write_by_day(lines, path, placed)


def read_lines(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read stored lines with their declared types (also when no day holds a line)."""
    known = {f.name: f for f in schemas.CLEAN_ORDER_LINES.fields + VERSION_FIELDS}
    schema = StructType([known[c] for c in columns])
    return spark.read.schema(schema).parquet(path).select(*columns)


# Deliveries -----------------------------------------------------------------

def standardize_deliveries(deliveries: DataFrame) -> DataFrame:
    """Delivered rows standardised like the feed, keeping delivery id and time."""
    return standardize_orders(deliveries, keep=("delivery_id", "delivered_at"))


def latest_delivered(deliveries: DataFrame) -> DataFrame:
    """For each (order_id, prod_id) key, the line of its latest delivery, with
    that delivery's time and id.

    A key held twice by that delivery keeps the row with the greatest quantity,
    then status, customer and time, so the choice does not depend on row order.
    """
    std = standardize_deliveries(deliveries).where(F.col("order_id").isNotNull() & F.col("prod_id").isNotNull())
    others = ["quantity", "status", "cust_id", "order_ts", "order_date"]
    best = F.max(F.struct(*VERSION, *others))
    return std.groupBy(*KEY).agg(best.alias("_w")).select(
        *KEY, *[F.col("_w")[c].alias(c) for c in others + VERSION]
    ).select(*ORDER_COLUMNS, *VERSION)


def stage_upsert(stored: DataFrame, layer: CleanLayer, deliveries: DataFrame, run: str) -> tuple[DataFrame, list]:
    """The upsert of ``deliveries`` into ``stored``: all rows of the touched days, and these days.

    ``stored`` carries the version (delivery time and id) that last wrote each
    key, null for lines of the original feed. A delivered key replaces the
    stored lines only when its version is not older, so replaying an old
    delivery after a newer one changes nothing.

    Stored lines are read once in the key, day and version columns, to find the
    days that hold delivered keys; only those days are then read whole. What
    several steps read is stored under ``run``. The rows come partitioned by
    day: the shuffle that leaves out replaced lines also serves their storing.
    """
    delivered = replace_table(latest_delivered(deliveries), f"{run}/delivered")
    places = stored.select(*KEY, DAY, *VERSION).join(delivered.select(*KEY), KEY, "left_semi")
    places = replace_table(places, f"{run}/places")
    seen = places.groupBy(*KEY).agg(F.max(F.struct(*VERSION)).alias("seen"))
    newer = F.col("seen").isNull() | (F.struct(*VERSION) >= F.col("seen"))
    fresh = replace_table(delivered.join(seen, KEY, "left").where(newer).drop("seen"), f"{run}/fresh")
    cleaned = layer.with_orders(fresh.select(*ORDER_COLUMNS)).order_lines()
    columns = LINE_COLUMNS + VERSION
    incoming = replace_table(cleaned.join(fresh.select(*KEY, *VERSION), KEY, "left").select(*columns), f"{run}/incoming")
    replaced = places.join(fresh.select(*KEY), KEY, "left_semi").select(*KEY, DAY)
    days = [row[0] for row in replaced.select(DAY).union(incoming.select(DAY)).distinct().collect()]
    touched = stored.where(day_filter(days))
    rows = touched.select(*columns, F.lit(STORED).alias("_origin"))
    for part, origin in ((incoming, INCOMING), (replaced, REPLACED)):
        rows = rows.unionByName(part.withColumn("_origin", F.lit(origin)), allowMissingColumns=True)
    placed = place_by_day(rows, KEY, touched.select(DAY))
    # Keys are marked on the days that hold them, so a day's rows need not leave it to meet their marks.
    together = [name for name in (DAY, DAY_PART) if name in placed.columns]
    marked = F.max(F.col("_origin") == REPLACED).over(Window.partitionBy(*together, *KEY))
    content = placed.withColumn("_replaced", marked).where((F.col("_origin") == INCOMING) | ~F.col("_replaced"))
    return content.select(*columns), days


def store_versioned_lines(lines: DataFrame, path: str, placed: bool = False) -> None:
    """Store clean lines of the original feed, with empty delivery versions."""
    base = lines.select(
        *LINE_COLUMNS,
        F.lit(None).cast("timestamp").alias("delivered_at"),
        F.lit(None).cast("long").alias("delivery_id"),
    )
    store_lines(base, path, placed)


def apply_deliveries(spark: SparkSession, layer: CleanLayer, deliveries: DataFrame, path: str, staging: str) -> DataFrame:
    """Upsert delivered lines into the stored clean order lines by (order_id, prod_id).

    The latest delivery of a key replaces every stored line with that key;
    new keys are inserted; untouched days are not rewritten. Applying the
    same deliveries again, or an older one later, changes nothing.
    """
    finish_days(spark, path)
    stored = read_lines(spark, path, LINE_COLUMNS + VERSION)
    content, days = stage_upsert(stored, layer, deliveries, f"{staging}/{uuid.uuid4().hex}")
    write_days(spark, content, path, days, f"{staging}/days", placed=True)
    return read_lines(spark, path, LINE_COLUMNS)


def new_delivered_lines(stored_orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Distinct standardised delivered lines not yet stored, with the first delivery holding each."""
    std = standardize_deliveries(deliveries)
    distinct = std.groupBy(*ORDER_COLUMNS).agg(F.min("delivery_id").alias("first_delivery_id"))
    cond = None
    for c in ORDER_COLUMNS:
        e = distinct[c].eqNullSafe(stored_orders[c])
        cond = e if cond is None else cond & e
    return distinct.join(stored_orders, cond, "left_anti")


def append_deliveries(spark: SparkSession, deliveries: DataFrame, path: str) -> DataFrame:
    """Append delivered lines that are not stored yet; re-deliveries add nothing.

    Returns the lines this call appended. Appending is idempotent by
    content: a rerun after a stop finds the appended lines stored and adds
    nothing again.
    """
    stored = spark.read.parquet(path).select(*ORDER_COLUMNS)
    fresh = new_delivered_lines(stored, deliveries)
    # Stage the new lines first: the stored table is read and appended to.
    staged_path = path.rstrip("/") + "_incoming"
    fresh.write.mode("overwrite").parquet(staged_path)
    incoming = spark.read.parquet(staged_path)
    incoming.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(path)
    return incoming.select(*ORDER_COLUMNS, "first_delivery_id")


# Backfill -------------------------------------------------------------------

def backfill_days(spark: SparkSession, lines: DataFrame, path: str, start: dt.date, end: dt.date, staging: str) -> DataFrame:
    """Replace the stored days from ``start`` to ``end`` (both included) with ``lines`` of those days.

    ``lines`` is computed from the whole inputs; only the range is written.
    Days in the range that now have no lines are emptied. The first run on
    an empty location stores every day.
    """
    in_range = F.col(DAY).between(F.lit(start), F.lit(end))
    if not table_exists(spark, path):
        store_lines(lines, path)
    else:
        finish_days(spark, path)
        days = [start + dt.timedelta(days=n) for n in range((end - start).days + 1)]
        write_days(spark, lines.where(in_range), path, days, staging)
    return read_lines(spark, path, LINE_COLUMNS).where(in_range)


# Quarantine -----------------------------------------------------------------

QUARANTINE_COLUMNS = ["order_id", "cust_id", "prod_id", "order_ts", "quantity", "status", "fault_reason"]


def split_quarantine(lines: DataFrame, quarantine_path: str, sound_path: str) -> DataFrame:
    """Write faulty lines (with their reason) to quarantine and sound lines to the
    fact input; every line goes to exactly one side. Returns the quarantine.

    ``lines`` is read once per side, so it should be a stored table."""
    lines.where(F.col("is_faulty")).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(quarantine_path)
    lines.where(~F.col("is_faulty")).write.mode("overwrite").parquet(sound_path)
    return lines.sparkSession.read.parquet(quarantine_path)
