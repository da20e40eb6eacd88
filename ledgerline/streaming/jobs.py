"""Streaming jobs: ingest, fault alerts, daily active users, hourly revenue
and the delivery upsert."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline import schemas
from ledgerline.functions import exact_total, to_cents
from ledgerline.plans import incremental
from ledgerline.plans.cleaning import ORDER_COLUMNS, CleanLayer, standardize_orders
from ledgerline.plans.incremental import day_filter
from ledgerline.sources.storage import path_exists, replace_days, table_exists

DAY = "order_date"


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of input ``name`` in ``source_dir`` with its declared schema.

    Files named ``<name>.parquet`` or ``<name>-*.parquet``, and the files in
    folders of such names, are picked up as they land, oldest first.
    """
    reader = spark.readStream.schema(schemas.RAW_INPUTS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet")


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop.

    Progress is saved in ``checkpoint``; running again resumes after the
    last completed batch.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _null_safe_match(left: DataFrame, right: DataFrame, columns: list[str]):
    cond = None
    for c in columns:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def stored_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one if no batch had anything to store.

    Replacing days leaves no success marker, so only the folder is looked for.
    """
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def append_unseen(
    batch: DataFrame, path: str, columns: list[str], transform: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Append the rows of ``batch`` that are not stored at ``path`` yet (equal on
    ``columns``, nulls equal) and return them.

    ``transform`` turns the new rows into the stored rows (for example cleans
    and prices them); the stored rows must keep ``columns``. Only the stored
    days present in the batch are read (one row per day reaches the driver to
    prune the scan). Appending is idempotent by content, so a replayed batch
    adds nothing.
    """
    spark = batch.sparkSession
    distinct = batch.dropDuplicates(columns)
    stored_before = table_exists(spark, path)
    if stored_before:
        days = [r[0] for r in distinct.select(DAY).distinct().collect()]
        # The schema is given because a first batch without rows leaves no files.
        stored = spark.read.schema(distinct.select(*columns).schema).parquet(path).distinct()
        stored = stored.where(day_filter(days)).select(*columns)
        fresh = distinct.join(stored, _null_safe_match(distinct, stored, columns), "left_anti")
    else:
        fresh = distinct
    if transform is not None:
        fresh = transform(fresh)
    staged = path.rstrip("/") + "_batch"
    fresh.write.mode("overwrite").parquet(staged)
    new_rows = spark.read.parquet(staged)
    # The first write replaces what a stopped one may have left.
    new_rows.write.mode("append" if stored_before else "overwrite").partitionBy(DAY).parquet(path)
    return new_rows


# Ingest ---------------------------------------------------------------------

def order_ingest(spark: SparkSession, source_dir: str, lines_path: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Standardise the streamed feed and append each distinct line once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_unseen(standardize_orders(batch), lines_path, ORDER_COLUMNS)

    run_until_caught_up(read_stream(spark, source_dir, "order_feed", max_files), handle, checkpoint)
    return spark.read.schema(schemas.NORMALIZED_ORDERS).parquet(lines_path).select(*ORDER_COLUMNS)


# Fault alerts ---------------------------------------------------------------

ALERTS = StructType([f for f in (*schemas.NORMALIZED_ORDERS, schemas.CLEAN_ORDER_LINES["fault_reason"])])
ALERT_COLUMNS = ["order_id", "cust_id", "prod_id", "order_ts", "quantity", "status", "fault_reason", DAY]


def fault_alerts(
    spark: SparkSession, layer: CleanLayer, source_dir: str, alerts_path: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Emit each faulty line once, with its reason, as the feed streams in.

    ``layer`` supplies the static customers and catalog for validation.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = standardize_orders(batch).dropDuplicates(ORDER_COLUMNS)
        faulty = layer.with_orders(lines).validated().where("is_faulty").select(*ALERT_COLUMNS)
        append_unseen(faulty, alerts_path, ALERT_COLUMNS)

    run_until_caught_up(read_stream(spark, source_dir, "order_feed", max_files), handle, checkpoint)
    return spark.read.schema(ALERTS).parquet(alerts_path).select(*ALERT_COLUMNS[:-1])


# Daily active users ---------------------------------------------------------

PAIR_COLUMNS = [DAY, "region", "customer_id"]
PAIRS = "order_date date, region string, customer_id long"
USER_COUNTS = "order_date date, region string, daily_active_users long"
HOURS = "window_start timestamp_ntz, lines long, revenue_usd double, order_date date"


def daily_active_users(
    spark: SparkSession, layer: CleanLayer, source_dir: str, work: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Keep daily active users per region current as lines stream in.

    The exact state is the stored set of distinct (day, region, customer)
    pairs. Each batch appends its new pairs and recounts only the days it
    touched, replacing those days of the counts table.
    """
    pairs_path, counts_path = f"{work}/active_pairs", f"{work}/daily_active_users"
    customers = layer.customers.select(F.col("cust_id").alias("customer_id"), "region")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = layer.with_orders(standardize_orders(batch)).validated()
        active = lines.where(~F.col("is_faulty") & (F.col("status") != "cancelled"))
        pairs = active.select(DAY, F.col("cust_id").alias("customer_id")).distinct().join(customers, "customer_id")
        pairs = pairs.select(*PAIR_COLUMNS)
        append_unseen(pairs, pairs_path, PAIR_COLUMNS)
        # Recount every day of the batch, not only days with new pairs, so a
        # batch replayed after a stop between the two writes still converges.
        days = [r[0] for r in pairs.select(DAY).distinct().collect()]
        if not days or not table_exists(spark, pairs_path):
            return
        stored = spark.read.schema(PAIRS).parquet(pairs_path).where(day_filter(days))
        counts = stored.groupBy(DAY, "region").agg(F.count(F.lit(1)).alias("daily_active_users"))
        replace_days(counts, counts_path, DAY)

    run_until_caught_up(read_stream(spark, source_dir, "order_feed", max_files), handle, checkpoint)
    return (
        stored_or_none(spark, counts_path, USER_COUNTS)
        .select(DAY, "region", "daily_active_users")
        .orderBy(F.col(DAY).asc_nulls_last(), F.col("region").asc_nulls_last())
    )


# Hourly revenue -------------------------------------------------------------

def hourly_revenue(
    spark: SparkSession, layer: CleanLayer, source_dir: str, work: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Valid-sale revenue per clock hour of order time, kept current as lines stream in.

    New distinct lines are cleaned and stored; the hours they touch are
    re-summed exactly from the stored lines of those days, so a replayed or
    partly applied batch converges to the same totals.
    """
    lines_path, hours_path = f"{work}/clean_lines", f"{work}/hourly_revenue"

    def clean(fresh: DataFrame) -> DataFrame:
        return layer.with_orders(fresh).order_lines()

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = standardize_orders(batch)
        append_unseen(lines, lines_path, ORDER_COLUMNS, transform=clean)
        # Re-sum every day of the batch from the stored lines (see above).
        days = [r[0] for r in lines.select(DAY).distinct().collect() if r[0] is not None]
        if not days or not table_exists(spark, lines_path):
            return
        stored = spark.read.schema(schemas.CLEAN_ORDER_LINES).parquet(lines_path).where(day_filter(days) & F.col("is_valid_sale"))
        hours = stored.where(F.col("order_ts").isNotNull()).groupBy(
            F.window("order_ts", "1 hour").start.alias("window_start"), DAY
        ).agg(F.count(F.lit(1)).alias("lines"), to_cents(exact_total("revenue_usd")).alias("revenue_usd"))
        replace_days(hours, hours_path, DAY)

    run_until_caught_up(read_stream(spark, source_dir, "order_feed", max_files), handle, checkpoint)
    return stored_or_none(spark, hours_path, HOURS).select("window_start", "lines", "revenue_usd")


# Delivery upsert ------------------------------------------------------------

def delivery_upsert(
    spark: SparkSession, layer: CleanLayer, source_dir: str, lines_path: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Upsert each streamed delivery into the stored clean order lines.

    The stored lines must exist (see :func:`incremental.store_versioned_lines`).
    Each stored key remembers the delivery that last wrote it, so a delivery
    seen again after a restart changes nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        incremental.apply_deliveries(spark, layer, batch, lines_path, f"{lines_path}_staging")

    run_until_caught_up(read_stream(spark, source_dir, "order_deliveries", max_files), handle, checkpoint)
    return incremental.read_lines(spark, lines_path, incremental.LINE_COLUMNS)
