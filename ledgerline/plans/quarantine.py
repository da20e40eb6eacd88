"""Order lines that wait in quarantine, and their release by later deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import incremental, publishing
from ledgerline.plans.cleaning import ORDER_COLUMNS, CleanLayer
from ledgerline.plans.incremental import DAY, KEY, day_filter
from ledgerline.schemas import CLEAN_ORDER_LINES, NORMALIZED_ORDERS
from ledgerline.sources.storage import replace_table

CHECKED_COLUMNS = [*ORDER_COLUMNS, "is_faulty", "fault_reason", "is_valid_sale"]
CHECKED = [*NORMALIZED_ORDERS.fields, *(CLEAN_ORDER_LINES[name] for name in CHECKED_COLUMNS[-3:])]

WAITING, RELEASED, STILL_FAULTY = "waiting", "released", "still faulty"


def _read(spark: SparkSession, path: str) -> DataFrame:
    schema = type(NORMALIZED_ORDERS)(CHECKED)
    return spark.read.schema(schema).parquet(path).select(*CHECKED_COLUMNS)


def load_quarantine(validated: DataFrame, path: str, placed: bool = False) -> None:
    """Store validated lines below ``path``: faulty ones in ``quarantine``, the others in ``sound``.

    ``placed`` says that the lines are already partitioned by order day.
    """
    incremental.write_by_day(validated.select(*CHECKED_COLUMNS), f"{path}/checked", placed)
    checked = _read(validated.sparkSession, f"{path}/checked")
    for name, lines in (("quarantine", checked.where("is_faulty")), ("sound", checked.where("not is_faulty"))):
        incremental.write_by_day(lines, f"{path}/{name}", placed=True)  # each file read holds lines of one day


def release_lines(spark: SparkSession, layer: CleanLayer, deliveries: DataFrame, path: str) -> DataFrame:
    """Move order lines from quarantine to the sound lines where their latest delivery is sound.

    The result, also stored as ``path/reviewed``, has a row for each order and
    product in quarantine: ``quarantined_lines``, ``last_delivered_at`` (null if
    never delivered) and ``outcome``: waiting, released or still faulty. The
    faulty lines of a released key leave the quarantine and the distinct lines
    of its latest delivery become sound lines. Both tables change under one
    journal entry, so a stopped release is finished by the next call and no
    line is lost or released twice. Lines without an order or product id stay.
    """
    journal = f"{path}/journal"
    publishing.finish(spark, journal)
    waiting, sound = _read(spark, f"{path}/quarantine"), _read(spark, f"{path}/sound")
    keys = waiting.where("order_id is not null and prod_id is not null").groupBy(*KEY).agg(F.count("*").alias("quarantined_lines"))
    delivered = incremental.standardize_deliveries(deliveries).join(keys.select(*KEY), KEY, "left_semi")
    latest = delivered.groupBy(*KEY).agg(F.max("delivered_at").alias("last_delivered_at"))
    newest = delivered.join(latest, KEY).where(F.col("delivered_at").eqNullSafe(F.col("last_delivered_at")))
    lines = replace_table(newest.select(*ORDER_COLUMNS).distinct(), f"{path}/latest")
    checked = replace_table(layer.with_orders(lines).validated(), f"{path}/latest_checked")
    verdicts = checked.groupBy(*KEY).agg(F.max("is_faulty").alias("faulty"))
    outcome = F.when(F.col("faulty").isNull(), WAITING).when(F.col("faulty"), STILL_FAULTY).otherwise(RELEASED)
    reviewed = keys.join(latest, KEY, "left").join(verdicts, KEY, "left")
    reviewed = replace_table(
        reviewed.select(*KEY, "quarantined_lines", "last_delivered_at", outcome.alias("outcome")), f"{path}/reviewed"
    )

    free = reviewed.where(F.col("outcome") == RELEASED).select(*KEY)
    released = checked.join(free, KEY, "left_semi").select(*CHECKED_COLUMNS)
    days_of = lambda rows: [row[0] for row in rows.select(DAY).distinct().collect()]
    left, entered = days_of(waiting.join(free, KEY, "left_semi")), days_of(released)
    if left:
        remaining = waiting.where(day_filter(left)).join(free, KEY, "left_anti").select(*CHECKED_COLUMNS)
        grown = sound.where(day_filter(entered)).unionByName(released)
        publishing.publish(spark, journal, {f"{path}/quarantine": (remaining, left), f"{path}/sound": (grown, entered)})
    return reviewed
