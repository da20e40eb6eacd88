"""Publishes changes to several stored tables together.

New content is staged first. One journal entry then names every table, its
staged content and the days to replace. From that moment the change counts as
made: a stop in between is mended by repeating the entry, which gives the same
tables however often it runs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.plans.incremental import DAY, put_days
from ledgerline.sources.storage import COMPRESSION, replace_table, table_exists

JOURNAL = "path string, staging string, days array<date>, schema string, columns array<string>"

Days = list[dt.date | None]


@dataclass(frozen=True)
class Staged:
    """Content that is already stored by day; ``columns``, SQL expressions, make the table's columns of it."""

    path: str
    schema: StructType
    columns: list[str] | None = None


def publish(spark: SparkSession, journal: str, changes: dict[str, tuple[DataFrame | Staged, Days | None]]) -> None:
    """Make all changed tables visible, by path: their new content, and the days it replaces.

    Tables with days are stored by ``order_date``. Without days (None) a table
    is replaced whole, which suits small ones.
    """
    finish(spark, journal)
    entry = []
    for path, (content, days) in changes.items():
        if isinstance(content, Staged):
            entry.append((path, content.path, days, content.schema.json(), content.columns))
            continue
        staging = f"{journal}_staged/{uuid.uuid4().hex}"
        if days is None:
            content.write.parquet(staging)
        else:
            content.hint("rebalance", DAY).write.partitionBy(DAY).parquet(staging, compression=COMPRESSION)
        entry.append((path, staging, days, content.schema.json(), None))
    spark.createDataFrame(entry, JOURNAL).coalesce(1).write.mode("overwrite").parquet(journal)
    finish(spark, journal)


def finish(spark: SparkSession, journal: str) -> None:
    """Repeat what the journal names, if a publication was stopped; readers and loads call this first."""
    if not table_exists(spark, journal):
        return
    for path, staging, days, schema, columns in spark.read.schema(JOURNAL).parquet(journal).collect():
        if days is None:
            replace_table(spark.read.parquet(staging), path)
        else:
            put_days(spark, path, staging, days, schema, columns)
    spark.createDataFrame([], JOURNAL).write.mode("overwrite").parquet(journal)
