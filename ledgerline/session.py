"""A Spark session configured for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans at run time: it coalesces small shuffle
# partitions, turns joins with a small side into broadcasts, and splits
# skewed join partitions (a customer or product holding a large share of
# the lines) into several tasks.
#
# Partition sizing: shuffles start from spark.sql.shuffle.partitions (set it
# to a few times the cluster's cores, e.g. 8192 for 1000 executors) and are
# coalesced toward 256 MB per task, which fits comfortably in executor
# memory; input files are split at 256 MB. Callers override any of these.
JOB_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerline", **extra: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONFIG, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
