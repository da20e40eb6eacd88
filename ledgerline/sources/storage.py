"""Where jobs store tables, and how they replace them.

Stored tables live under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees them and a job can restart
from them after a failure. Writes replace whole tables, or whole day
partitions, never append to an earlier run's output.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

WORK_FOLDER = "ledgerline"

# Stored order lines are written, staged and read again several times a load: Zstandard keeps them smaller than Snappy.
COMPRESSION = "zstd"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, the folder already given to
    ``SparkContext.setCheckpointDir`` is used; failing that, a local session
    gets a folder under its warehouse directory. On a cluster that folder may
    be one machine's own, so there a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir adds one folder level of its own below the given one.
        return current.rstrip("/").rsplit("/", 1)[0]
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder for one job over one data directory.

    Reruns over the same inputs reuse (and replace) the same tables.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/{WORK_FOLDER}/{job}/{tag}"


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the whole table at ``path``, replacing any earlier version,
    and return a DataFrame reading it back."""
    writer = df.write.mode("overwrite").format("parquet").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.parquet(path)


def replace_days(df: DataFrame, path: str, day_col: str = "order_date") -> None:
    """Replace only the day partitions present in ``df``; other days stay as stored.

    Dynamic overwrite is asked for on this write only, so the session's
    settings are never changed.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format("parquet")
        .option("compression", COMPRESSION)
        .partitionBy(day_col)
        .save(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ever completed.

    Files that a stopped first write left behind don't make a table.
    """
    return path_exists(spark, f"{path}/_SUCCESS")


def register_views(tables: dict[str, DataFrame]) -> None:
    """Make each table queryable by its name from Spark SQL in this session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
