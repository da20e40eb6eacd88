"""Raw inputs, read with declared schemas.

Each input is one Parquet table named after it inside a data directory. The
file's own schema is compared with the declared one before any row is read;
a missing, renamed, extra or differently typed column stops the job instead
of being coerced or filled with nulls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline import schemas


LINE_SPREAD_KEYS = ("order_id", "order_time", "prod_id")


class SchemaMismatch(ValueError):
    """An input's columns or types differ from its declared schema."""


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    have = {f.name: f.dataType for f in found.fields}
    want = {f.name: f.dataType for f in declared.fields}
    problems = []
    for col, kind in want.items():
        if col not in have:
            problems.append(f"missing column {col}")
        elif have[col] != kind:
            problems.append(f"column {col} is {have[col].simpleString()}, expected {kind.simpleString()}")
    problems += [f"unexpected column {col}" for col in have if col not in want]
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


SPREAD = "spark.ledgerline.lineTasks"
"""Session setting: over how many tasks order lines are dealt right after they are read."""


def spread_lines(lines: DataFrame) -> DataFrame:
    """Deal order lines over as many tasks as ``SPREAD`` says; as they are where it is unset.

    A file written as one row group is read by one task, and then all
    per-row parsing before the first shuffle runs in that task. Dealing the
    rows out costs a shuffle of the whole input, so it is only worth asking for
    with small inputs in few files. Several keys together keep a single hot
    value from deciding a partition.
    """
    tasks = lines.sparkSession.conf.get(SPREAD, None)
    return lines.repartition(int(tasks), *LINE_SPREAD_KEYS) if tasks else lines


def read_input(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw input with its declared schema, failing on any mismatch.

    Only the file footer is read for the check; rows are then scanned with the
    declared schema, so column pruning and filter pushdown still apply.
    """
    declared = schemas.INPUTS[name]
    path = input_path(data_dir, name) if fmt == "parquet" else data_dir
    found = spark.read.format(fmt).load(path).schema
    check_schema(name, found, declared)
    return spark.read.format(fmt).schema(declared).load(path).select(*declared.fieldNames())


@dataclass(frozen=True)
class RawInputs:
    """The raw inputs of one run, as lazy DataFrames."""

    customer_snapshots: DataFrame
    order_feed: DataFrame
    product_catalog: DataFrame
    category_tree: DataFrame
    currency_quotes: DataFrame
    data_dir: str = ""

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RawInputs":
        frames = {n: read_input(spark, data_dir, n) for n in schemas.DAILY_INPUTS}
        frames["order_feed"] = spread_lines(frames["order_feed"])
        return cls(**frames, data_dir=data_dir)

    def deliveries(self, spark: SparkSession) -> DataFrame:
        return spread_lines(read_input(spark, self.data_dir, "order_deliveries"))
