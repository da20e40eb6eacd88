"""Building small input tables and comparing results in tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """A raw input table ``name`` holding ``rows`` (in declared column order)."""
    return spark.createDataFrame(rows, schemas.RAW_INPUTS[name])


def canon(value):
    if isinstance(value, dt.datetime):
        return value.isoformat() if value.time() != dt.time(0) else value.date().isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float):
        return "nan" if math.isnan(value) else repr(round(value, 6))
    if isinstance(value, decimal.Decimal):
        return repr(round(float(value), 6))
    return repr(value)


def bag(rows) -> list[tuple]:
    """Rows as a sorted list of canonical tuples (order-insensitive comparison)."""
    return sorted(tuple(canon(v) for v in row) for row in rows)
