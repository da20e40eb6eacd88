"""Keep-first and repeated-row detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], position: str, values: list[str]) -> DataFrame:
    """One row per distinct ``keys`` (nulls form their own group) holding the
    ``values`` of the row with the smallest ``position``, even when they are null."""
    first = F.min(F.struct(F.col(position).alias("p"), *[F.col(v).alias(v) for v in values]))
    return df.groupBy(*keys).agg(first.alias("_first")).select(
        *keys, *[F.col("_first")[v].alias(v) for v in values]
    )


def duplicate_groups(df: DataFrame, columns: list[str], count_name: str = "times_seen") -> DataFrame:
    """Groups of rows equal on every one of ``columns`` (nulls equal to nulls)
    that occur more than once, with their row count."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )
