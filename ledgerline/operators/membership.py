"""Membership flags (anti-join as a column)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import dimension_join


def flag_membership(
    df: DataFrame, col: str, keys: DataFrame, key_col: str, flag: str, key_rows: int | None = None,
    hot: list[tuple] | None = None, spread: str | None = None,
) -> DataFrame:
    """Add boolean ``flag``: true when ``df[col]`` equals some non-null ``keys[key_col]``.

    A left join to the distinct keys with a marker column, never ``NOT IN``:
    a null in the key set must not make every row unknown, and a known key
    with null attributes is still known. A null ``col`` gives false. With
    ``key_rows`` (an upper bound on the key rows) the join is a
    :func:`dimension_join`: broadcast when small, with hot keys (``hot``, if
    known) split when large, by the column ``spread`` if ``df`` has it.
    """
    marker = f"_{flag}_hit"
    distinct = (
        keys.select(F.col(key_col).alias(f"_{flag}_key"))
        .where(F.col(f"_{flag}_key").isNotNull())
        .distinct()
        .withColumn(marker, F.lit(True))
    )
    key = f"_{flag}_key"
    probe = df.withColumn(key, F.col(col))
    joined = dimension_join(probe, distinct, [key], "left", key_rows, hot=hot, spread=spread)
    return joined.withColumn(flag, F.coalesce(F.col(marker), F.lit(False))).drop(key, marker)
