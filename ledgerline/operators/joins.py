"""Joining a large, possibly skewed fact to a dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.sizing import DEFAULT_BROADCAST_ROWS

# Fact rows of a hot key are spread over this many tasks when the dimension
# is too large to broadcast.
DEFAULT_SALT_BUCKETS = 32

# So many of the most frequent keys are split. Any other key then holds less
# than this fraction of the fact, whatever its size.
DEFAULT_HOT_KEYS = 256

SALT = "_salt"


def frequent_keys(fact: DataFrame, on: list[str], most: int = DEFAULT_HOT_KEYS) -> list[tuple]:
    """The ``most`` frequent keys of ``fact``, without nulls; only these reach the driver."""
    counted = fact.select(*on).dropna().groupBy(*on).count()
    return [tuple(row)[:-1] for row in counted.orderBy(F.desc("count"), *on).limit(most).collect()]


def split_hot_keys(
    fact: DataFrame,
    dim: DataFrame,
    on: list[str],
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    hot_keys: int = DEFAULT_HOT_KEYS,
    hot: list[tuple] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join on ``on`` with a further key column, ``SALT``, that splits hot keys.

    ``hot`` lists these keys where they are known, as when several joins meet
    the same fact; otherwise one count over the fact's keys finds the
    ``hot_keys`` most frequent. Their fact rows get a bucket from a hash of
    the row, so that a retried task sends every row where it went before, and
    their dimension rows are repeated once per bucket. All other dimension
    rows stay single. Fact rows with a null key, which match nothing, are
    spread as well.
    """
    listed = frequent_keys(fact, on, hot_keys) if hot is None else hot
    return spread_hot_rows(fact, on, listed, SALT, fact.columns, salt_buckets), repeat_hot_rows(dim, on, listed, SALT, salt_buckets)


def _mark_hot(df: DataFrame, on: list[str], hot: list[tuple]) -> DataFrame:
    marked = df.sparkSession.createDataFrame(hot, df.select(*on).schema).withColumn("_hot", F.lit(True))
    return df.join(F.broadcast(marked), on, "left")


def spread_hot_rows(
    fact: DataFrame, on: list[str], hot: list[tuple], name: str, by: list[str], salt_buckets: int = DEFAULT_SALT_BUCKETS
) -> DataFrame:
    """``fact`` with a column ``name``: a bucket from a hash of the columns ``by``
    for rows whose key is in ``hot`` or null, and 0 for all others."""
    spread = F.col("_hot").isNotNull()
    for key in on:
        spread = spread | F.col(key).isNull()
    bucket = F.when(spread, F.pmod(F.xxhash64(*by), F.lit(salt_buckets))).otherwise(0)
    return _mark_hot(fact, on, hot).withColumn(name, bucket.cast("int")).drop("_hot")


def repeat_hot_rows(
    dim: DataFrame, on: list[str], hot: list[tuple], name: str, salt_buckets: int = DEFAULT_SALT_BUCKETS
) -> DataFrame:
    """``dim`` with the bucket column ``name``: rows of ``hot`` keys once for each bucket, others once."""
    every = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    return _mark_hot(dim, on, hot).withColumn(name, F.explode(every)).drop("_hot")


def dimension_join(
    fact: DataFrame,
    dim: DataFrame,
    on: list[str],
    how: str = "inner",
    dim_rows: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    hot_keys: int = DEFAULT_HOT_KEYS,
    hot: list[tuple] | None = None,
    spread: str | None = None,
) -> DataFrame:
    """Join ``fact`` to ``dim`` on the same-named key columns ``on`` (inner or left).

    With a known ``dim_rows`` within ``broadcast_rows`` the dimension is
    broadcast and the fact is not shuffled. Beyond it both sides are shuffled,
    with the fact's hot keys split over ``salt_buckets`` tasks each (see
    :func:`split_hot_keys`). With ``dim_rows`` unknown the join is left to Spark.

    If ``fact`` has the column ``spread``, made by :func:`spread_hot_rows` with
    the keys ``hot``, it splits them. A fact that is partitioned by its key and
    this column is then not shuffled again.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how}")
    if dim_rows is None:
        return fact.join(dim, on, how)
    if dim_rows <= broadcast_rows:
        return fact.join(F.broadcast(dim), on, how)
    if hot is not None and spread in fact.columns:
        return fact.join(repeat_hot_rows(dim, on, hot, spread, salt_buckets), [*on, spread], how)
    salted_fact, salted_dim = split_hot_keys(fact, dim, on, salt_buckets, hot_keys, hot)
    return salted_fact.join(salted_dim, [*on, SALT], how).drop(SALT)
