"""Latest non-null value per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_non_null(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """One row per non-null ``key``: each column's value from the newest row where
    that column is not null, by ``order`` (a null ``order`` counts as newest).

    ``order`` itself becomes its largest non-null value. Ties on ``order`` are
    settled by the larger value, so the result does not depend on row order.
    The aggregate is partial-then-final, so a key holding a large share of the
    rows is collapsed on each map task before the shuffle.
    """
    o = F.col(order)
    aggs = [F.max(o).alias(order)]
    for c in columns:
        ranked = F.struct(o.isNull().alias("n"), o.alias("o"), F.col(c).alias("v"))
        aggs.append(F.max(F.when(F.col(c).isNotNull(), ranked))["v"].alias(c))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
