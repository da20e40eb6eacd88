"""Size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup of this many rows or fewer is shipped to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, rows: int, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the known row count is within ``limit``.

    Beyond it the join is left to Spark (shuffle joins, with adaptive skew
    handling), so a lookup that grows with the data never floods executors.
    """
    return F.broadcast(df) if rows <= limit else df
