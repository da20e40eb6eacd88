"""Backward as-of join through a carried-forward daily calendar.

Spark has no public as-of join. A range join would compare each line with
every quote of its currency, and a window over the lines would put all lines
of a currency into one task. Instead the quotes, which do not grow with the
lines, are expanded into one row per currency and day, carrying the latest
quote forward; each line then finds its quote by an equi-join on
(currency, day). Days after a currency's last quote are clamped to that
last day, so the calendar never has to reach the newest line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.sizing import broadcast_if_small


def carry_forward_calendar(quotes: DataFrame, key: str, date_col: str, values: list[str]) -> DataFrame:
    """Rows (key, day, quote_date, *values) for every day from each key's first to
    last quoted day, holding the latest quote on or before that day.

    ``quotes`` must hold at most one row per (key, date). Rows with a null key or
    date are never used. A quote whose values are null stays in force until
    the next quote: an older value never replaces it.
    """
    q = quotes.where(F.col(key).isNotNull() & F.col(date_col).isNotNull())
    q = q.withColumn("_next", F.lead(date_col).over(Window.partitionBy(key).orderBy(date_col)))
    nxt = F.col("_next")
    until = F.when(nxt.isNull(), F.col(date_col)).when(nxt > F.col(date_col), F.date_sub(nxt, 1))
    return q.select(
        key,
        F.col(date_col).alias("quote_date"),
        *values,
        F.explode(F.sequence(F.col(date_col), until)).alias("day"),
    ).select(key, "day", "quote_date", *values)


def asof_lookup(
    left: DataFrame,
    left_key: Column,
    left_date: Column,
    calendar: DataFrame,
    key: str,
    values: list[str],
    calendar_rows: int,
    prefix: str = "asof_",
) -> DataFrame:
    """Attach to each ``left`` row the latest quote on or before ``left_date`` for
    ``left_key``, as columns ``{prefix}quote_date`` and ``{prefix}<value>``.

    Every left row stays exactly once; no match (unknown key, a date before the
    first quote, a null key or date) gives nulls. ``calendar`` comes from
    :func:`carry_forward_calendar`; ``calendar_rows`` is its known row count,
    which decides whether it is broadcast.
    """
    ck, cd, last = f"{prefix}key", f"{prefix}day", f"{prefix}last_day"
    bounds = calendar.groupBy(F.col(key).alias(ck)).agg(F.max("day").alias(last))
    cal = calendar.select(
        F.col(key).alias(ck),
        F.col("day").alias(cd),
        F.col("quote_date").alias(f"{prefix}quote_date"),
        *[F.col(v).alias(f"{prefix}{v}") for v in values],
    )
    probe = f"{prefix}probe_day"
    with_bounds = left.join(broadcast_if_small(bounds, calendar_rows), left_key == F.col(ck), "left")
    # least() skips nulls, so a null date must stay null explicitly.
    clamped = F.when(left_date.isNotNull(), F.least(left_date, F.col(last)))
    with_bounds = with_bounds.withColumn(probe, clamped).drop(ck, last)
    joined = with_bounds.join(
        broadcast_if_small(cal, calendar_rows),
        (left_key == F.col(ck)) & (F.col(probe) == F.col(cd)),
        "left",
    )
    return joined.drop(ck, cd, probe)
