"""Money arithmetic.

Line amounts are rounded to four places half-to-even on the scaled double,
as NumPy does. Totals are summed exactly: each line amount has at most four
decimals, so it is summed as a decimal, rounded half away from zero to two
places and returned as a double. A sum of doubles would depend on how the
rows were partitioned.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_DECIMAL = "decimal(18,4)"


def round_line(c) -> Column:
    """x * 10000 rounded to the nearest integer (halves to even), divided by 10000."""
    col = F.col(c) if isinstance(c, str) else c
    return F.rint(col * F.lit(10000.0)) / F.lit(10000.0)


def exact_total(c) -> Column:
    """Exact decimal sum of four-place amounts; null when every input is null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(LINE_DECIMAL))


def to_cents(c) -> Column:
    """Round an exact decimal total to two places, half away from zero, as a double."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, 2).cast("double")
