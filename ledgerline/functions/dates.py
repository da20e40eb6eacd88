"""Date and time parsing.

Order times are local wall-clock times without a zone, so they are parsed
to TIMESTAMP_NTZ: a zoned parse would shift times on daylight-saving days.
Days are taken by a cast, because ``date_trunc`` returns a zoned timestamp.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

US_DATE = "M/d/yyyy"
US_TIMESTAMP = "M/d/yyyy H:mm"
ISO_DATE = "yyyy-MM-dd"


def parse_us_date(c) -> Column:
    return F.to_date(c, US_DATE)


def parse_us_timestamp(c) -> Column:
    return F.to_timestamp_ntz(c, F.lit(US_TIMESTAMP))


def parse_iso_date(c) -> Column:
    return F.to_date(c, ISO_DATE)


def to_day(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("date")


def day_name(c) -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(c, "EEEE")
