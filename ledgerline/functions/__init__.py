"""Column expressions: text clean-up, date parsing and money rounding.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from ledgerline.functions.dates import (
    day_name,
    parse_iso_date,
    parse_us_date,
    parse_us_timestamp,
    to_day,
)
from ledgerline.functions.money import exact_total, round_line, to_cents
from ledgerline.functions.text import lower_strip, normalize_order_id, pad_shop_order_id, strip, upper_strip, yes_no

__all__ = [
    "day_name",
    "exact_total",
    "lower_strip",
    "normalize_order_id",
    "pad_shop_order_id",
    "parse_iso_date",
    "parse_us_date",
    "parse_us_timestamp",
    "round_line",
    "strip",
    "to_cents",
    "to_day",
    "upper_strip",
    "yes_no",
]
