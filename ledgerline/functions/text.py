"""Text standardisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() treats as white space: ASCII tab to
# carriage return, the four information separators, space, NEL, no-break
# space and the Unicode space separators, line and paragraph separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space of any kind, tabs included.

    ``F.trim`` removes spaces only; ``btrim`` with an explicit set removes
    every listed character without a regex engine.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def lower_strip(c) -> Column:
    return F.lower(strip(c))


def upper_strip(c) -> Column:
    return F.upper(strip(c))


def yes_no(c) -> Column:
    """True only for 'y' after stripping and lower-casing; null, 'yes' and 'n' are false."""
    return lower_strip(c).eqNullSafe(F.lit("y"))


def pad_shop_order_id(stripped) -> Column:
    """Re-pad shop ids ``A-<digits>`` of an already stripped id to at least three digits.

    The number is read as an integer, so extra zeros go (``A-0021`` gives
    ``A-021``) and long numbers stay whole (``A-1234``). Working on the digit
    string avoids integer overflow on very long ids. Other ids keep their case.
    """
    s = _col(stripped)
    number = F.ltrim(F.substring(s, 3, 1 << 30), F.lit("0"))
    padded = F.when(F.length(number) < 3, F.lpad(number, 3, "0")).otherwise(number)
    return F.when(s.rlike("^A-[0-9]+$"), F.concat(F.lit("A-"), padded)).otherwise(s)


def normalize_order_id(c) -> Column:
    """Strip an order id, then re-pad shop ids (see :func:`pad_shop_order_id`)."""
    return pad_shop_order_id(strip(c))
