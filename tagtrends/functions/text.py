"""Lenient typing of text cells.

Film exports deliver every attribute as text, and a fair share of it is dirty
(``N/A``, ``nan``, ``7,4``, ``1.2k``, ``TBA``, ``dd/MM/yyyy``...).  These helpers
turn such text into typed columns with built-in Spark expressions only, so they
stay inside whole-stage code generation, and they never raise on bad input:
anything that is not in the expected format becomes NULL.  They work the same
whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional dot fraction (or a
# bare fraction), no exponent, no thousands separator, blanks around allowed.
DECIMAL_PATTERN = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$"
# A whole number: optional sign and digits, blanks around allowed.
WHOLE_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# A calendar day written year-month-day with a four-digit year and a one- or
# two-digit month and day, blanks around allowed.
DAY_PATTERN = r"^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(c: Column | str) -> Column:
    """Text to double; NULL unless the text is a plain decimal number."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.regexp_extract(c, DECIMAL_PATTERN, 1).try_cast("double"))


def whole_or_null(c: Column | str) -> Column:
    """Text to bigint; NULL unless the text is a whole number within 64 bits."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_PATTERN), F.regexp_extract(c, WHOLE_PATTERN, 1).try_cast("bigint"))


def day_or_null(c: Column | str) -> Column:
    """Text to date; NULL unless the text is a real year-month-day date."""
    c = _col(c)
    return F.when(c.rlike(DAY_PATTERN), F.try_to_date(F.regexp_extract(c, DAY_PATTERN, 1), "y-M-d"))


def date_key(day: Column | str) -> Column:
    """A date as the integer yyyyMMdd."""
    day = _col(day)
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def month_key(day: Column | str) -> Column:
    """A date as the integer yyyyMM."""
    day = _col(day)
    return (F.year(day) * 100 + F.month(day)).cast("int")


def year_of_key(key: Column | str) -> Column:
    """The year of a yyyyMMdd integer key."""
    return F.floor(_col(key) / 10000).cast("int")
