"""Column expressions that turn typed text into values, or null when the text is not valid.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
Text is never cast blindly: a pattern check guards each cast, because Spark's and Python's
ideas of a number or a date differ at the edges ('7.5' as an integer, two-digit years).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendguard.schemas import MONEY

# A whole number with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent. Words such as nan or infinity and thousands separators do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Day-first date: one- or two-digit day and month, four-digit year, '-' between them.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"
DAY_FIRST_FORMAT = "d-M-yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Empty text counts as missing: '' becomes null, anything else is kept as is."""
    c = _col(c)
    return F.when(c != "", c)


def is_blank(c) -> Column:
    """True for null or ''. A value of only spaces is not blank."""
    c = _col(c)
    return c.isNull() | (c == "")


def parse_integer(c, type_: str = "bigint") -> Column:
    """Text with surrounding spaces removed, read as an integer; null if it is not one or overflows."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_))


def parse_budget_id(c) -> Column:
    """A typed budget id as a 64-bit integer, or null."""
    return parse_integer(c, "bigint")


def strip_space(c) -> Column:
    """Text without any white space around it: spaces, tabs, line breaks and the like."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", "")


def is_decimal_text(c) -> Column:
    """True when the text, stripped of white space, is a decimal number (exponent allowed)."""
    return strip_space(c).rlike(DECIMAL_PATTERN)


def parse_amount(c) -> Column:
    """Typed money as a two-place decimal rounded half up; null if the text is not a number."""
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(MONEY))


def parse_day_first_date(c) -> Column:
    """A day-first date such as '1-8-2024' or '01-08-2024'; null for anything else.

    Surrounding spaces, ISO order, two-digit years, year 0000 and impossible days (31-02-2024)
    give null.
    """
    c = _col(c)
    real_year = F.substring(c, -4, 4) != "0000"
    return F.when(c.rlike(DAY_FIRST_PATTERN) & real_year, F.try_to_date(c, DAY_FIRST_FORMAT))


def parse_threshold(c, default: int = 1) -> Column:
    """The alert threshold as an integer, or the default when it is blank or not an integer."""
    return F.coalesce(parse_integer(c, "int"), F.lit(default))


def day_start(c) -> Column:
    """A date read as the timestamp of its midnight."""
    return _col(c).cast("timestamp_ntz")
