"""Typed parsing of raw landed text.

All functions return ``Column`` expressions built from Spark built-ins, so they stay inside whole-stage
code generation and never call back into Python. Text that does not fit becomes NULL instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw timestamp layouts accepted in landed order files, in the order they are tried:
# ISO 8601 with 'Z' or a numeric offset, a plain UTC date-time, US month/day/year, and day-month name-year.
ISO_WITH_OFFSET = "yyyy-MM-dd'T'HH:mm:ssXXX"
PLAIN_DATETIME = "yyyy-MM-dd HH:mm:ss"
US_DATE = "M/d/yyyy"
DAY_MONTH_NAME_YEAR = "dd-MMM-yyyy"

ALL_DIGITS = r"^[0-9]+$"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_id(c: str | Column) -> Column:
    """Trimmed text as bigint when it is only decimal digits (and fits); otherwise NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ALL_DIGITS), t.try_cast("bigint"))


def plain_decimal(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """Trimmed text as decimal when it is a plain signed decimal number; thousands separators give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def parse_timestamp(c: str | Column) -> Column:
    """First layout that parses wins; instants keep their offset, zone-less layouts are read as UTC."""
    t = F.trim(_col(c))
    return F.coalesce(
        F.try_to_timestamp(t, F.lit(ISO_WITH_OFFSET)),
        F.try_to_timestamp(t, F.lit(PLAIN_DATETIME)),
        F.try_to_timestamp(t, F.lit(US_DATE)),
        F.try_to_timestamp(t, F.lit(DAY_MONTH_NAME_YEAR)),
    )


def clean_upper(c: str | Column) -> Column:
    return F.upper(F.trim(_col(c)))


def clean_lower(c: str | Column) -> Column:
    return F.lower(F.trim(_col(c)))


def initcap_trimmed(c: str | Column) -> Column:
    """Category-style labels: trimmed, each word with an initial capital."""
    return F.initcap(F.trim(_col(c)))


def digits_only(c: str | Column) -> Column:
    """Strip every non-digit character (phone and card numbers)."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def yyyymmdd_key(c: str | Column) -> Column:
    """Integer date key such as 20240615."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def round_half_up(c: Column, scale: int = 2, precision: int = 22) -> Column:
    """Decimal rounding half away from zero, kept as a decimal of the given precision."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")
