"""Column functions for web request and application log text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading timestamp of a log line, e.g. "2024-01-06 20:47:11,887".
LOG_TS_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})"
LOG_TS_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"
# The word ERROR in any case, as a whole word.
ERROR_WORD = r"(?i)\bERROR\b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def page_path(c: str | Column) -> Column:
    """Page lower-cased, without its query string and trailing slashes: '/Home/?a=1' -> '/home'."""
    path = F.split(F.lower(_col(c)), r"\?", 2).getItem(0)
    return F.regexp_replace(path, "/+$", "")


def page_section(c: str | Column) -> Column:
    """First path segment of the normalised page: '/products/12' -> '/products'."""
    return F.regexp_extract(page_path(c), r"^(/?[^/]*)", 1)


def country_code(c: str | Column) -> Column:
    return F.upper(F.trim(_col(c)))


def log_timestamp(line: str | Column) -> Column:
    """Time at the start of a log line; NULL for none and for an impossible date."""
    text = F.regexp_extract(_col(line), LOG_TS_PATTERN, 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit(LOG_TS_FORMAT)))


def log_level(line: str | Column) -> Column:
    word = F.regexp_extract(_col(line), LOG_TS_PATTERN + r" ([A-Za-z]+)", 2)
    return F.when(word != "", F.upper(word))


def log_service(line: str | Column) -> Column:
    line = _col(line)
    return F.when(line.rlike(r"\[[^\]]*\]"), F.regexp_extract(line, r"\[([^\]]*)\]", 1))


def log_reason(line: str | Column) -> Column:
    """Text after the first '] ' up to ' while', ':' or the end, trimmed; NULL when the line has no ']'."""
    line = _col(line)
    return F.when(line.contains("]"), F.trim(F.regexp_extract(line, r"^[^\]]*\] (.*?)(?: while|:|$)", 1)))
