"""Parsing of the vendor's text columns.

Both parsers put a regular-expression guard in front of Spark's own
conversion, because the conversions alone are too lenient: ``try_to_date``
accepts a three-digit day and ``try_cast`` accepts ``1d``, ``NaN`` and
exponents, none of which is valid in the vendor files.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day of one or two digits, three-letter English month in any case, four-digit year.
DATE_TEXT_PATTERN = r"^[0-9]{1,2}[A-Za-z]{3}[0-9]{4}$"
DATE_TEXT_FORMAT = "dMMMyyyy"

# Optional sign, digits with at most one decimal point, at least one digit.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def valid_date_text(c: str | Column) -> Column:
    """True when the text is a real calendar date in ``DDMONYYYY`` form, else false (never null)."""
    text = _col(c)
    parsed = F.try_to_date(text, DATE_TEXT_FORMAT)
    return F.coalesce(text.rlike(DATE_TEXT_PATTERN) & parsed.isNotNull(), F.lit(False))


def month_end(c: str | Column) -> Column:
    """Parse ``DDMONYYYY`` text and roll it to the last day of its month; invalid text gives null.

    A month end maps to itself and every day of a month maps to the same date,
    so the result is the panel's monthly key.
    """
    text = _col(c)
    parsed = F.try_to_date(text, DATE_TEXT_FORMAT)
    return F.when(text.rlike(DATE_TEXT_PATTERN), F.last_day(parsed))


def parse_return(c: str | Column) -> Column:
    """Read return text as a double; letter codes, ``NaN``, exponents, empty and null give null.

    ``.05`` and ``0.05`` read the same, and no value is ever rescaled.
    """
    text = strip_ws(c)
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double"))
