"""Strict parsing of landed text into numbers and dates.

Spark's own casts are more lenient than the feed's rules (they accept
``12d``, ``0x1p3`` or a trailing time), so each parse is guarded by a regular
expression and only then handed to a built-in cast.  Everything stays a JVM
expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid amount: optional spaces, optional sign, digits with an optional point
# (or a point and digits), an optional exponent, optional spaces.
AMOUNT_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# A valid date: four-digit year, one- or two-digit month and day, nothing else.
DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}\z"


def blank_if_null(c: Column | str) -> Column:
    """Null text reads as the empty string, as a CSV reader would give it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(""))


def parse_amount(c: Column | str) -> Column:
    """Amount text to a finite double, or null when the text is not a number."""
    c = F.col(c) if isinstance(c, str) else c
    value = c.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(c.rlike(AMOUNT_PATTERN) & finite, value)


def parse_date(c: Column | str) -> Column:
    """Year-month-day text to a date, or null when it names no real date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(DATE_PATTERN) & (F.substring(c, 1, 4) != "0000"), c.try_cast("date"))
