"""Money arithmetic with the two rounding rules the ledger needs.

* Converted amounts are rounded by the exact binary value of the double,
  binary ties to the even cent.  ``format_number`` does exactly that, where
  ``round`` and ``bround`` would first widen the double to a decimal.
* Means and shares are rounded half away from zero on exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import MONEY


def round_cents(c: Column | str) -> Column:
    """Round a double to cents by its exact binary value, as decimal(15,2).

    A value outside decimal(15,2) fails the query (ANSI cast), which is what
    makes an overflowing load fail instead of storing a wrong number.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.call_function("format_number", c, F.lit("0.00")).cast(MONEY)


def to_cents(c: Column | str) -> Column:
    """Round a double's shortest decimal form half away from zero to cents."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def half_away_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Exact decimal ratio rounded half away from zero; null for a zero divisor."""
    return F.round(F.try_divide(numerator, denominator), scale)


def exact_mean(total: Column, count: Column) -> Column:
    """Mean of a decimal column from its exact sum and count, to cents."""
    return F.round(total / count, 2).cast(MONEY)


def exact_percent(part: Column, whole: Column) -> Column:
    """part / whole in percent from exact cents, rounded once, half away from zero.

    Null when ``whole`` is zero or null.
    """
    a, b = ((F.abs(c) * 100).cast("decimal(30,0)") for c in (part, whole))
    steps = F.call_function("div", a * 20000 + b, F.when(b != 0, b * 2))
    sign = F.when((part < 0) != (whole < 0), -1).otherwise(1)
    return (sign * steps).cast("decimal(20,0)") / 100


def percentage(part: Column, whole: Column) -> Column:
    """part / whole * 100 in double precision, rounded as ``round_cents``.

    Null when ``whole`` is zero, so an empty population raises no alert.
    """
    ratio = F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)
    return round_cents(ratio).cast("decimal(5,2)")
