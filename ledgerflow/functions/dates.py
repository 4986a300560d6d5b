"""Calendar parts of a transaction date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name, such as 'Thursday'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.element_at(F.array(*[F.lit(name) for name in WEEKDAYS]), F.weekday(c) + 1)


def date_parts(c: Column | str) -> list[Column]:
    """txn_year, txn_month, txn_day and txn_weekday of a date column."""
    c = F.col(c) if isinstance(c, str) else c
    return [
        F.year(c).alias("txn_year"),
        F.month(c).alias("txn_month"),
        F.dayofmonth(c).alias("txn_day"),
        weekday_name(c).alias("txn_weekday"),
    ]


def timestamp_literal(ts) -> Column:
    """A timestamp without zone from a naive datetime, whatever the session zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
