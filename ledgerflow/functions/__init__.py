"""Column expressions shared by the operators: parsing, rounding and dates."""

from ledgerflow.functions.dates import date_parts, timestamp_literal, weekday_name
from ledgerflow.functions.money import (
    exact_mean,
    exact_percent,
    half_away_ratio,
    percentage,
    round_cents,
    to_cents,
)
from ledgerflow.functions.parsing import (
    AMOUNT_PATTERN,
    DATE_PATTERN,
    blank_if_null,
    parse_amount,
    parse_date,
)

__all__ = [
    "AMOUNT_PATTERN", "DATE_PATTERN", "blank_if_null", "date_parts", "exact_mean",
    "exact_percent",
    "half_away_ratio", "parse_amount", "parse_date", "percentage", "round_cents", "timestamp_literal",
    "to_cents", "weekday_name",
]
