"""Small landed feeds built by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import TXN_FIELDS

HEADER = ",".join(TXN_FIELDS)


def feed_from_lines(spark: SparkSession, lines: list[str]) -> DataFrame:
    """A bound transaction feed from comma-separated records, line_no from 1."""
    rows = [(i + 1, *line.split(",")) for i, line in enumerate(lines)]
    schema = "line_no bigint, " + ", ".join(f"{c} string" for c in TXN_FIELDS)
    return spark.createDataFrame(rows, schema)


def rates(spark: SparkSession, pairs: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame(pairs, "currency string, rate_to_usd double")


# Rates and categories of the synthetic generator's fixed lists.
STANDARD_RATES = [("USD", 1.0), ("EUR", 1.08), ("GBP", 1.27), ("INR", 0.012), ("AED", 0.27)]
