"""Row-level operators over the landed transaction feed.

Each operator keeps one output row per landed record (or per rejected one),
so they are narrow projections and filters: no shuffle except where a row
needs to know about earlier rows of the same txn_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import (
    date_parts,
    parse_amount,
    parse_date,
    round_cents,
    timestamp_literal,
)
from ledgerflow.operators.ids import number_lines
from ledgerflow.operators.fact_sql import FACT_CTES_SQL, RUN_TS_SQL
from ledgerflow.schemas import STAGING_LIMITS, TXN_FIELDS


def parse_amounts(feed: DataFrame) -> DataFrame:
    """(line_no, amount, amount_value): the amount text and its number, or null."""
    return feed.select("line_no", "amount", parse_amount("amount").alias("amount_value"))


def parse_dates(feed: DataFrame) -> DataFrame:
    """(line_no, txn_date, parsed_date): the date text and the date it names, or null."""
    return feed.select("line_no", "txn_date", parse_date("txn_date").alias("parsed_date"))


def round_amounts(feed: DataFrame) -> DataFrame:
    """Valid amounts and their cents, rounded by the exact binary value."""
    return (
        feed.select("line_no", parse_amount("amount").alias("amount_value"))
        .filter(F.col("amount_value").isNotNull())
        .select("line_no", "amount_value", round_cents("amount_value").alias("amount_cents"))
    )


def split_dates(feed: DataFrame) -> DataFrame:
    """Valid dates and their year, month, day and weekday name."""
    return (
        feed.select("line_no", parse_date("txn_date").alias("txn_date"))
        .filter(F.col("txn_date").isNotNull())
        .select("line_no", "txn_date", *date_parts("txn_date"))
    )


def with_usd(feed: DataFrame, rates: DataFrame) -> DataFrame:
    """Add amount_value, rate and amount_usd; unknown currencies convert at 1.0.

    ``rates`` is the (currency, rate_to_usd) lookup, one row per code.  Spark
    broadcasts it when its size is under the session's broadcast threshold
    (checked again on runtime sizes by adaptive execution), so the feed is not
    shuffled for the conversion; a larger lookup gets a sort-merge join.
    """
    lookup = rates.select(F.col("currency").alias("_cur"),
                                          F.col("rate_to_usd").alias("_rate"))
    return (
        feed.withColumn("amount_value", parse_amount("amount"))
        .join(lookup, F.col("currency") == F.col("_cur"), "left")
        .withColumn("rate", F.coalesce(F.col("_rate"), F.lit(1.0)))
        .drop("_cur", "_rate")
    )


def convert_to_usd(feed: DataFrame, rates: DataFrame) -> DataFrame:
    """(line_no, currency, rate, amount_usd) for every record with a valid amount."""
    return (
        with_usd(feed, rates)
        .filter(F.col("amount_value").isNotNull())
        .select("line_no", "currency", "rate",
                round_cents(F.col("amount_value") * F.col("rate")).alias("amount_usd"))
    )


def flag_large(feed: DataFrame, rates: DataFrame, threshold: float = 1000) -> DataFrame:
    """(line_no, amount_usd, is_large_txn) for every valid record; strictly over the threshold."""
    return (
        with_usd(feed, rates)
        .filter(F.col("amount_value").isNotNull() & parse_date("txn_date").isNotNull())
        .select("line_no", round_cents(F.col("amount_value") * F.col("rate")).alias("amount_usd"))
        .withColumn("is_large_txn", F.col("amount_usd") > F.lit(threshold))
    )


def flag_duplicates(feed: DataFrame) -> DataFrame:
    """(line_no, txn_id, is_duplicate): true when an earlier line has the same txn_id.

    The first line per id is found with a partial aggregate (map-side combine,
    so a hot id costs one row per task) and joined back; adaptive execution
    splits a skewed join partition.
    """
    first = feed.groupBy("txn_id").agg(F.min("line_no").alias("_first_line"))
    return (
        feed.select("line_no", "txn_id")
        .join(first, "txn_id")
        .select("line_no", "txn_id", (F.col("line_no") > F.col("_first_line")).alias("is_duplicate"))
    )


def rejection_reason() -> F.Column:
    """'invalid_amount', else 'invalid_date', else null; the amount is tested first."""
    return (
        F.when(parse_amount("amount").isNull(), F.lit("invalid_amount"))
        .when(parse_date("txn_date").isNull(), F.lit("invalid_date"))
    )


def reject_invalid_rows(feed: DataFrame) -> DataFrame:
    """Records whose amount or date does not parse, with the reason and their text."""
    return (
        feed.withColumn("reason", rejection_reason())
        .filter(F.col("reason").isNotNull())
        .select("line_no", "reason", *TXN_FIELDS)
    )


def staging_length_violations(feed: DataFrame) -> DataFrame:
    """(line_no, column_name, length, max_length) for every text over its staging limit."""
    over = [F.length(c) > F.lit(n) for c, n in STAGING_LIMITS.items()]
    any_over = over[0]
    for o in over[1:]:
        any_over = any_over | o
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length"),
                 F.lit(n).alias("max_length"))
        for c, n in STAGING_LIMITS.items()
    ])
    return (
        feed.filter(any_over)
        .select("line_no", F.inline(cells))
        .filter(F.col("length") > F.col("max_length"))
        .select("line_no", "column_name", F.col("length").cast("int"),
                F.col("max_length").cast("int"))
    )


def check_staging_lengths(feed: DataFrame) -> DataFrame:
    """Pass the feed through, failing the query on any text over its staging limit."""
    cols = []
    for c in feed.columns:
        if c in STAGING_LIMITS:
            n = STAGING_LIMITS[c]
            cols.append(
                F.when(F.length(c) > F.lit(n),
                       F.raise_error(F.concat(F.lit(f"staging: {c} longer than {n} at line "),
                                              F.col("line_no").cast("string"))))
                .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return feed.select(*cols)


def stage_transactions(feed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The staging rows: id by line_no from 1 with no gaps, text unchanged, loaded_at.

    Values over their staging limit fail the query, so writing the result
    either stores every record or nothing.
    """
    with_ids = number_lines(check_staging_lengths(feed))
    return with_ids.select("id", *TXN_FIELDS, timestamp_literal(run_ts).alias("loaded_at"))


# Reference SQL (DuckDB) for the checks in tests/, over the landed views.

READ_TRANSACTION_FEED_SQL = f"WITH {FACT_CTES_SQL} SELECT * FROM landed"

PARSE_AMOUNT_SQL = f"WITH {FACT_CTES_SQL} SELECT line_no, amount, amount_value FROM parsed"

PARSE_DATE_SQL = f"WITH {FACT_CTES_SQL} SELECT line_no, txn_date, parsed_date FROM parsed"

ROUND_CENTS_SQL = f"""WITH {FACT_CTES_SQL}
SELECT line_no, amount_value, CAST(printf('%.2f', amount_value) AS DECIMAL(15,2)) AS amount_cents
FROM parsed WHERE amount_value IS NOT NULL
"""

DATE_PARTS_SQL = f"""WITH {FACT_CTES_SQL}
SELECT line_no, parsed_date AS txn_date, CAST(year(parsed_date) AS INTEGER) AS txn_year,
  CAST(month(parsed_date) AS INTEGER) AS txn_month, CAST(day(parsed_date) AS INTEGER) AS txn_day,
  dayname(parsed_date) AS txn_weekday
FROM parsed WHERE parsed_date IS NOT NULL
"""

CONVERT_TO_USD_SQL = f"""WITH {FACT_CTES_SQL}
SELECT line_no, currency, rate,
  CAST(printf('%.2f', amount_value * rate) AS DECIMAL(15,2)) AS amount_usd
FROM enriched WHERE amount_value IS NOT NULL
"""

FLAG_LARGE_SQL = f"""WITH {FACT_CTES_SQL}
SELECT line_no, amount_usd, amount_usd > 1000 AS is_large_txn FROM enriched WHERE valid
"""

FLAG_DUPLICATES_SQL = f"""WITH {FACT_CTES_SQL}
SELECT line_no, txn_id, line_no > min(line_no) OVER (PARTITION BY txn_id) AS is_duplicate
FROM landed
"""

REJECT_INVALID_ROWS_SQL = f"""WITH {FACT_CTES_SQL}
SELECT line_no,
  CASE WHEN amount_value IS NULL THEN 'invalid_amount' ELSE 'invalid_date' END AS reason,
  txn_id, account_id, customer_id, txn_date, amount, currency, txn_type, merchant_name,
  merchant_category, status, channel
FROM parsed WHERE amount_value IS NULL OR parsed_date IS NULL
"""

STAGING_LENGTH_VIOLATIONS_SQL = f"""WITH {FACT_CTES_SQL},
cells AS (
  SELECT line_no, unnest([
    {{'c': 'txn_id', 'l': length(txn_id), 'm': 50}},
    {{'c': 'account_id', 'l': length(account_id), 'm': 50}},
    {{'c': 'customer_id', 'l': length(customer_id), 'm': 50}},
    {{'c': 'txn_date', 'l': length(txn_date), 'm': 30}},
    {{'c': 'amount', 'l': length(amount), 'm': 20}},
    {{'c': 'currency', 'l': length(currency), 'm': 10}},
    {{'c': 'txn_type', 'l': length(txn_type), 'm': 20}},
    {{'c': 'merchant_name', 'l': length(merchant_name), 'm': 100}},
    {{'c': 'merchant_category', 'l': length(merchant_category), 'm': 50}},
    {{'c': 'status', 'l': length(status), 'm': 20}},
    {{'c': 'channel', 'l': length(channel), 'm': 20}}]) AS cell
  FROM landed)
SELECT line_no, cell.c AS column_name, CAST(cell.l AS INTEGER) AS length,
  CAST(cell.m AS INTEGER) AS max_length
FROM cells WHERE cell.l > cell.m
"""

STAGE_TRANSACTIONS_SQL = f"""WITH {FACT_CTES_SQL}
SELECT row_number() OVER (ORDER BY line_no) AS id, txn_id, account_id, customer_id, txn_date,
  amount, currency, txn_type, merchant_name, merchant_category, status, channel,
  {RUN_TS_SQL} AS loaded_at
FROM landed
"""
