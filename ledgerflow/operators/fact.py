"""From landed records to one fact row per transaction id.

A txn_id may be delivered several times.  Its fact row takes every attribute
from the first valid delivery and the converted amount and large flag from the
last valid one; it is a duplicate when its last valid delivery comes after its
first delivery of any kind (so an invalid resend still counts as an earlier
occurrence).  All of this is one hash-partitioned aggregate on txn_id whose
partial stage combines each task's rows first, so a hot id does not pile up
in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerflow.functions import (
    date_parts,
    parse_date,
    round_cents,
    timestamp_literal,
    to_cents,
    weekday_name,
)
from ledgerflow.operators.staging import rejection_reason, with_usd
from ledgerflow.schemas import FACT_LIMITS

# Text columns taken from the first valid delivery, renamed for the fact.  Those whose
# length varies most come last, as rows laid out alike compress better when they are moved.
FIRST_ROW_TEXT = [
    ("account_id", "account_id"), ("customer_id", "customer_id"), ("currency", "currency"),
    ("txn_type", "txn_type"), ("status", "status"), ("channel", "channel"),
    ("merchant_category", "category_code"), ("merchant_name", "merchant_name"),
]


def enrich(feed: DataFrame, rates: DataFrame, threshold: float = 1000) -> DataFrame:
    """Landed records with validity, parsed values, USD amount and large flag.

    The USD amount is only computed for valid records: an unparseable date
    discards the record before anything is stored.
    """
    rows = with_usd(feed, rates).withColumn("parsed_date", parse_date("txn_date"))
    valid = F.col("amount_value").isNotNull() & F.col("parsed_date").isNotNull()
    usd = round_cents(F.col("amount_value") * F.col("rate"))
    return (
        rows.withColumn("valid", valid)
        .withColumn("amount_usd", F.when(valid, usd))
        .withColumn("is_large_txn", F.col("amount_usd") > F.lit(threshold))
    )


def as_merged(with_attributes: bool = True) -> list[Column]:
    """A landed record in the form of merged deliveries, as if it were its txn_id's only one.

    Each value starts with the line it comes from, so that the smallest or largest one is
    that of the first or last valid delivery, and no line number is moved twice.
    """
    def of_valid(*values: Column | str) -> Column:
        line = F.col("line_no")
        return F.when(F.col("valid") & line.isNotNull(), F.struct(line.alias("line"), *values))

    first_cols = [F.col("parsed_date").alias("txn_date"), F.col("amount_value")]
    first_cols += [F.col(src).alias(dst) for src, dst in FIRST_ROW_TEXT]
    return [F.col("line_no").alias("first_line"), of_valid("amount_usd", "is_large_txn").alias("_last"),
            of_valid(*(first_cols if with_attributes else [])).alias("_first")]


def merge_deliveries() -> list[Column]:
    """Aggregates that merge what ``as_merged`` gave, or what they gave themselves for some of it."""
    return [F.min("first_line").alias("first_line"), F.max("_last").alias("_last"), F.min("_first").alias("_first")]


def with_valid_delivery(merged: DataFrame) -> DataFrame:
    """Merged ids that have a valid delivery, with its lines and their duplicate flag."""
    return (merged.filter(F.col("_first").isNotNull())
            .withColumns({"first_valid_line": F.col("_first.line"), "last_valid_line": F.col("_last.line")})
            .withColumn("is_duplicate", F.col("last_valid_line") > F.col("first_line")))


class LoadAudit:
    """Loaded, repeated and rejected records of a load, counted by the job that stores it.

    The numbers are there once the load has been written.  The records are counted as
    they are read and their ids as they are merged, so nothing is read twice.
    """

    def __init__(self):
        self._lines, self._ids = Observation(), Observation()

    def of_lines(self, enriched: DataFrame) -> DataFrame:
        return enriched.observe(self._lines, F.count_if("valid").alias("loaded"), F.count_if(~F.col("valid")).alias("errors"))

    def of_ids(self, merged: DataFrame) -> DataFrame:
        return merged.observe(self._ids, F.count(F.lit(1)).alias("ids"))

    def numbers(self) -> dict[str, int]:
        lines = self._lines.get
        return {"loaded": lines["loaded"], "duplicates": lines["loaded"] + lines["errors"] - self._ids.get["ids"],
                "errors": lines["errors"]}


def _merge(enriched: DataFrame, with_attributes: bool, audit: LoadAudit | None = None) -> DataFrame:
    rows = audit.of_lines(enriched) if audit else enriched
    merged = rows.select("txn_id", *as_merged(with_attributes)).groupBy("txn_id").agg(*merge_deliveries())
    return with_valid_delivery(audit.of_ids(merged) if audit else merged)


def merge_transactions(enriched: DataFrame) -> DataFrame:
    """One row per txn_id with a valid delivery: its lines and merged measures."""
    return _merge(enriched, with_attributes=False).select(
        "txn_id", "first_line", "first_valid_line", "last_valid_line",
        F.col("_last.amount_usd").alias("amount_usd"),
        F.col("_last.is_large_txn").alias("is_large_txn"),
        "is_duplicate",
    )


def load_rules() -> Column:
    """True for a storable fact row; raises for a blank id, an over-long text or a too large amount.

    Used as a row filter rather than inside the projected columns, so the
    rules hold whichever columns a later query reads: column pruning can drop
    an unused column, never a filter.
    """
    rule = F.when(F.col("txn_id") == "", F.raise_error(F.concat(
        F.lit("fact: blank txn_id at line "), F.col("first_valid_line").cast("string"))))
    for name, limit in FACT_LIMITS.items():
        msg = F.concat(F.lit(f"fact: {name} longer than {limit} for txn_id "), F.col("txn_id"))
        rule = rule.when(F.length(name) > F.lit(limit), F.raise_error(msg))
    # Reading an amount here makes one beyond its type fail, also when no later step reads it.
    for name in ("amount_original", "amount_usd"):
        rule = rule.when(F.abs(name) >= F.lit(10**13), F.raise_error(F.lit(f"fact: {name} too large")))
    return rule.otherwise(F.lit(True))


def transform_transactions(enriched: DataFrame, run_ts: dt.datetime, audit: LoadAudit | None = None) -> DataFrame:
    """The transaction fact: one row per txn_id that has a valid delivery.

    A blank txn_id, a text over its stored limit or an amount beyond
    decimal(15,2) fails the query, so a load that writes this result stores
    all rows or none.
    """
    return fact_rows(_merge(enriched, with_attributes=True, audit=audit), run_ts)


def fact_rows(merged: DataFrame, run_ts: dt.datetime | Column, keep: Sequence[str] = ()) -> DataFrame:
    """Fact columns, and those to keep, from merged deliveries; fails on a blank id or an over-long text.

    The time of the run may be one of the columns to keep.
    """
    created_at = run_ts if isinstance(run_ts, Column) else timestamp_literal(run_ts)
    flat = merged.select(
        "txn_id", "first_valid_line",
        *[F.col(f"_first.{dst}").alias(dst) for _, dst in FIRST_ROW_TEXT],
        F.col("_first.txn_date").alias("txn_date"),
        to_cents(F.col("_first.amount_value")).alias("amount_original"),
        F.col("_last.amount_usd").alias("amount_usd"),
        F.col("_last.is_large_txn").alias("is_large_txn"),
        "is_duplicate", *keep,
    ).withColumn("txn_weekday", weekday_name("txn_date"))
    return flat.filter(load_rules()).select(
        "txn_id", "account_id", "customer_id",
        "txn_date", *date_parts("txn_date"),
        "amount_original", "currency", "amount_usd",
        "txn_type", "merchant_name", "category_code", "status", "channel",
        "is_large_txn", "is_duplicate",
        created_at.alias("created_at"), *keep,
    )


def transform_audit(feed: DataFrame) -> DataFrame:
    """(loaded, duplicates, errors) over the landed records, in one aggregate.

    A record repeats an earlier line exactly when it is not the first of its
    txn_id, so the repeats are the rows minus the distinct ids.
    """
    return feed.agg(
        F.count_if(rejection_reason().isNull()).alias("loaded"),
        (F.count(F.lit(1)) - F.count_distinct("txn_id")).alias("duplicates"),
        F.count_if(rejection_reason().isNotNull()).alias("errors"),
    )


def repeated_txn_conflicts(feed: DataFrame) -> DataFrame:
    """Per txn_id on two or more lines: deliveries, valid ones, and disagreeing columns."""
    compared = [c for c in ["account_id", "customer_id", "txn_date", "amount", "currency",
                            "txn_type", "merchant_name", "merchant_category", "status", "channel"]]
    valid = rejection_reason().isNull()
    aggs = [
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(valid).alias("valid_deliveries"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    ]
    # A column disagrees when its smallest and largest text differ.
    aggs += [(F.min(c) != F.max(c)).alias(f"_d_{c}") for c in compared]
    grouped = feed.groupBy("txn_id").agg(*aggs).filter(F.col("deliveries") >= 2)
    differing = F.filter(
        F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    return grouped.select("txn_id", "deliveries", "valid_deliveries",
                          differing.alias("differing_columns"), "first_line", "last_line")


# Reference SQL (DuckDB) for the checks in tests/.
from ledgerflow.operators.fact_sql import FACT_CTES_SQL

TRANSFORM_TRANSACTIONS_SQL = f"WITH {FACT_CTES_SQL} SELECT * FROM fact"

MERGE_TRANSACTIONS_SQL = f"WITH {FACT_CTES_SQL} SELECT * FROM merged"

TRANSFORM_AUDIT_SQL = f"""WITH {FACT_CTES_SQL}
SELECT count(*) FILTER (WHERE valid) AS loaded,
  count(*) - count(DISTINCT txn_id) AS duplicates,
  count(*) FILTER (WHERE NOT valid) AS errors
FROM enriched
"""

REPEATED_TXN_CONFLICTS_SQL = f"""WITH {FACT_CTES_SQL}
SELECT txn_id, count(*) AS deliveries, count(*) FILTER (WHERE valid) AS valid_deliveries,
  list_filter([
    CASE WHEN count(DISTINCT account_id) > 1 THEN 'account_id' END,
    CASE WHEN count(DISTINCT customer_id) > 1 THEN 'customer_id' END,
    CASE WHEN count(DISTINCT txn_date) > 1 THEN 'txn_date' END,
    CASE WHEN count(DISTINCT amount) > 1 THEN 'amount' END,
    CASE WHEN count(DISTINCT currency) > 1 THEN 'currency' END,
    CASE WHEN count(DISTINCT txn_type) > 1 THEN 'txn_type' END,
    CASE WHEN count(DISTINCT merchant_name) > 1 THEN 'merchant_name' END,
    CASE WHEN count(DISTINCT merchant_category) > 1 THEN 'merchant_category' END,
    CASE WHEN count(DISTINCT status) > 1 THEN 'status' END,
    CASE WHEN count(DISTINCT channel) > 1 THEN 'channel' END], lambda x: x IS NOT NULL)
    AS differing_columns,
  min(line_no) AS first_line, max(line_no) AS last_line
FROM enriched GROUP BY txn_id HAVING count(*) >= 2
"""
