"""Data-quality profiles, gates and reconciliation checks.

A gate returns its metrics as a DataFrame; ``enforce`` turns a failed gate
into an error after the metrics have been logged, which stops the run.
"""

from __future__ import annotations

import logging
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions import parse_date
from ledgerflow.operators.fact_sql import MODEL_CTES_SQL
from ledgerflow.operators.marts import category_names, successful, top_categories
from ledgerflow.schemas import KNOWN_CHANNELS, KNOWN_STATUSES, KNOWN_TXN_TYPES, MONEY_SUM
from ledgerflow.sources.feeds import table_row_counts

log = logging.getLogger(__name__)


class GateFailed(RuntimeError):
    """A data-quality gate did not pass; later stages must not run."""


def enforce(gate: DataFrame, what: str) -> DataFrame:
    """Collect a gate's (few) rows, log them, and raise when any row did not pass."""
    rows = gate.collect()
    for r in rows:
        log.info("%s: %s", what, r.asDict())
    failed = [r.asDict() for r in rows if not r["passed"]]
    if failed:
        raise GateFailed(f"{what} failed: {failed}")
    return gate.sparkSession.createDataFrame(rows, gate.schema)


def fact_profile(fact: DataFrame) -> DataFrame:
    """(total, large, duplicates) of the fact, every status counted."""
    return fact.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_large_txn")).alias("large"),
        F.count_if(F.col("is_duplicate")).alias("duplicates"),
    )


def currency_breakdown(fact: DataFrame) -> DataFrame:
    """Fact rows per exact currency text, largest first, ties by currency."""
    return (fact.groupBy("currency").agg(F.count(F.lit(1)).alias("txn_count"))
            .orderBy(F.col("txn_count").desc(), F.col("currency").asc()))


def status_breakdown(fact: DataFrame) -> DataFrame:
    """Fact rows per exact status text."""
    return fact.groupBy("status").agg(F.count(F.lit(1)).alias("txn_count"))


def row_count_gate(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, passed) with passed = row_count > 0."""
    return table_row_counts(tables).withColumn("passed", F.col("row_count") > 0)


def validate_row_counts(staging: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Gate after ingest: staging and the customer dimension must not be empty."""
    return row_count_gate({"staging.raw_transactions": staging,
                           "warehouse.dim_customer": dim_customer})


def validate_transform(fact: DataFrame) -> DataFrame:
    """Gate after the transform: (total, large, duplicates, passed = total > 0)."""
    return fact_profile(fact).withColumn("passed", F.col("total") > 0)


def validate_analytics(daily_mart: DataFrame, monthly_mart: DataFrame) -> DataFrame:
    """Gate after analytics: both marts must hold rows."""
    return row_count_gate({"mart.daily_spend_by_category": daily_mart,
                           "mart.monthly_txn_volume": monthly_mart})


def _middle(values: Column) -> Column:
    """The exact median of an array of amounts."""
    ordered, n = F.sort_array(values), F.size(values)
    def at(i: Column) -> Column:
        return F.element_at(ordered, i.cast("int")).cast("decimal(26,3)")
    both = at(F.floor((n + 1) / 2)) + at(F.floor(n / 2) + 1)
    return (both * F.lit(Decimal("0.5"))).cast("decimal(26,3)")


def spend_volume_gate(today: DataFrame, mart: DataFrame, days: int = 28, least: int = 7,
                      tolerance: int = 5) -> DataFrame:
    """Each of today's mart rows against the usual spend of its category in the weeks before.

    ``mart`` is the stored mart with today's rows merged in.  Usual is the median of its
    rows of the last ``days`` days, and a row passes within ``tolerance`` times their
    median deviation from it.  With fewer than ``least`` such rows nothing is judged.
    """
    # A category has a row a day, so its window is bounded by the calendar.
    before = Window.partitionBy("category_code").orderBy(F.unix_date("spend_date")).rangeBetween(-days, -1)
    based = mart.select("spend_date", "category_code", F.collect_list("total_amount_usd").over(before).alias("before"))
    enough = F.size("before") >= least
    judged = (today.select("spend_date", "category_code", "total_amount_usd")
              .join(based, ["spend_date", "category_code"], "left")
              .withColumn("usual_usd", F.when(enough, _middle(F.col("before"))))
              .withColumn("usual_deviation", F.when(enough, _middle(
                  F.transform("before", lambda x: F.abs(x - F.col("usual_usd")))))))
    off = F.abs(F.col("total_amount_usd") - F.col("usual_usd"))
    return judged.select("spend_date", "category_code", "total_amount_usd", "usual_usd", "usual_deviation",
                         (off <= F.lit(tolerance) * F.col("usual_deviation")).alias("passed"))


def report_top_categories(daily_mart: DataFrame) -> list:
    """The top three categories, logged beside the analytics gate."""
    rows = top_categories(daily_mart).collect()
    log.info("top categories: %s", [r.asDict() for r in rows])
    return rows


def reconcile_marts(fact: DataFrame, daily_mart: DataFrame, monthly_mart: DataFrame) -> DataFrame:
    """Both marts must add up to the successful fact rows: counts and USD totals."""
    expected = successful(fact).agg(
        F.count(F.lit(1)).cast(MONEY_SUM).alias("txns"),
        F.coalesce(F.sum("amount_usd"), F.lit(0)).cast(MONEY_SUM).alias("usd"))
    daily = daily_mart.agg(
        F.coalesce(F.sum("total_txns"), F.lit(0)).cast(MONEY_SUM).alias("txns"),
        F.coalesce(F.sum("total_amount_usd"), F.lit(0)).cast(MONEY_SUM).alias("usd"))
    monthly = monthly_mart.agg(
        F.coalesce(F.sum("total_txns"), F.lit(0)).cast(MONEY_SUM).alias("txns"),
        F.coalesce(F.sum("total_amount_usd"), F.lit(0)).cast(MONEY_SUM).alias("usd"))
    def pairs(df: DataFrame, prefix: str, value: str) -> DataFrame:
        return df.select(F.inline(F.array(
            F.struct(F.lit(f"{prefix}_txns").alias("check_name"), F.col("txns").alias(value)),
            F.struct(F.lit(f"{prefix}_usd").alias("check_name"), F.col("usd").alias(value)),
        )))

    want = pairs(expected, "daily", "expected").unionByName(pairs(expected, "monthly", "expected"))
    got = pairs(daily, "daily", "actual").unionByName(pairs(monthly, "monthly", "actual"))
    return want.join(got, "check_name").withColumn(
        "passed", F.col("expected") == F.col("actual"))


def unknown_codes_report(fact: DataFrame, rates: DataFrame, categories: DataFrame) -> DataFrame:
    """(column_name, value, row_count) for fact codes that no reference list knows."""
    spark = fact.sparkSession
    fixed = [("status", v) for v in KNOWN_STATUSES] + [("channel", v) for v in KNOWN_CHANNELS] \
        + [("txn_type", v) for v in KNOWN_TXN_TYPES]
    known = (spark.createDataFrame(fixed, "column_name string, value string")
             .unionByName(rates.select(F.lit("currency").alias("column_name"),
                                       F.col("currency").alias("value")))
             .unionByName(category_names(categories).select(
                 F.lit("category_code").alias("column_name"),
                 F.col("category_code").alias("value")))
             .distinct())
    cols = ["currency", "category_code", "status", "channel", "txn_type"]
    # Count first, so the (small) per-value counts are what meet the known lists.
    counts = (fact.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])))
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")))
    return counts.join(known, ["column_name", "value"], "left_anti")


def orphan_customer_transactions(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Fact customers missing from the dimension, with their activity.

    The fact is reduced to one row per customer before it meets the
    dimension, so a customer with a huge share of rows costs one row.
    """
    per_customer = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount_usd").cast(MONEY_SUM).alias("total_usd"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )
    return per_customer.join(dim_customer.select("customer_id"), "customer_id", "left_anti")


def late_arrival_report(raw_feed: DataFrame) -> DataFrame:
    """Per delivered file: records, dated records, records over a day late, worst lateness."""
    lateness = F.datediff(F.to_date("received_at"), parse_date(F.coalesce("txn_date", F.lit(""))))
    return raw_feed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(lateness).alias("dated_rows"),
        F.count_if(lateness > 1).alias("late_rows"),
        F.max(lateness).cast("int").alias("max_lateness_days"),
        F.min("received_at").cast("timestamp_ntz").alias("first_received"),
        F.max("received_at").cast("timestamp_ntz").alias("last_received"),
    )


def profile_table(name: str, rows: DataFrame) -> DataFrame:
    """Per column of a table: its rows, the missing values and about how many distinct ones."""
    def column(f: T.StructField) -> Column:
        c = F.col(f.name)
        missing = c.isNull() | (c == "") if isinstance(f.dataType, T.StringType) else c.isNull()
        # The sketch skips empty text and takes few types, but it takes a hash of any value.
        value = F.when(c.isNotNull(), F.xxhash64(c))
        return F.struct(F.lit(f.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
                        F.count_if(missing).alias("missing_count"),
                        F.hll_sketch_estimate(F.hll_sketch_agg(value, 14)).cast("double").alias("distinct_count"))

    profile = rows.agg(F.array(*[column(f) for f in rows.schema.fields]).alias("columns"))
    return profile.select(F.lit(name).alias("table_name"), F.explode("columns").alias("c")).select("table_name", "c.*")


# Reference SQL (DuckDB) for the checks in tests/, over the landed views.
FACT_PROFILE_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT count(*) AS total, count(*) FILTER (WHERE is_large_txn) AS large,
  count(*) FILTER (WHERE is_duplicate) AS duplicates FROM fact
"""

VALIDATE_TRANSFORM_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT count(*) AS total, count(*) FILTER (WHERE is_large_txn) AS large,
  count(*) FILTER (WHERE is_duplicate) AS duplicates, count(*) > 0 AS passed FROM fact
"""

CURRENCY_BREAKDOWN_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT currency, count(*) AS txn_count FROM fact GROUP BY currency
"""

STATUS_BREAKDOWN_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT status, count(*) AS txn_count FROM fact GROUP BY status
"""

VALIDATE_ROW_COUNTS_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT 'staging.raw_transactions' AS table_name, count(*) AS row_count,
  count(*) > 0 AS passed FROM landed
UNION ALL
SELECT 'warehouse.dim_customer', count(*), count(*) > 0 FROM customers
"""

VALIDATE_ANALYTICS_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT 'mart.daily_spend_by_category' AS table_name, count(*) AS row_count,
  count(*) > 0 AS passed FROM daily
UNION ALL
SELECT 'mart.monthly_txn_volume', count(*), count(*) > 0 FROM monthly
"""

SPEND_VOLUME_GATE_SQL = f"""WITH {MODEL_CTES_SQL},
mart AS (SELECT spend_date, category_code, total_amount_usd FROM daily
  UNION ALL SELECT spend_date, category_code, total_amount_usd FROM spend_history h
  WHERE NOT EXISTS (FROM daily d WHERE d.spend_date = h.spend_date AND d.category_code = h.category_code)),
based AS (SELECT d.spend_date, d.category_code, d.total_amount_usd,
    list(CAST(m.total_amount_usd AS DECIMAL(26,3)) ORDER BY m.total_amount_usd)
      FILTER (WHERE m.total_amount_usd IS NOT NULL) AS b
  FROM daily d LEFT JOIN mart m ON m.category_code = d.category_code
    AND d.spend_date - m.spend_date BETWEEN 1 AND 28 GROUP BY ALL),
usual AS (SELECT *, CASE WHEN len(b) >= 7 THEN CAST((b[(len(b) + 1) // 2] + b[len(b) // 2 + 1]) * 0.5
    AS DECIMAL(26,3)) END AS usual_usd FROM based),
spread AS (SELECT *, list_sort(list_transform(b, lambda x: abs(x - usual_usd))) AS s FROM usual),
judged AS (SELECT *, CASE WHEN len(b) >= 7 THEN CAST((s[(len(s) + 1) // 2] + s[len(s) // 2 + 1]) * 0.5
    AS DECIMAL(26,3)) END AS usual_deviation FROM spread)
SELECT spend_date, category_code, total_amount_usd, usual_usd, usual_deviation,
  abs(total_amount_usd - usual_usd) <= 5 * usual_deviation AS passed FROM judged
"""

RECONCILE_MARTS_SQL = f"""WITH {MODEL_CTES_SQL},
e AS (SELECT CAST(count(*) AS DECIMAL(25,2)) AS txns,
        CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(25,2)) AS usd
      FROM fact WHERE status = 'success'),
d AS (SELECT CAST(coalesce(sum(total_txns), 0) AS DECIMAL(25,2)) AS txns,
        CAST(coalesce(sum(total_amount_usd), 0) AS DECIMAL(25,2)) AS usd FROM daily),
m AS (SELECT CAST(coalesce(sum(total_txns), 0) AS DECIMAL(25,2)) AS txns,
        CAST(coalesce(sum(total_amount_usd), 0) AS DECIMAL(25,2)) AS usd FROM monthly)
SELECT 'daily_txns' AS check_name, e.txns AS expected, d.txns AS actual, e.txns = d.txns AS passed
FROM e, d
UNION ALL SELECT 'daily_usd', e.usd, d.usd, e.usd = d.usd FROM e, d
UNION ALL SELECT 'monthly_txns', e.txns, m.txns, e.txns = m.txns FROM e, m
UNION ALL SELECT 'monthly_usd', e.usd, m.usd, e.usd = m.usd FROM e, m
"""

UNKNOWN_CODES_REPORT_SQL = f"""WITH {MODEL_CTES_SQL},
cells AS (
  SELECT 'currency' AS column_name, currency AS value FROM fact
  WHERE currency NOT IN (SELECT currency FROM rates)
  UNION ALL SELECT 'category_code', category_code FROM fact
  WHERE category_code NOT IN (SELECT category_code FROM categories WHERE category_code IS NOT NULL)
  UNION ALL SELECT 'status', status FROM fact WHERE status NOT IN ('success', 'failed', 'pending')
  UNION ALL SELECT 'channel', channel FROM fact
  WHERE channel NOT IN ('mobile', 'web', 'atm', 'branch', 'pos')
  UNION ALL SELECT 'txn_type', txn_type FROM fact WHERE txn_type NOT IN ('debit', 'credit'))
SELECT column_name, value, count(*) AS row_count FROM cells GROUP BY column_name, value
"""

ORPHAN_CUSTOMER_TRANSACTIONS_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT customer_id, count(*) AS txn_count, CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_usd,
  min(txn_date) AS first_date, max(txn_date) AS last_date
FROM fact WHERE customer_id NOT IN (SELECT customer_id FROM customers)
GROUP BY customer_id
"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {MODEL_CTES_SQL},
r AS (SELECT t.file_name, t.received_at,
        CAST(t.received_at AS DATE) - p.parsed_date AS lateness
      FROM txn_feed t JOIN parsed p ON t.line_no = p.line_no)
SELECT file_name, count(*) AS rows, count(lateness) AS dated_rows,
  count(*) FILTER (WHERE lateness > 1) AS late_rows,
  CAST(max(lateness) AS INTEGER) AS max_lateness_days,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM r GROUP BY file_name
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'txn_feed' AS table_name, count(*) AS row_count FROM txn_feed
UNION ALL SELECT 'customer_feed', count(*) FROM customer_feed
UNION ALL SELECT 'customer_dim', count(*) FROM customer_dim
UNION ALL SELECT 'fx_feed', count(*) FROM fx_feed
UNION ALL SELECT 'category_dim', count(*) FROM category_dim
UNION ALL SELECT 'spend_history', count(*) FROM spend_history
"""

LOAD_FX_RATES_SQL = f"WITH {MODEL_CTES_SQL} SELECT currency, rate_to_usd FROM rates"

FX_RATE_CONFLICTS_SQL = """
SELECT currency, count(*) AS n_lines,
  list(CAST(rate_to_usd AS DOUBLE) ORDER BY line_no) AS rates,
  arg_max(CAST(rate_to_usd AS DOUBLE), line_no) AS kept_rate
FROM fx_feed GROUP BY currency HAVING count(*) > 1
"""

VALIDATE_FILES_SQL = """
SELECT 'txn_feed' AS dataset, count(*) > 0 AS present FROM txn_feed
UNION ALL SELECT 'customer_feed', count(*) > 0 FROM customer_feed
UNION ALL SELECT 'fx_feed', count(*) > 0 FROM fx_feed
"""
