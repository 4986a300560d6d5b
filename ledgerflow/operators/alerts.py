"""Threshold alerts over the fact and their evidence rows.

All metrics come from one aggregate over the fact; comparisons are strict.
Alerts only report: they never fail the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import percentage
from ledgerflow.operators.fact_sql import MODEL_CTES_SQL

DEFAULT_THRESHOLDS = {"large_transactions": 50, "failure_rate": 25, "duplicates": 0}


def _metrics(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_large_txn")).alias("total_large"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "pending").alias("pending"),
        F.count_if(F.col("is_duplicate")).alias("dupe_count"),
    )


def check_large_transactions(fact: DataFrame, max_count: int = 50) -> DataFrame:
    """(total_large, alert): large rows of any status, alert strictly above max_count."""
    return fact.agg(F.count_if(F.col("is_large_txn")).alias("total_large")).select(
        "total_large", (F.col("total_large") > F.lit(max_count)).alias("alert"))


def check_failure_rate(fact: DataFrame, max_pct: float = 25) -> DataFrame:
    """Failed and pending percentages of all rows; alert when the rounded failure rate exceeds max_pct."""
    m = _metrics(fact)
    rate = percentage(F.col("failed"), F.col("total"))
    return m.select(
        "total", "failed", "pending",
        rate.alias("failure_rate"),
        percentage(F.col("pending"), F.col("total")).alias("pending_rate"),
        F.coalesce(rate > F.lit(max_pct), F.lit(False)).alias("alert"),
    )


def check_duplicates(fact: DataFrame, max_count: int = 0) -> DataFrame:
    """(dupe_count, alert): duplicate-flagged rows, alert strictly above max_count."""
    return fact.agg(F.count_if(F.col("is_duplicate")).alias("dupe_count")).select(
        "dupe_count", (F.col("dupe_count") > F.lit(max_count)).alias("alert"))


def alert_summary(fact: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """The three rules in order: metric, threshold, whether each fired, and overall health."""
    t = {**DEFAULT_THRESHOLDS, **(thresholds or {})}
    m = _metrics(fact).select(
        F.col("total_large").cast("decimal(20,2)").alias("large"),
        percentage(F.col("failed"), F.col("total")).cast("decimal(20,2)").alias("failure"),
        F.col("dupe_count").cast("decimal(20,2)").alias("dupes"),
    )

    def rule(pos: int, name: str, value: str, label: str, unit: str) -> F.Column:
        threshold = F.lit(t[name]).cast("decimal(20,2)")
        alert = F.coalesce(F.col(value) > threshold, F.lit(False))
        suffix = unit.replace("%", "%%")
        message = F.format_string(
            f"{label}: %s{suffix} (threshold %s{suffix}) - %s",
            F.coalesce(F.col(value).cast("string"), F.lit("n/a")),
            threshold.cast("string"),
            F.when(alert, F.lit("ALERT")).otherwise(F.lit("ok")),
        )
        return F.struct(F.lit(pos).alias("position"), F.lit(name).alias("rule"),
                        F.col(value).alias("value"), threshold.alias("threshold"),
                        alert.alias("alert"), message.alias("message"))

    rows = m.select(F.inline(F.array(
        rule(1, "large_transactions", "large", "Large transactions", ""),
        rule(2, "failure_rate", "failure", "Failure rate", "%"),
        rule(3, "duplicates", "dupes", "Duplicate transactions", ""),
    )))
    healthy = ~F.max(F.col("alert")).over(Window.partitionBy(F.lit(1)))
    # Three rows only, so a window over all of them is bounded.
    return rows.select(
        F.col("position").cast("int"), "rule", "value", "threshold", "alert",
        healthy.alias("healthy"), "message",
    )


def top_large_transactions(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k largest successful large rows, ties by txn_id; rank 1..k."""
    order = [F.col("amount_usd").desc(), F.col("txn_id").asc()]
    top = (fact.filter(F.col("is_large_txn") & (F.col("status") == "success"))
           .select("txn_id", "customer_id", "amount_usd", "category_code", "txn_date")
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "txn_id", "customer_id", "amount_usd", "category_code", "txn_date")


def duplicate_samples(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k duplicate-flagged rows with the smallest txn_id."""
    return (fact.filter(F.col("is_duplicate"))
            .select("txn_id", "customer_id", "amount_usd", "txn_date")
            .orderBy("txn_id").limit(k))


# Reference SQL (DuckDB) for the checks in tests/, over the landed views.
CHECK_LARGE_TRANSACTIONS_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT count(*) FILTER (WHERE is_large_txn) AS total_large,
  count(*) FILTER (WHERE is_large_txn) > 50 AS alert FROM fact
"""

_FAILURE_RATE_SQL = """CAST(printf('%.2f', 100.0 * count(*) FILTER (WHERE status = 'failed')
  / nullif(count(*), 0)) AS DECIMAL(5,2))"""
_PENDING_RATE_SQL = """CAST(printf('%.2f', 100.0 * count(*) FILTER (WHERE status = 'pending')
  / nullif(count(*), 0)) AS DECIMAL(5,2))"""

CHECK_FAILURE_RATE_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT count(*) AS total, count(*) FILTER (WHERE status = 'failed') AS failed,
  count(*) FILTER (WHERE status = 'pending') AS pending,
  {_FAILURE_RATE_SQL} AS failure_rate, {_PENDING_RATE_SQL} AS pending_rate,
  coalesce({_FAILURE_RATE_SQL} > 25, false) AS alert
FROM fact
"""

CHECK_DUPLICATES_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT count(*) FILTER (WHERE is_duplicate) AS dupe_count,
  count(*) FILTER (WHERE is_duplicate) > 0 AS alert FROM fact
"""

TOP_LARGE_TRANSACTIONS_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT CAST(row_number() OVER (ORDER BY amount_usd DESC, txn_id) AS INTEGER) AS rank,
  txn_id, customer_id, amount_usd, category_code, txn_date
FROM fact WHERE is_large_txn AND status = 'success'
ORDER BY amount_usd DESC, txn_id LIMIT 10
"""

DUPLICATE_SAMPLES_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT txn_id, customer_id, amount_usd, txn_date FROM fact WHERE is_duplicate
ORDER BY txn_id LIMIT 5
"""
