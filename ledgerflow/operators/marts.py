"""Daily and monthly KPI marts and the reports built on them.

The marts aggregate the successful fact rows.  Category names are attached
after aggregating, since the category code is unique in the dimension, so the
join touches one row per (date, category) instead of one per transaction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import types as _T
from pyspark.sql import functions as F

from ledgerflow.functions import exact_mean, timestamp_literal
from ledgerflow.operators.fact_sql import MODEL_CTES_SQL, half_away_mean_sql
from ledgerflow.operators.ids import assign_dense_ids
from ledgerflow.sources.store import ensure_checkpoint_dir
from ledgerflow.schemas import MONEY, MONEY_SUM, MONTHLY_MART_SCHEMA
from ledgerflow.sources.csv import read_csv_report, write_csv_report


def successful(fact: DataFrame) -> DataFrame:
    """Fact rows whose status is exactly 'success' (case and spaces matter)."""
    return fact.filter(F.col("status") == F.lit("success"))


def filter_transactions(fact: DataFrame, status: str | None = None,
                        is_large: bool | None = None,
                        is_duplicate: bool | None = None) -> DataFrame:
    """Fact rows equal to every parameter that is set, conditions joined by AND."""
    cond = F.lit(True)
    if status is not None:
        cond = cond & (F.col("status") == F.lit(status))
    if is_large is not None:
        cond = cond & (F.col("is_large_txn") == F.lit(is_large))
    if is_duplicate is not None:
        cond = cond & (F.col("is_duplicate") == F.lit(is_duplicate))
    return fact.filter(cond)


def category_names(categories: DataFrame) -> DataFrame:
    """(category_code, category_name, category_group), one row per code.

    Codes are unique in a well-kept dimension; should one repeat, the row with
    the smallest category_id is used so that joins never multiply rows.
    """
    return categories.groupBy("category_code").agg(
        F.min_by(F.struct("category_name", "category_group"), "category_id").alias("_c")
    ).select("category_code", F.col("_c.category_name").alias("category_name"),
             F.col("_c.category_group").alias("category_group"))


def with_category(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Fact rows with the category name of their exact code; unknown codes keep a null name."""
    names = category_names(categories).select("category_code", "category_name")
    return fact.join(names, "category_code", "left")


def daily_spend_rows(fact: DataFrame, categories: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The daily spend mart's rows without ids: successful rows per (date, category code)."""
    agg = (
        successful(fact)
        .groupBy(F.col("txn_date").alias("spend_date"), "category_code")
        .agg(
            F.count(F.lit(1)).alias("total_txns"),
            F.sum("amount_usd").alias("total_amount_usd"),
            F.max("amount_usd").alias("max_txn_amount"),
        )
    )
    names = category_names(categories).select("category_code", "category_name")
    return agg.join(names, "category_code", "left").select(
        "spend_date", "category_code", "category_name", "total_txns",
        F.col("total_amount_usd").cast(MONEY_SUM).alias("total_amount_usd"),
        exact_mean(F.col("total_amount_usd"), F.col("total_txns")).alias("avg_txn_amount"),
        F.col("max_txn_amount").cast(MONEY).alias("max_txn_amount"),
        timestamp_literal(run_ts).alias("updated_at"),
    )


def daily_spend_by_category(fact: DataFrame, categories: DataFrame,
                            run_ts: dt.datetime) -> DataFrame:
    """The daily spend mart: successful rows per (date, category code), ids 1..n by date."""
    # Numbering reads the rows twice; stored once, they don't build the fact twice.
    ensure_checkpoint_dir(fact.sparkSession)
    mart = daily_spend_rows(fact, categories, run_ts).checkpoint()
    with_ids = assign_dense_ids(mart, F.unix_date("spend_date"), ["category_code"])
    return with_ids.select("id", *mart.columns)


def monthly_txn_volume(fact: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The monthly volume mart: successful rows per (year, month)."""
    day = F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("txn_date"))
    agg = successful(fact).groupBy("txn_year", "txn_month").agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.sum("amount_usd").cast(MONEY_SUM).alias("total_amount_usd"),
        # Active days as a mask of the month's days, so only customers need a distinct count.
        F.bit_count(F.bit_or(day)).alias("_days"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_if(F.col("txn_type") == "credit").alias("credit_txns"),
        F.count_if(F.col("txn_type") == "debit").alias("debit_txns"),
    )
    # One row per calendar month, so numbering them in one window is bounded.
    ranked = agg.withColumn("id", F.row_number().over(Window.orderBy("txn_year", "txn_month")))
    return ranked.select(
        F.col("id").cast("bigint").alias("id"), "txn_year", "txn_month", "total_txns",
        "total_amount_usd",
        F.expr("total_txns div _days").cast("decimal(10,2)").alias("avg_daily_txns"),
        "total_customers", "credit_txns", "debit_txns",
        timestamp_literal(run_ts).alias("updated_at"),
    )


MONTHLY_REPORT_COLUMNS = [
    "txn_year", "txn_month", "total_txns", "total_amount_usd", "avg_daily_txns",
    "total_customers", "credit_txns", "debit_txns",
]

REPORT_SCHEMA_MONTHLY = _T.StructType(
    [f for f in MONTHLY_MART_SCHEMA.fields if f.name in MONTHLY_REPORT_COLUMNS]
)


def monthly_volume_rows(monthly_mart: DataFrame) -> DataFrame:
    """The monthly mart's eight business columns in calendar order."""
    return monthly_mart.select(*MONTHLY_REPORT_COLUMNS).orderBy("txn_year", "txn_month")


def export_monthly_volume_report(spark: SparkSession, monthly_mart: DataFrame,
                                 path: str) -> DataFrame:
    """Write the monthly report CSV at ``path`` and return the rows read back."""
    write_csv_report(monthly_mart.select(*MONTHLY_REPORT_COLUMNS), path,
                     ["txn_year", "txn_month"])
    return read_csv_report(spark, path, REPORT_SCHEMA_MONTHLY).orderBy("txn_year", "txn_month")


def top_categories_rows(daily_mart: DataFrame) -> DataFrame:
    """Per (code, name) pair: summed count and spend, and the mean of daily means."""
    return (
        daily_mart.groupBy("category_code", "category_name")
        .agg(
            F.sum("total_txns").alias("total_txns"),
            F.sum("total_amount_usd").cast(MONEY_SUM).alias("total_spend_usd"),
            F.round(F.sum("avg_txn_amount") / F.count("avg_txn_amount"), 2)
            .cast(MONEY).alias("avg_txn"),
        )
    )


def _top_categories_order() -> list:
    return [F.col("total_spend_usd").desc(), F.col("category_code").asc()]



REPORT_SCHEMA_TOP_CATEGORIES = _T.StructType([
    _T.StructField("category_code", _T.StringType()),
    _T.StructField("category_name", _T.StringType()),
    _T.StructField("total_txns", _T.LongType()),
    _T.StructField("total_spend_usd", MONEY_SUM),
    _T.StructField("avg_txn", MONEY),
])


def export_top_categories_report(spark: SparkSession, daily_mart: DataFrame,
                                  path: str) -> DataFrame:
    """Write the category report CSV at ``path`` and return the rows read back."""
    rows = top_categories_rows(daily_mart)
    write_csv_report(rows, path, _top_categories_order())
    back = read_csv_report(spark, path, REPORT_SCHEMA_TOP_CATEGORIES)
    return back.orderBy(*_top_categories_order())


def top_categories(daily_mart: DataFrame, k: int = 3) -> DataFrame:
    """The k codes with the largest summed spend, ties by code; rank 1..k."""
    order = [F.col("total").desc(), F.col("category_code").asc()]
    top = (daily_mart.groupBy("category_code")
           .agg(F.sum("total_amount_usd").cast(MONEY_SUM).alias("total"))
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "category_code", "total")


# Reference SQL (DuckDB) for the checks in tests/, over the landed views.

DAILY_SPEND_BY_CATEGORY_SQL = f"WITH {MODEL_CTES_SQL} SELECT * FROM daily"

MONTHLY_TXN_VOLUME_SQL = f"WITH {MODEL_CTES_SQL} SELECT * FROM monthly"

MONTHLY_VOLUME_REPORT_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT txn_year, txn_month, total_txns, total_amount_usd, avg_daily_txns, total_customers,
  credit_txns, debit_txns FROM monthly
"""

TOP_CATEGORIES_REPORT_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT category_code, category_name, CAST(sum(total_txns) AS BIGINT) AS total_txns,
  CAST(sum(total_amount_usd) AS DECIMAL(25,2)) AS total_spend_usd,
  {half_away_mean_sql('sum(avg_txn_amount)', 'count(avg_txn_amount)')} AS avg_txn
FROM daily GROUP BY category_code, category_name
"""

TOP_CATEGORIES_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT CAST(row_number() OVER (ORDER BY total DESC, category_code) AS INTEGER) AS rank,
  category_code, total
FROM (SELECT category_code, CAST(sum(total_amount_usd) AS DECIMAL(25,2)) AS total
      FROM daily GROUP BY category_code)
ORDER BY total DESC, category_code LIMIT 3
"""

WITH_CATEGORY_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT f.txn_id, f.category_code, c.category_name
FROM fact f LEFT JOIN (SELECT category_code, arg_min(category_name, category_id) AS category_name
                       FROM categories GROUP BY category_code) c USING (category_code)
"""

FILTER_TRANSACTIONS_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT txn_id, status, is_large_txn, is_duplicate, amount_usd FROM fact
WHERE status = 'success' AND is_large_txn
"""
