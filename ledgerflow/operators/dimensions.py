"""Keyed merges into stored dimensions and marts.

Parquet has no MERGE, so a merge is written as a full outer join of the stored
rows with the (already de-duplicated) batch on the key, choosing each output
row's side by presence.  The result is a complete new version of the table,
which the store then swaps in one step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import timestamp_literal
from ledgerflow.operators.ids import assign_dense_ids
from ledgerflow.operators.fact_sql import MODEL_CTES_SQL
from ledgerflow.schemas import CATEGORY_SEED, CUSTOMER_FIELDS, CUSTOMER_LIMITS, MONEY, MONEY_SUM


def _max_id(df: DataFrame, col: str) -> Column:
    """The largest stored id (0 for an empty table), as a scalar subquery."""
    return df.agg(F.coalesce(F.max(col), F.lit(0))).scalar()


def _ts(run_ts: dt.datetime) -> Column:
    return timestamp_literal(run_ts)


def latest_customer_records(batch: DataFrame) -> DataFrame:
    """Per customer_id, the batch record with the highest line_no and the record count."""
    return batch.groupBy("customer_id").agg(
        F.max_by(F.struct(*CUSTOMER_FIELDS), "line_no").alias("_rec"),
        F.count(F.lit(1)).alias("batch_records"),
    ).select("customer_id", *[F.col(f"_rec.{c}").alias(c) for c in CUSTOMER_FIELDS],
             "batch_records")


def _check_customer_lengths(df: DataFrame) -> DataFrame:
    cols = []
    for c in df.columns:
        if c in CUSTOMER_LIMITS:
            n = CUSTOMER_LIMITS[c]
            msg = F.concat(F.lit(f"dim_customer: {c} longer than {n} for customer_id "),
                           F.col("customer_id"))
            cols.append(F.when(F.length(c) > F.lit(n), F.raise_error(msg))
                        .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def load_customers(stored: DataFrame, batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Type-1 upsert of the customer batch into the stored dimension.

    The latest batch record per id overwrites all six attributes (blanks
    included) and sets updated_at to run_ts; created_at is kept, or run_ts for
    new ids; ids absent from the batch keep their stored row.  A text over its
    limit in any record, also one that a later record replaces, fails the query, so the load stores everything or nothing.
    """
    latest = latest_customer_records(_check_customer_lengths(batch)).drop("batch_records")
    s = stored.select("customer_id", *CUSTOMER_FIELDS, "created_at", "updated_at").alias("s")
    b = latest.withColumn("_in_batch", F.lit(True)).alias("b")
    joined = s.join(b, F.col("s.customer_id") == F.col("b.customer_id"), "full_outer")
    in_batch = F.col("b._in_batch").isNotNull()
    return joined.select(
        F.when(in_batch, F.col("b.customer_id")).otherwise(F.col("s.customer_id")).alias("customer_id"),
        *[F.when(in_batch, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
          for c in CUSTOMER_FIELDS],
        F.when(in_batch, F.coalesce(F.col("s.created_at"), _ts(run_ts)))
        .otherwise(F.col("s.created_at")).alias("created_at"),
        F.when(in_batch, _ts(run_ts)).otherwise(F.col("s.updated_at")).alias("updated_at"),
    )


def customer_change_log(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Each batch customer as 'new', 'changed' or 'unchanged', with the differing columns."""
    latest = latest_customer_records(batch).alias("b")
    s = stored.select("customer_id", *CUSTOMER_FIELDS,
                      F.lit(True).alias("_stored")).alias("s")
    joined = latest.join(s, F.col("b.customer_id") == F.col("s.customer_id"), "left")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"b.{c}").eqNullSafe(F.col(f"s.{c}")), F.lit(c))
                  for c in CUSTOMER_FIELDS]),
        lambda x: x.isNotNull(),
    )
    is_new = F.col("s._stored").isNull()
    return joined.select(
        F.col("b.customer_id").alias("customer_id"),
        F.when(is_new, F.lit("new"))
        .when(F.size(diffs) > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged")).alias("change_type"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(diffs).alias("changed_columns"),
        F.col("b.batch_records").alias("batch_records"),
    )


def seed_categories(spark: SparkSession, stored: DataFrame) -> DataFrame:
    """Add the standard categories whose codes are not stored; stored rows stay as they are.

    New codes get ids above every stored id, in the seed's order.
    """
    # As VALUES the seed has a known size, so joins on it need no shuffle.
    rows = ", ".join(str((i, *texts)) for i, texts in enumerate(CATEGORY_SEED))
    seed = spark.sql(f"SELECT * FROM VALUES {rows} "
                     "AS t(_pos, category_code, category_name, category_group)")
    base = stored.select("category_id", "category_code", "category_name", "category_group")
    missing = seed.join(base.select("category_code"), "category_code", "left_anti")
    top = _max_id(base, "category_id")
    # At most the seed's 13 rows, so one window over them is bounded.
    rank = F.row_number().over(Window.orderBy("_pos"))
    added = missing.select(
        (top + rank).cast("bigint").alias("category_id"),
        "category_code", "category_name", "category_group",
    )
    return base.unionByName(added)


MART_KEY = ["spend_date", "category_code"]
MART_MEASURES = ["total_txns", "total_amount_usd", "avg_txn_amount", "max_txn_amount"]


def upsert_mart(stored: DataFrame, batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Merge batch rows of the daily mart into the stored mart on (spend_date, category_code).

    Matched keys take the batch measures and run_ts but keep their stored id
    and name; new keys get ids above every stored id; nothing is deleted.
    """
    s = stored.select("id", *MART_KEY, "category_name", *MART_MEASURES, "updated_at",
                      F.lit(True).alias("_s")).alias("s")
    b = batch.select(*MART_KEY, "category_name", *MART_MEASURES,
                     F.lit(True).alias("_b")).alias("b")
    cond = (F.col("s.spend_date").eqNullSafe(F.col("b.spend_date"))
            & F.col("s.category_code").eqNullSafe(F.col("b.category_code")))
    joined = s.join(b, cond, "full_outer")
    in_s, in_b = F.col("s._s").isNotNull(), F.col("b._b").isNotNull()
    merged = joined.select(
        F.col("s.id").alias("id"),
        *[F.when(in_s, F.col(f"s.{k}")).otherwise(F.col(f"b.{k}")).alias(k) for k in MART_KEY],
        F.when(in_s, F.col("s.category_name")).otherwise(F.col("b.category_name"))
        .alias("category_name"),
        *[F.when(in_b, F.col(f"b.{m}")).otherwise(F.col(f"s.{m}")).alias(m) for m in MART_MEASURES],
        F.when(in_b, _ts(run_ts)).otherwise(F.col("s.updated_at")).alias("updated_at"),
    )
    kept = merged.filter(F.col("id").isNotNull())
    top = _max_id(stored, "id")
    fresh = assign_dense_ids(merged.filter(F.col("id").isNull()).drop("id"),
                             F.coalesce(F.unix_date("spend_date"), F.lit(-(1 << 30))),
                             [F.col("category_code").asc_nulls_first()], "_rank")
    fresh = fresh.withColumn("id", (top + F.col("_rank")).cast("bigint")).drop("_rank")
    cols = ["id", *MART_KEY, "category_name", *MART_MEASURES, "updated_at"]
    out = kept.select(*cols).unionByName(fresh.select(*cols))
    return out.select(
        F.col("id").cast("bigint"), "spend_date", "category_code", "category_name",
        F.col("total_txns").cast("bigint"), F.col("total_amount_usd").cast(MONEY_SUM),
        F.col("avg_txn_amount").cast(MONEY), F.col("max_txn_amount").cast(MONEY),
        F.col("updated_at").cast("timestamp_ntz"),
    )


# Reference SQL (DuckDB) for the checks in tests/, over the landed views.
SEED_CATEGORIES_SQL = f"WITH {MODEL_CTES_SQL} SELECT * FROM categories"

LOAD_CUSTOMERS_SQL = f"WITH {MODEL_CTES_SQL} SELECT * FROM customers"

CUSTOMER_CHANGE_LOG_SQL = f"""WITH {MODEL_CTES_SQL},
cmp AS (
  SELECT l.customer_id, l.batch_records, s.customer_id IS NULL AS is_new,
    list_filter([
      CASE WHEN l.full_name IS DISTINCT FROM s.full_name THEN 'full_name' END,
      CASE WHEN l.email IS DISTINCT FROM s.email THEN 'email' END,
      CASE WHEN l.phone IS DISTINCT FROM s.phone THEN 'phone' END,
      CASE WHEN l.city IS DISTINCT FROM s.city THEN 'city' END,
      CASE WHEN l.country IS DISTINCT FROM s.country THEN 'country' END,
      CASE WHEN l.account_type IS DISTINCT FROM s.account_type THEN 'account_type' END],
      lambda x: x IS NOT NULL) AS diffs
  FROM latest l LEFT JOIN customer_dim s ON l.customer_id = s.customer_id)
SELECT customer_id,
  CASE WHEN is_new THEN 'new' WHEN len(diffs) > 0 THEN 'changed' ELSE 'unchanged' END
    AS change_type,
  CASE WHEN is_new THEN CAST([] AS VARCHAR[]) ELSE diffs END AS changed_columns,
  batch_records
FROM cmp
"""

UPSERT_MART_SQL = f"""WITH {MODEL_CTES_SQL},
j AS (
  SELECT s.id AS sid, s.category_name AS sname, s.updated_at AS supd, d.*,
    s.spend_date AS s_date, s.category_code AS s_code,
    s.total_txns AS s_txns, s.total_amount_usd AS s_usd, s.avg_txn_amount AS s_avg,
    s.max_txn_amount AS s_max, d.spend_date IS NOT NULL AS in_batch
  FROM spend_history s FULL OUTER JOIN daily d
    ON s.spend_date IS NOT DISTINCT FROM d.spend_date
    AND s.category_code IS NOT DISTINCT FROM d.category_code)
SELECT coalesce(sid, (SELECT coalesce(max(id), 0) FROM spend_history)
         + row_number() OVER (PARTITION BY sid IS NULL ORDER BY spend_date, category_code NULLS FIRST))
         AS id,
  coalesce(s_date, spend_date) AS spend_date, coalesce(s_code, category_code) AS category_code,
  CASE WHEN sid IS NOT NULL THEN sname ELSE category_name END AS category_name,
  CASE WHEN in_batch THEN total_txns ELSE s_txns END AS total_txns,
  CASE WHEN in_batch THEN total_amount_usd ELSE s_usd END AS total_amount_usd,
  CASE WHEN in_batch THEN avg_txn_amount ELSE s_avg END AS avg_txn_amount,
  CASE WHEN in_batch THEN max_txn_amount ELSE s_max END AS max_txn_amount,
  CASE WHEN in_batch THEN updated_at ELSE supd END AS updated_at
FROM j
"""
