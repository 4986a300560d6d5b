"""Analytical queries over the successful part of the fact.

Rows are reduced with a partial aggregate on the query's grain before any
window or join, so windows run over bounded groups (dates per customer,
categories per month) and a customer or category holding a large share of
the rows costs one row per group, not one per transaction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import exact_percent
from ledgerflow.operators.fact_sql import MODEL_CTES_SQL, half_away_mean_sql
from ledgerflow.operators.marts import category_names, successful
from ledgerflow.schemas import MONEY, MONEY_SUM


def _usd_sum(c="amount_usd") -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def account_daily_net_flow(fact: DataFrame) -> DataFrame:
    """Per (account, date): successful credits, debits, their net and the row count."""
    credit = F.when(F.col("txn_type") == "credit", F.col("amount_usd"))
    debit = F.when(F.col("txn_type") == "debit", F.col("amount_usd"))
    agg = successful(fact).groupBy("account_id", "txn_date").agg(
        F.coalesce(F.sum(credit), F.lit(0)).cast(MONEY_SUM).alias("credit_usd"),
        F.coalesce(F.sum(debit), F.lit(0)).cast(MONEY_SUM).alias("debit_usd"),
        F.count(F.lit(1)).alias("txn_count"),
    )
    return agg.select("account_id", "txn_date", "credit_usd", "debit_usd",
                      (F.col("credit_usd") - F.col("debit_usd")).cast(MONEY_SUM).alias("net_usd"),
                      "txn_count")


def merchant_ranking_by_category(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k merchants with the largest successful spend per category, ties by name.

    The rank filter lets Spark keep only each task's top k per category before
    the shuffle, so a category with very many merchants stays cheap.
    """
    per_merchant = successful(fact).groupBy("category_code", "merchant_name").agg(
        F.sum("amount_usd").cast(MONEY_SUM).alias("total_usd"),
        F.count(F.lit(1)).alias("txn_count"),
    )
    w = Window.partitionBy("category_code").orderBy(F.col("total_usd").desc(),
                                                    F.col("merchant_name").asc())
    return (per_merchant.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("category_code", F.col("rank").cast("int"), "merchant_name",
                    "total_usd", "txn_count"))


def channel_mix_by_month(fact: DataFrame) -> DataFrame:
    """Per (month, channel): all rows, successes, failures and successful USD."""
    ok = F.col("status") == "success"
    return fact.groupBy("txn_year", "txn_month", "channel").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(ok).alias("success_count"),
        F.count_if(F.col("status") == "failed").alias("failed_count"),
        F.coalesce(F.sum(F.when(ok, F.col("amount_usd"))), F.lit(0)).cast(MONEY_SUM)
        .alias("success_usd"),
    )


def weekday_spend_profile(fact: DataFrame) -> DataFrame:
    """Per (weekday, category): successful count, USD total and exact mean."""
    agg = successful(fact).groupBy("txn_weekday", "category_code").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount_usd").cast(MONEY_SUM).alias("total_usd"),
    )
    return agg.withColumn(
        "avg_usd", F.round(F.col("total_usd") / F.col("txn_count"), 2).cast(MONEY))


def spend_rollup_by_group(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Successful spend per category, per category group, and in total."""
    groups = category_names(categories).select("category_code", "category_group")
    per_code = successful(fact).groupBy("category_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_usd").alias("usd"))
    tagged = per_code.join(groups, "category_code", "left")
    rolled = tagged.rollup("category_group", "category_code").agg(
        F.sum("n").alias("txn_count"),
        F.coalesce(F.sum("usd"), F.lit(0)).cast(MONEY_SUM).alias("total_usd"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.when(F.col("_gid") == 0, F.lit("category"))
             .when(F.col("_gid") == 1, F.lit("group")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "category_group", "category_code",
                         F.col("txn_count").cast("bigint"), "total_usd")


def month_over_month_growth(monthly_mart: DataFrame) -> DataFrame:
    """Each month's USD total against the immediately preceding calendar month's."""
    idx = F.col("txn_year") * 12 + F.col("txn_month") - 1
    cur = monthly_mart.select("txn_year", "txn_month", idx.alias("_m"),
                              F.col("total_amount_usd").alias("total_usd"))
    prev = monthly_mart.select((idx + 1).alias("_m"),
                               F.col("total_amount_usd").alias("prev_usd"))
    growth = exact_percent(F.col("total_usd") - F.col("prev_usd"), F.col("prev_usd"))
    return cur.join(prev, "_m", "left").select(
        "txn_year", "txn_month", F.col("total_usd").cast(MONEY_SUM),
        F.col("prev_usd").cast(MONEY_SUM), growth.cast("decimal(12,2)").alias("growth_pct"))


def category_share_by_month(fact: DataFrame) -> DataFrame:
    """Each category's share of its month's successful USD spend, in percent."""
    per_cat = successful(fact).groupBy("txn_year", "txn_month", "category_code").agg(
        F.sum("amount_usd").cast(MONEY_SUM).alias("total_usd"))
    month = F.sum("total_usd").over(Window.partitionBy("txn_year", "txn_month"))
    with_month = per_cat.withColumn("month_usd", month.cast(MONEY_SUM))
    share = exact_percent(F.col("total_usd"), F.col("month_usd"))
    return with_month.withColumn("share_pct", share.cast("decimal(12,2)"))


def cumulative_daily_spend(fact: DataFrame) -> DataFrame:
    """Per date: its successful count and USD, and month- and year-to-date USD."""
    daily = successful(fact).groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("day_txns"),
        F.sum("amount_usd").cast(MONEY_SUM).alias("day_usd"))
    upto = Window.unboundedPreceding
    mtd = Window.partitionBy(F.year("txn_date"), F.month("txn_date")).orderBy("txn_date") \
        .rowsBetween(upto, 0)
    ytd = Window.partitionBy(F.year("txn_date")).orderBy("txn_date").rowsBetween(upto, 0)
    return daily.select(
        "txn_date", "day_txns", "day_usd",
        F.sum("day_usd").over(mtd).cast(MONEY_SUM).alias("month_to_date_usd"),
        F.sum("day_usd").over(ytd).cast(MONEY_SUM).alias("year_to_date_usd"),
    )


def rolling_7day_customer_spend(fact: DataFrame) -> DataFrame:
    """Per customer and active day, successful USD and rows over the 7 days ending that day."""
    daily = successful(fact).groupBy("customer_id", "txn_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_usd").alias("usd"))
    w = (Window.partitionBy("customer_id").orderBy(F.unix_date("txn_date"))
         .rangeBetween(-6, 0))
    return daily.select(
        "customer_id", "txn_date",
        F.sum("usd").over(w).cast(MONEY_SUM).alias("window_usd"),
        F.sum("n").over(w).cast("bigint").alias("window_txns"),
    )


def dormant_accounts(fact: DataFrame, as_of: dt.date = dt.date(2024, 12, 31),
                     days: int = 90) -> DataFrame:
    """Accounts with no successful row in the ``days`` before ``as_of``."""
    last_ok = F.max(F.when(F.col("status") == "success", F.col("txn_date")))
    agg = fact.groupBy("account_id").agg(last_ok.alias("last_success_date"),
                                         F.count(F.lit(1)).alias("fact_rows"))
    inactive = F.datediff(F.lit(as_of), F.col("last_success_date"))
    return (agg.withColumn("days_inactive", inactive.cast("int"))
            .filter(F.col("last_success_date").isNull() | (F.col("days_inactive") > days))
            .select("account_id", "last_success_date", "days_inactive", "fact_rows"))


def amount_outliers(fact: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Successful rows more than ``sigmas`` population deviations above their category mean."""
    ok = successful(fact).select("txn_id", "category_code", "amount_usd",
                                 F.col("amount_usd").cast("double").alias("_x"))
    stats = ok.groupBy("category_code").agg(F.avg("_x").alias("_mean"),
                                            F.stddev_pop("_x").alias("_sd"))
    return (ok.join(stats, "category_code")
            .filter((F.col("_sd") > 0) & (F.col("_x") > F.col("_mean") + sigmas * F.col("_sd")))
            .select("txn_id", "category_code", "amount_usd",
                    ((F.col("_x") - F.col("_mean")) / F.col("_sd")).alias("z")))


def customer_spend_summary(fact: DataFrame, dim_customer: DataFrame,
                           as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Per customer with a successful row: name, count, USD, first and last date, recency."""
    per_customer = successful(fact).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount_usd").cast(MONEY_SUM).alias("total_usd"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )
    names = dim_customer.select("customer_id", "full_name")
    return per_customer.join(names, "customer_id", "left").select(
        "customer_id", "full_name", "txn_count", "total_usd", "first_date", "last_date",
        F.datediff(F.lit(as_of), F.col("last_date")).cast("int").alias("days_since_last"))


def spend_by_account_type(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Successful spend per (month, the customer's account type)."""
    per_customer = successful(fact).groupBy("txn_year", "txn_month", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_usd").alias("usd"))
    types = dim_customer.select("customer_id", "account_type")
    joined = per_customer.join(types, "customer_id", "left")
    # Rows are unique per (month, customer), so counting them counts customers.
    return joined.groupBy("txn_year", "txn_month", "account_type").agg(
        F.sum("n").cast("bigint").alias("txn_count"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("usd").cast(MONEY_SUM).alias("total_usd"),
    )


def currency_exposure_by_month(fact: DataFrame) -> DataFrame:
    """Per (month, currency): successful rows, original and USD totals, and the effective rate.

    Shows how much of each month's spend was booked in each currency and at
    what average rate it reached US dollars (null when the original total is 0).
    """
    agg = successful(fact).groupBy("txn_year", "txn_month", "currency").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount_original").cast(MONEY_SUM).alias("original_total"),
        F.sum("amount_usd").cast(MONEY_SUM).alias("usd_total"),
    )
    rate = F.when(F.col("original_total") != 0,
                  F.round(F.col("usd_total") / F.col("original_total"), 6))
    return agg.withColumn("effective_rate", rate.cast("decimal(18,6)"))


def suspected_double_charges(fact: DataFrame) -> DataFrame:
    """Equal successful debits of one account, day and merchant under different txn_ids."""
    return (
        successful(fact).filter((F.col("txn_type") == "debit") & (F.col("amount_usd") > 0))
        .groupBy("account_id", "txn_date", "merchant_name", "currency", "amount_usd")
        .agg(F.count(F.lit(1)).alias("charges"), F.sort_array(F.collect_list("txn_id")).alias("txn_ids"))
        .filter("charges > 1")
        .withColumn("excess_usd", (F.col("amount_usd") * (F.col("charges") - 1)).cast(MONEY_SUM)))


def name_groups(name: str) -> F.Column:
    """The distinct three-character groups of a name's letters and digits, ignoring case.

    A name with one or two of them is its own group, and one with none has no groups.
    """
    plain = F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")
    starts = F.sequence(F.lit(1), F.greatest(F.length(plain) - 2, F.lit(1)))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.transform(starts, lambda i: F.substring(plain, i, F.lit(3)))))


def double_charges_across_spellings(fact: DataFrame, days: int = 3, least: float = 0.5) -> DataFrame:
    """Pairs of equal successful debits a few days apart whose merchants are spelled differently.

    Only charges whose account, currency and amount come with several names go further.
    Names are compared once for each of these, and only those that share a group of
    characters.  Charges then meet by pairs of names and blocks of days.
    """
    key = ["account_id", "currency", "amount_usd"]
    same = Window.partitionBy(*key)
    debits = (successful(fact).filter((F.col("txn_type") == "debit") & (F.col("amount_usd") > 0))
              .select("txn_id", "txn_date", "merchant_name", *key)
              .withColumn("_several", F.min("merchant_name").over(same) != F.max("merchant_name").over(same))
              .filter("_several").drop("_several"))
    names = debits.select(*key, "merchant_name").distinct().withColumn("groups", name_groups("merchant_name"))
    held = names.select(*key, "merchant_name", F.size("groups").alias("size"), F.explode("groups").alias("group"))
    other = held.withColumnsRenamed({"merchant_name": "other_merchant_name", "size": "other_size"})
    shared = F.count(F.lit(1))
    alike = (held.join(other, [*key, "group"]).filter("merchant_name <> other_merchant_name")
             .groupBy(*key, "merchant_name", "other_merchant_name")
             .agg((shared / (F.max("size") + F.max("other_size") - shared)).alias("similarity"))
             .filter(F.col("similarity") >= least))
    # Days at most a block apart lie in the same block or in neighbouring ones.
    block = F.floor(F.unix_date("txn_date") / (days + 1))
    near = debits.withColumn("block", F.explode(F.array(block - 1, block, block + 1))).select(
        *key, "block", F.col("merchant_name").alias("other_merchant_name"), F.col("txn_id").alias("other_txn_id"),
        F.col("txn_date").alias("other_date"))
    return (debits.withColumn("block", block).join(alike, [*key, "merchant_name"])
            .join(near, [*key, "other_merchant_name", "block"])
            .filter((F.col("txn_id") < F.col("other_txn_id")) & (F.abs(F.datediff("txn_date", "other_date")) <= days))
            .select("txn_id", "other_txn_id", *key, "merchant_name", "other_merchant_name", "similarity"))


def customer_retention_cohorts(fact: DataFrame) -> DataFrame:
    """Per month of first successful transaction and months since: active customers and spend."""
    months = successful(fact).groupBy("customer_id", F.trunc("txn_date", "month").alias("month")).agg(
        F.sum("amount_usd").alias("usd"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"))
    cells = months.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("usd").cast(MONEY_SUM).alias("total_usd"))
    # Everyone of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"), "total_usd")


# Reference SQL (DuckDB) for the checks in tests/, over the landed views.
_OK = "FROM fact WHERE status = 'success'"

ACCOUNT_DAILY_NET_FLOW_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT account_id, txn_date,
  CAST(coalesce(sum(amount_usd) FILTER (WHERE txn_type = 'credit'), 0) AS DECIMAL(25,2)) AS credit_usd,
  CAST(coalesce(sum(amount_usd) FILTER (WHERE txn_type = 'debit'), 0) AS DECIMAL(25,2)) AS debit_usd,
  CAST(coalesce(sum(amount_usd) FILTER (WHERE txn_type = 'credit'), 0)
     - coalesce(sum(amount_usd) FILTER (WHERE txn_type = 'debit'), 0) AS DECIMAL(25,2)) AS net_usd,
  count(*) AS txn_count
{_OK} GROUP BY account_id, txn_date
"""

MERCHANT_RANKING_BY_CATEGORY_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT category_code, CAST(rank AS INTEGER) AS rank, merchant_name, total_usd, txn_count
FROM (SELECT category_code, merchant_name, CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_usd,
        count(*) AS txn_count,
        row_number() OVER (PARTITION BY category_code
                           ORDER BY sum(amount_usd) DESC, merchant_name) AS rank
      {_OK} GROUP BY category_code, merchant_name)
WHERE rank <= 5
"""

CHANNEL_MIX_BY_MONTH_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT txn_year, txn_month, channel, count(*) AS txn_count,
  count(*) FILTER (WHERE status = 'success') AS success_count,
  count(*) FILTER (WHERE status = 'failed') AS failed_count,
  CAST(coalesce(sum(amount_usd) FILTER (WHERE status = 'success'), 0) AS DECIMAL(25,2))
    AS success_usd
FROM fact GROUP BY txn_year, txn_month, channel
"""

WEEKDAY_SPEND_PROFILE_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT txn_weekday, category_code, count(*) AS txn_count,
  CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_usd,
  {half_away_mean_sql('sum(amount_usd)', 'count(*)')} AS avg_usd
{_OK} GROUP BY txn_weekday, category_code
"""

SPEND_ROLLUP_BY_GROUP_SQL = f"""WITH {MODEL_CTES_SQL},
g AS (SELECT category_code, arg_min(category_group, category_id) AS category_group
      FROM categories GROUP BY category_code),
t AS (SELECT f.category_code, g.category_group, f.amount_usd
      FROM fact f LEFT JOIN g USING (category_code) WHERE f.status = 'success')
SELECT 'category' AS level, category_group, category_code, count(*) AS txn_count,
  CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_usd FROM t GROUP BY category_group, category_code
UNION ALL
SELECT 'group', category_group, NULL, count(*), CAST(sum(amount_usd) AS DECIMAL(25,2))
FROM t GROUP BY category_group
UNION ALL
SELECT 'all', NULL, NULL, count(*), CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(25,2)) FROM t
"""

MONTH_OVER_MONTH_GROWTH_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT c.txn_year, c.txn_month, c.total_amount_usd AS total_usd, p.total_amount_usd AS prev_usd,
  CASE WHEN p.total_amount_usd <> 0 THEN CAST(round(
    (c.total_amount_usd - p.total_amount_usd) * 100 / p.total_amount_usd, 2) AS DECIMAL(12,2))
  END AS growth_pct
FROM monthly c LEFT JOIN monthly p
  ON p.txn_year * 12 + p.txn_month = c.txn_year * 12 + c.txn_month - 1
"""

CATEGORY_SHARE_BY_MONTH_SQL = f"""WITH {MODEL_CTES_SQL},
c AS (SELECT txn_year, txn_month, category_code, CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_usd
      {_OK} GROUP BY txn_year, txn_month, category_code)
SELECT *, CASE WHEN month_usd <> 0 THEN CAST(round(total_usd * 100 / month_usd, 2)
  AS DECIMAL(12,2)) END AS share_pct
FROM (SELECT *, CAST(sum(total_usd) OVER (PARTITION BY txn_year, txn_month) AS DECIMAL(25,2))
        AS month_usd FROM c)
"""

CUMULATIVE_DAILY_SPEND_SQL = f"""WITH {MODEL_CTES_SQL},
d AS (SELECT txn_date, count(*) AS day_txns, CAST(sum(amount_usd) AS DECIMAL(25,2)) AS day_usd
      {_OK} GROUP BY txn_date)
SELECT txn_date, day_txns, day_usd,
  CAST(sum(day_usd) OVER (PARTITION BY year(txn_date), month(txn_date) ORDER BY txn_date)
    AS DECIMAL(25,2)) AS month_to_date_usd,
  CAST(sum(day_usd) OVER (PARTITION BY year(txn_date) ORDER BY txn_date) AS DECIMAL(25,2))
    AS year_to_date_usd
FROM d
"""

ROLLING_7DAY_CUSTOMER_SPEND_SQL = f"""WITH {MODEL_CTES_SQL},
d AS (SELECT customer_id, txn_date, count(*) AS n, sum(amount_usd) AS usd
      {_OK} GROUP BY customer_id, txn_date)
SELECT customer_id, txn_date,
  CAST(sum(usd) OVER w AS DECIMAL(25,2)) AS window_usd, CAST(sum(n) OVER w AS BIGINT) AS window_txns
FROM d
WINDOW w AS (PARTITION BY customer_id ORDER BY txn_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

DORMANT_ACCOUNTS_SQL = f"""WITH {MODEL_CTES_SQL},
a AS (SELECT account_id, max(txn_date) FILTER (WHERE status = 'success') AS last_success_date,
        count(*) AS fact_rows FROM fact GROUP BY account_id)
SELECT account_id, last_success_date,
  CAST(DATE '2024-12-31' - last_success_date AS INTEGER) AS days_inactive, fact_rows
FROM a WHERE last_success_date IS NULL OR DATE '2024-12-31' - last_success_date > 90
"""

AMOUNT_OUTLIERS_SQL = f"""WITH {MODEL_CTES_SQL},
s AS (SELECT category_code, avg(CAST(amount_usd AS DOUBLE)) AS mean,
        stddev_pop(CAST(amount_usd AS DOUBLE)) AS sd {_OK} GROUP BY category_code)
SELECT f.txn_id, f.category_code, f.amount_usd,
  (CAST(f.amount_usd AS DOUBLE) - s.mean) / s.sd AS z
FROM fact f JOIN s USING (category_code)
WHERE f.status = 'success' AND s.sd > 0 AND CAST(f.amount_usd AS DOUBLE) > s.mean + 3 * s.sd
"""

CUSTOMER_SPEND_SUMMARY_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT f.customer_id, c.full_name, count(*) AS txn_count,
  CAST(sum(f.amount_usd) AS DECIMAL(25,2)) AS total_usd, min(f.txn_date) AS first_date,
  max(f.txn_date) AS last_date, CAST(DATE '2024-12-31' - max(f.txn_date) AS INTEGER) AS days_since_last
FROM fact f LEFT JOIN customers c ON f.customer_id = c.customer_id
WHERE f.status = 'success' GROUP BY f.customer_id, c.full_name
"""

SPEND_BY_ACCOUNT_TYPE_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT f.txn_year, f.txn_month, c.account_type, count(*) AS txn_count,
  count(DISTINCT f.customer_id) AS customers, CAST(sum(f.amount_usd) AS DECIMAL(25,2)) AS total_usd
FROM fact f LEFT JOIN customers c ON f.customer_id = c.customer_id
WHERE f.status = 'success' GROUP BY f.txn_year, f.txn_month, c.account_type
"""

CURRENCY_EXPOSURE_BY_MONTH_SQL = f"""WITH {MODEL_CTES_SQL},
a AS (SELECT txn_year, txn_month, currency, count(*) AS txn_count,
        CAST(sum(amount_original) AS DECIMAL(25,2)) AS original_total,
        CAST(sum(amount_usd) AS DECIMAL(25,2)) AS usd_total
      {_OK} GROUP BY txn_year, txn_month, currency)
SELECT *, CASE WHEN original_total <> 0 THEN CAST(round(usd_total / original_total, 6)
  AS DECIMAL(18,6)) END AS effective_rate
FROM a
"""

SUSPECTED_DOUBLE_CHARGES_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT account_id, txn_date, merchant_name, currency, amount_usd, count(*) AS charges,
  list(txn_id ORDER BY txn_id) AS txn_ids, CAST(amount_usd * (count(*) - 1) AS DECIMAL(25,2)) AS excess_usd
FROM fact WHERE status = 'success' AND txn_type = 'debit' AND amount_usd > 0
GROUP BY account_id, txn_date, merchant_name, currency, amount_usd HAVING count(*) > 1
"""

DOUBLE_CHARGES_ACROSS_SPELLINGS_SQL = f"""WITH {MODEL_CTES_SQL},
debits AS (SELECT *, regexp_replace(lower(merchant_name), '[^\\p{{L}}\\p{{Nd}}]', '', 'g') AS plain
  FROM fact WHERE status = 'success' AND txn_type = 'debit' AND amount_usd > 0),
grouped AS (SELECT *, CASE WHEN plain = '' THEN [] ELSE list_distinct(
    list_transform(range(1, greatest(length(plain) - 2, 1) + 1), lambda i: substring(plain, i, 3))) END AS g FROM debits),
pairs AS (SELECT a.*, b.txn_id AS other_txn_id, b.merchant_name AS other_merchant_name,
    len(list_intersect(a.g, b.g)) AS both_have, len(list_distinct(list_concat(a.g, b.g))) AS one_has
  FROM grouped a JOIN grouped b USING (account_id, currency, amount_usd)
  WHERE a.txn_id < b.txn_id AND a.merchant_name <> b.merchant_name AND abs(date_diff('day', a.txn_date, b.txn_date)) <= 3)
SELECT txn_id, other_txn_id, account_id, currency, amount_usd, merchant_name, other_merchant_name,
  both_have / one_has AS similarity
FROM pairs WHERE both_have >= 0.5 * one_has AND one_has > 0
"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""WITH {MODEL_CTES_SQL},
ok AS (SELECT *, min(txn_date) OVER (PARTITION BY customer_id) AS joined FROM fact WHERE status = 'success'),
sizes AS (SELECT date_trunc('month', joined) AS month, count(DISTINCT customer_id) AS n FROM ok GROUP BY 1)
SELECT CAST(month AS DATE) AS cohort_month,
  CAST(date_diff('month', month, date_trunc('month', txn_date)) AS INTEGER) AS months_since,
  any_value(n) AS cohort_size, count(DISTINCT customer_id) AS active_customers,
  count(DISTINCT customer_id) / any_value(n) AS retention, CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_usd
FROM ok JOIN sizes ON month = date_trunc('month', joined) GROUP BY month, months_since
"""
