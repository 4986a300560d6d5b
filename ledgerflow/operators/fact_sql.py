"""Reference SQL (DuckDB) that rebuilds the transaction fact from the landed views.

Tests compare the Spark operators with these statements.  They state the
result independently of the Spark plan: the fact is rebuilt with joins on
each txn_id's first and last valid lines instead of one aggregate.
"""

from ledgerflow.schemas import CATEGORY_SEED

RUN_TS_SQL = "TIMESTAMP '2025-01-01 06:00:00'"

RATES_SQL = """
SELECT currency, arg_max(CAST(rate_to_usd AS DOUBLE), line_no) AS rate_to_usd
FROM fx_feed GROUP BY currency
"""

LANDED_ROWS_SQL = r"""
SELECT line_no,
  coalesce(txn_id, '') AS txn_id, coalesce(account_id, '') AS account_id,
  coalesce(customer_id, '') AS customer_id, coalesce(txn_date, '') AS txn_date,
  coalesce(amount, '') AS amount, coalesce(currency, '') AS currency,
  coalesce(txn_type, '') AS txn_type, coalesce(merchant_name, '') AS merchant_name,
  coalesce(merchant_category, '') AS merchant_category, coalesce(status, '') AS status,
  coalesce(channel, '') AS channel
FROM txn_feed
"""

PARSED_ROWS_SQL = r"""
SELECT f.*,
  CASE WHEN regexp_full_match(amount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(TRY_CAST(trim(amount) AS DOUBLE))
       THEN TRY_CAST(trim(amount) AS DOUBLE) END AS amount_value,
  CASE WHEN regexp_full_match(txn_date, '\d{4}-\d{1,2}-\d{1,2}') AND substr(txn_date, 1, 4) <> '0000'
       THEN CAST(try_strptime(txn_date, '%Y-%m-%d') AS DATE) END AS parsed_date
FROM landed f
"""

ENRICHED_ROWS_SQL = r"""
SELECT p.*, coalesce(r.rate_to_usd, 1.0) AS rate,
  (p.amount_value IS NOT NULL AND p.parsed_date IS NOT NULL) AS valid,
  CASE WHEN p.amount_value IS NOT NULL AND p.parsed_date IS NOT NULL
       THEN CAST(printf('%.2f', p.amount_value * coalesce(r.rate_to_usd, 1.0)) AS DECIMAL(15,2))
  END AS amount_usd
FROM parsed p LEFT JOIN rates r ON p.currency = r.currency
"""

MERGED_SQL = """
SELECT m.txn_id, m.first_line, m.first_valid_line, m.last_valid_line,
  l.amount_usd, l.amount_usd > 1000 AS is_large_txn,
  m.last_valid_line > m.first_line AS is_duplicate
FROM (SELECT txn_id, min(line_no) AS first_line,
        min(line_no) FILTER (WHERE valid) AS first_valid_line,
        max(line_no) FILTER (WHERE valid) AS last_valid_line
      FROM enriched GROUP BY txn_id) m
JOIN enriched l ON l.line_no = m.last_valid_line
"""

FACT_TRANSACTIONS_SQL = f"""
SELECT f.txn_id, f.account_id, f.customer_id, f.parsed_date AS txn_date,
  CAST(year(f.parsed_date) AS INTEGER) AS txn_year, CAST(month(f.parsed_date) AS INTEGER) AS txn_month,
  CAST(day(f.parsed_date) AS INTEGER) AS txn_day, dayname(f.parsed_date) AS txn_weekday,
  CAST(CAST(f.amount_value AS VARCHAR) AS DECIMAL(15,2)) AS amount_original,
  f.currency, m.amount_usd, f.txn_type, f.merchant_name, f.merchant_category AS category_code,
  f.status, f.channel, m.is_large_txn, m.is_duplicate, {RUN_TS_SQL} AS created_at
FROM merged m JOIN enriched f ON f.line_no = m.first_valid_line
"""

# Common table expressions from the landed views to the fact.
FACT_CTES_SQL = f"""
rates AS ({RATES_SQL}),
landed AS ({LANDED_ROWS_SQL}),
parsed AS ({PARSED_ROWS_SQL}),
enriched AS ({ENRICHED_ROWS_SQL}),
merged AS ({MERGED_SQL}),
fact AS ({FACT_TRANSACTIONS_SQL})
"""


# The seeded category dimension, the upserted customer dimension and both marts.

_SEED_ROWS_SQL = ",\n".join(
    f"({pos}, '{code}', '{name}', '{group}')" for pos, (code, name, group) in enumerate(CATEGORY_SEED)
)

CATEGORIES_SQL = f"""
SELECT category_id, category_code, category_name, category_group FROM category_dim
UNION ALL
SELECT (SELECT coalesce(max(category_id), 0) FROM category_dim) + row_number() OVER (ORDER BY pos),
  category_code, category_name, category_group
FROM (VALUES {_SEED_ROWS_SQL}) AS seed(pos, category_code, category_name, category_group)
WHERE category_code NOT IN (SELECT category_code FROM category_dim WHERE category_code IS NOT NULL)
"""

CUSTOMER_BATCH_SQL = """
SELECT line_no, coalesce(customer_id, '') AS customer_id, coalesce(full_name, '') AS full_name,
  coalesce(email, '') AS email, coalesce(phone, '') AS phone, coalesce(city, '') AS city,
  coalesce(country, '') AS country, coalesce(account_type, '') AS account_type
FROM customer_feed
"""

LATEST_CUSTOMERS_SQL = """
SELECT * EXCLUDE (rn, line_no), count(*) OVER (PARTITION BY customer_id) AS batch_records
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY line_no DESC) AS rn,
      FROM batch) QUALIFY rn = 1
"""

CUSTOMERS_SQL = f"""
SELECT coalesce(l.customer_id, s.customer_id) AS customer_id,
  CASE WHEN l.customer_id IS NULL THEN s.full_name ELSE l.full_name END AS full_name,
  CASE WHEN l.customer_id IS NULL THEN s.email ELSE l.email END AS email,
  CASE WHEN l.customer_id IS NULL THEN s.phone ELSE l.phone END AS phone,
  CASE WHEN l.customer_id IS NULL THEN s.city ELSE l.city END AS city,
  CASE WHEN l.customer_id IS NULL THEN s.country ELSE l.country END AS country,
  CASE WHEN l.customer_id IS NULL THEN s.account_type ELSE l.account_type END AS account_type,
  CASE WHEN l.customer_id IS NULL THEN s.created_at ELSE coalesce(s.created_at, {RUN_TS_SQL}) END
    AS created_at,
  CASE WHEN l.customer_id IS NULL THEN s.updated_at ELSE {RUN_TS_SQL} END AS updated_at
FROM customer_dim s FULL OUTER JOIN latest l ON s.customer_id = l.customer_id
"""


def half_away_mean_sql(total: str, count: str) -> str:
    """SQL for total / count rounded half away from zero to cents, exactly."""
    return (f"CAST(sign({total}) * ((2 * CAST(abs({total} * 100) AS HUGEINT) + {count}) "
            f"// (2 * {count})) * 0.01 AS DECIMAL(15,2))")


DAILY_SQL = f"""
SELECT row_number() OVER (ORDER BY d.spend_date, d.category_code) AS id, d.spend_date,
  d.category_code, c.category_name, d.total_txns, d.total_amount_usd,
  {half_away_mean_sql('d.total_amount_usd', 'd.total_txns')} AS avg_txn_amount,
  d.max_txn_amount, {RUN_TS_SQL} AS updated_at
FROM (SELECT txn_date AS spend_date, category_code, count(*) AS total_txns,
        CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_amount_usd,
        max(amount_usd) AS max_txn_amount
      FROM fact WHERE status = 'success' GROUP BY txn_date, category_code) d
LEFT JOIN (SELECT category_code, arg_min(category_name, category_id) AS category_name
           FROM categories GROUP BY category_code) c USING (category_code)
"""

MONTHLY_SQL = f"""
SELECT row_number() OVER (ORDER BY txn_year, txn_month) AS id, txn_year, txn_month,
  count(*) AS total_txns, CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_amount_usd,
  CAST(count(*) // count(DISTINCT txn_date) AS DECIMAL(10,2)) AS avg_daily_txns,
  count(DISTINCT customer_id) AS total_customers,
  count(*) FILTER (WHERE txn_type = 'credit') AS credit_txns,
  count(*) FILTER (WHERE txn_type = 'debit') AS debit_txns,
  {RUN_TS_SQL} AS updated_at
FROM fact WHERE status = 'success' GROUP BY txn_year, txn_month
"""

# Every shared expression: the fact, both dimensions and both marts.
MODEL_CTES_SQL = f"""{FACT_CTES_SQL},
categories AS ({CATEGORIES_SQL}),
batch AS ({CUSTOMER_BATCH_SQL}),
latest AS ({LATEST_CUSTOMERS_SQL}),
customers AS ({CUSTOMERS_SQL}),
daily AS ({DAILY_SQL}),
monthly AS ({MONTHLY_SQL})
"""
