"""Table layouts, text-length limits and reference code lists."""

from __future__ import annotations

from pyspark.sql import types as T

# Business columns of a landed transaction record, in delivery order.
TXN_FIELDS = [
    "txn_id", "account_id", "customer_id", "txn_date", "amount", "currency",
    "txn_type", "merchant_name", "merchant_category", "status", "channel",
]

# Attribute columns of a landed customer record.
CUSTOMER_FIELDS = ["full_name", "email", "phone", "city", "country", "account_type"]

# Character limits of the staging table's text columns.
STAGING_LIMITS = {
    "txn_id": 50, "account_id": 50, "customer_id": 50, "txn_date": 30,
    "amount": 20, "currency": 10, "txn_type": 20, "merchant_name": 100,
    "merchant_category": 50, "status": 20, "channel": 20,
}

# Character limits of the customer dimension's text columns.
CUSTOMER_LIMITS = {
    "customer_id": 50, "full_name": 100, "email": 100, "phone": 20,
    "city": 50, "country": 50, "account_type": 30,
}

# Character limits of the transaction fact's text columns.
FACT_LIMITS = {
    "txn_id": 50, "account_id": 50, "customer_id": 50, "txn_weekday": 15,
    "currency": 10, "txn_type": 20, "merchant_name": 100, "category_code": 50,
    "status": 20, "channel": 20,
}

# The standard merchant categories: (code, name, group).
CATEGORY_SEED = [
    ("GROCERIES", "Groceries & Supermarkets", "Daily Living"),
    ("DINING", "Restaurants & Dining", "Daily Living"),
    ("TRANSPORT", "Transport & Travel", "Transport"),
    ("FUEL", "Fuel & Gas Stations", "Transport"),
    ("UTILITIES", "Utilities & Bills", "Bills"),
    ("RENT", "Rent & Housing", "Bills"),
    ("HEALTHCARE", "Healthcare & Pharmacy", "Health"),
    ("ENTERTAINMENT", "Entertainment & Leisure", "Lifestyle"),
    ("SHOPPING", "Online & Retail Shopping", "Lifestyle"),
    ("TRANSFER", "Bank Transfers", "Finance"),
    ("ATM", "ATM Withdrawal", "Finance"),
    ("SALARY", "Salary & Income", "Income"),
    ("OTHER", "Other / Uncategorised", "Other"),
]

# Known values of the coded fact columns.
KNOWN_STATUSES = ["success", "failed", "pending"]
KNOWN_CHANNELS = ["mobile", "web", "atm", "branch", "pos"]
KNOWN_TXN_TYPES = ["debit", "credit"]

MONEY = T.DecimalType(15, 2)
MONEY_SUM = T.DecimalType(25, 2)

STAGING_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in TXN_FIELDS]
    + [T.StructField("loaded_at", T.TimestampNTZType(), True)]
)

CUSTOMER_DIM_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.StringType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in CUSTOMER_FIELDS]
    + [
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("updated_at", T.TimestampNTZType(), True),
    ]
)

CATEGORY_DIM_SCHEMA = T.StructType([
    T.StructField("category_id", T.LongType(), False),
    T.StructField("category_code", T.StringType(), True),
    T.StructField("category_name", T.StringType(), True),
    T.StructField("category_group", T.StringType(), True),
])

FACT_SCHEMA = T.StructType([
    T.StructField("txn_id", T.StringType(), False),
    T.StructField("account_id", T.StringType(), True),
    T.StructField("customer_id", T.StringType(), True),
    T.StructField("txn_date", T.DateType(), True),
    T.StructField("txn_year", T.IntegerType(), True),
    T.StructField("txn_month", T.IntegerType(), True),
    T.StructField("txn_day", T.IntegerType(), True),
    T.StructField("txn_weekday", T.StringType(), True),
    T.StructField("amount_original", MONEY, True),
    T.StructField("currency", T.StringType(), True),
    T.StructField("amount_usd", MONEY, True),
    T.StructField("txn_type", T.StringType(), True),
    T.StructField("merchant_name", T.StringType(), True),
    T.StructField("category_code", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("channel", T.StringType(), True),
    T.StructField("is_large_txn", T.BooleanType(), True),
    T.StructField("is_duplicate", T.BooleanType(), True),
    T.StructField("created_at", T.TimestampNTZType(), True),
])

DAILY_MART_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("spend_date", T.DateType(), True),
    T.StructField("category_code", T.StringType(), True),
    T.StructField("category_name", T.StringType(), True),
    T.StructField("total_txns", T.LongType(), True),
    T.StructField("total_amount_usd", MONEY_SUM, True),
    T.StructField("avg_txn_amount", MONEY, True),
    T.StructField("max_txn_amount", MONEY, True),
    T.StructField("updated_at", T.TimestampNTZType(), True),
])

MONTHLY_MART_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("txn_year", T.IntegerType(), True),
    T.StructField("txn_month", T.IntegerType(), True),
    T.StructField("total_txns", T.LongType(), True),
    T.StructField("total_amount_usd", MONEY_SUM, True),
    T.StructField("avg_daily_txns", T.DecimalType(10, 2), True),
    T.StructField("total_customers", T.LongType(), True),
    T.StructField("credit_txns", T.LongType(), True),
    T.StructField("debit_txns", T.LongType(), True),
    T.StructField("updated_at", T.TimestampNTZType(), True),
])

# The six stored tables, by qualified name.
TABLES = {
    "staging.raw_transactions": STAGING_SCHEMA,
    "warehouse.dim_customer": CUSTOMER_DIM_SCHEMA,
    "warehouse.dim_category": CATEGORY_DIM_SCHEMA,
    "warehouse.fact_transactions": FACT_SCHEMA,
    "mart.daily_spend_by_category": DAILY_MART_SCHEMA,
    "mart.monthly_txn_volume": MONTHLY_MART_SCHEMA,
}

# Column defaults applied when a stored table is written without them.
TABLE_DEFAULTS = {
    "staging.raw_transactions": {"loaded_at": "current_timestamp"},
    "warehouse.dim_customer": {"created_at": "current_timestamp", "updated_at": "current_timestamp"},
    "warehouse.dim_category": {},
    "warehouse.fact_transactions": {
        "is_large_txn": "false", "is_duplicate": "false", "created_at": "current_timestamp",
    },
    "mart.daily_spend_by_category": {"updated_at": "current_timestamp"},
    "mart.monthly_txn_volume": {"updated_at": "current_timestamp"},
}

# Keys of the tables that may be restored from an earlier run.
TABLE_KEYS = {
    "warehouse.dim_customer": [["customer_id"]],
    "warehouse.dim_category": [["category_id"], ["category_code"]],
    "mart.daily_spend_by_category": [["id"], ["spend_date", "category_code"]],
}

# Key columns that every row must fill.
REQUIRED_IDS = ["customer_id", "category_id", "id"]
