"""The landed inputs of one daily run, read from a folder of Parquet tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.dimensions import load_customers, seed_categories
from ledgerflow.operators.fact import LoadAudit, enrich, transform_transactions
from ledgerflow.schemas import CUSTOMER_FIELDS, TXN_FIELDS
from ledgerflow.sources.csv import read_csv, read_csv_folder
from ledgerflow.sources.feeds import (
    load_fx_rates,
    read_customer_feed,
    read_table,
    read_transaction_feed,
    table_path,
    validate_files,
)
from ledgerflow.sources.store import FileSystem

# Run timestamp used when a job is not given one, so reruns are reproducible.
DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 6, 0, 0)

# Landed tables of a daily run.
INPUT_TABLES = ["txn_feed", "customer_feed", "customer_dim", "fx_feed", "category_dim",
                "spend_history"]

# Inputs that must be present before anything is loaded.
REQUIRED_FEEDS = ["txn_feed", "customer_feed", "fx_feed"]


@dataclass
class Inputs:
    """Lazy readers over the landed tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str
    run_ts: dt.datetime = DEFAULT_RUN_TS

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def check(self) -> DataFrame:
        """Fail naming every required feed that is missing or empty."""
        return validate_files(self.spark, {name: self.path(name) for name in REQUIRED_FEEDS})

    def feed(self) -> DataFrame:
        return read_transaction_feed(self.raw("txn_feed"))

    def customer_batch(self) -> DataFrame:
        return read_customer_feed(self.raw("customer_feed"))

    def rates(self) -> DataFrame:
        return load_fx_rates(self.raw("fx_feed"))

    def enriched(self) -> DataFrame:
        return enrich(self.feed(), self.rates())

    def fact(self, audit: LoadAudit | None = None) -> DataFrame:
        return transform_transactions(self.enriched(), self.run_ts, audit)

    def categories(self) -> DataFrame:
        return seed_categories(self.spark, self.raw("category_dim"))

    def customers(self) -> DataFrame:
        return load_customers(self.raw("customer_dim"), self.customer_batch(), self.run_ts)


# Delivered files and their columns by feed.
CSV_FILES = {
    "txn_feed": ("transactions.csv", TXN_FIELDS),
    "customer_feed": ("customers.csv", ["customer_id", *CUSTOMER_FIELDS]),
    "fx_feed": ("fx_rates.csv", ["currency", "rate_to_usd"]),
}


@dataclass
class CsvInputs(Inputs):
    """Feeds delivered as CSV files in ``csv_dir``; stored tables come from ``data_dir``.

    The order of a file is its landing order.  A feed may also come as a folder of that
    name with part files, which many tasks read.  Fields may hold line breaks, so one
    task reads a file; ``multiline=False`` splits large files that have none.
    """

    csv_dir: str = ""
    multiline: bool = True

    def path(self, name: str) -> str:
        return f"{self.csv_dir}/{CSV_FILES[name][0]}" if name in CSV_FILES else super().path(name)

    def raw(self, name: str) -> DataFrame:
        if name not in CSV_FILES:
            return super().raw(name)
        if FileSystem(self.spark).is_dir(self.path(name)):
            return read_csv_folder(self.spark, self.path(name), CSV_FILES[name][1], self.multiline)
        rows = read_csv(self.spark, self.path(name), CSV_FILES[name][1], self.multiline)
        return rows.withColumn("line_no", F.monotonically_increasing_id())

    def check(self) -> DataFrame:
        return validate_files(self.spark, {name: self.path(name) for name in CSV_FILES},
                              self.spark.read.option("header", True).csv)
