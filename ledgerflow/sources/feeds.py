"""Readers for the landed feeds and the exchange-rate lookup.

Feeds are read with their declared columns bound by name, so column order and
extra columns in the delivery do not matter, and a missing column fails the
read.  Null text is read as '' (what a CSV reader gives for an empty field).
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from ledgerflow.functions import blank_if_null, parse_amount
from ledgerflow.schemas import CUSTOMER_FIELDS, TXN_FIELDS

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a landed Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_transaction_feed(feed: DataFrame, *more: str) -> DataFrame:
    """line_no, the 11 business columns and ``more``, by name, text untouched, null as ''."""
    return feed.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        *[blank_if_null(F.col(c).cast("string")).alias(c) for c in TXN_FIELDS], *more,
    )


def read_customer_feed(feed: DataFrame, *more: str) -> DataFrame:
    """line_no, customer_id, the six attributes and ``more``, by name, null as ''."""
    return feed.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        *[blank_if_null(F.col(c).cast("string")).alias(c)
          for c in ["customer_id", *CUSTOMER_FIELDS]], *more,
    )


def _checked_rates(fx_feed: DataFrame) -> DataFrame:
    value = parse_amount(F.col("rate_to_usd"))
    return fx_feed.select(
        "line_no",
        "currency",
        F.when(
            value.isNull(),
            F.raise_error(F.concat(F.lit("fx rate is not a number: "),
                                   F.coalesce(F.col("rate_to_usd"), F.lit("<null>")))),
        ).otherwise(value).cast("double").alias("rate"),
    )


def load_fx_rates(fx_feed: DataFrame) -> DataFrame:
    """One USD rate per exact currency text; the highest line_no wins.

    A rate that is not a number fails the whole load.
    """
    return (
        _checked_rates(fx_feed)
        .groupBy("currency")
        .agg(F.max_by("rate", "line_no").alias("rate_to_usd"))
    )


def fx_rate_conflicts(fx_feed: DataFrame) -> DataFrame:
    """Currencies listed on more than one line, every rate in line order, and the kept one."""
    return (
        _checked_rates(fx_feed)
        .groupBy("currency")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sort_array(F.collect_list(F.struct("line_no", "rate"))).alias("_lines"),
            F.max_by("rate", "line_no").alias("kept_rate"),
        )
        .filter(F.col("n_lines") > 1)
        .select("currency", "n_lines",
                F.transform("_lines", lambda x: x["rate"]).alias("rates"), "kept_rate")
    )


def dataset_presence(spark: SparkSession, inputs: dict[str, str],
                     read: Callable[[str], DataFrame] | None = None) -> DataFrame:
    """(dataset, present) for each required input path.

    An input is present when it can be read and holds at least one row; an
    empty or header-only input counts as missing.  Only one row per input is
    ever read.  Inputs are Parquet tables unless ``read`` opens them otherwise.
    """
    read = read or spark.read.parquet
    rows = []
    for name, path in inputs.items():
        try:
            present = not read(path).limit(1).isEmpty()
        except (PySparkException, Py4JJavaError):  # absent, zero bytes long or of another kind
            present = False
        rows.append((name, present))
    return spark.createDataFrame(rows, "dataset string, present boolean")


class MissingInputError(RuntimeError):
    """Raised when required inputs are absent; names every missing one."""


def validate_files(spark: SparkSession, inputs: dict[str, str],
                   read: Callable[[str], DataFrame] | None = None) -> DataFrame:
    """Check every required input and fail naming all that are missing."""
    presence = dataset_presence(spark, inputs, read)
    missing = [r["dataset"] for r in presence.collect() if not r["present"]]
    if missing:
        log.error("missing inputs: %s", ", ".join(missing))
        raise MissingInputError("missing inputs: " + ", ".join(missing))
    return presence


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table, in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
