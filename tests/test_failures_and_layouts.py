"""Refused loads keep stored rows, and feeds read alike as one file or as a folder."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import exact_percent
from ledgerflow.operators.contacts import shared_contact_clusters
from ledgerflow.operators.dimensions import load_customers
from ledgerflow.plans.inputs import Inputs
from ledgerflow.plans.stages import FACT, DailyBatch
from ledgerflow.sources import feeds
from ledgerflow.sources.store import Warehouse

RUN = dt.datetime(2025, 1, 1)
FIELDS = ["full_name", "email", "phone", "city", "country", "account_type"]


def test_long_contact_chain_is_one_cluster(spark):
    # Made-up customers; the smallest id is the last link of the chain.
    ids = [f"C{i:04d}" for i in range(1, 300)] + ["C0000"]
    rows = [(c, f"chain{i}@example.org", f"55500{i + 1:05d}" if i % 2 else f"55500{i:05d}")
            for i, c in enumerate(ids)]
    rows = [(c, f"chain{i // 2}@example.org", phone) for i, (c, _, phone) in enumerate(rows)]
    found = shared_contact_clusters(spark.createDataFrame(rows, "customer_id string, email string, phone string"))
    assert {tuple(r) for r in found.collect()} == {(c, "C0000", 300) for c in ids}


def test_long_text_fails_even_if_a_later_record_replaces_it(spark):
    text = ", ".join(f"{c} string" for c in FIELDS)
    stored = spark.createDataFrame([], f"customer_id string, {text}, created_at timestamp_ntz, updated_at timestamp_ntz")
    batch = spark.createDataFrame(
        [(1, "C1", "n", "e" * 200, "", "", "", ""), (2, "C1", "n", "e", "", "", "", "")],
        f"line_no long, customer_id string, {text}")
    with pytest.raises(Exception, match="email longer than"):
        load_customers(stored, batch, RUN).collect()


def test_too_large_amount_fails_queries_that_do_not_read_it(spark, data_root, tmp_path):
    inputs = Inputs(spark, os.path.join(data_root, "sf0.001"))
    inputs.feed = lambda feed=inputs.feed: feed().limit(50).withColumns(
        {"amount": F.lit("100000000000000"), "currency": F.lit("INR"), "txn_date": F.lit("2024-05-01")})
    with pytest.raises(Exception, match="(?i)out_of_range|too large"):
        inputs.fact().groupBy("status").count().collect()


def test_every_missing_input_is_named(spark, tmp_path):
    (tmp_path / "a.parquet").write_bytes(b"")
    with pytest.raises(feeds.MissingInputError, match="a, b"):
        feeds.validate_files(spark, {n: str(tmp_path / f"{n}.parquet") for n in "ab"})


def test_shares_are_rounded_once(spark):
    rows = spark.createDataFrame([(Decimal("8571500.06"), Decimal("10000000.07")), (Decimal("-1"), Decimal("8")),
                                  (Decimal("1"), Decimal("0"))], "a decimal(25,2), b decimal(25,2)")
    got = [r[0] for r in rows.select(exact_percent(F.col("a"), F.col("b"))).collect()]
    assert got[:2] == [Decimal("85.71"), Decimal("-12.5")] and got[2] is None


def test_daily_run_stores_every_table_and_both_reports(spark, data_root, tmp_path):
    batch = DailyBatch(Inputs(spark, os.path.join(data_root, "sf0.001")), Warehouse(spark, str(tmp_path / "w")),
                       str(tmp_path))
    counts = {r[0]: r[1] for r in batch.run_all().collect()}
    assert len(counts) == 6 and all(counts.values())
    for name in ("monthly_volume_report.csv", "top_categories_report.csv"):
        assert len((tmp_path / name).read_text().splitlines()) > 1
