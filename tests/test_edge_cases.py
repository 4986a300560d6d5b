"""Parsing, rounding, thresholds and load failures on small made-up inputs."""

import datetime as dt
from decimal import Decimal

import pytest
from feeds import STANDARD_RATES, feed_from_lines, rates
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerflow.functions import parse_amount, parse_date, round_cents
from ledgerflow.operators import alerts, staging
from ledgerflow.operators.fact import enrich, transform_transactions
from ledgerflow.sources.feeds import fx_rate_conflicts, load_fx_rates
from ledgerflow.sources.store import Warehouse

RUN_TS = dt.datetime(2025, 1, 1, 6, 0)


def _one_column(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_amounts_accepted_and_rejected(spark):
    accepted = {" 12.5 ": 12.5, "1e3": 1000.0, "+5": 5.0, ".5": 0.5, "5.": 5.0, "-7": -7.0}
    rejected = ["", "abc", "1,000", "$5", "12d", "12f", "0x1p3", "nan", "inf", "1e999", "1_000",
                None]
    df = _one_column(spark, list(accepted) + rejected)
    got = {r.s: r.v for r in df.select("s", parse_amount("s").alias("v")).collect()}
    for text, value in accepted.items():
        assert got[text] == value
    for text in rejected:
        assert got[text] is None, text


def test_dates_accepted_and_rejected(spark):
    accepted = {"2024-1-5": dt.date(2024, 1, 5), "2024-02-29": dt.date(2024, 2, 29)}
    rejected = ["", "2023-02-29", "2024-02-30", "2024", "2024-01", "24-01-05", "01/05/2024",
                "0000-01-01", "2024-01-05 10:00:00", " 2024-01-05", "2024-01-05T10:22:00",
                "20240105", "2024-13-01", None]
    df = _one_column(spark, list(accepted) + rejected)
    got = {r.s: r.d for r in df.select("s", parse_date("s").alias("d")).collect()}
    for text, value in accepted.items():
        assert got[text] == value
    for text in rejected:
        assert got[text] is None, text


def test_rounding_follows_the_binary_value(spark):
    df = spark.createDataFrame([(2.5 * 1.27,), (1.25 * 0.012,), (8.5 * 0.27,), (2.675,),
                                (1234.567,), (-3.175,)], "x double")
    got = [r.c for r in df.select(round_cents("x").alias("c")).collect()]
    assert got == [Decimal("3.17"), Decimal("0.01"), Decimal("2.29"), Decimal("2.67"),
                   Decimal("1234.57"), Decimal("-3.17")]


def test_rounding_overflow_fails(spark):
    with pytest.raises(PySparkException):
        spark.createDataFrame([(1e13,)], "x double").select(round_cents("x")).collect()


def test_original_amount_rounds_half_away_and_large_boundary(spark):
    lines = [
        "A,a,c,2024-01-01,2.675,USD,debit,m,OTHER,success,pos",
        "B,a,c,2024-01-01,1000.004,USD,debit,m,OTHER,success,pos",
        "C,a,c,2024-01-01,1000.01,USD,debit,m,OTHER,success,pos",
        "D,a,c,2024-01-01,-5000,USD,debit,m,OTHER,success,pos",
    ]
    fact = transform_transactions(enrich(feed_from_lines(spark, lines),
                                         rates(spark, STANDARD_RATES)), RUN_TS)
    got = {r.txn_id: (r.amount_original, r.amount_usd, r.is_large_txn) for r in fact.collect()}
    assert got["A"] == (Decimal("2.68"), Decimal("2.67"), False)
    assert got["B"][2] is False and got["C"][2] is True and got["D"][2] is False


def test_mean_is_exact(spark):
    from ledgerflow.functions import exact_mean
    rows = [(Decimal("0.01"),)] * 10000 + [(Decimal("0.00"),)] * 10001
    df = spark.createDataFrame(rows, "x decimal(15,2)")
    mean = df.agg(exact_mean(F.sum("x"), F.count("x")).alias("m")).first().m
    assert mean == Decimal("0.00")


def _fact_with(spark, n_large=0, n_failed=0, n_other=0, n_dupes=0):
    rows = []
    for i in range(n_large):
        rows.append((f"L{i}", True, False, "success"))
    for i in range(n_failed):
        rows.append((f"F{i}", False, False, "failed"))
    for i in range(n_other):
        rows.append((f"O{i}", False, False, "success"))
    for i in range(n_dupes):
        rows.append((f"D{i}", False, True, "success"))
    return spark.createDataFrame(rows, "txn_id string, is_large_txn boolean, is_duplicate boolean, status string")


def test_alert_boundaries(spark):
    assert alerts.check_large_transactions(_fact_with(spark, n_large=50)).first().alert is False
    assert alerts.check_large_transactions(_fact_with(spark, n_large=51)).first().alert is True
    assert alerts.check_failure_rate(_fact_with(spark, n_failed=25, n_other=75)).first().alert is False
    r = alerts.check_failure_rate(_fact_with(spark, n_failed=2501, n_other=7499)).first()
    assert r.failure_rate == Decimal("25.01") and r.alert is True
    assert alerts.check_duplicates(_fact_with(spark, n_other=3)).first().alert is False
    assert alerts.check_duplicates(_fact_with(spark, n_dupes=1)).first().alert is True
    empty = alerts.check_failure_rate(_fact_with(spark)).first()
    assert empty.failure_rate is None and empty.alert is False


def test_fx_last_rate_wins_and_bad_rate_fails(spark):
    fx = spark.createDataFrame([(1, "EUR", "1.08"), (2, "GBP", "1.27"), (3, "EUR", "7.4e-1"),
                                (4, "chf", "1.1")], "line_no bigint, currency string, rate_to_usd string")
    got = {r.currency: r.rate_to_usd for r in load_fx_rates(fx).collect()}
    assert got == {"EUR": 0.74, "GBP": 1.27, "chf": 1.1}
    conflict = fx_rate_conflicts(fx).collect()
    assert [(r.currency, r.n_lines, r.rates, r.kept_rate) for r in conflict] == [
        ("EUR", 2, [1.08, 0.74], 0.74)]
    bad = spark.createDataFrame([(1, "EUR", "x")], "line_no bigint, currency string, rate_to_usd string")
    with pytest.raises(PySparkException):
        load_fx_rates(bad).collect()


def test_failed_load_keeps_previous_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    good = feed_from_lines(spark, ["T1,a,c,2024-01-01,1.00,USD,debit,m,OTHER,success,pos"])
    wh.replace("staging.raw_transactions", staging.stage_transactions(good, RUN_TS))
    # A made-up currency code longer than the staging limit of 10 characters.
    bad = feed_from_lines(spark, ["T2,a,c,2024-01-01,1.00,DOLLARSXXXX,debit,m,OTHER,success,pos"])
    with pytest.raises(PySparkException):
        wh.replace("staging.raw_transactions", staging.stage_transactions(bad, RUN_TS))
    assert [r.txn_id for r in wh.read("staging.raw_transactions").collect()] == ["T1"]


def test_fact_rejects_blank_txn_id(spark):
    feed = feed_from_lines(spark, [",a,c,2024-01-01,1.00,USD,debit,m,OTHER,success,pos"])
    with pytest.raises(PySparkException):
        transform_transactions(enrich(feed, rates(spark, STANDARD_RATES)), RUN_TS).collect()


def test_staging_ids_are_dense_in_line_order(spark):
    from ledgerflow.operators.ids import assign_dense_ids, line_bucket
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("line_no"))
    out = assign_dense_ids(df, line_bucket("line_no", width=64), ["line_no"]).collect()
    pairs = sorted((r.line_no, r.id) for r in out)
    assert [i for _, i in pairs] == list(range(1, 5001))
