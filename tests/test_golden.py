"""A hand-derived case: 13 landed records through the fact, marts, audit and alerts.

The records are made up for the test.  They plant a cent-rounding case, an
unpadded date, the large boundary, a repeated id whose later copy changes the
amount, invalid-then-valid and valid-then-invalid repeats, an unknown currency
and category, and a negative amount.
"""

import datetime as dt
from decimal import Decimal

import pytest
from feeds import STANDARD_RATES, feed_from_lines, rates

from ledgerflow.operators import alerts, dimensions, marts
from ledgerflow.operators.fact import enrich, merge_transactions, transform_audit, transform_transactions
from ledgerflow.schemas import CATEGORY_DIM_SCHEMA

RUN_TS = dt.datetime(2025, 1, 1, 6, 0)

LINES = [
    "T01,A1,C1,2024-01-05,100.00,USD,debit,m,GROCERIES,success,pos",
    "T02,A2,C2,2024-01-05,2.50,GBP,debit,m,GROCERIES,success,pos",
    "T03,A1,C1,2024-1-6,1000.00,USD,debit,m,RENT,success,web",
    "T04,A2,C2,2024-01-06,1000.00,EUR,credit,m,SALARY,success,web",
    "T05,A3,C3,2024-01-06,50.00,USD,debit,m,GROCERIES,success,pos",
    "T05,A1,C1,2024-02-01,2000.00,EUR,credit,m,RENT,failed,web",
    "T06,A3,C3,2024-02-01,abc,USD,debit,m,DINING,success,pos",
    "T06,A3,C3,2024-02-01,20.00,USD,debit,m,DINING,success,pos",
    "T07,A1,C1,2024-02-29,1500.00,JPY,debit,m,CRYPTO,success,mobile",
    "T07,A1,C1,2024-02-30,1.00,USD,debit,m,CRYPTO,success,mobile",
    "T08,A2,C2,2024-02-02,5000.00,AED,debit,m,TRANSFER,failed,branch",
    "T09,A2,C2,2024-02-02,10.00,INR,debit,m,FUEL,pending,pos",
    "T10,A3,C3,2024-02-03,-1200.00,USD,debit,m,OTHER,failed,atm",
]


@pytest.fixture(scope="module")
def fact(spark):
    feed = feed_from_lines(spark, LINES)
    return transform_transactions(enrich(feed, rates(spark, STANDARD_RATES)), RUN_TS).cache()


@pytest.fixture(scope="module")
def categories(spark):
    return dimensions.seed_categories(spark, spark.createDataFrame([], CATEGORY_DIM_SCHEMA))


def test_fact_rows(fact):
    got = {r.txn_id: (str(r.txn_date), str(r.amount_original), r.currency, str(r.amount_usd),
                      r.is_large_txn, r.is_duplicate) for r in fact.collect()}
    assert got == {
        "T01": ("2024-01-05", "100.00", "USD", "100.00", False, False),
        "T02": ("2024-01-05", "2.50", "GBP", "3.17", False, False),
        "T03": ("2024-01-06", "1000.00", "USD", "1000.00", False, False),
        "T04": ("2024-01-06", "1000.00", "EUR", "1080.00", True, False),
        "T05": ("2024-01-06", "50.00", "USD", "2160.00", True, True),
        "T06": ("2024-02-01", "20.00", "USD", "20.00", False, True),
        "T07": ("2024-02-29", "1500.00", "JPY", "1500.00", True, False),
        "T08": ("2024-02-02", "5000.00", "AED", "1350.00", True, False),
        "T09": ("2024-02-02", "10.00", "INR", "0.12", False, False),
        "T10": ("2024-02-03", "-1200.00", "USD", "-1200.00", False, False),
    }
    t07 = fact.filter("txn_id = 'T07'").first()
    assert t07.txn_weekday == "Thursday" and t07.status == "success"


def test_merge_lines(spark):
    merged = merge_transactions(enrich(feed_from_lines(spark, LINES), rates(spark, STANDARD_RATES)))
    got = {r.txn_id: (r.first_line, r.first_valid_line, r.last_valid_line) for r in merged.collect()}
    assert got["T05"] == (5, 5, 6)
    assert got["T06"] == (7, 8, 8)
    assert got["T07"] == (9, 9, 9)


def test_audit(spark):
    row = transform_audit(feed_from_lines(spark, LINES)).first()
    assert (row.loaded, row.duplicates, row.errors) == (11, 3, 2)


def test_daily_mart(fact, categories):
    mart = marts.daily_spend_by_category(fact, categories, RUN_TS).collect()
    got = {(str(r.spend_date), r.category_code): (r.category_name, r.total_txns,
                                                  str(r.total_amount_usd), str(r.avg_txn_amount),
                                                  str(r.max_txn_amount)) for r in mart}
    assert got == {
        ("2024-01-05", "GROCERIES"): ("Groceries & Supermarkets", 2, "103.17", "51.59", "100.00"),
        ("2024-01-06", "GROCERIES"): ("Groceries & Supermarkets", 1, "2160.00", "2160.00", "2160.00"),
        ("2024-01-06", "RENT"): ("Rent & Housing", 1, "1000.00", "1000.00", "1000.00"),
        ("2024-01-06", "SALARY"): ("Salary & Income", 1, "1080.00", "1080.00", "1080.00"),
        ("2024-02-01", "DINING"): ("Restaurants & Dining", 1, "20.00", "20.00", "20.00"),
        ("2024-02-29", "CRYPTO"): (None, 1, "1500.00", "1500.00", "1500.00"),
    }
    ids = sorted((r.spend_date, r.id) for r in mart)
    assert [i for _, i in ids] == sorted(i for _, i in ids) and sorted(r.id for r in mart) == list(range(1, 7))


def test_monthly_mart(fact):
    got = {(r.txn_year, r.txn_month): (r.total_txns, str(r.total_amount_usd), str(r.avg_daily_txns),
                                       r.total_customers, r.credit_txns, r.debit_txns)
           for r in marts.monthly_txn_volume(fact, RUN_TS).collect()}
    assert got == {(2024, 1): (5, "4343.17", "2.00", 3, 1, 4), (2024, 2): (2, "1520.00", "1.00", 2, 0, 2)}


def test_category_report_order(fact, categories):
    daily = marts.daily_spend_by_category(fact, categories, RUN_TS)
    rows = marts.top_categories_rows(daily).orderBy(
        marts._top_categories_order()).collect()
    assert [r.category_code for r in rows] == ["GROCERIES", "CRYPTO", "SALARY", "RENT", "DINING"]
    assert rows[0].total_txns == 3 and rows[0].total_spend_usd == Decimal("2263.17")
    assert rows[0].avg_txn == Decimal("1105.80")


def test_alerts(fact):
    summary = {r.rule: (r.value, r.alert, r.healthy) for r in alerts.alert_summary(fact).collect()}
    assert summary == {
        "large_transactions": (Decimal("4.00"), False, False),
        "failure_rate": (Decimal("20.00"), False, False),
        "duplicates": (Decimal("2.00"), True, False),
    }
    rate = alerts.check_failure_rate(fact).first()
    assert (rate.total, rate.failed, rate.pending) == (10, 2, 1)
    assert rate.pending_rate == Decimal("10.00")
    assert [r.txn_id for r in alerts.top_large_transactions(fact).collect()] == ["T05", "T07", "T04"]
    assert [r.txn_id for r in alerts.duplicate_samples(fact).collect()] == ["T05", "T06"]
