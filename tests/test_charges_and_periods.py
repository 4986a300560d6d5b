"""Double charges under other spellings, unusual spend, and customers of any period, on small or stored rows."""

import datetime as dt
import itertools
import os
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.operators import insights, quality

FACT = "txn_id string, txn_date date, account_id string, currency string, amount_usd decimal(15,2), merchant_name string"


def _groups(name):
    plain = re.sub(r"[^\w]|_", "", name.lower())
    return {plain[i:i + 3] for i in range(max(1, len(plain) - 2))} if plain else set()


def test_charges_of_one_merchant_meet_however_it_is_spelled(spark):
    # Made-up purchases: few accounts, amounts and merchants, so that many agree.
    draw = random.Random(7)
    names = ["Café Blume", "CAFE-BLUME", "café  blume!", "Cafe Blume 24", "Kino", "KI NO", "A1", "a-1", "--", "?!", "Blumenladen"]
    rows = [(f"T{i:03d}", dt.date(2024, 1, 1) + dt.timedelta(draw.randint(0, 9)), draw.choice("AB"), "EUR",
             Decimal(draw.choice([5, 7])), draw.choice(names)) for i in range(120)]
    wanted = {}
    for a, b in itertools.combinations(sorted(rows), 2):
        left, right = _groups(a[5]), _groups(b[5])
        if a[2:5] == b[2:5] and a[5] != b[5] and abs((a[1] - b[1]).days) <= 3 and left | right:
            share = len(left & right) / len(left | right)
            if share >= 0.5:
                wanted[a[0], b[0]] = share
    fact = spark.createDataFrame(rows, FACT).withColumns({"status": F.lit("success"), "txn_type": F.lit("debit")})
    got = insights.double_charges_across_spellings(fact).collect()
    assert len(got) == len(wanted) > 50
    assert {(r.txn_id, r.other_txn_id): r.similarity for r in got} == wanted


def test_a_day_far_from_the_usual_spend_is_reported(spark):
    def rows(category, amounts):
        return [(dt.date(2024, 1, 1) + dt.timedelta(i), category, Decimal(a)) for i, a in enumerate(amounts)]
    schema = "spend_date date, category_code string, total_amount_usd decimal(25,2)"
    table = [*rows("FOOD", [100, 103, 99, 101, 100, 98, 102, 104, 900]), *rows("FUEL", [10, 11, 12])]
    mart = spark.createDataFrame(table, schema)
    gate = {(r.category_code, r.spend_date.day): r for r in quality.spend_volume_gate(mart, mart).collect()}
    assert gate["FOOD", 8].passed and not gate["FOOD", 9].passed
    assert (gate["FOOD", 9].usual_usd, gate["FOOD", 9].usual_deviation) == (Decimal("100.500"), Decimal("1.500"))
    assert gate["FOOD", 7].passed is None and gate["FUEL", 3].passed is None
