"""Restoring tables with broken keys, SQL names of stored tables, and feeds delivered as CSV."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.quality import profile_table
from ledgerflow.plans.inputs import CsvInputs
from ledgerflow.plans.stages import DIM_CATEGORY, DIM_CUSTOMER
from ledgerflow.sources.feeds import MissingInputError
from ledgerflow.sources.store import Warehouse


def test_a_table_with_broken_keys_keeps_its_stored_rows(spark, data_root, tmp_path):
    customers, categories = (spark.read.parquet(os.path.join(data_root, "sf0.001", f"{t}.parquet"))
                             for t in ("customer_dim", "category_dim"))
    wh = Warehouse(spark, str(tmp_path / "w"))
    first = wh.restore({DIM_CUSTOMER: customers, DIM_CATEGORY: categories}).collect()
    assert [r.loaded for r in first] == [True] * 3 and all(r.row_count for r in first)
    twice = categories.unionByName(categories.limit(1).withColumn("category_code", F.lit(None).cast("string")))
    again = wh.restore({DIM_CUSTOMER: customers.limit(5), DIM_CATEGORY: twice}).collect()
    assert [(r.key_columns, r.violating_rows, r.loaded) for r in again] == [
        ("customer_id", 0, True), ("category_id", 2, False), ("category_code", 0, False)]
    wh.name_tables()
    assert spark.table("warehouse.dim_category").count() == categories.count()
    assert spark.sql("select count(*) from warehouse.dim_customer").first()[0] == 5


def test_profile_counts_missing_and_distinct_values(spark):
    rows = spark.createDataFrame([("", None), (" ", 1), ("a", 1), (None, 2)], "t string, n int")
    assert [tuple(r) for r in profile_table("x", rows).collect()] == [("x", "t", 4, 2, 3.0), ("x", "n", 4, 1, 2.0)]
    assert [r[2:] for r in profile_table("x", rows.limit(0)).collect()] == [(0, 0, 0.0)] * 2


def test_delivered_files_arrive_unchanged_and_in_order(spark, tmp_path):
    # Made-up records: columns in another order, an extra one, quotes, line breaks and a short row.
    (tmp_path / "customers.csv").write_bytes(
        'email,customer_id,extra,full_name,phone,city,country,account_type\n'
        'a@example.org,C2,x,"Ann ""\\"", B\r\nC", 1 ,,é,savings\n'
        'b@example.org,C1,x,,2,,\n'.encode())
    inputs = CsvInputs(spark, "", csv_dir=str(tmp_path))
    got = [tuple(r)[1:] for r in inputs.customer_batch().orderBy("line_no").collect()]
    assert got == [("C2", 'Ann "\\", B\r\nC', "a@example.org", " 1 ", "", "é", "savings"),
                   ("C1", "", "b@example.org", "2", "", "", "")]
    with pytest.raises(MissingInputError, match="txn_feed, fx_feed"):
        inputs.check()


@pytest.mark.parametrize("split", [None, 64])
def test_a_folder_of_files_counts_as_one_file(spark, tmp_path, split):
    # Made-up records in files of different sizes and column orders; small splits cut them up.
    folder, want = tmp_path / "fx_rates.csv", []
    folder.mkdir()
    for k, name in enumerate(["b.csv", "a2.csv", "a10.csv", "Z.csv", "é.csv"]):
        rows = [(f"{name}{i}", str(i)) for i in range(40 * k + 1)]
        head = "currency,rate_to_usd" if k % 2 else "rate_to_usd,x,currency"
        lines = [f"{c},{r}" if k % 2 else f"{r},,{c}" for c, r in rows]
        (folder / name).write_text("\n".join([head, *lines]) + "\n")
        want.append((name, rows))
    want = [row for _, rows in sorted(want) for row in rows]
    if split:
        for key in ("maxPartitionBytes", "openCostInBytes"):
            spark.conf.set(f"spark.sql.files.{key}", split)
    try:
        feed = CsvInputs(spark, "", csv_dir=str(tmp_path), multiline=not split).raw("fx_feed")
        got = sorted(feed.collect(), key=lambda r: r.line_no)
        assert feed.rdd.getNumPartitions() > 1
    finally:
        for key in ("maxPartitionBytes", "openCostInBytes"):
            spark.conf.unset(f"spark.sql.files.{key}")
    assert len({r.line_no for r in got}) == len(want)
    assert [(r.currency, r.rate_to_usd) for r in got] == want


def test_no_value_is_formatted_only_to_be_counted(spark):
    rows = spark.sql("select date'2024-05-01' + cast(id as int) d, cast(id as decimal(15,2)) m from range(3)")
    profile = profile_table("x", rows)
    assert [r.distinct_count for r in profile.collect()] == [3.0, 3.0]
    assert "as string" not in profile._jdf.queryExecution().optimizedPlan().toString().lower()
