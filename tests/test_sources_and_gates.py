"""The CSV dialect, input presence checks and gates that stop the run."""


import pytest
from pyspark.sql import types as T

from ledgerflow.operators import quality
from ledgerflow.sources.feeds import MissingInputError, load_fx_rates, validate_files


def test_missing_inputs_are_all_named(spark, tmp_path):
    present = str(tmp_path / "fx_feed.parquet")
    spark.createDataFrame([(1, "USD", "1.0")], "line_no bigint, currency string, rate_to_usd string") \
        .write.parquet(present)
    empty = str(tmp_path / "customer_feed.parquet")
    spark.createDataFrame([], "line_no bigint").write.parquet(empty)
    with pytest.raises(MissingInputError) as err:
        validate_files(spark, {"txn_feed": str(tmp_path / "nope.parquet"),
                               "customer_feed": empty, "fx_feed": present})
    assert "txn_feed" in str(err.value) and "customer_feed" in str(err.value)
    assert "fx_feed" not in str(err.value)


def test_gates_stop_on_empty_tables(spark):
    empty = spark.createDataFrame([], "x int")
    some = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(quality.GateFailed):
        quality.enforce(quality.validate_row_counts(empty, some), "validate_row_counts")
    with pytest.raises(quality.GateFailed):
        quality.enforce(quality.validate_analytics(some, empty), "validate_analytics")
    ok = quality.enforce(quality.validate_row_counts(some, some), "validate_row_counts")
    assert [r.passed for r in ok.collect()] == [True, True]
