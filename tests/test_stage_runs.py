"""Each stage of the daily batch run by itself, the table setup and the risk model."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerflow.plans import jobs
from ledgerflow.schemas import TABLES


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def test_stage_gates_count_what_was_stored(spark, data_dir):
    ingested = {r.table_name: r.row_count for r in jobs.ingest_run(spark, data_dir).collect()}
    assert ingested == {"staging.raw_transactions": jobs.stage_transactions(spark, data_dir).count(),
                        "warehouse.dim_customer": jobs.load_customers(spark, data_dir).count()}
    total, large, duplicates, passed = jobs.transform_run(spark, data_dir).first()
    assert (total, large, duplicates) == tuple(jobs.fact_profile(spark, data_dir).first()) and passed
    marts = {r.table_name: r.row_count for r in jobs.analytics_run(spark, data_dir).collect()}
    assert marts == {"mart.daily_spend_by_category": jobs.daily_spend_by_category(spark, data_dir).count(),
                     "mart.monthly_txn_volume": jobs.monthly_txn_volume(spark, data_dir).count()}
    assert jobs.alert_run(spark, data_dir).collect() == jobs.alert_summary(spark, data_dir).collect()


def test_setup_lists_every_column(spark, data_dir):
    listed = {(r.table_name, r.column_name) for r in jobs.create_tables(spark, data_dir).collect()}
    assert listed == {(table, c) for table, schema in TABLES.items() for c in schema.names}


def test_risk_model_ranks_unseen_failures(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    scored = jobs.failure_risk_model(spark, data_dir)
    assert scored.filter("p_failed is null or p_failed not between 0 and 1").count() == 0
    settled = (jobs.transform_transactions(spark, data_dir).filter("status in ('failed', 'success')")
               .select("txn_id", (F.col("status") == "failed").cast("double").alias("label")))
    unseen = scored.filter("in_holdout").join(settled, "txn_id")
    area = BinaryClassificationEvaluator(rawPredictionCol="p_failed").evaluate(unseen)
    assert unseen.count() >= 5000 and area >= 0.55
