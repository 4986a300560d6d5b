"""Physical plan of the fact: one shuffle on txn_id, the rate lookup broadcast, no Python UDFs."""

import os

from ledgerflow.operators.fact import LoadAudit, transform_audit
from ledgerflow.plans.inputs import Inputs
from ledgerflow.session import counting_session


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan(spark, data_root):
    inputs = Inputs(spark, os.path.join(data_root, "sf0.001"))
    fact = inputs.fact()
    fact.write.format("noop").mode("overwrite").save()
    plan = _plan(fact)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert plan.count("hashpartitioning(txn_id") == 1


def test_the_load_counts_its_audit_without_reading_the_feed_twice(spark, data_root, tmp_path):
    inputs = Inputs(counting_session(spark), os.path.join(data_root, "sf0.001"))
    audit = LoadAudit()
    loaded = inputs.fact(audit)
    assert loaded._jdf.queryExecution().optimizedPlan().toString().count("txn_feed") <= 1
    loaded.write.parquet(str(tmp_path / "fact"))
    assert audit.numbers() == transform_audit(inputs.feed()).first().asDict()
