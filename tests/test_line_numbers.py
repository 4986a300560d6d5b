"""Ids that follow the landing order, and where the rows go for them."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.ids import number_lines


@pytest.mark.parametrize("lines", [
    range(70_000), range(3, 70_000, 3), [*range(40_000), 7, 7], [-5, -40_000, 0, 9, 1 << 40, (1 << 40) + 7], []])
def test_ids_follow_the_lines_without_gaps(spark, lines):
    shuffled = random.Random(1).sample(list(lines), len(lines))
    rows = spark.createDataFrame([(n,) for n in shuffled], "line_no long").repartition(3)
    got = sorted((r.id, r.line_no) for r in number_lines(rows).collect())
    assert got == list(enumerate(sorted(lines), start=1))


def test_lines_with_gaps_are_numbered_where_they_are(spark, tmp_path):
    spark.range(0, 100_000, 3).withColumnRenamed("id", "line_no").write.parquet(str(tmp_path / "feed"))
    numbered = number_lines(spark.read.parquet(str(tmp_path / "feed")).withColumn("text", F.lit("x")))
    numbered.collect()
    plan = numbered._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "row_number" not in plan
