"""Tables that streams keep: what a micro-batch writes, reads and leaves alone."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from ledgerflow.sources.store import Warehouse


def _rows(spark, *pairs):
    return spark.createDataFrame([*pairs], "id string, n long")


def _files(root):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{root}/**/*.parquet", recursive=True)}


def test_names_follow_replacements_and_a_new_opening_finds_them(spark, tmp_path):
    table, root = "warehouse.dim_category", str(tmp_path / "w")
    def rows(n):
        return spark.range(n).select(F.col("id").alias("category_id"), F.col("id").cast("string").alias("category_code"))
    wh = Warehouse(spark, root, named=True)
    for n in (12, 2):
        wh.replace(table, rows(n))
        assert spark.table(table).count() == n
    spark.sql(f"DROP VIEW {table}")
    assert len(wh.leftovers()) == 1
    again = Warehouse(spark, root, named=True)
    assert spark.sql(f"select count(*) from {table}").first()[0] == 2
    os.makedirs(os.path.join(root, "warehouse", "dim_category", "version-00000009-killed"))
    again.remove_superseded()
    assert [os.path.basename(p) for p in again.leftovers()] == ["version-00000009-killed"]
    assert spark.table(table).count() == 2
