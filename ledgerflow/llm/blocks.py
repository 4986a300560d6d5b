"""Documents written once in blocks of bounded size, for work that visits them in several turns.

The blocks are buckets of a stored table.  What a later turn sends to a block meets
its documents there, so only the messages move, and a lost machine costs no more
than reading a block again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sources.store import new_run_root

#: Spark's usual limit for the buckets of a table; beyond it a bucket holds several blocks.
MOST_BUCKETS = 100_000


class Blocks:
    """Rows in blocks of about ``most`` units of ``size``, and tables of messages to them."""

    def __init__(self, rows: DataFrame, size: Column, most: int):
        self.spark = rows.sparkSession
        self._root = new_run_root(self.spark, "blocks")
        total = rows.agg(F.sum(size)).first()[0] or 0
        self.number = int(min(total // most + 1, MOST_BUCKETS))
        given = rows.withColumns({"block": F.spark_partition_id().cast("long"), "size": F.coalesce(size, F.lit(0)).cast("long")})

        def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            before = 0
            for batch in batches:
                ends = before + np.cumsum(batch["size"].to_numpy())
                block = (batch["block"].to_numpy() << 32) + ends // most
                before = int(ends[-1]) if len(ends) else before
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(block)], batch.schema.names[:-1])

        self.rows = self.append(given.mapInArrow(
            numbered, T.StructType([*rows.schema.fields, T.StructField("block", T.LongType())])), "rows")

    def append(self, rows: DataFrame, name: str) -> DataFrame:
        """Add rows with a ``block`` column to a stored table and return the whole table."""
        path = f"{self._root}/{name}"
        table = f"{name}_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        (rows.write.mode("append").option("path", path).option("compression", "zstd")
         .bucketBy(self.number, "block").saveAsTable(table))
        return self.spark.table(table)

    def send(self, rows: DataFrame, name: str) -> DataFrame:
        """Like ``append`` for rows that come from anywhere: they first move to their bucket."""
        table = self.append(rows.repartition(self.number, "block"), name)
        # Spark deletes the files of finished shuffles only after a collection on the driver, and turns follow fast.
        self.spark._jvm.System.gc()
        return table
