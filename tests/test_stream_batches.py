"""Feeds that land in many small files are taken together, with the same result."""

import glob
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import diff
from ledgerflow.operators.dimensions import load_customers
from ledgerflow.operators.fact import enrich
from ledgerflow.sources.store import work_root


def _commits(spark):
    root = work_root(spark).removeprefix("file:")
    return {p for p in glob.glob(f"{root}/ledgerflow/**/commits/*", recursive=True)}


def test_state_is_kept_on_disk(spark):
    from ledgerflow.session import state_session
    key = "spark.sql.streaming.stateStore.providerClass"
    assert state_session(spark).conf.get(key).endswith("RocksDBStateStoreProvider")
    assert spark.conf.get(key, None) is None


def _stream_folder(rows, folder, parts):
    """Land ``rows`` in files whose later ones hold earlier lines."""
    folder.mkdir()
    size = -(-rows.num_rows // parts)
    for k in range(parts):
        pq.write_table(rows.slice((parts - 1 - k) * size, size), folder / f"part-{k}.parquet")
        os.utime(folder / f"part-{k}.parquet", (k + 1, k + 1))
    return str(folder), "*.parquet"
