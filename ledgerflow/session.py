"""Spark session settings suited to the batch: ANSI SQL, UTC, adaptive execution."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "ledgerflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs rely on.

    ANSI mode makes overflowing casts fail the query (so bad loads store
    nothing); the UTC session zone keeps timestamps without zone as written;
    adaptive execution coalesces small shuffles and splits skewed joins.

    Lookup tables (rates, categories, dimensions) are never broadcast by
    hint: Spark broadcasts a join side only when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold``, re-checks that on the runtime
    size of the shuffled side, and otherwise uses a sort-merge join.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
        # Post-shuffle partitions of about 128 MiB keep each task's sort and
        # aggregation memory bounded at any data size.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


_STATE_STORE = "spark.sql.streaming.stateStore"


def state_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` whose streams keep their state on disk.

    Spark's default holds the state of every key in the executors' memory.  A state
    store that ``spark`` names stays.
    """
    own = counting_session(spark)
    if spark.conf.get(f"{_STATE_STORE}.providerClass", None) is None:
        own.conf.set(f"{_STATE_STORE}.providerClass",
                     "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        own.conf.set(f"{_STATE_STORE}.rocksdb.boundedMemoryUsage", "true")
    return own


def counting_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` for jobs whose rows are counted with ``DataFrame.observe``.

    Spark can't serialise a session that has observed a query, which its machine
    learning needs, so ``spark`` itself is kept from observing.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key) and own.conf.get(key, None) != value:
            own.conf.set(key, value)
    return own
