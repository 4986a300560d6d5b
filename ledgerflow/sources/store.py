"""A versioned table store on plain Parquet with one-step replacement.

Each table lives in ``<root>/<layer>/<table>/`` as numbered version folders.
A replacement writes a new version folder, checks it, and writes the folder's
``_SUCCESS`` marker last, and readers always pick the newest version
that has one.  So a failed or interrupted write is never visible, readers keep
seeing the previous rows whole, and the switch happens in one file creation.
New rows may be computed from the table's own current version.

Replaced versions stay until ``remove_superseded`` is called, as a reader may still
use them.  It deletes only what the same process wrote; ``leftovers`` names the
folders that other processes left, for the storage's own clean-up.

One writer per table is assumed, as in a scheduled batch.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schemas import REQUIRED_IDS, TABLE_DEFAULTS, TABLE_KEYS, TABLES

log = logging.getLogger(__name__)

_VERSION_PREFIX = "version-"
_MARKER = "_SUCCESS"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for job output.

    That is ``spark.checkpoint.dir``.  Only a session on one machine may leave it
    unset and use its SQL warehouse folder, which needn't be shared there.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work root for one run's tables and files."""
    return f"{work_root(spark)}/ledgerflow/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the session's checkpoint folder; name one under the work root only when unset."""
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(configured or work_root(spark) + "/ledgerflow/checkpoints")


class FileSystem:
    """Listing and marker checks through the cluster's Hadoop file system."""

    #: Folders that this process wrote.  No other folder is ever deleted as superseded.
    made: set[str] = set()

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def is_dir(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())

    def list_files(self, path: str) -> list[str]:
        """Names of the files in a folder, in order of their UTF-8 bytes, without hidden ones."""
        fs, p = self._fs(path)
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
        return sorted((n for n in names if n[0] not in "._"), key=lambda n: n.encode())

    def first_line(self, path: str) -> str:
        fs, p = self._fs(path)
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
        try:
            return reader.readLine() or ""
        finally:
            reader.close()

    def touch(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.create(p).close()

    def delete_own(self, path: str) -> None:
        """Delete a folder that the caller made itself in this run."""
        fs, p = self._fs(path)
        fs.delete(p, True)

    def delete_made(self, paths: list[str]) -> list[str]:
        """Delete those of the folders that this process wrote; return the others."""
        for path in self.made.intersection(paths):
            self.delete_own(path)
            self.made.discard(path)
        return [p for p in paths if self.exists(p)]

    def move_only_part(self, folder: str, path: str) -> None:
        """Give the one part file in a folder that the caller just wrote the name ``path``."""
        fs, p = self._fs(folder)
        (part,) = [s.getPath() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")]
        if self.exists(path) or not fs.rename(part, self._jvm.org.apache.hadoop.fs.Path(path)):
            raise FileExistsError(f"{path} can't be written; is there one already?")
        self.delete_own(folder)

    def mkdirs(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.mkdirs(p)


class Warehouse:
    """The staging, warehouse and mart layers under one root folder.

    A ``named`` warehouse can be read from SQL by layer and table name, such as
    mart.monthly_txn_volume.  Its names always give the present rows: they move with
    each replacement.  They live in the session, so a later session opens the same
    root again and needs no database.  The warehouse opened last has the names.
    """

    def __init__(self, spark: SparkSession, root: str, named: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark)
        self.named = named
        if named:
            self.name_tables()

    def table_dir(self, table: str) -> str:
        layer, name = table.split(".", 1)
        return f"{self.root}/{layer}/{name}"

    def _versions(self, table: str) -> list[str]:
        return [d for d in self._files.list_dirs(self.table_dir(table))
                if d.startswith(_VERSION_PREFIX)]

    def current_version(self, table: str) -> str | None:
        """Folder of the newest committed version, or None."""
        base = self.table_dir(table)
        for name in reversed(self._versions(table)):
            if self._files.exists(f"{base}/{name}/{_MARKER}"):
                return f"{base}/{name}"
        return None

    def exists(self, table: str) -> bool:
        return self.current_version(table) is not None

    def read(self, table: str) -> DataFrame:
        """The table's committed rows."""
        path = self.current_version(table)
        if path is None:
            raise FileNotFoundError(f"table {table} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace the table's rows in one step and return the stored rows."""
        return self.replace_checked({table: rows})[table]

    def replace_checked(self, tables: dict[str, DataFrame],
                        check: Callable[..., None] = lambda *rows: None) -> dict[str, DataFrame]:
        """Replace several tables once all are written and ``check`` accepts their stored rows.

        Rows are conformed to each table's declared schema first.  ``check`` gets the
        tables' new rows in order and raises to refuse them.  After any failure every
        table keeps its previous version, and the new ones are deleted.
        """
        made: dict[str, str] = {}
        try:
            for table, rows in tables.items():
                rows = conform(rows, table) if table in TABLES else rows
                versions = self._versions(table)
                last = int(versions[-1][len(_VERSION_PREFIX):].split("-")[0]) if versions else 0
                target = f"{self.table_dir(table)}/{_VERSION_PREFIX}{last + 1:08d}-{uuid.uuid4().hex[:8]}"
                made[table] = target
                self._files.made.add(target)
                # The marker that makes a version visible is written below, not by the job.
                (rows.write.mode("errorifexists").option("compression", "zstd")
                 .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(target))
            stored = {table: self.spark.read.parquet(path) for table, path in made.items()}
            check(*stored.values())
        except BaseException:
            for path in made.values():
                self._files.delete_own(path)
            raise
        for path in made.values():
            self._files.touch(f"{path}/{_MARKER}")
        if self.named:
            self._name({table: path for table, path in made.items() if table in TABLES})
        return stored

    def _name(self, versions: dict[str, str]) -> None:
        for table, path in versions.items():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
            self.spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM parquet.`{path.replace('`', '``')}`")

    def name_tables(self) -> list[str]:
        """Let SQL read each stored table by its name, from now on also after replacements."""
        self.named = True
        versions = {table: self.current_version(table) for table in TABLES if self.exists(table)}
        self._name(versions)
        return list(versions)

    def leftovers(self) -> list[str]:
        """Folders that hold no current rows: replaced versions and unfinished ones."""
        tables = [f"{layer}.{name}" for layer in self._files.list_dirs(self.root)
                  for name in self._files.list_dirs(f"{self.root}/{layer}")]
        return [path for table in tables for path in
                (f"{self.table_dir(table)}/{v}" for v in self._versions(table)) if path != self.current_version(table)]

    def remove_superseded(self) -> None:
        """Delete what later replacements made useless, once nothing reads it any more.

        Call it between runs.  Only folders that this process wrote are deleted; others,
        such as those of a killed run, are logged.
        """
        left = self._files.delete_made(self.leftovers())
        if left:
            log.warning("not deleted, as another process wrote them: %s", ", ".join(left))
    def restore(self, tables: dict[str, DataFrame]) -> DataFrame:
        """Replace each table whose keys hold; one with a broken key keeps its stored rows.

        Returns (table_name, key_columns, row_count, violating_rows, loaded), a row per key.
        """
        report = []
        for table, rows in tables.items():
            found = [(table, ",".join(key), *key_violations(rows, key).first()) for key in TABLE_KEYS[table]]
            loaded = not any(violating for *_, violating in found)
            if loaded:
                self.replace(table, rows)
            report += [(*row, loaded) for row in found]
        return self.spark.createDataFrame(report, "table_name string, key_columns string, row_count long, "
                                                  "violating_rows long, loaded boolean")

    def create_tables(self, first_rows: dict[str, DataFrame] | None = None) -> DataFrame:
        """Create the three layers and six tables when absent; list their columns.

        A table that ``first_rows`` names starts with those rows, others start empty.
        """
        for table, schema in TABLES.items():
            self._files.mkdirs(self.table_dir(table))
            if not self.exists(table):
                self.replace(table, (first_rows or {}).get(table, self.spark.createDataFrame([], schema)))
        rows = []
        for table, schema in TABLES.items():
            defaults = TABLE_DEFAULTS.get(table, {})
            for f in schema.fields:
                rows.append((table, f.name, f.dataType.simpleString(), defaults.get(f.name)))
        return self.spark.createDataFrame(
            rows, "table_name string, column_name string, data_type string, default_value string"
        )


def conform(rows: DataFrame, table: str) -> DataFrame:
    """Cast rows to a stored table's schema, filling absent columns with defaults."""
    schema: T.StructType = TABLES[table]
    defaults = TABLE_DEFAULTS.get(table, {})
    present = set(rows.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
        elif f.name in defaults:
            c = F.expr(defaults[f.name])
        else:
            c = F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def key_violations(rows: DataFrame, key: list[str]) -> DataFrame:
    """(row_count, violating_rows): rows whose key another row has, too, or whose id is null.

    A null in a key of other columns is allowed and equals nothing.
    """
    whole = F.lit(True)
    for c in key:
        whole = whole & F.col(c).isNotNull()
    required = key[0] in REQUIRED_IDS
    return rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(F.when(whole, F.col("n") > 1).otherwise(F.lit(required)), F.col("n"))),
                   F.lit(0)).alias("violating_rows"))
