"""Reading the input tables and keeping output tables that are replaced atomically.

Input tables are Parquet files or folders. Output tables are ``ReplaceableTable`` folders: each
write lands in a fresh version folder, and a numbered commit file, which appears whole and only if
absent, names the live version. Readers resolve the newest commit and read that one folder, so they see the old
table or the new one, never a mix; two writers racing for the same commit number cannot both win.
Files go through the Hadoop file system API, so the same code serves local disks, HDFS and
object stores.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from viewtally.schemas import LEDGER
from viewtally.session import run_dir


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_counts(spark: SparkSession, location: str | None = None, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """Scan a count table from files or a database.

    For ``fmt="jdbc"`` pass ``url`` and ``dbtable`` in ``options``, plus ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions`` to read in parallel ranges instead of
    through one connection.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    return reader.load() if fmt == "jdbc" else reader.load(location)


def overwrite_counts(counts: DataFrame, location: str | None = None, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> None:
    """Replace a count table's contents with ``counts``.

    A database table is truncated and reloaded (keeping its constraints); for file tables use
    ``ReplaceableTable.replace``, which switches versions atomically.
    """
    if fmt == "jdbc":
        (counts.write.format("jdbc").mode("overwrite").option("truncate", "true")
         .options(**(options or {})).save())
        return
    ReplaceableTable(counts.sparkSession, location).replace(counts)


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new folder in the session's shared folder and read it back.

    Used where a plan needs the same intermediate twice: the work before it runs once, and the
    written table also cuts the lineage, so a lost executor does not redo it.
    """
    location = f"{run_dir(df.sparkSession, job)}/data"
    df.write.parquet(location)
    return df.sparkSession.read.parquet(location)


class _Files:
    """The file operations that commits need, on the Hadoop file system that holds a path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._jvm = spark, spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        root = self._jvm.org.apache.hadoop.fs.Path(path)
        self.fs = root.getFileSystem(self._conf)
        self.root = self.fs.makeQualified(root)

    def path(self, *parts: str):
        return self._jvm.org.apache.hadoop.fs.Path("/".join([self.root.toString(), *parts]))

    def list_names(self, *parts: str) -> list[str]:
        folder = self.path(*parts)
        return [s.getPath().getName() for s in self.fs.listStatus(folder)] if self.fs.exists(folder) else []

    def read_text(self, *parts: str) -> str:
        stream = self.fs.open(self.path(*parts))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, text: str, *parts: str) -> bool:
        """Create a file that appears with its whole text; False if it already exists."""
        target, draft = self.path(*parts), self.path(*parts[:-1], f".{uuid.uuid4().hex}")
        out = self.fs.create(draft, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        hadoop = self._jvm.org.apache.hadoop.fs
        no_overwrite = self._spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            hadoop.FileContext.getFileContext(self.fs.getUri(), self._conf).rename(draft, target, no_overwrite)
        except Py4JJavaError:
            self.fs.delete(draft, False)
            if self.fs.exists(target):
                return False
            raise
        return True


class ReplaceableTable:
    """A table folder whose contents are replaced in one atomic step.

    A commit names the folders of the live data and a ledger of the batches they include, so both
    change together.
    """

    COMMITS = "_commits"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = _Files(spark, self.root)
        self._pin: tuple[int, dict] | None = None

    def _latest(self) -> tuple[int, dict]:
        """Number and entry of the live commit; -1 and nothing before the first one."""
        if self._pin is not None:
            return self._pin
        names = [n for n in self._files.list_names(self.COMMITS) if n.endswith(".json")]
        if not names:
            return -1, {}
        return int(max(names).split(".")[0]), json.loads(self._files.read_text(self.COMMITS, max(names)))

    def pinned(self) -> ReplaceableTable:
        """The table as it is now, for changes that depend on what is read.

        Reads stay on this version, and a write fails if another writer has committed since.
        """
        if self._pin is not None:
            return self
        fixed = ReplaceableTable(self.spark, self.root)
        fixed._pin = self._latest()
        return fixed

    def exists(self) -> bool:
        return self._latest()[0] >= 0

    def location(self) -> str | None:
        return self._latest()[1].get("location")

    def partitions(self) -> dict[str, str] | None:
        """Partition value to folder for a table stored in parts; None otherwise."""
        return self._latest()[1].get("parts")

    def read(self, schema: str | None = None, only: list[str] | None = None) -> DataFrame:
        """The live contents; an empty frame of ``schema`` if nothing was committed yet.

        Of a table stored in parts, ``only`` names the partitions to read.
        """
        number, entry = self._latest()
        if "location" in entry:
            return self.spark.read.parquet(entry["location"])
        paths = [path for part, path in entry.get("parts", {}).items() if only is None or part in only]
        if paths:
            return self.spark.read.option("basePath", f"{self.root}/parts").parquet(*paths).drop("v")
        if number < 0 and schema is None:
            raise FileNotFoundError(f"no table committed at {self.root}")
        return self.spark.createDataFrame([], schema or entry["schema"])

    def ledger(self) -> DataFrame:
        """Batches that the live version includes, by the source that numbers them."""
        path = self._latest()[1].get("ledger")
        return self.spark.read.schema(LEDGER).parquet(path) if path else self.spark.createDataFrame([], LEDGER)

    def _commit(self, entry: dict, before: int, ledger: DataFrame | None = None) -> int:
        if ledger is not None:
            entry["ledger"] = f"{self.root}/l-{uuid.uuid4().hex}"
            ledger.write.parquet(entry["ledger"])
        if not self._files.create_text(json.dumps(entry), self.COMMITS, f"{before + 1:020d}.json"):
            raise RuntimeError(f"concurrent write to {self.root}; commit {before + 1} already exists")
        if self._pin is not None:
            self._pin = before + 1, entry
        return before + 1

    def adopt(self, location: str) -> int:
        """Make existing Parquet data at ``location`` the live version without copying it."""
        return self._commit({"location": location}, self._latest()[0])

    def replace(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> int:
        """Write ``df`` as the new live version and return its commit number.

        ``df`` may read the current version (of a ``pinned`` table, if no other change may come
        between). Old versions stay in place for readers that are still scanning them.
        """
        before, location = self._latest()[0], f"{self.root}/v-{uuid.uuid4().hex}"
        write_partitioned(df, location, partition_by)
        return self._commit({"location": location}, before)

    def replace_partitions(self, df: DataFrame, column: str, touched: list[str],
                           ledger: DataFrame | None = None) -> int:
        """Replace the partitions ``touched`` (values of ``column``) with ``df``; keep the rest.

        A merge so costs the partitions it touches, not the table. If the live version isn't stored
        in parts yet, ``df`` must hold the whole table.
        """
        before, entry = self._latest()
        tag = f"v={uuid.uuid4().hex}"
        write_partitioned(df, f"{self.root}/parts/{tag}", (column,))
        parts = {k: v for k, v in entry.get("parts", {}).items() if k not in touched}
        parts |= {name.split("=", 1)[1]: f"{self.root}/parts/{tag}/{name}"
                  for name in self._files.list_names("parts", tag) if name.startswith(f"{column}=")}
        return self._commit({"parts": parts, "schema": df.schema.simpleString()}, before, ledger)


def write_partitioned(df: DataFrame, location: str, columns: tuple[str, ...], mode: str = "errorifexists") -> None:
    """Write ``df`` with a folder per value of ``columns``.

    Rows are first gathered by these columns into tasks of even size, large values split over
    several, so the number of files follows the size of the data, not the number of tasks.
    """
    if columns:
        df.hint("rebalance", *columns).write.mode(mode).partitionBy(*columns).parquet(location)
    else:
        df.write.mode(mode).parquet(location)


def rewrite_touched(table: ReplaceableTable, changes: DataFrame, column: str, value,
                    rebuild, columns: tuple[str, ...], schema: str,
                    ledger: DataFrame | None = None) -> DataFrame:
    """Merge ``changes`` into ``table``, rewriting only the partitions they touch.

    ``value`` is the column expression that names a row's partition (for example the UTC date of
    its window). ``rebuild(existing)`` receives the current rows (``columns``) of the touched
    partitions and returns their complete new rows. The touched values are collected to the
    driver; there is one per partition, so they stay few however large the table grows. A table
    that is not yet partitioned is converted in the same commit, and ``ledger`` is committed
    with the data. Fails if another writer commits meanwhile. Returns the table after the commit.
    """
    table = table.pinned()
    touched = sorted({str(r[0]) for r in changes.select(value.alias("_p")).distinct().collect()})
    existing = table.read(schema, touched).select(*columns)
    table.replace_partitions(rebuild(existing).withColumn(column, value), column, touched, ledger)
    return table.read(schema)
