"""Running counts kept as a log of what each batch added.

A batch appends its own few rows and touches nothing else. Readers sum the log. A row is known by its
batch and key, so a batch that is logged again, after a crash or by a retry, adds nothing. ``compact``
folds the log into one row per key now and then and records which batches are in it.

Everything is plain Parquet written by Spark: ``log/epoch=<n>`` takes the appended rows since the n-th
compaction, ``folded/epoch=<n>`` holds that compaction's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def finished_numbers(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The n of all ``folder/name=<n>`` that Spark has written to the end, in ascending order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(x.getPath().getParent().getName().split("=")[1]) for x in found or ())


class DeltaLog:
    """Sums of ``value`` per key; ``keys`` is a schema such as ``video_id string``.

    One stream or job numbers the batches of a log. A batch may run again, with the same rows, at any
    time. Compact between batches of that job: a batch that a crash left half written must run again
    before it is folded.
    """

    def __init__(self, spark: SparkSession, root: str, keys: str = "video_id string", value: str = "views"):
        self.spark, self.root, self.value = spark, root.rstrip("/"), value
        self.keys = [x.split()[0] for x in keys.split(", ")]
        self._log_schema = f"batch_id long, {keys}, {value} long"
        self._folded_schema = f"{keys}, {value} long, last_batch_id long, is_batch boolean"

    def _epoch(self) -> int:
        return max(finished_numbers(self.spark, f"{self.root}/folded", "epoch"), default=0)

    def append(self, deltas: DataFrame, batch_id: int | None = None) -> None:
        """Log the rows of one batch, or of several if they have their own ``batch_id`` column."""
        if batch_id is not None:
            deltas = deltas.withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows = deltas.select("batch_id", *self.keys, F.col(self.value).cast("long").alias(self.value))
        rows.write.mode("append").parquet(f"{self.root}/log/epoch={self._epoch()}")

    def _parts(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Folded sums, folded batch ids and the logged rows that no folded batch holds, each once."""
        epoch = self._epoch()
        folded = self.spark.createDataFrame([], self._folded_schema)
        if epoch:
            folded = self.spark.read.schema(self._folded_schema).parquet(f"{self.root}/folded/epoch={epoch}")
        # A batch may have been on its way to the epoch before while that one was folded.
        epochs = [n for n in finished_numbers(self.spark, f"{self.root}/log", "epoch") if n >= epoch - 1]
        log = self.spark.createDataFrame([], self._log_schema)
        if epochs:
            log = self.spark.read.schema(self._log_schema).parquet(*(f"{self.root}/log/epoch={n}" for n in epochs))
        batches = folded.where("is_batch").select(F.col("last_batch_id").alias("batch_id"))
        return folded.where("NOT is_batch").drop("is_batch"), batches, log.join(batches, "batch_id", "left_anti").distinct()

    def _sums(self, folded: DataFrame, log: DataFrame) -> DataFrame:
        rows = folded.unionByName(log.withColumnRenamed("batch_id", "last_batch_id"))
        return rows.groupBy(*self.keys).agg(F.sum(self.value).alias(self.value), F.max("last_batch_id").alias("last_batch_id"))

    def read(self) -> DataFrame:
        """One row per key: its sum over all batches and the last batch that holds it."""
        folded, _, log = self._parts()
        return self._sums(folded, log)

    def compact(self) -> None:
        """Fold all logged rows into one per key; later reads start from these.

        The result counts from the moment it is whole, so readers and a crash see the old state or the new.
        """
        folded, batches, log = self._parts()
        batches = batches.union(log.select("batch_id")).distinct()
        marks = batches.select(F.col("batch_id").alias("last_batch_id"), F.lit(True).alias("is_batch"))
        rows = self._sums(folded, log).withColumn("is_batch", F.lit(False)).unionByName(marks, allowMissingColumns=True)
        # An attempt that broke off has left no finished folder; its number is used again.
        rows.write.mode("overwrite").parquet(f"{self.root}/folded/epoch={self._epoch() + 1}")
