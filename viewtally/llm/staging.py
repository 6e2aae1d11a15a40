"""Intermediate results that must be fixed once and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viewtally.session import run_dir


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and return the stored rows.

    Later steps read the files instead of recomputing their lineage, any executor can read them
    again, and their size is known, so Spark broadcasts them only while they are small.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
