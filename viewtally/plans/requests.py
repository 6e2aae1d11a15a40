"""The add-view ingest path: validate request bodies, stamp arrival time, encode records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.operators import decode
from viewtally.session import run_dir
from viewtally.sources import streams
from viewtally.sources.tables import read_table

ENCODED_COLUMNS = ("received_at", "user_id", "video_id", "owner_id", "timestamp", "key", "value")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "view_requests")


def validate_view_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request row, accepted or rejected with the first failing rule, with parsed ids."""
    return decode.validate_requests(_requests(spark, tables_dir))


def _stamped(requests: DataFrame) -> DataFrame:
    checked = decode.validate_requests(requests)
    return decode.stamp_ingest_time(checked.where(F.col("accepted")))


def stamp_ingest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests with their arrival time as event time; client timestamps are dropped."""
    return _stamped(_requests(spark, tables_dir))


def encode_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamped views with their stream record: video id key bytes and a four-field JSON value."""
    return decode.encode_views(_stamped(_requests(spark, tables_dir))).select(*ENCODED_COLUMNS)


def rejected_request_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected requests per reason, with the number of distinct bodies among them."""
    checked = decode.validate_requests(_requests(spark, tables_dir))
    return (checked.where(~F.col("accepted"))
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("body").alias("distinct_bodies")))


def ingest_requests(requests: DataFrame, work: str, topic: streams.Target | None = None) -> DataFrame:
    """Validate, quarantine, stamp, encode and publish a batch of logged requests.

    Rows equal in every column are one request logged twice and count once. The checked requests
    are written once to ``work`` so that the quarantine and the publish read them without
    parsing again; rejected bodies go to ``work``/quarantine with their arrival time and reason,
    accepted views are published to ``topic`` (a folder under ``work`` by default). Returns the
    published rows.
    """
    spark = requests.sparkSession
    checked_path = f"{work}/checked"
    decode.validate_requests(requests.distinct()).write.mode("errorifexists").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    (checked.where(~F.col("accepted")).select("received_at", "body", "reason")
     .write.mode("errorifexists").parquet(f"{work}/quarantine"))
    encoded = decode.encode_views(decode.stamp_ingest_time(checked.where(F.col("accepted"))))
    target = topic or streams.Target(path=f"{work}/video-views")
    streams.publish(encoded.select(*ENCODED_COLUMNS), target)
    if target.format == "kafka":
        return encoded.select(*ENCODED_COLUMNS)
    return spark.read.format(target.format).load(target.path).select(*ENCODED_COLUMNS)


def ingest_view_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest job over the logged request table, publishing to a fresh folder."""
    return ingest_requests(_requests(spark, tables_dir), run_dir(spark, "ingest_view_requests"))
