"""Checks on the message log and on the count tables.

None of these collects data on the driver: each is a keyed aggregation or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.operators.decode import validate_requests
from viewtally.sources.tables import stage

# Messages per block when scanning a partition's log in offset order.
OFFSET_BLOCK = 1 << 20


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Payloads stored more than once: key, value, messages, copies.

    Rows are grouped by (key, value) bytes, a null key equal to a null key. ``messages`` counts
    distinct (topic, partition, offset) in a group and ``copies`` its rows, so messages above 1
    marks a retried publish and copies above messages marks copies in the dump.
    """
    per_message = (records.groupBy("key", "value", "topic", "partition", "offset")
                   .agg(F.count(F.lit(1)).alias("_n")))
    grouped = per_message.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("_n").alias("copies"))
    return grouped.where(F.col("copies") > 1)


def running_max_before(views: DataFrame, group: str, order: str, value: str,
                       block: int = OFFSET_BLOCK) -> DataFrame:
    """Adds ``ahead``: the max of ``value`` over rows of the same ``group`` with a lower ``order``.

    A plain window over ``group`` would put a whole log partition in one task. Instead the scan
    runs in two levels: rows are cut into blocks of ``block`` consecutive orders, each block's
    max is taken by aggregation, a window over the (few) block maxima gives the max of all earlier
    blocks, and a window inside each block adds the earlier rows of that block. The blocked rows
    are written once, since both levels read them.
    """
    blocked = stage(views.withColumn("_block", F.floor(F.col(order) / F.lit(block))),
                    "running_max")
    block_max = blocked.groupBy(group, "_block").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prior = block_max.select(group, "_block", F.max("_bmax").over(earlier).alias("_prior"))
    inside = (Window.partitionBy(group, "_block").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    scanned = blocked.withColumn("_within", F.max(value).over(inside))
    joined = scanned.join(prior, [group, "_block"], "left")
    return joined.withColumn("ahead", F.greatest("_prior", "_within")).drop(
        "_block", "_prior", "_within")


def late_views(views: DataFrame, lateness_us: int = 3_600_000_000) -> DataFrame:
    """Views that arrived more than ``lateness_us`` behind a newer view of their partition.

    ``ahead`` is the latest event time among the partition's earlier offsets; a view is late when
    ahead exceeds its own time by more than the lateness. Columns: partition, offset, video_id,
    event_time, lag_us.
    """
    timed = views.where(F.col("event_time").isNotNull()).select(
        "partition", "offset", "video_id", "event_time")
    scanned = running_max_before(timed, "partition", "offset", "event_time")
    lag = F.unix_micros("ahead") - F.unix_micros("event_time")
    return (scanned.withColumn("lag_us", lag).where(F.col("lag_us") > lateness_us)
            .select("partition", "offset", "video_id", "event_time", "lag_us"))


def totals_vs_hourly(videos: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per non-null video in either table: total, hourly_sum, difference = total - hourly_sum.

    ``total`` is null when the video is absent from the totals or its total is null;
    ``hourly_sum`` is 0 when it has no hourly rows.
    """
    sums = (hourly.where(F.col("video_id").isNotNull())
            .groupBy("video_id").agg(F.sum("view_count").alias("hourly_sum")))
    totals = videos.where(F.col("video_id").isNotNull()).select(
        "video_id", F.col("views_count").alias("total"))
    joined = totals.join(sums, "video_id", "full_outer")
    hourly_sum = F.coalesce(F.col("hourly_sum"), F.lit(0)).cast("long")
    return joined.select("video_id", "total", hourly_sum.alias("hourly_sum"),
                         (F.col("total") - hourly_sum).alias("difference"))


def repeated_requests(requests: DataFrame, gap_seconds: int = 20) -> DataFrame:
    """Runs of accepted requests with one body, each at most ``gap_seconds`` after the one before.

    ``requests`` has received_at and body; rows equal in both are one request logged twice. Requests
    without a user_id take no part. All requests of a body within one fixed step of that length belong together,
    so they are counted before the search for gaps, and even a body that is sent all the time leaves one row a step.
    Columns: body, first_received_at, last_received_at, user_id, video_id, requests, surplus_views.
    """
    gap = gap_seconds * 1_000_000
    sent = validate_requests(requests.select("received_at", "body").distinct()).where("accepted AND user_id <> ''")
    at = F.unix_micros("received_at")
    ids = [F.first(c).alias(c) for c in ("user_id", "video_id", "owner_id")]
    steps = (sent.groupBy("body", F.floor(at / F.lit(gap)).alias("step"))
             .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("n"), *ids))
    in_order = Window.partitionBy("body").orderBy("first")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True)).cast("int")
    runs = steps.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_order))
    found = runs.groupBy("body", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("requests"), *ids)
    surplus = F.when(F.col("user_id") == F.col("owner_id"), 0).otherwise(F.col("requests") - 1)
    return found.where("requests > 1").select(
        "body", F.timestamp_micros("first").alias("first_received_at"), F.timestamp_micros("last").alias("last_received_at"),
        "user_id", "video_id", "requests", surplus.alias("surplus_views"))


def drifted_windows(stored: DataFrame, counted: DataFrame) -> DataFrame:
    """Windows whose stored counts differ from those recomputed from the log.

    Both have start_time, end_time, video_id and view_count; missing video ids are one video. Columns: start_time,
    end_time, stored_views, log_views, and how many videos only the log has (missing_videos), only the table
    has (surplus_videos) or both have with different counts (wrong_videos).
    """
    window, zero = ["start_time", "end_time"], F.lit(0).cast("long")
    both = stored.select(*window, "video_id", F.col("view_count").alias("stored"), F.lit(None).cast("long").alias("log")).unionByName(
        counted.select(*window, "video_id", F.lit(None).cast("long").alias("stored"), F.col("view_count").alias("log")))
    videos = both.groupBy(*window, "video_id").agg(F.sum("stored").alias("stored"), F.sum("log").alias("log"))
    per_window = videos.groupBy(*window).agg(
        F.coalesce(F.sum("stored"), zero).alias("stored_views"), F.coalesce(F.sum("log"), zero).alias("log_views"),
        F.count_if(F.col("stored").isNull()).alias("missing_videos"), F.count_if(F.col("log").isNull()).alias("surplus_videos"),
        F.count_if(F.col("stored") != F.col("log")).alias("wrong_videos"))
    return per_window.where("missing_videos + surplus_videos + wrong_videos > 0")
