"""Who watches what: viewers, first visits, rising videos and channels.

Inputs are counted views. Each count first collapses equal (video, viewer) rows before it shuffles, so
neither a hot video nor a bot viewer gathers its views in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.timefmt import utc_date
from viewtally.operators.ranking import top_k
from viewtally.sources.tables import stage


def daily_audience(views: DataFrame) -> DataFrame:
    """Views, viewers and first-time viewers per UTC day and video.

    ``views`` has video_id, user_id and event_time. An empty user_id names nobody and counts in views only.
    Columns: date, video_id, views, viewers, new_viewers.
    """
    visits = (views.where("event_time IS NOT NULL").groupBy("video_id", "user_id", utc_date(F.col("event_time")).alias("date"))
              .agg(F.count("*").alias("n")))
    first = F.min("date").over(Window.partitionBy("video_id", "user_id"))
    named = F.col("user_id") != ""
    return (visits.withColumn("first", first).groupBy("date", "video_id")
            .agg(F.sum("n").alias("views"), F.count_if(named).alias("viewers"),
                 F.count_if(named & (F.col("date") == F.col("first"))).alias("new_viewers")))


def rising_videos(views: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` videos that gained most views over the day before, for every UTC day.

    A day counts only if the day before has views of any video. Each day's count is also handed on to the
    next day, so one aggregation has both. Columns: date, position, video_id, view_count, previous_count, gain.
    """
    daily = stage(views.where("event_time IS NOT NULL").groupBy(utc_date(F.col("event_time")).alias("date"), "video_id")
                  .agg(F.count("*").alias("n")), "daily-counts")
    both = (daily.select("video_id", F.inline(F.array(
        F.struct("date", F.col("n").alias("view_count"), F.lit(0).cast("long").alias("previous_count")),
        F.struct(F.date_add("date", 1).alias("date"), F.lit(0).cast("long").alias("view_count"), F.col("n").alias("previous_count")))))
        .groupBy("date", "video_id").agg(F.sum("view_count").alias("view_count"), F.sum("previous_count").alias("previous_count")))
    after_a_day = daily.select(F.date_add("date", 1).alias("date")).distinct()
    gained = both.withColumn("gain", F.col("view_count") - F.col("previous_count")).where("gain > 0")
    top = top_k(gained.join(after_a_day, "date", "left_semi"), k, [F.desc("gain"), F.asc("video_id")], ["date"])
    return top.select("date", "position", "video_id", "view_count", "previous_count", "gain")


def channels(views: DataFrame) -> DataFrame:
    """Per owner: views, viewers, videos, and the video with most of the owner's views.

    ``views`` has owner_id, user_id and video_id; equal counts are ordered by video_id. One aggregation counts
    an owner's views by video and by viewer. Columns: owner_id, views, viewers, videos, top_video_id, top_video_views.
    """
    parts = views.select("owner_id", F.inline(F.array(
        F.struct(F.lit(True).alias("of_video"), F.col("video_id").alias("id")),
        F.struct(F.lit(False).alias("of_video"), F.col("user_id").alias("id")))))
    counted = parts.groupBy("owner_id", "of_video", "id").agg(F.count("*").alias("n"))
    top = F.min(F.when(F.col("of_video"), F.struct((-F.col("n")).alias("n"), "id")))
    return (counted.groupBy("owner_id").agg(
        F.sum(F.when(F.col("of_video"), F.col("n"))).alias("views"), F.count_if(~F.col("of_video") & (F.col("id") != "")).alias("viewers"),
        F.count_if("of_video").alias("videos"), top.alias("top"))
        .select("owner_id", "views", "viewers", "videos", F.col("top.id").alias("top_video_id"), (-F.col("top.n")).alias("top_video_views")))
