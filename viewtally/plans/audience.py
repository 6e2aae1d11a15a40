"""Reports on viewers, channels, rising videos and client retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtally.operators import audience, audit, decode
from viewtally.plans.counting import HOURLY_VIEW_COUNTS_SQL, hourly_view_counts
from viewtally.plans.views import RECORD_CTES
from viewtally.sources.tables import read_table


def _views(spark: SparkSession, tables_dir: str, require_time: bool, columns: tuple[str, ...]) -> DataFrame:
    return decode.counted_views(read_table(spark, tables_dir, "view_records"), require_time, columns)


def daily_video_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, viewers and first-time viewers of every video on every UTC day."""
    return audience.daily_audience(_views(spark, tables_dir, True, ("video_id", "user_id", "event_time")))


def trending_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three videos that gained most views over the day before, for every UTC day."""
    return audience.rising_videos(_views(spark, tables_dir, True, ("video_id", "event_time")))


def channel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, viewers, videos and best video of every channel owner."""
    return audience.channels(_views(spark, tables_dir, False, ("owner_id", "user_id", "video_id")))


def request_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests that the same client sent again within 20 seconds, with how many times."""
    return audit.repeated_requests(read_table(spark, tables_dir, "view_requests"))


def hourly_counts_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly windows whose stored counts disagree with the record log."""
    return audit.drifted_windows(read_table(spark, tables_dir, "hourly_views"), hourly_view_counts(spark, tables_dir))


# DuckDB statements of the same results, over the tables registered as views. ---------------

_DATED = f"""{RECORD_CTES},
dated AS (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS date, video_id, user_id FROM counted WHERE event_time IS NOT NULL)"""

DAILY_VIDEO_AUDIENCE_SQL = f"""WITH {_DATED},
firsts AS (SELECT video_id, user_id, min(date) AS first FROM dated WHERE user_id <> '' GROUP BY ALL)
SELECT d.date, d.video_id, count(*) AS views, count(DISTINCT nullif(d.user_id, '')) AS viewers,
       count(DISTINCT CASE WHEN f.first = d.date THEN d.user_id END) AS new_viewers
FROM dated d LEFT JOIN firsts f USING (video_id, user_id) GROUP BY d.date, d.video_id"""

TRENDING_VIDEOS_SQL = f"""WITH {_DATED},
daily AS (SELECT date, video_id, count(*) AS n FROM dated GROUP BY ALL),
gains AS (
  SELECT t.date, t.video_id, t.n AS view_count, coalesce(y.n, 0) AS previous_count, t.n - coalesce(y.n, 0) AS gain
  FROM daily t LEFT JOIN daily y ON y.video_id = t.video_id AND y.date = t.date - 1
  WHERE t.date - 1 IN (SELECT date FROM daily))
SELECT date, row_number() OVER (PARTITION BY date ORDER BY gain DESC, video_id)::INTEGER AS position,
       video_id, view_count, previous_count, gain
FROM gains WHERE gain > 0 QUALIFY position <= 3"""

CHANNEL_REPORT_SQL = f"""WITH {RECORD_CTES},
videos AS (SELECT owner_id, video_id, count(*) AS n FROM counted GROUP BY ALL),
best AS (SELECT * FROM videos QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY n DESC, video_id) = 1)
SELECT c.owner_id, count(*) AS views, count(DISTINCT nullif(c.user_id, '')) AS viewers, count(DISTINCT c.video_id) AS videos,
       any_value(b.video_id) AS top_video_id, any_value(b.n) AS top_video_views
FROM counted c JOIN best b USING (owner_id) GROUP BY c.owner_id"""

HOURLY_COUNTS_DRIFT_SQL = f"""
WITH log AS ({HOURLY_VIEW_COUNTS_SQL}),
stored AS (SELECT start_time, end_time, video_id, sum(view_count) AS n FROM hourly_views GROUP BY ALL),
pairs AS (
  SELECT coalesce(s.start_time, l.start_time) AS start_time, coalesce(s.end_time, l.end_time) AS end_time,
         s.n AS stored, l.view_count AS log
  FROM stored s FULL JOIN log l ON s.start_time = l.start_time AND s.end_time = l.end_time
       AND s.video_id IS NOT DISTINCT FROM l.video_id)
SELECT start_time, end_time, coalesce(sum(stored), 0)::BIGINT AS stored_views, coalesce(sum(log), 0)::BIGINT AS log_views,
       count(*) FILTER (stored IS NULL) AS missing_videos, count(*) FILTER (log IS NULL) AS surplus_videos,
       count(*) FILTER (stored <> log) AS wrong_videos
FROM pairs GROUP BY ALL HAVING missing_videos + surplus_videos + wrong_videos > 0"""
