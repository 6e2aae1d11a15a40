"""Top-k reports: per window from the stored hourly counts, per period from the record log,
all-time from the stored totals, and the headline call at one instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.timefmt import board_key, floor_period, period_length_us, window_key
from viewtally.operators import counts, decode, headline, ranking
from viewtally.plans import counting
from viewtally.plans.counting import (
    DAILY_COUNTS_FROM_HOURLY_SQL, DAILY_VIEW_COUNTS_SQL, HOURLY_VIEW_COUNTS_SQL,
    MINUTE_VIEW_COUNTS_SQL, SLIDING_HOUR_VIEW_COUNTS_SQL, TOTAL_VIEW_COUNTS_SQL,
    WEEKLY_VIEW_COUNTS_SQL,
)
from viewtally.plans.views import RECORD_CTES
from viewtally.sources.tables import read_table

K = 3
# The instant the headline reports are taken at.
AS_OF = dt.datetime(2025, 10, 20, 12, 34, 56, tzinfo=dt.timezone.utc)
HEADLINE_PERIODS = ("minute", "hour", "day")

PERIOD_TOP_COLUMNS = ("start_time", "end_time", "position", "video_id", "view_count")


def _hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hourly_views")


def _ties_by_window(df: DataFrame, k: int = K) -> DataFrame:
    kept = ranking.top_k_with_ties(df, k)
    return kept.select("video_id", "start_time", "end_time", "view_count")


def hourly_top3_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored window's top three rows by views, keeping every row tied at the cut."""
    return _ties_by_window(_hourly(spark, tables_dir))


def top_videos_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the raw records: each UTC hour's top three videos by counted views, with ties."""
    return _ties_by_window(counting.hourly_view_counts(spark, tables_dir))


def daily_top3_from_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hourly counts summed into days, then each day's top three with ties."""
    daily = counts.sum_window_counts(_hourly(spark, tables_dir), "day")
    return _ties_by_window(daily.where(F.col("video_id").isNotNull()))


def in_memory_top3_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts summed per window key and video; each window's top three without ties."""
    hourly = _hourly(spark, tables_dir).where(F.col("video_id").isNotNull())
    keyed = hourly.select(window_key(F.col("start_time"), F.col("end_time")).alias("window_key"),
                          "video_id", "view_count")
    summed = keyed.groupBy("window_key", "video_id").agg(F.sum("view_count").alias("view_count"))
    ranked = ranking.top_k_per_window(summed, K, by=("window_key",))
    return ranked.select("window_key", "position", "video_id", "view_count")


def boards_from_hourly(hourly: DataFrame) -> DataFrame:
    """One scored board per stored window: board_key, video_id, score.

    Null ids are skipped; the stored table holds each (window, video) once.
    """
    return hourly.where(F.col("video_id").isNotNull()).select(
        board_key(F.col("start_time"), F.col("end_time")).alias("board_key"),
        "video_id", F.col("view_count").alias("score"))


def _top_k(spark: SparkSession, tables_dir: str, period: str, sliding: bool = False) -> DataFrame:
    records = read_table(spark, tables_dir, "view_records")
    timed = period != "all_time"
    views = decode.counted_views(records, require_time=timed, columns=("video_id", "event_time") if timed else ("video_id",))
    return headline.get_top_k(views, K, period, sliding)


def get_top_k_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three videos of every UTC minute, at most three rows per minute."""
    return _top_k(spark, tables_dir, "minute").select(*PERIOD_TOP_COLUMNS)


def get_top_k_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three videos of every UTC hour, ties broken by id."""
    return _top_k(spark, tables_dir, "hour").select(*PERIOD_TOP_COLUMNS)


def get_top_k_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three videos of every UTC day, ranked on the day's own counts."""
    return _top_k(spark, tables_dir, "day").select(*PERIOD_TOP_COLUMNS)


def get_top_k_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three videos of every UTC week starting Monday."""
    return _top_k(spark, tables_dir, "week").select(*PERIOD_TOP_COLUMNS)


def get_top_k_sliding_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three videos of every one-hour window sliding by one minute."""
    return _top_k(spark, tables_dir, "hour", sliding=True).select(*PERIOD_TOP_COLUMNS)


def get_top_k_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three videos over all time, views without an event time included."""
    return _top_k(spark, tables_dir, "all_time").select("position", "video_id", F.col("view_count").alias("views_count"))


def _top_per_period(views: DataFrame, periods: list[tuple[str, object]]) -> DataFrame:
    """Top three videos per named period, counted in one pass over ``views``.

    Each ``(name, condition)`` pair names a period and the views it holds; a view is spread over
    the periods whose condition it meets, so the log is decoded and shuffled once however many
    periods are reported.
    """
    tags = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in periods]),
                    lambda x: x.isNotNull())
    tagged = views.select("video_id", F.explode(tags).alias("period"))
    counted = tagged.groupBy("period", "video_id").agg(F.count(F.lit(1)).alias("view_count"))
    ranked = ranking.top_k(counted, K, [F.col("view_count").desc(), F.col("video_id").asc()],
                           ("period",))
    return ranked.select("period", "position", "video_id", "view_count")


def get_top_k_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The headline call at ``as_of``: top three of the current minute, hour and day so far
    (from the period's start through ``as_of``), and of all time."""
    records = read_table(spark, tables_dir, "view_records")
    views = decode.counted_views(records, columns=("video_id", "event_time"))
    instant = F.lit(as_of).cast("timestamp")
    t = F.col("event_time")
    periods = [(p, (t >= floor_period(instant, p)) & (t <= instant)) for p in HEADLINE_PERIODS]
    periods.append(("all_time", F.lit(True)))
    return _top_per_period(views, periods)


def get_top_k_trailing_as_of(spark: SparkSession, tables_dir: str,
                             as_of: dt.datetime = AS_OF) -> DataFrame:
    """Top three over the trailing minute, hour and day that end at ``as_of`` floored to the
    whole UTC minute."""
    records = read_table(spark, tables_dir, "view_records")
    views = decode.counted_views(records, require_time=True, columns=("video_id", "event_time"))
    m = floor_period(F.lit(as_of).cast("timestamp"), "minute")
    t = F.col("event_time")
    periods = [(p, (t >= F.timestamp_micros(F.unix_micros(m) - F.lit(period_length_us(p))))
                & (t < m)) for p in HEADLINE_PERIODS]
    # One day holds all three periods; older views drop out before they are shuffled.
    longest = F.timestamp_micros(F.unix_micros(m) - F.lit(max(map(period_length_us, HEADLINE_PERIODS))))
    return _top_per_period(views.where((t >= longest) & (t < m)), periods)


def most_viewed_videos(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` videos with the highest stored all-time totals, highest first."""
    videos = read_table(spark, tables_dir, "videos").where(F.col("views_count").isNotNull())
    ranked = ranking.top_k(videos, n, [F.col("views_count").desc(), F.col("video_id").asc()])
    return ranked.select("position", "video_id", "views_count")


def least_viewed_videos(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` videos with the lowest stored all-time totals, lowest first."""
    videos = read_table(spark, tables_dir, "videos").where(F.col("views_count").isNotNull())
    ranked = ranking.top_k(videos, n, [F.col("views_count").asc(), F.col("video_id").asc()])
    return ranked.select("position", "video_id", "views_count")


def busiest_hour_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every video, its stored window with the most views; ties go to the earliest window."""
    hourly = _hourly(spark, tables_dir).where(F.col("video_id").isNotNull())
    return ranking.first_per_key(
        hourly, "video_id",
        [-F.col("view_count"), F.col("start_time"), F.col("end_time")],
        ["start_time", "end_time", "view_count"],
    ).select("video_id", "start_time", "end_time", "view_count")


# DuckDB statements of the same results, over the tables registered as views. ---------------

def _sql_ties(counts_sql: str) -> str:
    return f"""{counts_sql}
QUALIFY rank() OVER (PARTITION BY start_time, end_time ORDER BY view_count DESC) <= {K}"""


def _sql_by_window(counts_sql: str) -> str:
    return f"""WITH c AS ({counts_sql})
SELECT start_time, end_time,
       row_number() OVER (PARTITION BY start_time, end_time
                          ORDER BY view_count DESC, video_id ASC)::INTEGER AS position,
       video_id, view_count
FROM c QUALIFY position <= {K}"""


def _sql_top_periods(rows_sql: str) -> str:
    return f"""{rows_sql}
SELECT period, row_number() OVER (PARTITION BY period ORDER BY view_count DESC, video_id)::INTEGER
         AS position, video_id, view_count
FROM (SELECT period, video_id, count(*) AS view_count FROM tagged GROUP BY ALL)
QUALIFY position <= {K}"""


HOURLY_TOP3_WITH_TIES_SQL = _sql_ties(
    "SELECT video_id, start_time, end_time, view_count FROM hourly_views")

TOP_VIDEOS_PER_HOUR_SQL = _sql_ties(
    f"SELECT video_id, start_time, end_time, view_count FROM ({HOURLY_VIEW_COUNTS_SQL})")

DAILY_TOP3_FROM_HOURLY_SQL = _sql_ties(
    f"SELECT video_id, start_time, end_time, view_count FROM ({DAILY_COUNTS_FROM_HOURLY_SQL}) "
    "WHERE video_id IS NOT NULL")

IN_MEMORY_TOP3_PER_WINDOW_SQL = f"""
WITH keyed AS (
  SELECT strftime(start_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') || '-' ||
         strftime(end_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS window_key,
         video_id, sum(view_count)::BIGINT AS view_count
  FROM hourly_views WHERE video_id IS NOT NULL GROUP BY ALL
)
SELECT window_key, row_number() OVER (PARTITION BY window_key
                                      ORDER BY view_count DESC, video_id)::INTEGER AS position,
       video_id, view_count
FROM keyed QUALIFY position <= {K}"""

GET_TOP_K_MINUTE_SQL = _sql_by_window(MINUTE_VIEW_COUNTS_SQL)
GET_TOP_K_HOUR_SQL = _sql_by_window(HOURLY_VIEW_COUNTS_SQL)
GET_TOP_K_DAY_SQL = _sql_by_window(DAILY_VIEW_COUNTS_SQL)
GET_TOP_K_WEEK_SQL = _sql_by_window(WEEKLY_VIEW_COUNTS_SQL)
GET_TOP_K_SLIDING_HOUR_SQL = _sql_by_window(SLIDING_HOUR_VIEW_COUNTS_SQL)

GET_TOP_K_ALL_TIME_SQL = f"""WITH t AS ({TOTAL_VIEW_COUNTS_SQL})
SELECT row_number() OVER (ORDER BY views_count DESC, video_id)::INTEGER AS position,
       video_id, views_count
FROM t QUALIFY position <= {K}"""

_AS_OF_SQL = "TIMESTAMPTZ '2025-10-20 12:34:56+00'"
_MINUTE_OF_AS_OF = "TIMESTAMPTZ '2025-10-20 12:34:00+00'"

GET_TOP_K_AS_OF_SQL = _sql_top_periods(f"""WITH {RECORD_CTES},
tagged AS (
  SELECT 'minute' AS period, video_id FROM counted
   WHERE event_time >= {_MINUTE_OF_AS_OF} AND event_time <= {_AS_OF_SQL}
  UNION ALL SELECT 'hour', video_id FROM counted
   WHERE event_time >= TIMESTAMPTZ '2025-10-20 12:00:00+00' AND event_time <= {_AS_OF_SQL}
  UNION ALL SELECT 'day', video_id FROM counted
   WHERE event_time >= TIMESTAMPTZ '2025-10-20 00:00:00+00' AND event_time <= {_AS_OF_SQL}
  UNION ALL SELECT 'all_time', video_id FROM counted
)""")

GET_TOP_K_TRAILING_AS_OF_SQL = _sql_top_periods(f"""WITH {RECORD_CTES},
tagged AS (
  SELECT 'minute' AS period, video_id FROM counted
   WHERE event_time >= TIMESTAMPTZ '2025-10-20 12:33:00+00' AND event_time < {_MINUTE_OF_AS_OF}
  UNION ALL SELECT 'hour', video_id FROM counted
   WHERE event_time >= TIMESTAMPTZ '2025-10-20 11:34:00+00' AND event_time < {_MINUTE_OF_AS_OF}
  UNION ALL SELECT 'day', video_id FROM counted
   WHERE event_time >= TIMESTAMPTZ '2025-10-19 12:34:00+00' AND event_time < {_MINUTE_OF_AS_OF}
)""")

MOST_VIEWED_VIDEOS_SQL = """
SELECT row_number() OVER (ORDER BY views_count DESC, video_id)::INTEGER AS position,
       video_id, views_count
FROM videos WHERE views_count IS NOT NULL QUALIFY position <= 10"""

LEAST_VIEWED_VIDEOS_SQL = """
SELECT row_number() OVER (ORDER BY views_count ASC, video_id)::INTEGER AS position,
       video_id, views_count
FROM videos WHERE views_count IS NOT NULL QUALIFY position <= 10"""

BUSIEST_HOUR_PER_VIDEO_SQL = """
SELECT video_id, start_time, end_time, view_count FROM hourly_views
WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id
                           ORDER BY view_count DESC, start_time, end_time) = 1"""
