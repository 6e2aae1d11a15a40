"""View counts per period, from the record log or from the stored count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.timefmt import (
    DAY_US, HOUR_US, MINUTE_US, WEEK_ORIGIN_US, WEEK_US, board_key, hour_bounds, window_key,
)
from viewtally.operators import audit, counts, decode
from viewtally.plans.views import RECORD_CTES
from viewtally.sources.tables import read_table


def _timed_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = read_table(spark, tables_dir, "view_records")
    return decode.counted_views(records, require_time=True, columns=("video_id", "event_time"))


def _period_counts(spark: SparkSession, tables_dir: str, period: str) -> DataFrame:
    return counts.tumbling_counts(_timed_views(spark, tables_dir), period)


def hourly_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted views per video per tumbling UTC hour."""
    return _period_counts(spark, tables_dir, "hour")


def minute_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted views per video per tumbling UTC minute."""
    return _period_counts(spark, tables_dir, "minute")


def daily_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted views per video per UTC calendar day."""
    return _period_counts(spark, tables_dir, "day")


def weekly_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted views per video per UTC week starting Monday."""
    return _period_counts(spark, tables_dir, "week")


def total_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time counted views per video, with or without event time."""
    records = read_table(spark, tables_dir, "view_records")
    return counts.total_counts(decode.counted_views(records, columns=("video_id",)))


def sliding_hour_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted views per video over one-hour windows starting at every whole minute."""
    return counts.sliding_counts(_timed_views(spark, tables_dir), "hour", "minute")


def sliding_day_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted views per video over one-day windows starting at every whole hour."""
    return counts.sliding_counts(_timed_views(spark, tables_dir), "day", "hour")


def daily_counts_from_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hourly counts summed into UTC days per video, repeats and null ids included."""
    return counts.sum_window_counts(read_table(spark, tables_dir, "hourly_views"), "day")


def totals_vs_hourly_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's stored total against the sum of its stored hourly counts."""
    return audit.totals_vs_hourly(read_table(spark, tables_dir, "videos"),
                                  read_table(spark, tables_dir, "hourly_views"))


def window_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored hourly row with its UTC hour bounds and its two window keys."""
    hourly = read_table(spark, tables_dir, "hourly_views")
    start, end = hour_bounds(F.col("start_time"))
    return hourly.select(
        "start_time", "end_time", "video_id", "view_count",
        start.alias("hour_start"), end.alias("hour_end"),
        window_key(F.col("start_time"), F.col("end_time")).alias("window_key"),
        board_key(F.col("start_time"), F.col("end_time")).alias("board_key"),
    )


# DuckDB statements of the same results, over the tables registered as views. ---------------

def sql_floor(col: str, length_us: int, origin_us: int = 0) -> str:
    """SQL for the UTC start of the ``length_us`` bucket holding timestamp ``col``."""
    us = f"epoch_us({col})"
    return (f"(make_timestamp({us} - ((({us} - {origin_us}) % {length_us}) + {length_us}) "
            f"% {length_us}) AT TIME ZONE 'UTC')")


def sql_plus(col: str, us: int) -> str:
    return f"(make_timestamp(epoch_us({col}) + {us}) AT TIME ZONE 'UTC')"


def _tumbling_sql(length_us: int, origin_us: int = 0) -> str:
    start = sql_floor("event_time", length_us, origin_us)
    return f"""WITH {RECORD_CTES},
bucketed AS (SELECT {start} AS start_time, video_id FROM counted WHERE event_time IS NOT NULL)
SELECT start_time, {sql_plus('start_time', length_us)} AS end_time, video_id,
       count(*) AS view_count
FROM bucketed GROUP BY start_time, video_id"""


def _sliding_sql(size_us: int, slide_us: int) -> str:
    steps = size_us // slide_us
    start = sql_floor("event_time", slide_us)
    return f"""WITH {RECORD_CTES},
per_step AS (
  SELECT epoch_us({start}) AS step_us, video_id, count(*) AS n
  FROM counted WHERE event_time IS NOT NULL GROUP BY ALL
),
spread AS (
  SELECT step_us - back * {slide_us} AS start_us, video_id, n
  FROM per_step, unnest(range({steps})) AS b(back)
)
SELECT (make_timestamp(start_us) AT TIME ZONE 'UTC') AS start_time,
       (make_timestamp(start_us + {size_us}) AT TIME ZONE 'UTC') AS end_time,
       video_id, sum(n)::BIGINT AS view_count
FROM spread GROUP BY start_us, video_id"""


HOURLY_VIEW_COUNTS_SQL = _tumbling_sql(HOUR_US)
MINUTE_VIEW_COUNTS_SQL = _tumbling_sql(MINUTE_US)
DAILY_VIEW_COUNTS_SQL = _tumbling_sql(DAY_US)
WEEKLY_VIEW_COUNTS_SQL = _tumbling_sql(WEEK_US, WEEK_ORIGIN_US)
SLIDING_HOUR_VIEW_COUNTS_SQL = _sliding_sql(HOUR_US, MINUTE_US)
SLIDING_DAY_VIEW_COUNTS_SQL = _sliding_sql(DAY_US, HOUR_US)

TOTAL_VIEW_COUNTS_SQL = f"""WITH {RECORD_CTES}
SELECT video_id, count(*) AS views_count FROM counted GROUP BY video_id"""

DAILY_COUNTS_FROM_HOURLY_SQL = f"""
WITH days AS (SELECT {sql_floor('start_time', DAY_US)} AS start_time, video_id, view_count
              FROM hourly_views)
SELECT start_time, {sql_plus('start_time', DAY_US)} AS end_time, video_id,
       sum(view_count)::BIGINT AS view_count
FROM days GROUP BY start_time, video_id"""

TOTALS_VS_HOURLY_SQL = """
WITH sums AS (SELECT video_id, sum(view_count)::BIGINT AS hourly_sum FROM hourly_views
              WHERE video_id IS NOT NULL GROUP BY video_id),
     totals AS (SELECT video_id, views_count AS total FROM videos WHERE video_id IS NOT NULL)
SELECT coalesce(t.video_id, s.video_id) AS video_id, t.total,
       coalesce(s.hourly_sum, 0) AS hourly_sum, t.total - coalesce(s.hourly_sum, 0) AS difference
FROM totals t FULL OUTER JOIN sums s ON t.video_id = s.video_id"""

WINDOW_KEYS_SQL = f"""
SELECT start_time, end_time, video_id, view_count,
       {sql_floor('start_time', HOUR_US)} AS hour_start,
       {sql_plus(sql_floor('start_time', HOUR_US), HOUR_US)} AS hour_end,
       strftime(start_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') || '-' ||
         strftime(end_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS window_key,
       'hourly::' || strftime(start_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') || '::' ||
         strftime(end_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS board_key
FROM hourly_views"""
