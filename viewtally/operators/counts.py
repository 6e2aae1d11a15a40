"""View counts over tumbling, sliding and all-time periods.

Every count is a ``groupBy`` whose partial aggregation runs before the shuffle, so a hot video
costs one partial row per task, not one shuffled row per view. Sliding windows first count per
slide step (minute or hour) and gather these counts by video. A running sum over the steps where views
enter and leave gives runs of windows with one count, which are written out last: nothing is
aggregated or sorted once there is a row for every window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.timefmt import (
    add_micros, floor_period, floor_time, period_length_us, period_origin_us,
)

COUNT_COLUMNS = ("start_time", "end_time", "video_id", "view_count")


def tumbling_counts(views: DataFrame, period: str, time_col: str = "event_time",
                    key: str = "video_id") -> DataFrame:
    """Views per ``key`` per tumbling UTC ``period`` (minute, hour, day or week from Monday).

    Views without a time belong to no window. Windows without views give no row.
    Columns: start_time, end_time, <key>, view_count.
    """
    length = period_length_us(period)
    start = floor_period(F.col(time_col), period)
    counted = (views.where(F.col(time_col).isNotNull())
               .groupBy(start.alias("start_time"), F.col(key))
               .agg(F.count(F.lit(1)).alias("view_count")))
    return counted.select("start_time", add_micros(F.col("start_time"), length).alias("end_time"),
                          key, "view_count")


def total_counts(views: DataFrame, key: str = "video_id", name: str = "views_count") -> DataFrame:
    """All-time views per ``key``, with or without event time."""
    return views.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def sliding_runs(views: DataFrame, size: str, slide: str, time_col: str = "event_time",
                 key: str = "video_id") -> DataFrame:
    """Sliding counts as runs of windows: <key>, view_count, first_us and end_us.

    Every window that starts at a whole ``slide`` from ``first_us`` to before ``end_us`` (UTC
    microseconds) holds ``view_count`` views of the key. A run is at most ``size`` long. Windows
    without views are in no run.
    """
    size_us, slide_us = period_length_us(size), period_length_us(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    per_step = tumbling_counts(views, slide, time_col, key).repartition(F.col(key))
    step = F.unix_micros("start_time")
    enter = F.struct((step - F.lit(size_us - slide_us)).alias("at"), F.col("view_count").alias("change"))
    leave = F.struct((step + F.lit(slide_us)).alias("at"), (-F.col("view_count")).alias("change"))
    changes = per_step.select(key, F.inline(F.array(enter, leave)))
    in_order = Window.partitionBy(key).orderBy("at")
    # Of several changes at one step the last has the whole sum; the others' runs are empty.
    runs = changes.select(
        key, F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("view_count"),
        F.col("at").alias("first_us"), F.lead("at").over(in_order).alias("end_us"))
    return runs.where((F.col("view_count") > 0) & (F.col("end_us") > F.col("first_us")))


def windows_of_runs(runs: DataFrame, size: str, slide: str, key: str = "video_id") -> DataFrame:
    """A row for every window of ``sliding_runs``: start_time, end_time, <key>, view_count."""
    slide_us = F.lit(period_length_us(slide))
    starts = F.sequence(F.col("first_us"), F.col("end_us") - slide_us, slide_us)
    spread = runs.select(F.explode(starts).alias("_start_us"), key, "view_count")
    start = F.timestamp_micros("_start_us")
    return spread.select(start.alias("start_time"), add_micros(start, period_length_us(size)).alias("end_time"),
                         key, "view_count")


def sliding_counts(views: DataFrame, size: str, slide: str, time_col: str = "event_time",
                   key: str = "video_id") -> DataFrame:
    """Views per ``key`` over windows of length ``size`` starting at every whole ``slide``.

    A view at time t belongs to the size/slide windows [s, s + size) with s <= t < s + size.
    ``size`` must be a whole number of ``slide`` periods (for example hour by minute, day by hour).
    """
    return windows_of_runs(sliding_runs(views, size, slide, time_col, key), size, slide, key)


def sum_window_counts(counts: DataFrame, period: str | None = None, key: str = "video_id",
                      value: str = "view_count") -> DataFrame:
    """Sum already-counted views per window and ``key``.

    Without ``period`` the window is (start_time, end_time) as stored. With it, each row moves to
    the UTC period holding its start_time, which rolls hourly counts up into days or weeks. Rows
    with a null key form one group per window.
    """
    if period is None:
        return counts.groupBy("start_time", "end_time", key).agg(F.sum(value).alias(value))
    length = period_length_us(period)
    start = floor_time(F.col("start_time"), length, period_origin_us(period))
    summed = counts.groupBy(start.alias("start_time"), F.col(key)).agg(F.sum(value).alias(value))
    return summed.select("start_time", add_micros(F.col("start_time"), length).alias("end_time"),
                         key, value)


def counts_in_range(views: DataFrame, start, end, time_col: str = "event_time",
                    key: str = "video_id", end_inclusive: bool = False) -> DataFrame:
    """Views per ``key`` with ``start <= time < end`` (``<= end`` when ``end_inclusive``)."""
    t = F.col(time_col)
    upper = t <= end if end_inclusive else t < end
    return (views.where((t >= start) & upper)
            .groupBy(key).agg(F.count(F.lit(1)).alias("view_count")))


def typed_counts(df: DataFrame, start: str = "start_time", end: str = "end_time",
                 count: str = "view_count") -> DataFrame:
    """Coerce window bounds to timestamps and the count to a 64-bit integer.

    Counts read from text stores (key-value boards, CSV exports) arrive as strings; values that
    do not convert become null instead of failing the job.
    """
    return df.withColumns({
        start: F.col(start).try_cast("timestamp"),
        end: F.col(end).try_cast("timestamp"),
        count: F.col(count).try_cast("long"),
    })
