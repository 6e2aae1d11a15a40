"""The headline call: the top k videos for a period, tumbling or sliding, at one instant or for
every window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.timefmt import floor_period, period_length_us
from viewtally.operators import counts, ranking

# The slide used for each sliding period.
SLIDES = {"hour": "minute", "day": "hour", "week": "day"}


def get_top_k(views: DataFrame, k: int = 3, period: str = "hour", sliding: bool = False,
              as_of: dt.datetime | None = None, ties: bool = False,
              time_col: str = "event_time") -> DataFrame:
    """Top ``k`` videos of ``views`` (video_id, event time) for ``period``.

    ``period`` is minute, hour, day, week or all_time. Without ``as_of`` every window is ranked
    (tumbling, or sliding by the next smaller unit); with it one range is counted: from the
    period's start through ``as_of`` when tumbling, or the period that ends at ``as_of`` floored
    to the minute when sliding. ``ties`` keeps every row tied at the cut instead of breaking ties
    by video id. All time counts every view, with or without a time, and cannot slide.
    """
    order = [F.col("view_count").desc(), F.col("video_id").asc()]
    if period == "all_time":
        if sliding:
            raise ValueError("all time has no sliding form")
        totals = counts.total_counts(views, name="view_count")
        return _rank(totals, k, order, (), ties)
    if as_of is not None:
        instant = F.lit(as_of).cast("timestamp")
        if sliding:
            end = floor_period(instant, "minute")
            start = F.timestamp_micros(F.unix_micros(end) - F.lit(period_length_us(period)))
            ranged = counts.counts_in_range(views, start, end, time_col)
        else:
            ranged = counts.counts_in_range(views, floor_period(instant, period), instant,
                                            time_col, end_inclusive=True)
        return _rank(ranged, k, order, (), ties)
    if sliding:
        if period not in SLIDES:
            raise ValueError(f"no sliding form for {period!r}")
        runs = counts.sliding_runs(views, period, SLIDES[period], time_col)
        windows = counts.windows_of_runs(_contenders(runs, k, period, SLIDES[period], order, ties), period, SLIDES[period])
    else:
        windows = counts.tumbling_counts(views, period, time_col)
    return _rank(windows, k, order, ("start_time", "end_time"), ties)


def _contenders(runs: DataFrame, k: int, size: str, slide: str, order, ties: bool) -> DataFrame:
    """The runs of ``counts.sliding_runs`` that can reach the top ``k`` of a window, cut at whole ``size`` periods.

    A video with views in every window of a period has at least its lowest count in each. The k-th
    best of these lowest counts is a bar that k videos meet in all windows of the period, so what is
    below it is in no top k. Periods with fewer than k such videos keep every run.
    """
    size_us, slide_us = period_length_us(size), period_length_us(slide)
    period_of = lambda us: us - F.pmod(us, F.lit(size_us))
    periods = F.sequence(period_of(F.col("first_us")), period_of(F.col("end_us") - F.lit(slide_us)), F.lit(size_us))
    cut = runs.select("*", F.explode(periods).alias("period_us")).select(
        "period_us", "video_id", "view_count", F.greatest("first_us", "period_us").alias("first_us"),
        F.least("end_us", F.col("period_us") + F.lit(size_us)).alias("end_us"))
    lowest = (cut.groupBy("video_id", "period_us")
              .agg(F.min("view_count").alias("view_count"), F.sum(F.col("end_us") - F.col("first_us")).alias("covered"))
              .where(F.col("covered") == size_us))
    bar = (ranking.top_k(lowest, k, order, ("period_us",)).where(F.col("position") == k)
           .select("period_us", F.col("view_count").alias("bar"), F.col("video_id").alias("bar_id")))
    level = F.lit(True) if ties else F.col("video_id").isNull() | (F.col("video_id") <= F.col("bar_id"))
    reaches = F.col("bar").isNull() | (F.col("view_count") > F.col("bar")) | ((F.col("view_count") == F.col("bar")) & level)
    # One row for each period of the log.
    return cut.join(F.broadcast(bar), "period_us", "left").where(reaches).select("video_id", "view_count", "first_us", "end_us")


def _rank(df: DataFrame, k: int, order, by, ties: bool) -> DataFrame:
    if ties:
        return ranking.top_k_with_ties(df, k, by) if by else _global_ties(df, k)
    return ranking.top_k(df, k, order, by)


def _global_ties(df: DataFrame, k: int) -> DataFrame:
    """Rows ranked k or better over the whole input, ties kept.

    A row's rank is one more than the number of higher counts, so the kept rows are those at or
    above the k-th highest count. That one number comes from a bounded sort (each task keeps k
    rows); no task ever holds the whole input.
    """
    if k == 0:
        return df.limit(0)
    cut = df.orderBy(F.col("view_count").desc()).limit(k).agg(F.min("view_count")).first()[0]
    if cut is None:
        return df.limit(0)
    return df.where(F.col("view_count") >= F.lit(cut))
