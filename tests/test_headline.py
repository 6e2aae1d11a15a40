"""The general headline call agrees with the period reports built for each case."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from viewtally.operators import counts, decode, headline
from viewtally.plans import ranking as plans

AS_OF = dt.datetime(2025, 10, 20, 12, 34, 56, tzinfo=dt.timezone.utc)


def _views(spark, tables, require_time=False):
    records = spark.read.parquet(f"{tables}/view_records.parquet")
    return decode.counted_views(records, require_time, ("video_id", "event_time"))


def test_every_window_matches_period_reports(spark, small_tables):
    views = _views(spark, small_tables)
    got = headline.get_top_k(views, 3, "day").select(*plans.PERIOD_TOP_COLUMNS)
    assert sorted(got.collect()) == sorted(plans.get_top_k_day(spark, small_tables).collect())
    sliding = headline.get_top_k(views, 3, "hour", sliding=True).select(*plans.PERIOD_TOP_COLUMNS)
    assert sorted(sliding.collect()) == sorted(
        plans.get_top_k_sliding_hour(spark, small_tables).collect())


def test_one_instant_matches_headline_reports(spark, odd_tables):
    views = _views(spark, odd_tables)
    now = plans.get_top_k_as_of(spark, odd_tables, AS_OF)
    trailing = plans.get_top_k_trailing_as_of(spark, odd_tables, AS_OF)
    for period in ("minute", "hour", "day"):
        got = headline.get_top_k(views, 3, period, as_of=AS_OF).select(
            "position", "video_id", "view_count")
        want = now.where(F.col("period") == period).drop("period")
        assert sorted(got.collect()) == sorted(want.collect())
        got = headline.get_top_k(views, 3, period, sliding=True, as_of=AS_OF).select(
            "position", "video_id", "view_count")
        want = trailing.where(F.col("period") == period).drop("period")
        assert sorted(got.collect()) == sorted(want.collect())


def test_all_time_with_ties_keeps_every_tied_video(spark):
    views = spark.createDataFrame(
        [(v, None) for v, n in [("a", 3), ("b", 2), ("c", 2), ("d", 2), ("e", 1)] for _ in range(n)],
        "video_id string, event_time timestamp")
    kept = headline.get_top_k(views, 2, "all_time", ties=True).collect()
    assert sorted(r.video_id for r in kept) == ["a", "b", "c", "d"]
    top = headline.get_top_k(views, 2, "all_time").orderBy("position").collect()
    assert [r.video_id for r in top] == ["a", "b"]


def test_sliding_top_ranks_contenders_only(spark):
    """Brute force over made-up views: five popular videos, and many that are seen once."""
    rng = random.Random(5)
    start = dt.datetime(2025, 10, 6)
    seen = [(f"v{rng.randrange(5)}", rng.randrange(240)) for _ in range(2000)] + [(f"w{i}", rng.randrange(240)) for i in range(400)]
    views = spark.createDataFrame([(v, start + dt.timedelta(minutes=m)) for v, m in seen], "video_id string, event_time timestamp")
    windows = {s: Counter(v for v, m in seen if s <= m < s + 60) for s in range(-59, 240)}
    minute = lambda x: int((x.start_time - start).total_seconds()) // 60
    got = {(minute(x), x.position, x.video_id, x.view_count) for x in headline.get_top_k(views, 3, "hour", sliding=True).collect()}
    best = lambda n: sorted(n.items(), key=lambda x: (-x[1], x[0]))[:3]
    assert got == {(s, i, *x) for s, n in windows.items() for i, x in enumerate(best(n), 1)}
    tied = {(minute(x), x.video_id) for x in headline.get_top_k(views, 3, "hour", sliding=True, ties=True).collect()}
    assert tied == {(s, v) for s, n in windows.items() for v, c in n.items() if sum(x > c for x in n.values()) < 3}
    runs = counts.sliding_runs(views, "hour", "minute")
    order = [F.col("view_count").desc(), F.col("video_id").asc()]
    ranked = counts.windows_of_runs(headline._contenders(runs, 3, "hour", "minute", order, False), "hour", "minute").count()
    assert ranked < sum(map(len, windows.values())) / 3
