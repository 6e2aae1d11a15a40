"""Self-view filter, period counts and the three tie rules, on small hand-made tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from viewtally.operators import counts, filters, ranking

T = dt.datetime


def test_self_view_rule(spark):
    rows = [("a", "b"), ("a", "a"), ("a", "A"), ("a", None), (None, "b"), (None, None), ("", None)]
    df = spark.createDataFrame(rows, "user_id string, owner_id string")
    kept = {(r.user_id, r.owner_id) for r in filters.filter_self_views(df).collect()}
    assert kept == {("a", "b"), ("a", "A"), ("a", None), (None, "b")}


def _views(spark, times):
    return spark.createDataFrame([(v, t) for v, t in times], "video_id string, event_time timestamp")


def test_tumbling_periods_are_utc_and_weeks_start_monday(spark):
    views = _views(spark, [("v", T(2025, 10, 12, 23, 59, 59)), ("v", T(2025, 10, 13, 0, 0)),
                           ("v", None)])
    week = {r.start_time: r.view_count for r in counts.tumbling_counts(views, "week").collect()}
    assert week == {T(2025, 10, 6): 1, T(2025, 10, 13): 1}
    day = counts.tumbling_counts(views, "day").collect()
    assert sorted((r.start_time, r.end_time) for r in day) == [
        (T(2025, 10, 12), T(2025, 10, 13)), (T(2025, 10, 13), T(2025, 10, 14))]


def test_sliding_windows_hold_each_view_in_every_covering_window(spark):
    views = _views(spark, [("v", T(2025, 10, 6, 5, 30, 10)), ("w", T(2025, 10, 6, 6, 0))])
    sliding = counts.sliding_counts(views, "hour", "minute")
    by_start = {(r.start_time, r.video_id): r.view_count for r in sliding.collect()}
    assert len([k for k in by_start if k[1] == "v"]) == 60
    assert min(k[0] for k in by_start if k[1] == "v") == T(2025, 10, 6, 4, 31)
    assert (T(2025, 10, 6, 5, 30), "v") in by_start and (T(2025, 10, 6, 5, 31), "v") not in by_start
    # Windows starting on a whole hour equal the tumbling hourly counts.
    whole = {(s, v): n for (s, v), n in by_start.items() if s.minute == 0}
    hourly = {(r.start_time, r.video_id): r.view_count
              for r in counts.tumbling_counts(views, "hour").collect()}
    assert whole == hourly


def _tie_windows(spark):
    start, end = T(2025, 10, 6, 5), T(2025, 10, 6, 6)
    rows = [(start, end, "video_1", 9), (start, end, "video_10", 5), (start, end, "video_2", 5),
            (start, end, "video_9", 5), (start, end, "video_3", 1),
            (end, T(2025, 10, 6, 7), "video_1", 2)]
    return spark.createDataFrame(rows, "start_time timestamp, end_time timestamp, "
                                       "video_id string, view_count long")


def test_three_tie_rules(spark):
    counts_df = _tie_windows(spark)
    first = F.col("start_time") == T(2025, 10, 6, 5)
    with_ties = ranking.top_k_with_ties(counts_df, 3).where(first)
    assert sorted(r.video_id for r in with_ties.collect()) == [
        "video_1", "video_10", "video_2", "video_9"]
    by_id = ranking.top_k_per_window(counts_df, 3).where(first).orderBy("position")
    assert [r.video_id for r in by_id.collect()] == ["video_1", "video_10", "video_2"]
    boards = counts_df.select(F.col("start_time").cast("string").alias("board_key"), "video_id",
                              F.col("view_count").alias("score"))
    board = ranking.leaderboard_top_k(boards, 3).where(F.col("board_key").startswith("2025-10-06 05"))
    assert [r.video_id for r in board.orderBy("position").collect()] == [
        "video_1", "video_9", "video_2"]
    second = ranking.top_k_per_window(counts_df, 3).where(~first).collect()
    assert [(r.video_id, r.position) for r in second] == [("video_1", 1)]


def test_top_n_both_directions(spark):
    for values, smallest, largest in [([], None, None), ([8], 8, 8), ([8, 2], 2, 8),
                                      ([8, 2, 41], 2, 41)]:
        df = spark.createDataFrame([(v,) for v in values], "value long")
        low = ranking.top_n(df, 1, ["value"]).collect()
        high = ranking.top_n(df, 1, ["value"], descending=True).collect()
        assert [r.value for r in low] == ([] if smallest is None else [smallest])
        assert [r.value for r in high] == ([] if largest is None else [largest])


def test_zero_k_is_empty_and_negative_k_fails(spark):
    df = _tie_windows(spark)
    assert ranking.top_k_per_window(df, 0).count() == 0
    try:
        ranking.top_k_per_window(df, -1)
    except ValueError:
        pass
    else:
        raise AssertionError("negative k must be refused")


def test_first_per_key_prefers_highest_then_earliest(spark):
    rows = [("v", T(2025, 1, 1, 5), T(2025, 1, 1, 6), 3), ("v", T(2025, 1, 1, 4), T(2025, 1, 1, 5), 3),
            ("v", T(2025, 1, 1, 7), T(2025, 1, 1, 8), 1), ("w", T(2025, 1, 1, 1), T(2025, 1, 1, 2), 2)]
    df = spark.createDataFrame(rows, "video_id string, start_time timestamp, end_time timestamp, view_count long")
    best = ranking.first_per_key(df, "video_id", [-F.col("view_count"), F.col("start_time"),
                                                  F.col("end_time")],
                                 ["start_time", "end_time", "view_count"])
    got = {r.video_id: (r.start_time, r.view_count) for r in best.collect()}
    assert got == {"v": (T(2025, 1, 1, 4), 3), "w": (T(2025, 1, 1, 1), 2)}


def test_leaderboard_lists_hold_ordered_ids(spark):
    counts_df = _tie_windows(spark)
    boards = counts_df.select(F.col("start_time").cast("string").alias("board_key"), "video_id",
                              F.col("view_count").alias("score"))
    lists = {r.board_key[:13]: r.video_ids for r in ranking.leaderboard_lists(boards, 3).collect()}
    assert lists == {"2025-10-06 05": ["video_1", "video_9", "video_2"],
                     "2025-10-06 06": ["video_1"]}
