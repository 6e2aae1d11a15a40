"""Laws that hold for any input: rankings nest, merges commute with splitting, layout is
irrelevant."""

from __future__ import annotations

import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from viewtally.operators import counts, decode, ranking
from viewtally.plans import maintenance
from viewtally.plans import ranking as ranking_plans
from viewtally.sources.tables import ReplaceableTable


def test_top_k_without_ties_is_within_top_k_with_ties(spark, odd_tables):
    no_ties = ranking_plans.get_top_k_hour(spark, odd_tables).select(
        "video_id", "start_time", "end_time", "view_count")
    with_ties = ranking_plans.top_videos_per_hour(spark, odd_tables)
    assert no_ties.subtract(with_ties).count() == 0


@pytest.mark.parametrize("parts", [2, 5])
def test_count_deltas_in_any_split_equal_one_pass(spark, small_tables, parts):
    deltas = spark.read.parquet(f"{small_tables}/count_deltas.parquet")
    videos_path = f"{small_tables}/videos.parquet"
    whole = ReplaceableTable(spark, tempfile.mkdtemp(prefix="whole-", dir="/tmp"))
    whole.adopt(videos_path)
    want = sorted(maintenance.apply_count_deltas(whole, deltas).collect(), key=str)
    split = ReplaceableTable(spark, tempfile.mkdtemp(prefix="split-", dir="/tmp"))
    split.adopt(videos_path)
    for i in range(parts):
        piece = deltas.where(F.pmod(F.col("batch_id"), F.lit(parts)) == i)
        result = maintenance.apply_count_deltas(split, piece)
    assert sorted(result.collect(), key=str) == want


def test_layout_of_the_input_changes_no_count(spark, small_tables):
    records = spark.read.parquet(f"{small_tables}/view_records.parquet")
    one = counts.tumbling_counts(decode.counted_views(records, True, ("video_id", "event_time")),
                                 "hour")
    many = counts.tumbling_counts(
        decode.counted_views(records.repartition(13), True, ("video_id", "event_time")), "hour")
    assert sorted(one.collect()) == sorted(many.collect())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 5)),
                min_size=0, max_size=30))
def test_ranked_rows_respect_their_tie_rule(spark, rows):
    df = spark.createDataFrame([("w", v, n) for v, n in rows] or [("w", "a", 0)][:0],
                               "start_time string, video_id string, view_count long")
    df = df.withColumn("end_time", F.col("start_time"))
    kept = ranking.top_k_with_ties(df, 2).collect()
    allrows = df.collect()
    for r in kept:
        higher = sum(1 for o in allrows if o.view_count > r.view_count)
        assert higher < 2
    assert len(kept) == sum(1 for r in allrows
                            if sum(1 for o in allrows if o.view_count > r.view_count) < 2)
