"""Atomic table replacement and the two merges, with replays."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from viewtally.operators import upserts
from viewtally.plans import maintenance
from viewtally.sources.tables import ReplaceableTable

T = dt.datetime


def _fresh(spark) -> ReplaceableTable:
    return ReplaceableTable(spark, tempfile.mkdtemp(prefix="table-", dir="/tmp"))


def test_replace_switches_whole_versions(spark):
    table = _fresh(spark)
    assert not table.exists()
    assert table.read("a long").count() == 0
    table.replace(spark.createDataFrame([(1,), (2,)], "a long"))
    first = table.location()
    table.replace(table.read().where("a > 1"))
    assert table.location() != first
    assert [r.a for r in table.read().collect()] == [2]
    # The old version is still readable by anyone holding its location.
    assert sorted(r.a for r in spark.read.parquet(first).collect()) == [1, 2]


def test_a_commit_number_can_be_won_once(spark):
    table = _fresh(spark)
    table.replace(spark.createDataFrame([(1,)], "a long"))
    assert not table._files.create_text("{}", table.COMMITS, f"{0:020d}.json")


def test_replace_and_add_merges(spark):
    target = spark.createDataFrame([("a", 1), ("c", 7)], "video_id string, views_count long")
    batch = spark.createDataFrame([("a", 2), ("b", 3)], "video_id string, views long")
    replaced = upserts.upsert_replace(target, batch.withColumnRenamed("views", "views_count"),
                                      ["video_id"])
    assert sorted(replaced.collect()) == [("a", 2), ("b", 3), ("c", 7)]
    added = upserts.upsert_add(target, batch, "video_id", "views_count", "views")
    assert sorted(added.collect()) == [("a", 3), ("b", 3), ("c", 7)]


def test_old_null_total_stays_null(spark):
    target = spark.createDataFrame([("a", None)], "video_id string, views_count long")
    batch = spark.createDataFrame([("a", 2)], "video_id string, views long")
    assert upserts.upsert_add(target, batch).collect() == [("a", None)]


def test_count_deltas_apply_once_despite_replays(spark):
    table = _fresh(spark)
    table.replace(spark.createDataFrame([("a", 1), ("c", 7)], "video_id string, views_count long"))
    log = spark.createDataFrame([(0, "a", 2), (0, "b", 3), (0, "a", 2), (1, "a", 1)],
                                "batch_id long, video_id string, views long")
    once = sorted(maintenance.apply_count_deltas(table, log).collect())
    assert once == [("a", 4), ("b", 3), ("c", 7)]
    again = sorted(maintenance.apply_count_deltas(table, log).collect())
    assert again == once


def test_hourly_batches_latest_count_wins_and_replays_change_nothing(spark):
    schema = "start_time timestamp, end_time timestamp, video_id string, view_count long"
    w = (T(2025, 10, 6, 5), T(2025, 10, 6, 6))
    table = _fresh(spark)
    table.replace(spark.createDataFrame([(*w, "a", 1), (*w, None, 4), (*w, None, 4),
                                         (*w, "keep", 9)], schema))
    log = spark.createDataFrame([(3, *w, "a", 2), (5, *w, "a", 6), (5, *w, "a", 6),
                                 (4, *w, None, 1), (4, *w, "new", 3)],
                                "batch_id long, " + schema)
    result = sorted(maintenance.apply_hourly_batches(table, log).collect(), key=str)
    assert sorted(result, key=str) == sorted(
        [(*w, "a", 6), (*w, None, 1), (*w, "new", 3), (*w, "keep", 9)], key=str)
    assert sorted(maintenance.apply_hourly_batches(table, log).collect(), key=str) == result


def test_backfill_replaces_only_recomputed_windows(spark):
    schema = "start_time timestamp, end_time timestamp, video_id string, view_count long"
    w1, w2 = (T(2025, 10, 6, 5), T(2025, 10, 6, 6)), (T(2025, 10, 6, 6), T(2025, 10, 6, 7))
    table = _fresh(spark)
    table.replace(spark.createDataFrame([(*w1, "a", 1), (*w1, None, 2), (*w2, "b", 5),
                                         (*w2, "b", 5)], schema))
    fresh = spark.createDataFrame([(*w1, "c", 3)], schema)
    got = sorted(maintenance.backfill_windows(table, fresh).collect(), key=str)
    assert got == sorted([(*w1, "c", 3), (*w2, "b", 5), (*w2, "b", 5)], key=str)


def test_hourly_row_checks(spark):
    schema = "start_time timestamp, end_time timestamp, video_id string, view_count long"
    rows = [(T(2025, 10, 6, 5), T(2025, 10, 6, 6), "ok", 1),
            (T(2025, 10, 6, 5), T(2025, 10, 6, 6), None, 1),
            (T(2025, 10, 6, 5, 30), T(2025, 10, 6, 6, 30), "half", 2),
            (T(2025, 10, 6, 5), T(2025, 10, 6, 6), "zero", 0)]
    checked = maintenance.check_hourly_rows(spark.createDataFrame(rows, schema)).collect()
    assert {r.video_id: r.reason for r in checked} == {
        "ok": None, None: "null_video", "half": "misaligned_window", "zero": "bad_count"}


def test_export_round_trip(spark, small_tables):
    table = _fresh(spark)
    hourly = spark.read.parquet(f"{small_tables}/hourly_views.parquet")
    first = maintenance.export_by_date(table, hourly)
    back = sorted(first.drop("date").collect(), key=str)
    assert back == sorted(hourly.collect(), key=str)
    again = maintenance.export_by_date(table, hourly)
    assert sorted(again.collect(), key=str) == sorted(first.collect(), key=str)
    assert first.schema["date"].dataType.typeName() == "date"


@pytest.mark.parametrize("n", [1, 3])
def test_totals_rebuild_is_independent_of_input_split(spark, small_tables, n):
    table = _fresh(spark)
    records = spark.read.parquet(f"{small_tables}/view_records.parquet").repartition(n)
    totals = maintenance.replace_totals(table, records)
    views = totals.agg({"views_count": "sum"}).first()[0]
    assert views == maintenance.replace_totals(_fresh(spark), records.coalesce(1)) \
        .agg({"views_count": "sum"}).first()[0]


def test_merge_rewrites_only_touched_dates(spark):
    from viewtally.sources.hourly_table import merge_dated

    schema = "start_time timestamp, end_time timestamp, video_id string, view_count long"
    day1 = (T(2025, 10, 6, 5), T(2025, 10, 6, 6))
    day2 = (T(2025, 10, 7, 5), T(2025, 10, 7, 6))
    table = _fresh(spark)
    base = spark.createDataFrame([(*day1, "a", 1), (*day2, "b", 2)], schema)
    merge_dated(table, base, lambda old: old.unionByName(base))
    before = table.partitions()
    assert sorted(before) == ["2025-10-06", "2025-10-07"]
    change = spark.createDataFrame([(*day2, "b", 5)], schema)
    merged = merge_dated(table, change,
                         lambda old: upserts.upsert_replace(old, change, ["start_time", "end_time",
                                                                          "video_id"]))
    after = table.partitions()
    assert after["2025-10-06"] == before["2025-10-06"]
    assert after["2025-10-07"] != before["2025-10-07"]
    assert sorted(merged.collect(), key=str) == sorted([(*day1, "a", 1), (*day2, "b", 5)], key=str)


def test_typed_counts_and_count_table_round_trip(spark):
    from viewtally.operators.counts import typed_counts
    from viewtally.sources.tables import overwrite_counts, read_counts

    # Counts as a text store hands them back, one of them unreadable; made up for the test.
    raw = spark.createDataFrame([("2025-10-06 05:00:00", "2025-10-06 06:00:00", "v", "12"),
                                 ("2025-10-06 05:00:00", "junk", "w", "x")],
                                "start_time string, end_time string, video_id string, view_count string")
    typed = typed_counts(raw).collect()
    assert typed[0].view_count == 12 and typed[0].start_time == T(2025, 10, 6, 5)
    assert typed[1].end_time is None and typed[1].view_count is None
    root = tempfile.mkdtemp(prefix="counts-", dir="/tmp")
    overwrite_counts(typed_counts(raw), f"{root}/table")
    back = ReplaceableTable(spark, f"{root}/table").read()
    assert sorted(back.collect(), key=str) == sorted(typed, key=str)
    loc = ReplaceableTable(spark, f"{root}/table").location()
    assert read_counts(spark, loc).count() == 2


def test_an_unfinished_commit_is_not_seen(spark):
    table = _fresh(spark)
    table.replace(spark.createDataFrame([(1,)], "a long"))
    # What a writer that died leaves behind: a draft that never got its name.
    table._files.fs.create(table._files.path(table.COMMITS, ".draft"), False).close()
    assert [r.a for r in table.read().collect()] == [1]
    table.replace(spark.createDataFrame([(2,)], "a long"))
    assert [r.a for r in table.read().collect()] == [2]


def test_a_merge_fails_if_another_one_came_between(spark):
    from viewtally.sources.hourly_table import merge_totals

    table = _fresh(spark)
    table.replace(spark.createDataFrame([("a", 1)], "video_id string, views_count long"))
    mine = table.pinned()
    merge_totals(table, spark.createDataFrame([("a", 10)], "video_id string, views long"))
    late = spark.createDataFrame([("a", 100)], "video_id string, views long")
    with pytest.raises(RuntimeError, match="concurrent write"):
        merge_totals(mine, late)
    merge_totals(table, late)
    assert [tuple(r) for r in table.read().select("video_id", "views_count").collect()] == [("a", 111)]


def test_sources_number_their_batches_apart(spark):
    table = _fresh(spark)
    log = spark.createDataFrame([(0, "a", 2)], "batch_id long, video_id string, views long")
    table.replace(spark.createDataFrame([("a", 1)], "video_id string, views_count long"))
    for source in ("web", "phone", "web"):
        total = maintenance.apply_count_deltas(table, log, source)
    assert [tuple(r) for r in total.collect()] == [("a", 5)]


def test_files_follow_the_data_not_the_tasks(spark):
    rows = spark.range(4000).selectExpr("id % 3 AS day", "id").repartition(40)
    table = _fresh(spark)
    table.replace(rows, ("day",))
    back = table.read()
    assert back.count() == 4000 and len(back.inputFiles()) <= 6
