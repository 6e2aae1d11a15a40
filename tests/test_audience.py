"""Viewer reports and client retries on small made-up rows, against plain Python where runs are long."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from payload_rules import classify
from viewtally.operators import audience, audit
from viewtally.plans import audience as reports

START = dt.datetime(2025, 10, 6)


def runs(rows: list[tuple], gap: float = 20) -> list[tuple]:
    sent = defaultdict(list)
    for received_at, body in set(rows):
        reason, user, video, owner, _ = classify(body, False)
        if reason is None and user:
            sent[body, user, video, owner].append(received_at)
    out = []
    for (body, user, video, owner), times in sent.items():
        times.sort()
        run = [times[0]]
        for t in [*times[1:], None]:
            if t is not None and (t - run[-1]).total_seconds() <= gap:
                run.append(t)
                continue
            if len(run) > 1:
                out.append((body, run[0], run[-1], user, video, len(run), 0 if user == owner else len(run) - 1))
            run = [t]
    return sorted(out)


def test_retries_on_the_request_log(spark, odd_tables):
    rows = [(r["received_at"].replace(tzinfo=None), r["body"]) for r in pq.read_table(f"{odd_tables}/view_requests.parquet").to_pylist()]
    assert sorted(map(tuple, reports.request_retry_report(spark, odd_tables).collect())) == runs(rows) != []


def test_long_runs_and_exact_gaps(spark):
    body = '{"user_id": "%s", "video_id": "v", "owner_id": "o"}'
    after = lambda *seconds: [START + dt.timedelta(seconds=s) for s in seconds]
    rows = [(t, body % "long") for t in after(*range(5, 200, 15))]
    rows += [(t, body % "exact") for t in after(0, 20, 40.000001, 60.000001)]
    rows += [(t, body % "o") for t in after(1, 2)] + [(t, body % "") for t in after(1, 2)] + [(START, body % "once")] * 2
    rng = random.Random(3)
    rows += [(t, body % "random") for t in after(*(rng.uniform(0, 5000) for _ in range(300)))]
    got = audit.repeated_requests(spark.createDataFrame(rows, "received_at timestamp, body string")).collect()
    assert sorted(map(tuple, got)) == runs(rows)
    assert {x.requests for x in got if "long" in x.body} == {13}
    assert [x.requests for x in got if "exact" in x.body] == [2, 2]


def test_days_after_a_gap_are_not_ranked(spark):
    days = {0: "aab", 1: "abbbc", 3: "aaaa", 4: "aaaaaccb"}
    views = [(v, START + dt.timedelta(days=d, hours=3)) for d, videos in days.items() for v in videos]
    got = audience.rising_videos(spark.createDataFrame(views, "video_id string, event_time timestamp")).collect()
    assert sorted((x.date.day - 6, x.position, x.video_id, x.view_count, x.previous_count, x.gain) for x in got) == [
        (1, 1, "b", 3, 1, 2), (1, 2, "c", 1, 0, 1), (4, 1, "c", 2, 0, 2), (4, 2, "a", 5, 4, 1), (4, 3, "b", 1, 0, 1)]


def test_new_viewers_add_up_to_all_viewers(spark, small_tables):
    totals, viewers = Counter(), defaultdict(set)
    for x in reports.daily_video_audience(spark, small_tables).collect():
        assert x.new_viewers <= x.viewers <= x.views
        totals[x.video_id] += x.new_viewers
    seen = set()
    for r in pq.read_table(f"{small_tables}/view_records.parquet").to_pylist():
        reason, user, video, owner, at = classify(r["value"], True)
        if reason is None and user != owner and at and (r["partition"], r["offset"]) not in seen:
            seen.add((r["partition"], r["offset"]))
            viewers[video] |= {user} - {""}
    assert totals == {video: len(users) for video, users in viewers.items()}


@pytest.mark.parametrize("stored", [[], [("a", 2), ("c", 1), (None, 4), (None, 1)]])
def test_drift_of_one_window(spark, stored):
    window = (START, START + dt.timedelta(hours=1))
    schema = "start_time timestamp, end_time timestamp, video_id string, view_count long"
    frame = lambda rows: spark.createDataFrame([(*window, *x) for x in rows], schema)
    got = audit.drifted_windows(frame(stored), frame([("a", 3), ("b", 1)])).collect()
    assert [tuple(x)[2:] for x in got] == [(8, 4, 1, 2, 1) if stored else (0, 4, 2, 0, 0)]
    assert audit.drifted_windows(frame([("a", 1), ("a", 2)]), frame([("a", 3)])).count() == 0
