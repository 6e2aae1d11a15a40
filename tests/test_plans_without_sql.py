"""Reports whose results no SQL statement fixes, checked against brute-force versions and laws."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from payload_rules import classify
from viewtally.operators import decode
from viewtally.plans import requests


def _counted_video_ids(tables: str) -> list[str]:
    table = pq.read_table(f"{tables}/view_records.parquet").to_pylist()
    seen, ids = set(), []
    for row in table:
        key = (row["topic"], row["partition"], row["offset"])
        if key in seen:
            continue
        seen.add(key)
        reason, user, video, owner, _ = classify(row["value"], True)
        if reason is None and user != owner:
            ids.append(video)
    return ids


def test_rejected_summary_matches_brute_force(spark, odd_tables):
    rows = pq.read_table(f"{odd_tables}/view_requests.parquet").to_pylist()
    want = collections.defaultdict(lambda: [0, set()])
    for row in rows:
        reason = classify(row["body"], False)[0]
        if reason is not None:
            want[reason][0] += 1
            want[reason][1].add(row["body"])
    got = {r.reason: (r.requests, r.distinct_bodies)
           for r in requests.rejected_request_summary(spark, odd_tables).collect()}
    assert got == {k: (n, len(b)) for k, (n, b) in want.items()}


def test_ingest_publishes_each_accepted_request_once(spark, odd_tables):
    rows = pq.read_table(f"{odd_tables}/view_requests.parquet").to_pylist()
    distinct = {(r["received_at"], r["body"]) for r in rows}
    accepted = [(t, b) for t, b in distinct if classify(b, False)[0] is None]
    got = requests.ingest_view_requests(spark, odd_tables)
    assert got.count() == len(accepted)
    for row in got.limit(200).collect():
        value = json.loads(bytes(row.value).decode("utf-8"))
        assert set(value) == {"user_id", "video_id", "owner_id", "timestamp"}
        assert value["video_id"] == row.video_id == bytes(row.key).decode("utf-8")
        assert row.timestamp == row.received_at
    decoded = decode.classify_records(got.select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset")), keep=("key",))
    assert decoded.where(F.col("reason").isNotNull()).count() == 0


def test_stamped_requests_take_their_arrival_time(spark, odd_tables):
    want = collections.Counter()
    for r in pq.read_table(f"{odd_tables}/view_requests.parquet").to_pylist():
        reason, *ids, _ = classify(r["body"], False)
        if reason is None:
            at = r["received_at"].replace(tzinfo=None)
            want[(at, *ids, at)] += 1
    assert collections.Counter(map(tuple, requests.stamp_ingest_time(spark, odd_tables).collect())) == want


def test_video_id_variants_match_brute_force(spark, odd_tables):
    from viewtally.functions.idnorm import canonical_id_text
    from viewtally.plans import views as view_plans

    counted = collections.Counter(_counted_video_ids(odd_tables))
    totals = {r["video_id"]: r["views_count"]
              for r in pq.read_table(f"{odd_tables}/videos.parquet").to_pylist()}
    hourly = collections.Counter()
    for r in pq.read_table(f"{odd_tables}/hourly_views.parquet").to_pylist():
        if r["video_id"] is not None:
            hourly[r["video_id"]] += r["view_count"]
    ids = set(counted) | set(totals) | set(hourly)
    groups = collections.defaultdict(set)
    for i in ids:
        groups[canonical_id_text(i)].add(i)
    want = {(c, i, counted.get(i, 0), totals.get(i), hourly.get(i, 0))
            for c, members in groups.items() if len(members) > 1 for i in members}
    got = {(r.canonical, r.video_id, r.views, r.stored_total, r.hourly_sum)
           for r in view_plans.video_id_variants(spark, odd_tables).collect()}
    assert got == want
    assert len(got) > 0
