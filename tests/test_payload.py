"""Payload decoding: each rule on hand-made bodies, and the whole odd table against a plain
Python statement of the same rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payload_rules import classify
from viewtally.operators import decode

RECORD_ENVELOPE = "key binary, value binary, topic string, partition int, offset long"

# Request bodies and the reason each must get (None: accepted); made up for the test.
REQUEST_CASES = [
    ("{}", None),
    ('{"user_id":7,"video_id":"v"}', "bad_type"),
    ('{"user_id":"a","timestamp":"junk"}', "bad_timestamp"),
    ('{"user_id":"a","timestamp":1700000000}', "bad_timestamp"),
    ('{"user_id":"a"', "not_json"),
    ("{'user_id':'a'}", "not_json"),
    ('[{"user_id":"a"}]', "not_object"),
    ("", "not_json"),
    ("   ", "not_json"),
    ('{"user_id":"a"} x', None),
    ("null", "not_object"),
    ("1\"\" junk", "not_object"),
    ('{"USER_ID":"a"}', None),
    ('{"user_id":"a","user_id":"b"}', "duplicate_key"),
    ('{"user_id":null,"video_id":"v","owner_id":"o","timestamp":null}', None),
    ('{"user_id":"a","timestamp":"2025-10-06 01:06:20"}', "bad_timestamp"),
    ('{"user_id":"a","timestamp":"2025-02-30T01:06:20Z"}', "bad_timestamp"),
    ('{"user_id":"a","timestamp":"2025-10-06T01:06:20.5+02:00"}', None),
    ('{"user_id":true}', "bad_type"),
    ('{"a":NaN}', "not_json"),
    ('  {"user_id":"x\\u003cy"}', None),
    ('{"user_id":{"a":1,"a":2}}', "bad_type"),
    ('{"user_id":"a","timestamp":{"a":1,"a":2}}', "bad_timestamp"),
    ('{"user_id":7,"timestamp":{"a":1,"a":2}}', "bad_type"),
    ('{"other":{"a":1,"a":2},"user_id":"a"}', None),
    ('{"user_id":[{"a":1,"a":2}],"user_id":"a"}', "duplicate_key"),
    ('{"user_id":{"a":1,"a":2}', "not_json"),
    ('{"user_id":"a","timestamp":"2025-10-06T01:06:20+23:59"}', None),
    ('{"user_id":"a","timestamp":"2025-10-06T01:06:20-24:00"}', "bad_timestamp"),
    ('{"user_id":"a","timestamp":"2025-10-06T01:06:20+00:60"}', "bad_timestamp"),
    ('{"user_id":"a","video_id":"b","owner_id":"c"}', None),
    ('{"user_id":"a","video_id":"b","owner_id":"c","timestamp":""}', "bad_timestamp"),
    ('{"user_id":"a","video_id":"b","owner_id":"c\\x"}', "not_json"),
    ('{"user_id":"a","video_id":"b","owner_id":"c\tc"}', "not_json"),
    ('{"user_id":"a","video_id":"b","owner_id":"c",}', "not_json"),
]


def test_request_reasons(spark):
    df = spark.createDataFrame([(b,) for b, _ in REQUEST_CASES], "body string")
    got = {r.body: r.reason for r in decode.validate_requests(df).collect()}
    assert got == {b: want for b, want in REQUEST_CASES}


def test_parsed_ids_are_exact(spark):
    # Made-up ids with padding, case, a zero-width space, decomposed accents and an emoji.
    ids = [" pad ", "UPPER", "zero​width", "é", "\U0001F600", "x" * 3000]
    bodies = [f'{{"user_id":"{i}","video_id":"{i}","owner_id":""}}' for i in ids]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    rows = decode.validate_requests(df).collect()
    assert sorted(r.user_id for r in rows) == sorted(ids)
    assert all(r.owner_id == "" and r.accepted for r in rows)


def test_records_demand_one_whole_value(spark):
    # A stream message must hold exactly one JSON value; a request body may carry trailing text.
    values = [b'{"video_id":"v"} x', b'{"video_id":"v"}{"a":1}', b'{"video_id":"v"}  \n',
              b"\xff\xfe", b"", b"[1] x", b"[1]", b'{"a":{"b":[1,{"c":2}]}}']
    df = spark.createDataFrame([(None, v, "t", 0, i) for i, v in enumerate(values)],
                               RECORD_ENVELOPE)
    got = {r.offset: r.reason for r in decode.classify_records(df).collect()}
    assert got == {0: "not_json", 1: "not_json", 2: None, 3: "not_json", 4: "not_json",
                   5: "not_json", 6: "not_object", 7: None}


def test_timestamp_offset_and_nanoseconds(spark):
    value = b'{"user_id":"u","video_id":"v","owner_id":"o","timestamp":"2024-08-01T12:30:15.123456789+07:00"}'
    df = spark.createDataFrame([(None, value, "t", 0, 0)], RECORD_ENVELOPE)
    row = decode.classify_records(df).first()
    assert row.event_time == dt.datetime(2024, 8, 1, 5, 30, 15, 123456)


@pytest.mark.parametrize("table", ["view_records", "view_requests"])
def test_whole_odd_table_matches_plain_python_rules(spark, odd_tables, table):
    df = spark.read.parquet(f"{odd_tables}/{table}.parquet")
    if table == "view_records":
        rows = decode.classify_records(df, keep=("value",)).collect()
        pairs = [(classify(r.value, True), (r.reason, r.user_id, r.video_id, r.owner_id,
                                            r.event_time)) for r in rows]
    else:
        rows = decode.validate_requests(df).collect()
        pairs = [(classify(r.body, False)[:4], (r.reason, r.user_id, r.video_id, r.owner_id))
                 for r in rows]
    mismatches = [p for p in pairs if p[0] != p[1]]
    assert not mismatches, mismatches[:5]


def test_encode_then_decode_is_lossless(spark):
    # Made-up ids with quotes, backslashes, control characters, markup and long text.
    ids = ['q"uote', "back\\slash", "tab\there", "<b>&amp;</b>", "été", "y" * 2000, ""]
    rows = [(dt.datetime(2025, 10, 6, 5, 0, 0, 123456), i, i[::-1], "owner") for i in ids]
    views = spark.createDataFrame(rows, "timestamp timestamp, user_id string, video_id string, owner_id string")
    encoded = decode.encode_views(views)
    records = encoded.select("key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                             F.monotonically_increasing_id().alias("offset"))
    back = decode.classify_records(records, keep=("key",)).collect()
    assert all(r.reason is None for r in back)
    got = sorted((r.user_id, r.video_id, r.owner_id, r.event_time) for r in back)
    want = sorted((i, i[::-1], "owner", dt.datetime(2025, 10, 6, 5, 0, 0, 123456)) for i in ids)
    assert got == want
    assert sorted(bytes(r.key) for r in back) == sorted(i[::-1].encode() for i in ids)


def test_every_zone_offset_is_taken_off(spark):
    offsets = [f"{sign}{h:02}:{m:02}" for sign in "+-" for h in (0, 5, 14, 18, 19, 23) for m in (0, 30, 59)]
    rows = [(None, f'{{"user_id":"u","video_id":"v","owner_id":"o","timestamp":"2024-08-01T12:30:15.123456789{x}"}}'.encode(), x, 0, 0)
            for x in offsets]
    got = {r.topic: r.event_time for r in decode.classify_records(spark.createDataFrame(rows, RECORD_ENVELOPE)).collect()}
    local = dt.datetime(2024, 8, 1, 12, 30, 15, 123456)
    assert got == {x: local - int(x[0] + "1") * dt.timedelta(hours=int(x[1:3]), minutes=int(x[4:])) for x in offsets}


def test_copies_of_a_message_decode_once(spark):
    value = b'{"user_id":"u","video_id":"v","owner_id":"o"}'
    rows = [(None, value, "t", 0, 5)] * 3 + [(None, value, "t", 1, 5)]
    df = spark.createDataFrame(rows, RECORD_ENVELOPE)
    got = decode.decode_view_records(df.withColumn("timestamp", F.current_timestamp())
                                     .withColumn("timestampType", F.lit(0)))
    assert sorted((r.partition, r.offset) for r in got.collect()) == [(0, 5), (1, 5)]


def test_utc_text_in_the_repeated_hour_of_another_zone(spark):
    from viewtally.functions.timefmt import event_time_text
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = spark.sql("SELECT timestamp_micros(1762065000000000) AS ts").select(event_time_text(F.col("ts"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert text.startswith("2025-11-02T06:30:00")


def test_decoding_shuffles_nothing(spark, small_tables):
    records = spark.read.parquet(f"{small_tables}/view_records.parquet")
    plan = decode.classify_records(records)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
