"""Counts as CSV text: every id survives, in any session time zone, and wrong text fails the read."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest

from viewtally.schemas import HOURLY_VIEWS
from viewtally.sources.counts_text import read_counts_text, write_counts_text

# Ids made up to break the text form.
IDS = [None, "", "null", "NULL", "0", "\\N", "\\", "\\\\", "\\n", "\\\n", "\n", "\r\n", "a\\", "\\r\r", " padded ", "\t", '"', '""', 'a"b',
       "a,b", '","', "'", "#x", "é", "e\u0301", "\U0001f600", "\u2028", "\u0085", "\x0b", "\x00", "x" * 70_000, "a\\\\N", ";", "\ufeffx"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_round_trip_keeps_every_row(spark, zone):
    # Hours around a change from and to summer time, and microseconds.
    hours = [dt.datetime(2025, 11, 2, h, tzinfo=dt.timezone.utc) for h in (4, 5, 6, 7)]
    hours += [dt.datetime(2025, 3, 9, 7, 30, 0, 123456, dt.timezone.utc), dt.datetime(1969, 12, 31, 23, tzinfo=dt.timezone.utc)]
    rows = [(hours[i % 6], hours[i % 6] + dt.timedelta(hours=1), name, i + 2**40) for i, name in enumerate(IDS * 2)]
    rows += rows[:3]
    path = tempfile.mkdtemp(prefix="text-", dir="/tmp") + "/csv"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        counts = spark.createDataFrame(rows, HOURLY_VIEWS)
        write_counts_text(counts.repartition(3), path)
        want = Counter(map(tuple, counts.selectExpr("unix_micros(start_time)", "unix_micros(end_time)", "video_id", "view_count").collect()))
        for _ in range(2):
            got = read_counts_text(spark, path)
            assert got.schema.simpleString() == "struct<start_time:timestamp,end_time:timestamp,video_id:string,view_count:bigint>"
            got = got.selectExpr("unix_micros(start_time)", "unix_micros(end_time)", "video_id", "view_count")
            assert Counter(map(tuple, got.collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("line", ['"2025-10-06T00:00:00Z","2025-10-06T01:00:00Z","v","many"', '"soon","2025-10-06T01:00:00Z","v","1"',
                                  '"2025-10-06T00:00:00Z","2025-10-06T01:00:00Z","v"'])
def test_wrong_text_fails(spark, line):
    path = tempfile.mkdtemp(prefix="text-", dir="/tmp")
    with open(f"{path}/counts.csv", "w") as file:
        file.write(f'"start_time","end_time","video_id","view_count"\n{line}\n')
    with pytest.raises(Exception, match="not a value of|MALFORMED"):
        read_counts_text(spark, path).collect()
