"""The view-counting service as jobs that are joined only by published streams.

Requests are checked and published as view records, views that count are forwarded to a second stream,
and two counters read that one, each at its own pace:

    requests -> publish_requests -> video-views -> forward_counted_views -> filtered-views -> hourly counts
             -> quarantine_requests                                                        -> all-time totals

Each job keeps its own checkpoint and may stop and start at any time. Streams between jobs are topics, or
folders whose list of finished files keeps a repeated batch from being read twice. Counters log what each
batch adds under its number, so a batch that runs again counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtally.functions.timefmt import hour_bounds
from viewtally.operators import decode
from viewtally.sources.delta_log import DeltaLog
from viewtally.sources.streams import Target, write_view_stream
from viewtally.streaming.jobs import counted_stream

HOUR_AND_VIDEO = "start_time timestamp, end_time timestamp, video_id string"


def _logged_once(requests: DataFrame) -> DataFrame:
    """Requests without repeats of one request in the log: equal arrival time and body.

    The state keeps a digest of each body. Requests without an arrival time can't be told from a
    client's repeat and all stay.
    """
    body = F.when(F.col("received_at").isNull(), F.uuid()).otherwise(F.sha2(F.encode("body", "UTF-8"), 256))
    return requests.withColumn("_body", body).dropDuplicates(["received_at", "_body"]).drop("_body")


def publish_requests(requests: DataFrame, topic: Target, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish each accepted add-view request (received_at, body) as a record keyed by its video."""
    checked = decode.validate_requests(_logged_once(requests)).where("accepted")
    records = decode.encode_views(decode.stamp_ingest_time(checked)).select("key", "value", "timestamp")
    return write_view_stream(records, topic, checkpoint, trigger)


def quarantine_requests(requests: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Set rejected requests aside with their arrival time, body and reason."""
    rejected = decode.validate_requests(_logged_once(requests)).where("NOT accepted")
    return write_view_stream(rejected.select("received_at", "body", "reason"), Target(folder), checkpoint, trigger)


def forward_counted_views(records: DataFrame, topic: Target, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Forward decodable views, other than of one's own videos, with their bytes unchanged."""
    views = decode.classify_records(records, keep=("key", "value", "timestamp"))
    counted = views.where(F.col("reason").isNull() & (F.col("user_id") != F.col("owner_id")))
    return write_view_stream(counted.select("key", "value", "timestamp"), topic, checkpoint, trigger)


def _count(records: DataFrame, log: DeltaLog, checkpoint: str, trigger: dict | None, by_hour: bool) -> StreamingQuery:
    views = counted_stream(records, require_time=by_hour, dedupe=False)
    if by_hour:
        start, end = hour_bounds(F.col("event_time"))
        views = views.select(start.alias("start_time"), end.alias("end_time"), "video_id")

    def append(batch: DataFrame, batch_id: int) -> None:
        log.append(batch.groupBy(*log.keys).agg(F.count("*").alias(log.value)), batch_id)

    writer = views.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    return (writer.trigger(**trigger) if trigger else writer).start()


def count_hours(records: DataFrame, log: DeltaLog, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count forwarded views per UTC hour and video, however late they are, into a log by ``HOUR_AND_VIDEO``."""
    return _count(records, log, checkpoint, trigger, by_hour=True)


def count_totals(records: DataFrame, log: DeltaLog, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count forwarded views per video over all time into a log by ``video_id string``."""
    return _count(records, log, checkpoint, trigger, by_hour=False)
