"""Decode stream messages and request bodies into view rows.

A message is identified by (topic, partition, offset). A topic dump can hold the same message more
than once, row for row; every decoder here keeps each message once. Copies are identical, so every
per-row filter runs before the de-duplicating shuffle, which then moves only the rows and columns
that survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.payload import (
    ID_FIELDS, decode_any, decode_plain, parse_plain, rfc3339_to_timestamp,
)
from viewtally.functions.timefmt import event_time_text
from viewtally.schemas import MESSAGE_ID

VIEW_COLUMNS = ("partition", "offset", "user_id", "video_id", "owner_id", "event_time")


def _bind(df: DataFrame, keep: list[str], **exprs) -> DataFrame:
    """Add ``exprs`` as columns computed exactly once per row.

    They come out of a one-row ``inline`` generator, which the optimizer neither inlines into
    later expressions nor crosses with later filters, so an expensive parse is never repeated.
    """
    row = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(row)))


def classify_payload(df: DataFrame, text, whole_value: bool, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns of ``df`` plus ``reason``, the three ids and ``event_time``.

    ``text`` is a string column holding the JSON payload; ``whole_value`` demands that it hold
    exactly one JSON value. The parse and the rule checks each run once per row, where the data
    lies: nothing is shuffled.
    """
    keep, fields = list(keep), ("reason", *ID_FIELDS, "event_time")
    staged = _bind(df.select(*keep, text.alias("_text")), keep + ["_text"], _plain=parse_plain(F.col("_text")))
    staged = _bind(staged, keep + ["_text", "_plain"], _at=rfc3339_to_timestamp(F.col("_plain.timestamp")))
    plain = F.col("_plain").isNotNull() & F.col("_plain._corrupt_record").isNull()
    row = F.when(plain, decode_plain(F.col("_plain"), F.col("_at"))).otherwise(decode_any(F.col("_text"), whole_value))
    return _bind(staged, keep, _row=row).select(*keep, *(F.col("_row")[n].alias(n) for n in fields))


def classify_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message row with its decode ``reason`` (null when it decodes) and decoded fields.

    A value decodes when it is UTF-8 JSON holding exactly one object, with no repeated key, whose
    ids are absent, null or strings and whose timestamp is absent, null or RFC 3339 with a zone
    offset. Rows are not de-duplicated here.
    """
    cols = tuple(dict.fromkeys((*MESSAGE_ID, *keep)))
    return classify_payload(records, F.col("value").cast("string"), True, cols)


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies of a message are identical rows, so a distinct over the selected columns (which
    include the message id) keeps each message once; it runs as a hash aggregate with a
    map-side partial step that drops local copies before the shuffle.
    """
    return df.distinct()


def decode_view_records(records: DataFrame) -> DataFrame:
    """One flat view row per distinct message that decodes.

    Columns: partition, offset, user_id, video_id, owner_id, event_time (UTC, microseconds).
    """
    decoded = classify_records(records).where(F.col("reason").isNull())
    return distinct_messages(decoded).select(*VIEW_COLUMNS)


def undecodable_records(records: DataFrame) -> DataFrame:
    """One row per distinct message that does not decode: partition, offset, key, value, reason."""
    rejected = classify_records(records, keep=("key", "value")).where(F.col("reason").isNotNull())
    return distinct_messages(rejected).select("partition", "offset", "key", "value", "reason")


def counted_views(records: DataFrame, require_time: bool = False,
                  columns: tuple[str, ...] = VIEW_COLUMNS) -> DataFrame:
    """Decoded, non-self views, one per distinct message: the input of every count.

    ``require_time`` also drops views without an event time. Only ``columns`` leave the
    de-duplicating shuffle, so a count that needs two columns shuffles two columns.
    """
    views = classify_records(records).where(F.col("reason").isNull())
    views = views.where(F.col("user_id") != F.col("owner_id"))
    if require_time:
        views = views.where(F.col("event_time").isNotNull())
    keep = tuple(dict.fromkeys((*MESSAGE_ID, *columns)))
    return distinct_messages(views.select(*keep)).select(*columns)


def validate_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Split request bodies into accepted and rejected; one output row per input row.

    A body is accepted when, after optional white space, it begins with one complete JSON object
    (later text is ignored) with no repeated key, string-or-null ids and a null or RFC 3339
    timestamp. Adds ``accepted``, ``reason`` (null when accepted) and the three parsed ids (null
    when rejected); any client timestamp is dropped.
    """
    keep = tuple(requests.columns)
    out = classify_payload(requests, F.col(body), False, keep)
    return out.select(*keep, F.col("reason").isNull().alias("accepted"), "reason", *ID_FIELDS)


def stamp_ingest_time(accepted: DataFrame, at: str = "received_at") -> DataFrame:
    """Give each accepted request its arrival time as event time.

    Whatever timestamp a client sent never reaches the output; the ``timestamp`` column equals
    the ``at`` column. Requests that carry no arrival time, or all of them if there is no such
    column, arrive now.
    """
    arrival = F.current_timestamp()
    if at in accepted.columns:
        arrival = F.coalesce(F.col(at), arrival)
    return accepted.select(arrival.alias(at), *ID_FIELDS, arrival.alias("timestamp"))


def encode_views(views: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Add the stream record of each view: ``key`` is the video id as UTF-8 bytes and ``value``
    a JSON object of the four fields with the time in RFC 3339, UTC, all microsecond digits.
    """
    payload = F.to_json(F.struct(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ID_FIELDS],
        event_time_text(F.col(time_col)).alias("timestamp"),
    ))
    return views.withColumn("key", F.encode(F.coalesce(F.col("video_id"), F.lit("")), "UTF-8")) \
        .withColumn("value", F.encode(payload, "UTF-8"))
