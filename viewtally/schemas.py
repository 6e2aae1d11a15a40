"""Schemas of the tables and streams the jobs read and write."""

from __future__ import annotations

# The stream-source envelope of a message topic (also the layout of a topic dump).
RECORDS = ("key binary, value binary, topic string, partition int, offset long, "
           "timestamp timestamp, timestampType int")
# Raw add-view request bodies as logged on arrival.
REQUESTS = "received_at timestamp, body string"
# Views per video per window; the key is (start_time, end_time, video_id).
HOURLY_VIEWS = "start_time timestamp, end_time timestamp, video_id string, view_count long"
# Running all-time totals, one row per video.
VIDEOS = "video_id string, views_count long"
# Logged micro-batch outputs of the hourly aggregation: cumulative counts of changed keys.
HOURLY_BATCHES = ("batch_id long, start_time timestamp, end_time timestamp, video_id string, "
                  "view_count long")
# Logged micro-batch outputs of the all-time counter: views per video seen in the batch.
COUNT_DELTAS = "batch_id long, video_id string, views long"
# Batches a table already includes; each source (a log or a stream) numbers its own.
LEDGER = "source string, batch_id long"
# Decoded views, one per distinct message.
VIEWS = ("partition int, offset long, user_id string, video_id string, owner_id string, "
         "event_time timestamp")
# Scored leaderboards, one member per (board_key, video_id).
BOARDS = "board_key string, video_id string, score long"

MESSAGE_ID = ("topic", "partition", "offset")
WINDOW = ("start_time", "end_time")
HOURLY_KEY = ("start_time", "end_time", "video_id")
