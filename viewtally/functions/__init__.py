"""Column-level building blocks: payload checks, UTC buckets and text keys, sketch hashing."""

from viewtally.functions.payload import (
    BAD_TIMESTAMP, BAD_TYPE, DUPLICATE_KEY, NOT_JSON, NOT_OBJECT, REASONS,
    parse_payload, payload_fields, payload_reason, rfc3339_to_timestamp,
)
from viewtally.functions.timefmt import (
    board_key, event_time_text, floor_period, floor_time, hour_bounds, period_length_us,
    utc_date, utc_text, window_key,
)

__all__ = [
    "BAD_TIMESTAMP", "BAD_TYPE", "DUPLICATE_KEY", "NOT_JSON", "NOT_OBJECT", "REASONS",
    "parse_payload", "payload_fields", "payload_reason", "rfc3339_to_timestamp",
    
    "board_key", "event_time_text", "floor_period", "floor_time", "hour_bounds",
    "period_length_us", "utc_date", "utc_text", "window_key",
]
