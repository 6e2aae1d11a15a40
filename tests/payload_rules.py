"""A plain-Python statement of the payload rules, used to check the Spark expressions row by row.

It is deliberately simple and slow: it parses one payload at a time with the standard library.
"""

from __future__ import annotations

import datetime as dt
import json
import re

RFC3339 = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[Tt](\d{2}):(\d{2}):(\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$")
WS = " \t\n\r"


class _Dup(Exception):
    pass


def _no_constants(name):
    raise ValueError(name)


def _rfc3339(text: str):
    m = RFC3339.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    base = base.replace(microsecond=micros)
    if off in ("Z", "z"):
        delta = dt.timedelta(0)
    else:
        sign = 1 if off[0] == "+" else -1
        delta = sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return base - delta


def classify(raw: bytes | str | None, whole_value: bool):
    """Return (reason, user_id, video_id, owner_id, event_time as naive UTC)."""
    if raw is None:
        return ("not_json", None, None, None, None)
    if isinstance(raw, bytes):
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            return ("not_json", None, None, None, None)
    else:
        text = raw
    stripped = text.strip(WS)
    if not stripped:
        return ("not_json", None, None, None, None)
    decoder = json.JSONDecoder(parse_constant=_no_constants)
    try:
        value, end = decoder.raw_decode(stripped)
    except ValueError:
        return ("not_json", None, None, None, None)
    if whole_value and end != len(stripped):
        return ("not_json", None, None, None, None)
    if not isinstance(value, dict):
        return ("not_object", None, None, None, None)
    pairs = json.JSONDecoder(object_pairs_hook=lambda p: p,
                             parse_constant=_no_constants).raw_decode(stripped)[0]
    names = [k for k, _ in pairs]
    if len(names) != len(set(names)):
        return ("duplicate_key", None, None, None, None)
    ids = []
    for f in ("user_id", "video_id", "owner_id"):
        v = value.get(f)
        if v is not None and not isinstance(v, str):
            return ("bad_type", None, None, None, None)
        ids.append(v or "")
    ts = value.get("timestamp")
    when = None
    if ts is not None:
        when = _rfc3339(ts) if isinstance(ts, str) else None
        if when is None:
            return ("bad_timestamp", None, None, None, None)
    return (None, *ids, when)
