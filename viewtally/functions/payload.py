"""Column expressions that check and decode view payloads.

A payload is JSON text holding the four view fields ``user_id``, ``video_id``, ``owner_id`` and
``timestamp``. Everything here is a built-in Spark expression, so decoding stays inside the JVM:

* nearly all payloads are just the four fields as strings, in order; one regular expression proves
  that, and a plain ``from_json`` then decodes them. Only the others take the steps below;
* ``from_json`` with a variant-typed schema and strict reader options tells malformed text from
  valid text and keeps each field's JSON type, so a number is never mistaken for a string;
* ``try_parse_json`` recognises valid JSON that is not an object;
* ``json_object_keys`` lists the top-level keys with repeats, which finds duplicate keys;
* a regular expression plus ``try_cast`` checks RFC 3339 timestamps.

Key names are case-sensitive and unknown keys are ignored. Ids are kept exactly as parsed:
escapes are resolved, nothing is trimmed, case-folded or normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_FIELDS = ("user_id", "video_id", "owner_id")

# Reject reasons, in the order the rules are checked; the first failing rule names the row.
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
DUPLICATE_KEY = "duplicate_key"
BAD_TYPE = "bad_type"
BAD_TIMESTAMP = "bad_timestamp"
REASONS = (NOT_JSON, NOT_OBJECT, DUPLICATE_KEY, BAD_TYPE, BAD_TIMESTAMP)

TEXT_SCHEMA = "user_id string, video_id string, owner_id string, timestamp string, _corrupt_record string"
IDS_SCHEMA = "user_id variant, video_id variant, owner_id variant, _corrupt_record string"
PAYLOAD_SCHEMA = ("user_id variant, video_id variant, owner_id variant, timestamp variant, "
                  "_corrupt_record string")

# Strict JSON: no single quotes or NaN literals; malformed text lands in the corrupt column.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# RFC 3339 date-time with a mandatory zone offset and any number of fraction digits.
RFC3339_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
                   r"([Zz]|[+-]([01][0-9]|2[0-3]):[0-5][0-9])\z")

_JSON_SPACE = "[ \\t\\n\\r]"
# A JSON string literal; possessive quantifiers keep long ids from exhausting the regex stack.
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
_SCALAR = r'^(""|null|true|false|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?)$'
# A complete JSON scalar at the start of a text, whatever follows it.
_LEADING_SCALAR = (r'^[ \t\n\r]*(-?(0|[1-9][0-9]*)|true|false|null|'
                   r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")')

_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_FIELD = r"""[ \t\n\r]*+"%s"[ \t\n\r]*+:[ \t\n\r]*+""" + _VALID_STRING + r"[ \t\n\r]*+"
# An object of the ids and perhaps a timestamp, all strings, in the order the ingest service writes them.
PLAIN_PAYLOAD = (r"^[ \t\n\r]*+\{" + ",".join(_FIELD % name for name in ID_FIELDS)
                 + "(?:," + _FIELD % "timestamp" + r")?+\}[ \t\n\r]*+\z")


def parse_plain(text: Column) -> Column:
    """The four fields of a plain payload as strings; null if ``text`` is not one."""
    plain = F.is_valid_utf8(text) & text.rlike(PLAIN_PAYLOAD)
    return F.when(plain, F.from_json(text, TEXT_SCHEMA, STRICT_JSON_OPTIONS))


def parse_payload(text: Column) -> Column:
    """Strictly parse ``text`` into a struct of four variant fields plus ``_corrupt_record``."""
    return F.from_json(text, PAYLOAD_SCHEMA, STRICT_JSON_OPTIONS)


def rfc3339_to_timestamp(text: Column) -> Column:
    """The instant an RFC 3339 string names, cut to microseconds; null if it is not one.

    A cast takes offsets up to 18 hours only; for others the local time is read and the offset taken off.
    """
    zone = F.right(text, F.lit(6))
    local = F.concat(F.upper(F.substr(text, F.lit(1), F.length(text) - 6)), F.lit("Z")).try_cast("timestamp")
    minutes = F.substr(zone, F.lit(2), F.lit(2)).cast("int") * 60 + F.substr(zone, F.lit(5), F.lit(2)).cast("int")
    offset = F.when(zone.startswith("-"), -minutes).otherwise(minutes).cast("long") * 60_000_000
    shifted = F.when(zone.rlike("^[+-]"), F.timestamp_micros(F.unix_micros(local) - offset))
    return F.when(text.rlike(RFC3339_PATTERN), F.coalesce(F.upper(text).try_cast("timestamp"), shifted))


def _json_type(field: Column) -> Column:
    return F.schema_of_variant(field)


def _is_string_or_null(field: Column) -> Column:
    # Absent (SQL null) and JSON null both pass; so does a JSON string.
    kind = _json_type(field)
    return kind.isNull() | kind.isin("STRING", "VOID")


def value_shape(text: Column) -> Column:
    """``text`` with every string literal blanked to ``""`` and outer JSON white space trimmed.

    Brackets left in the shape are structural, so it shows where the first value ends.
    """
    blanked = F.regexp_replace(text, _STRING_LITERAL, '""')
    return F.regexp_replace(blanked, f"^{_JSON_SPACE}+|{_JSON_SPACE}+$", "")


_WHITE = " \t\n\r"


def _ends_after_first_value(text: Column) -> Column:
    """True when nothing but white space follows the first JSON value in ``text``.

    The usual message, a flat object with no brackets inside its strings, is settled by
    searching for brackets. Otherwise string literals are blanked (``value_shape``) so brackets
    inside strings do not count: the bracket depth must first return to zero at the last
    bracket and the text must end there; a scalar must be the whole text.
    """
    t = F.trim(text, F.lit(_WHITE))
    flat_object = (t.startswith("{") & t.endswith("}") & (F.instr(t, "[") == 0)
                   & (F.instr(t, "]") == 0) & (F.locate("{", t, 2) == 0)
                   & (F.instr(t, "}") == F.length(t)))
    shape = value_shape(text)
    brackets = F.regexp_replace(shape, r"[^\[\]{}]", "")

    def step(acc, ch):
        depth = acc["d"] + F.when(ch.isin("{", "["), F.lit(1)).otherwise(F.lit(-1))
        return F.struct(depth.alias("d"), (acc["done"] | (depth == 0)).alias("done"),
                        (acc["extra"] | acc["done"]).alias("extra"))

    single = F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("d"), F.lit(False).alias("done"), F.lit(False).alias("extra")),
        step,
        lambda acc: ~acc["extra"],
    )
    return (F.when(flat_object, F.lit(True))
            .when(shape.rlike(r"^[\[{]"), shape.rlike(r"[\]}]$") & single)
            .otherwise(shape.rlike(_SCALAR)))


def payload_facts(text: Column, parsed: Column, whole_value: bool) -> dict[str, Column]:
    """Facts the rules test more than once, to be computed once per row.

    ``_ts_kind`` and ``_ts``: the JSON type of the timestamp and the instant it names (null if
    none); ``_whole``: whether the text ends after its first JSON value (always true when
    ``whole_value`` is off, as for request bodies).
    """
    return {
        "_ts_kind": _json_type(parsed["timestamp"]),
        "_ts": rfc3339_to_timestamp(F.try_variant_get(parsed["timestamp"], "$", "string")),
        "_whole": _ends_after_first_value(text) if whole_value else F.lit(True),
    }


def _bad_ids(parsed: Column) -> Column:
    return ~(_is_string_or_null(parsed["user_id"]) & _is_string_or_null(parsed["video_id"])
             & _is_string_or_null(parsed["owner_id"]))


def payload_reason(text: Column, parsed: Column, whole: Column, ts_kind: Column,
                   ts_value: Column) -> Column:
    """The first rule that JSON payload ``text`` breaks, or null when it is accepted.

    ``parsed`` is ``parse_payload(text)``; ``whole``, ``ts_kind`` and ``ts_value`` are its
    ``payload_facts``. Rules run cheapest first and each only for rows that passed the ones
    before; empty or blank text fails as not beginning with a JSON value.
    """
    starts_object = text.rlike(f"^{_JSON_SPACE}*\\{{")
    # Not an object: valid when it begins with a complete array (parsed) or scalar (matched).
    leading_value = (F.when(text.rlike(f"^{_JSON_SPACE}*\\["), F.try_parse_json(text).isNotNull())
                     .otherwise(text.rlike(_LEADING_SCALAR)))
    keys = F.json_object_keys(text)
    # A variant can't hold an object that repeats a key. Such a value of a field is valid JSON all the
    # same, and of the wrong type.
    unread = parsed.isNull() | parsed["_corrupt_record"].isNotNull()
    malformed = F.from_json(text, TEXT_SCHEMA, STRICT_JSON_OPTIONS)["_corrupt_record"].isNotNull()
    ids = F.from_json(text, IDS_SCHEMA, STRICT_JSON_OPTIONS)

    return (
        F.when(text.isNull() | ~F.is_valid_utf8(text), F.lit(NOT_JSON))
        .when(~starts_object,
              F.when(leading_value & whole, F.lit(NOT_OBJECT)).otherwise(F.lit(NOT_JSON)))
        .when(unread & malformed, F.lit(NOT_JSON))
        .when(~whole, F.lit(NOT_JSON))
        .when(F.size(keys) != F.size(F.array_distinct(keys)), F.lit(DUPLICATE_KEY))
        .when(unread, F.when(ids["_corrupt_record"].isNotNull() | _bad_ids(ids), F.lit(BAD_TYPE))
              .otherwise(F.lit(BAD_TIMESTAMP)))
        .when(_bad_ids(parsed), F.lit(BAD_TYPE))
        .when(ts_kind.isNotNull() & (ts_kind != "VOID") & ts_value.isNull(), F.lit(BAD_TIMESTAMP))
    )


def payload_fields(parsed: Column, reason: Column, ts_value: Column) -> dict[str, Column]:
    """Decoded ids and UTC ``event_time`` of an accepted payload; all null when rejected.

    Absent or null ids become the empty string; an absent or null timestamp gives a null time.
    """
    out = {}
    for name in ID_FIELDS:
        out[name] = F.when(reason.isNull(), F.coalesce(
            F.try_variant_get(parsed[name], "$", "string"), F.lit("")))
    out["event_time"] = F.when(reason.isNull(), ts_value)
    return out


def decode_plain(plain: Column, at: Column) -> Column:
    """``reason``, ids and ``event_time`` of ``parse_plain``, as a struct; ``at`` is the instant its timestamp names."""
    reason = F.when(plain["timestamp"].isNotNull() & at.isNull(), F.lit(BAD_TIMESTAMP))
    return F.struct(reason.alias("reason"), *(F.when(reason.isNull(), plain[name]).alias(name) for name in ID_FIELDS),
                    at.alias("event_time"))


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once per row and only where the result is needed."""
    return F.transform(F.array(value), use)[0]


def decode_any(text: Column, whole_value: bool) -> Column:
    """``reason``, ids and ``event_time`` of any payload, by all rules, as a struct."""
    def judge(parsed: Column) -> Column:
        facts = F.struct(*(c.alias(n) for n, c in payload_facts(text, parsed, whole_value).items()))
        return _with(facts, lambda f: _with(
            payload_reason(text, parsed, f["_whole"], f["_ts_kind"], f["_ts"]),
            lambda reason: F.struct(reason.alias("reason"), *(
                c.alias(n) for n, c in payload_fields(parsed, reason, f["_ts"]).items()))))

    return _with(parse_payload(text), judge)
