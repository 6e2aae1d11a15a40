"""Find personal data in texts: cheap anchors first, then an exact local parser around each.

An Aho-Corasick automaton finds at-signs, plus signs, digits, address schemes and key prefixes in
one pass. Each anchor has a parser that expands to the boundaries of an address or number and
validates it. Text without anchors costs nothing more.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url_login", "iban", "secret")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
_SECRET = re.compile(r"(?:AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36}|sk-[A-Za-z0-9_-]{20,})(?![A-Za-z0-9])")
# Characters of an account number by country.
IBAN_LENGTHS = {"AT": 20, "BE": 16, "CH": 21, "CZ": 24, "DE": 22, "DK": 18, "ES": 24, "FI": 18, "FR": 27, "GB": 22, "IE": 22,
                "IT": 27, "LU": 20, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "SE": 24}
_IBANS = {country: re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){%d}(?![A-Za-z0-9])" % (n - 4)) for country, n in IBAN_LENGTHS.items()}
_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for cue, kind in (("@", "email"), ("+", "phone"), ("://", "url_login"), ("AKIA", "secret"), ("ghp_", "secret"),
                      ("sk-", "secret"), *((str(d), "digit") for d in range(10)),
                      *((country + str(d), "iban") for country in IBAN_LENGTHS for d in range(10))):
        found.add_word(cue, (kind, len(cue)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def iban_valid(text: str) -> bool:
    """Whether the check digits of an account number hold."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _local_part(text: str, low: int, at: int) -> int:
    """Where the name before the at-sign begins, not before ``low``."""
    reach = 64
    while True:
        before = text[max(low, at - reach):at]
        start = at - len(before) + len(before.rstrip(_LOCAL_PART))
        if start > max(low, at - reach) or at - reach <= low:
            return start
        reach *= 2


def personal_spans(text: str | None, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of personal data in a text, by start, then kind; ends are exclusive.

    Of each kind, spans are the leftmost that don't overlap; one that fails its validation is
    dropped and its text isn't searched again for the same kind.
    """
    spans: list[tuple[int, int, str, int]] = []
    past = dict.fromkeys(KINDS, 0)

    def add(kind: str, start: int, end: int, valid: bool) -> None:
        past[kind] = end
        if valid:
            spans.append((start, KINDS.index(kind), kind, end))

    for last, (kind, n) in automaton.iter(text or ""):
        at = last - n + 1
        if kind == "digit":
            if at >= past["ip"] and (at == 0 or text[at - 1] not in "0123456789") and (m := _IP.match(text, at)):
                parts = [x.lstrip("0") for x in m[0].split(".")]
                add("ip", at, m.end(), all(len(x) < 3 or len(x) == 3 and x <= "255" for x in parts))
            if at >= past["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                add("card", at, m.end(), 14 <= len(digits) <= 19 and luhn(digits))
        elif kind == "email":
            m = _DOMAIN.match(text, at + 1)
            if m and (start := _local_part(text, past[kind], at)) < at:
                add(kind, start, m.end(), True)
        elif at >= past[kind]:
            if kind == "phone":
                if m := _PHONE.match(text, at):
                    add(kind, at, m.end(), 10 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15)
            elif kind == "url_login":
                if m := _LOGIN.match(text, at):
                    add(kind, at + 3, m.end(), True)
            elif kind == "iban":
                if (m := _IBANS[text[at:at + 2]].match(text, at)) and not text[at - 1:at].isalnum():
                    add(kind, at, m.end(), iban_valid(m[0]))
            elif (m := _SECRET.match(text, at)) and not text[at - 1:at].isalnum():
                add(kind, at, m.end(), True)
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document, a row for each input row.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of these four kinds' spans) and
    spans: kind:start:end in code points, by start, joined by commas, also of logins in addresses,
    bank accounts and access keys. Null and empty texts have none. Other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _anchors()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                spans = personal_spans(text.as_py(), automaton)
                base = [x for x in spans if x[0] in BASE_KINDS]
                rows.append((*(sum(x[0] == kind for x in base) for kind in BASE_KINDS),
                             sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            columns = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(columns, kinds))],
                ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
