"""Words of whole Arrow string columns as NumPy arrays, without a Python loop over words.

A word is a run of UTF-8 bytes other than the space and the control characters 9 to 13. Words are
compared with A-Z lower-cased and named by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other bit (splitmix64)."""
    with np.errstate(over="ignore"):
        x = x + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(LOWER.astype(np.uint64) + np.uint64(1))
_BYTE_VALUE[IS_SPACE] = 0
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(name: str, base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, grown by doubling and kept between calls."""
    table = _powers[name]
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
    _powers[name] = table
    return table[:n]


class Texts(NamedTuple):
    """Some neighbouring rows of a column: ``first`` is the row number of the first of them."""

    first: int
    data: np.ndarray      # uint8, all bytes of these rows
    offsets: np.ndarray   # int64, row i holds data[offsets[i]:offsets[i + 1]]


class Words(NamedTuple):
    """Words of one ``Texts``: row i holds words[rows[i]:rows[i + 1]]."""

    hashes: np.ndarray    # uint64
    rows: np.ndarray      # int64
    starts: np.ndarray    # int64, byte positions in Texts.data
    ends: np.ndarray


def texts(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a string or binary column into runs of whole rows of about ``limit`` bytes.

    A longer row comes alone and whole. Null counts as empty.
    """
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def words(t: Texts) -> Words:
    """Find and hash every word; a word never crosses from one row into the next."""
    n = len(t.data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(t.offsets), np.int64), none, none)
    space = ((t.data - np.uint8(9)) < 5) | (t.data == 32)
    edge = np.zeros(n + 1, bool)
    edge[t.offsets] = True
    before, after = edge[:n].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[t.data] * _power_table("up", _BASE, n), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power_table("down", _INVERSE, n)[starts]
    return Words(mix(hashes), np.searchsorted(starts, t.offsets), starts, ends)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring words, wherever rows begin."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + hashes[i:i + n]
    return mix(out)


def word_hash(word: str) -> int:
    """The hash that ``words`` gives to one word."""
    return int(words(next(texts(pa.array([word])))).hashes[0])
