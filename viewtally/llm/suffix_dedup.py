"""Remove every byte that a 100-byte string covers which also starts earlier in the corpus.

Only some suffixes need sorting. In each string of ``LENGTH`` bytes, the 32-byte piece with the
smallest hash is its anchor; equal strings have equal anchors. So suffixes start at anchors only
(about 3 % of the bytes) and carry the bytes just before them. An anchor that occurs only once can't
lie in a repeat: hashes of all anchors are compared first, and only suffixes at the others go on.
Every batch of documents sorts its suffixes into a run, keeps one of each equal context, and front-codes the run: only the bytes that
differ from the suffix before are sent. Runs of one bucket of anchors are merged by a loser tree
that remembers how much each head shares with the last suffix taken, and compares only what comes
after. Suffixes that share an anchor arrive together and show which strings repeat. Large groups are
compared as arrays, one distance between string and anchor after another, so that memory stays small.

Anchors that occur even more often would bring too many suffixes to one task. The strings around them go
by 128-bit hashes of their own instead, the first of each from every batch, so they spread over all tasks
and even a line that starts every text leaves one row a batch. Later ones in a batch are known repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.llm.staging import staged
from viewtally.llm.text_arrays import mix, texts

LENGTH = 100
PIECE = 32
BEFORE = LENGTH - PIECE
WIDE = LENGTH + BEFORE
RUN_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
HASHES_BYTES = 64 << 20  # text whose anchor hashes are compared in one task
MANY = 200_000  # occurrences of an anchor whose suffixes still meet in one task, in about 200 MB
LARGE = 500     # suffixes of an anchor from which on they are compared as arrays
SPOT = np.dtype([("doc", "<i8"), ("text", "<i8"), ("at", "<i8"), ("after", "u1"), ("before", "u1")])

_STEP, _OTHER_STEP = 0xD6E8FEB86659FD93, 0xA3EC647659359ACD
_BYTES = mix(np.arange(256, dtype=np.uint64))


def _slide(x: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` of every ``width`` neighbours."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        x = best(x[:-step], x[step:])
        reach += step
    return x


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors of all strings of ``LENGTH`` bytes within rows, and their hashes."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value, power, size = _BYTES[data], _STEP, 1
    while size < PIECE:
        value, power, size = value[:-size] * np.uint64(power) + value[size:], power * power % 2 ** 64, size * 2
    value = mix(value) | np.uint64(1)
    least = _slide(value, BEFORE + 1, np.minimum)
    for end in offsets[1:-1].tolist():
        least[max(0, end - LENGTH + 1):end] = 0
    edge = np.zeros(BEFORE, np.uint64)
    chosen = _slide(np.concatenate([edge, least, edge]), BEFORE + 1, np.maximum) == value
    at = np.flatnonzero(chosen)
    return at, value[at]


class Batch(NamedTuple):
    """Some whole texts, stored as one row."""

    number: int
    docs: np.ndarray
    marks: np.ndarray
    offsets: np.ndarray
    data: np.ndarray


def _store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        docs, marks = batch.column("doc").to_numpy(), batch.column("mark").to_numpy()
        for t in texts(batch.column("text"), RUN_BYTES):
            rows = slice(t.first, t.first + len(t.offsets) - 1)
            yield pa.RecordBatch.from_pydict({"docs": [docs[rows].tobytes()], "marks": [marks[rows].tobytes()],
                                              "offsets": [t.offsets.tobytes()], "data": [pack(t.data.tobytes())]})


def _stored(batch: pa.RecordBatch) -> Iterator[Batch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for i, number in enumerate(batch.column("batch").to_pylist()):
        docs, marks, offsets = (np.frombuffer(batch.column(x)[i].as_py(), np.int64) for x in ("docs", "marks", "offsets"))
        yield Batch(number, docs, marks, offsets, np.frombuffer(unpack(batch.column("data")[i].as_py()), np.uint8))


def distinct_anchors(value: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes ordered by bucket, how often each occurs, and where each bucket starts."""
    found, n = np.unique(value, return_counts=True)
    bucket = (found >> np.uint64(1)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return found[order], n[order], np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))


def _in_other_batches(pieces: pa.Table, many: int) -> pa.Table:
    """For each batch, a bit for each of its hashes: whether another batch has it too.

    A second set of bits, null if all are 0, tells which occur more than ``many`` times in all.
    """
    hashes = [np.frombuffer(x, np.uint64) for x in pieces.column("hashes").to_pylist()]
    counts = np.frombuffer(b"".join(pieces.column("counts").to_pylist()), np.uint32)
    found, at, n = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    often = np.bincount(at, weights=counts) > many
    ends = np.cumsum([len(x) for x in hashes])[:-1]
    bits = [np.packbits(x).tobytes() for x in np.split(n[at] > 1, ends)]
    often = [np.packbits(x).tobytes() if x.any() else None for x in np.split(often[at], ends)]
    return pa.table({"batch": pieces.column("batch"), "bucket": pieces.column("bucket"),
                     "bits": pa.array(bits, pa.binary()), "often": pa.array(often, pa.binary())})


def repeated_anchors(value: np.ndarray, buckets: int, elsewhere: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Which anchors of a batch occur again, in it or in another one, and which of all occur very often.

    The first don't include the second.
    """
    found, n, starts = distinct_anchors(value, buckets)
    again, often = n > 1, np.zeros(len(n), bool)
    for part in elsewhere:
        a, b = starts[part["bucket"]], starts[part["bucket"] + 1]
        for flags, bits in ((again, part["bits"]), (often, part["often"])):
            if bits is not None:
                flags[a:b] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a).astype(bool)
    return np.isin(value, found[again & ~often]), np.isin(value, found[often])


def strings_around(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray, marks: np.ndarray,
                   at: np.ndarray) -> tuple[np.ndarray, ...]:
    """(known, two hashes, doc, text, start, end) of the strings that hold one of the anchors ``at``.

    The first of each comes alone. Strings that repeat within the batch come as whole spans, known to be
    repeats, and with hashes that spread them.
    """
    row = np.searchsorted(offsets, at, "right") - 1
    low, high = np.maximum(offsets[row], at - BEFORE), np.minimum(offsets[row + 1] - LENGTH, at)
    low, high = low[low <= high], high[low <= high]
    cover = np.bincount(low, minlength=len(data) + 1) - np.bincount(high + 1, minlength=len(data) + 1)
    start = np.flatnonzero(np.cumsum(cover) > 0)
    value, check = np.zeros((2, len(start)), np.uint64)
    for i in range(LENGTH):
        byte = _BYTES[data[start + i]]
        value = value * np.uint64(_STEP) + byte
        check = check * np.uint64(_OTHER_STEP) + byte
    value, check = mix(value).view(np.int64), mix(check).view(np.int64)
    row = np.searchsorted(offsets, start, "right") - 1
    doc, text, place = docs[row], marks[row], start - offsets[row]
    order = np.lexsort((place, text, doc, check, value))
    new = (np.diff(value[order], prepend=0) != 0) | (np.diff(check[order], prepend=0) != 0)
    new[:1] = True
    lead = np.empty(len(order), np.int64)
    lead[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    first = lead == np.arange(len(order))
    # A row that comes twice is no repeat of itself.
    again = np.flatnonzero((doc != doc[lead]) | (text != text[lead]) | (place != place[lead]))
    begins = np.flatnonzero((np.diff(start[again], prepend=-2) != 1) | (np.diff(row[again], prepend=-1) != 0))
    ends = np.append(begins[1:], len(again))[:len(begins)] - 1
    chosen = np.concatenate([np.flatnonzero(first), again[begins]])
    last = np.concatenate([place[first], place[again[ends]]])
    known = np.arange(len(chosen)) >= first.sum()
    spread = mix(doc[chosen].view(np.uint64) ^ mix(place[chosen].astype(np.uint64))).view(np.int64)
    return (known, np.where(known, spread, value[chosen]), check[chosen], doc[chosen], text[chosen], place[chosen], last + LENGTH)


def sorted_run(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray, marks: np.ndarray, at: np.ndarray,
               value: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """(bucket, front-coded suffixes, their places, spans found already) of the anchors of one run."""
    if len(at) == 0:
        return
    row = np.searchsorted(offsets, at, "right") - 1
    spots = np.zeros(len(at), SPOT)
    spots["doc"], spots["text"], spots["at"] = docs[row], marks[row], at - offsets[row]
    spots["after"] = np.minimum(LENGTH, offsets[row + 1] - at)
    spots["before"] = np.minimum(BEFORE, at - offsets[row])
    padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(LENGTH, np.uint8)])
    # What follows the anchor, then what precedes it, read backwards.
    wide = np.lib.stride_tricks.sliding_window_view(padded, WIDE)[at]
    wide = np.concatenate([wide[:, BEFORE:], wide[:, BEFORE - 1::-1]], axis=1)
    columns = np.arange(WIDE)
    outside = np.where(columns < LENGTH, columns >= spots["after"][:, None], columns - LENGTH >= spots["before"][:, None])
    wide[outside] = 0
    bucket = ((value >> np.uint64(1)) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((spots["at"], spots["text"], spots["doc"]))
    order = order[np.argsort(np.ascontiguousarray(wide[order]).view(f"S{WIDE}").ravel(), kind="stable")]
    order = order[np.argsort(bucket[order], kind="stable")]
    wide, spots, bucket = wide[order], spots[order], bucket[order]
    shared = np.zeros(len(wide), np.int64)
    differ = wide[1:] != wide[:-1]
    shared[1:] = np.where(differ.any(1), differ.argmax(1), WIDE)
    same = (shared == WIDE) & (np.roll(spots["after"], 1) == spots["after"]) & (np.roll(spots["before"], 1) == spots["before"])
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    same[starts] = False
    shared[starts] = 0
    # A row that comes twice is no repeat of itself.
    lead = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
    again = same & np.logical_and.reduce([spots[x] == spots[x][lead] for x in ("doc", "text", "at")])
    pack = zstandard.ZstdCompressor(level=1).compress
    for a, b in zip(starts, [*starts[1:], len(bucket)]):
        repeats, first = spots[a:b][(same & ~again)[a:b]], ~same[a:b]
        begins = shared[a:b][first]
        rest = wide[a:b][first]
        yield (int(bucket[a]), pack(begins.astype(np.uint8).tobytes() + rest[columns >= begins[:, None]].tobytes()),
               pack(spots[a:b][first].tobytes()), pack(repeats.tobytes()))


def read_run(coded: bytes, n: int) -> Iterator[tuple[int, bytes]]:
    """(bytes shared with the suffix before, suffix) in order."""
    last, at = b"", n
    for shared in coded[:n]:
        last, at = last[:shared] + coded[at:at + WIDE - shared], at + WIDE - shared
        yield shared, last


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs: (bytes shared with the suffix before, number of its run, suffix).

    ``shared[i]`` is what run i's head has in common with the last suffix taken. Of two heads, the
    one that shares more comes first; only on a tie are bytes compared, from there on.
    """
    leaves = 1 << (len(runs) - 1).bit_length()
    heads: list[bytes | None] = [None] * leaves
    shared = [0] * leaves
    for i, run in enumerate(runs):
        shared[i], heads[i] = next(run, (0, None))

    def play(a: int, b: int) -> tuple[int, int]:
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        at = shared[a]
        while at < WIDE and x[at:at + 16] == y[at:at + 16]:
            at += 16
        while at < WIDE and x[at] == y[at]:
            at += 1
        at = min(at, WIDE)
        if at == WIDE or x[at] < y[at]:
            shared[b] = at
            return a, b
        shared[a] = at
        return b, a

    losers, winners = [0] * leaves, [*[0] * leaves, *range(leaves)]
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if leaves > 1 else 0
    while heads[best] is not None:
        yield shared[best], best, heads[best]
        shared[best], heads[best] = next(runs[best], (0, None))
        node = (best + leaves) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def repeated_spans(group: list[tuple[tuple, bytes]]) -> Iterator[tuple[int, int, int, int]]:
    """(doc, text, start, end) covered by strings that an earlier member of the group has too."""
    whole: dict[tuple, tuple] = {}
    first: dict[int, int] = {}  # where each string starts first, as document number and start
    strings, n, last = [], -1, None
    for (doc, text, at, after, before), suffix in sorted(group):
        low, high = LENGTH - after, before
        if low > high:
            continue
        lead = whole.setdefault((after, before, suffix), (doc, text, at))
        if lead != (doc, text, at):
            yield doc, text, at - high, at - low + LENGTH
            continue
        n, last = n + (last != (doc, text)), (doc, text)
        around = suffix[:LENGTH - 1:-1] + suffix[:LENGTH]
        # One string for each distance from its start to the anchor.
        keys = [hash(around[BEFORE - back:WIDE - back]) for back in range(low, high + 1)]
        start = (n << 40) + at - low
        for i, key in enumerate(keys):
            if first.setdefault(key, start - i) > start - i:
                first[key] = start - i
        strings.append((doc, text, at - low, start, keys))
    for doc, text, at, start, keys in strings:
        known = [i for i, key in enumerate(keys) if first[key] < start - i]
        if known:
            yield doc, text, at - known[-1], at - known[0] + LENGTH


def spans_of_large_group(group: list[tuple[tuple, bytes]]) -> Iterator[tuple[int, int, int, int]]:
    """What ``repeated_spans`` finds, with some bytes of memory for each suffix instead of a table of all strings.

    Equal strings have the anchor at equal distances, so each distance is looked at by itself.
    """
    group.sort()
    doc, text, at, after, before = np.array([place for place, _ in group], np.int64).T
    wide = np.frombuffer(b"".join([suffix for _, suffix in group]), np.uint8).reshape(-1, WIDE)
    around = np.concatenate([wide[:, :LENGTH - 1:-1], wide[:, :LENGTH]], axis=1).T.copy()
    same_place = np.append(False, (np.diff(doc) == 0) & (np.diff(text) == 0) & (np.diff(at) == 0))
    place = np.cumsum(~same_place)
    value, leaves = np.zeros(len(at), np.uint64), np.uint64(pow(_STEP, LENGTH, 1 << 64))
    for i in range(LENGTH):
        value = value * np.uint64(_STEP) + _BYTES[around[i]]
    nearest, farthest = np.full(len(at), WIDE), np.full(len(at), -1)
    for back in range(BEFORE, -1, -1):
        inside = np.flatnonzero((before >= back) & (after >= LENGTH - back))
        order = inside[np.argsort(value[inside], kind="stable")]
        new = np.append(True, value[order[1:]] != value[order[:-1]])[:len(order)]
        lead = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        known = order[place[order] != place[lead]]
        nearest[known] = back
        farthest[known] = np.maximum(farthest[known], back)
        if back:
            start = BEFORE - back
            value = value * np.uint64(_STEP) + _BYTES[around[start + LENGTH]] - _BYTES[around[start]] * leaves
    found = np.flatnonzero(farthest >= 0)
    yield from zip(*(x[found].tolist() for x in (doc, text, at - farthest, at - nearest + LENGTH)))


def _merge(key: tuple, pieces: pa.Table) -> pa.Table:
    unpack = zstandard.ZstdDecompressor().decompress
    places = [np.frombuffer(unpack(x), SPOT).tolist() for x in pieces.column("places").to_pylist()]
    runs = [read_run(unpack(x), len(own)) for x, own in zip(pieces.column("suffixes").to_pylist(), places)]
    places = [iter(x) for x in places]
    out = [(doc, text, at - before, at + after) for x in pieces.column("found").to_pylist()
           for doc, text, at, after, before in np.frombuffer(unpack(x), SPOT).tolist() if before + after >= LENGTH]
    group: list[tuple[tuple, bytes]] = []

    def close() -> None:
        if len(group) > 1:
            out.extend((repeated_spans if len(group) < LARGE else spans_of_large_group)(group))

    for shared, run, suffix in merge_runs(runs):
        if shared < PIECE:
            close()
            group = []
        group.append((next(places[run]), suffix))
    close()
    columns = list(zip(*out)) or [()] * 4
    return pa.table({name: pa.array(x, pa.int64()) for name, x in zip(("doc", "mark", "start", "end"), columns)})


def remove_repeated_strings(docs: DataFrame, many: int = MANY) -> DataFrame:
    """Cut repeats of 100-byte strings out of the corpus; the first occurrence stays.

    ``docs`` has doc_id and text. Texts count as UTF-8 bytes, null as empty; strings never cross
    documents. Earlier means a smaller doc_id (null first) or an earlier start in the same text.
    Returns for each row doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256
    and kept, the bytes that remain, which may end within a character. Equal rows are one document
    and get equal results. Other columns are ignored. ``many`` bounds how many suffixes of one anchor
    meet in a task; it doesn't change the result.
    """
    docs = docs.select("doc_id", F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("text"))
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-2 ** 63)).alias("doc"), F.xxhash64("text").alias("mark"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, hash_buckets = total // BUCKET_BYTES + 1, total // HASHES_BYTES + 1
    # Numbers of batches are fixed by writing them.
    stored = staged(docs.mapInArrow(_store, "docs binary, marks binary, offsets binary, data binary")
                    .withColumn("batch", F.monotonically_increasing_id()), "repeated-batches")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in _stored(batch):
                found, n, starts = distinct_anchors(anchors(b.data, b.offsets)[1], hash_buckets)
                filled = np.flatnonzero(np.diff(starts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(filled), b.number)), pa.array(filled),
                     *(pa.array([x[starts[i]:starts[i + 1]].tobytes() for i in filled], pa.binary())
                       for x in (found, n.astype(np.uint32)))],
                    ["batch", "bucket", "hashes", "counts"])

    elsewhere = staged(stored.mapInArrow(hashes, "batch long, bucket long, hashes binary, counts binary").groupBy("bucket")
                       .applyInArrow(lambda pieces: _in_other_batches(pieces, many),
                                     "batch long, bucket long, bits binary, often binary")
                       .groupBy("batch").agg(F.collect_list(F.struct("bucket", "bits", "often")).alias("elsewhere")), "repeated-anchors")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b, replies in zip(_stored(batch), batch.column("elsewhere")):
                at, value = anchors(b.data, b.offsets)
                again, _ = repeated_anchors(value, hash_buckets, replies.as_py() or [])
                columns = list(zip(*sorted_run(b.data, b.offsets, b.docs, b.marks, at[again], value[again], buckets))) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), *(pa.array(x, pa.binary()) for x in columns[1:])],
                    ["bucket", "suffixes", "places", "found"])

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            replies = [x or [] for x in batch.column("elsewhere").to_pylist()]
            asked = batch.filter(pa.array([any(x["often"] for x in own) for own in replies], pa.bool_()))
            for b, own in zip(_stored(asked), asked.column("elsewhere")):
                at, value = anchors(b.data, b.offsets)
                _, often = repeated_anchors(value, hash_buckets, own.as_py())
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in strings_around(b.data, b.offsets, b.docs, b.marks, at[often])],
                                                 ["known", "string", "check", "doc", "mark", "start", "end"])

    place = F.struct("doc", "mark", "start")
    # Both passes read the same join, so that texts are shuffled for it once.
    answered = stored.join(elsewhere, "batch", "left")
    frequent = (answered.mapInArrow(strings, "known boolean, string long, check long, doc long, mark long, start long, end long")
                .withColumn("first", F.min(place).over(Window.partitionBy("known", "string", "check")))
                .where(F.col("known") | (place > F.col("first")))
                .select("doc", "mark", "start", "end"))
    spans = staged(answered.mapInArrow(runs, "bucket long, suffixes binary, places binary, found binary").groupBy("bucket")
                   .applyInArrow(_merge, "doc long, mark long, start long, end long").unionByName(frequent), "repeated-spans")
    gathered = spans.groupBy("doc", "mark").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            texts_of = pa.array([pack(text.as_py()) for text in batch.column("text")], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts_of)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = [_cut(unpack(text.as_py()), spans.as_py()) for text, spans in zip(batch.column("text"), batch.column("spans"))]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(list(zip(*rows)) or [()] * 5, kinds))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    # Whole texts go through this shuffle, so they are packed for it.
    return (docs.mapInArrow(packed, docs.schema).join(gathered, ["doc", "mark"], "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))


def _cut(text: bytes, spans: list[dict] | None) -> tuple[int, int, int, str, bytes]:
    kept, end, n = [], 0, 0
    for span in spans or ():
        if span["start"] > end or n == 0:
            kept.append(text[end:span["start"]])
            n += 1
        end = max(end, span["end"])
    kept = b"".join(kept) + text[end:]
    return len(text), len(text) - len(kept), n, sha256(kept).hexdigest(), kept
