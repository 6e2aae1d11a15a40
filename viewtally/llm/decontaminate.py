"""Find passages of benchmark items in documents.

Every item is cut into short pieces, from its first words to its last. A 64-bit SimHash stands for
the words of a piece, and another for every run of as many words in every document. Fingerprints
are cut into four blocks; if two differ in at most ``RADIUS`` bits, some block differs in at most
``RADIUS // 4``, so tables of all near block values find every run within the radius. Around each
such run, a window of the item's full length is then compared exactly, by the weighted five-word
shingles that window and item share.

Pieces are so short and many that changed or missing words can't touch all of them while three
quarters of the shingles stay. They have a few lengths only, whatever the lengths of the items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.text_arrays import Texts, Words, shingles, texts, words

WIDTH = 5
MIN_SIMILARITY = 0.75
RADIUS = 11
BLOCKS = 4
LENGTHS = (5, 8, 12)
LEAST_PIECES = 6  # of items long enough for more than the shortest pieces
ITEMS_AT_ONCE = 10_000
KNOWN_BITS = 22


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """Running totals of every bit of the word hashes: (words + 1) x 8 integers of 8 counters each.

    Counters overflow into their neighbours, but the difference of two rows holds the exact counts
    of the words between them, as long as these are fewer than 256.
    """
    bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    out = np.zeros((len(hashes) + 1, 8), np.uint64)
    np.cumsum(bits, axis=0, out=out[1:])
    return out


def fingerprints(totals: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the ``length`` words from each place in ``at``."""
    ones = (totals[at + length] - totals[at]).view(np.uint8)
    return np.packbits(ones > length // 2).view(np.uint64)


def pieces(n: int) -> tuple[int, list[int]]:
    """Length of the pieces of an item of ``n`` words, and where they start."""
    length = max((x for x in LENGTHS if x * LEAST_PIECES <= n), default=min(n, LENGTHS[0]))
    count = min(max(3, n // length), n - length + 1)
    return length, np.linspace(0, n - length, count).astype(int).tolist()


class Items:
    """Benchmark items, their near-block tables by window length, and their weighted shingles."""

    def __init__(self, rows: list[tuple[int, str | None]]):
        self.ids, self.grams = [], []
        known = Counter()
        found = [(i, w.hashes) for i, text in rows
                 for w in [words(t) for t in texts(pa.array([text], pa.string()))] if len(w.hashes)]
        for _, hashes in found:
            known.update(set(grams(hashes).tolist()))
        # A shingle that many items share tells less about any one of them.
        self.weights = {g: 1 / n for g, n in known.items()}
        short = {}
        for i, hashes in found:
            length, starts = pieces(len(hashes))
            prints = fingerprints(bit_counts(hashes), np.array(starts), length)
            short.setdefault(length, []).extend((len(self.ids), *x) for x in zip(starts, prints))
            self.ids.append(i)
            self.grams.append((len(hashes), Counter(grams(hashes).tolist())))
        self.by_length = {length: (own, _near_blocks(np.array([x for _, _, x in own]))) for length, own in short.items()}
        self.known = np.sort(np.array(list(known), np.uint64))
        self.maybe_known = np.zeros(1 << KNOWN_BITS, bool)
        self.maybe_known[self.known >> np.uint64(64 - KNOWN_BITS)] = True

    def places(self, runs: np.ndarray) -> np.ndarray:
        """Where shingles of items stand among ``runs``."""
        at = np.flatnonzero(self.maybe_known[runs >> np.uint64(64 - KNOWN_BITS)])
        return at[np.isin(runs[at], self.known)]

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weighted Jaccard similarity of the shingles of a window and an item, with repeats."""
        own, other = self.grams[item][1], Counter(grams(window).tolist())
        weight = lambda bag: sum(n * self.weights.get(g, 1.0) for g, n in bag.items())
        shared = weight(own & other)
        return shared / (weight(own) + weight(other) - shared)


def grams(hashes: np.ndarray) -> np.ndarray:
    """Five-word shingles; of fewer words, the whole sequence."""
    return shingles(hashes, min(WIDTH, len(hashes)))


def _near_blocks(prints: np.ndarray) -> np.ndarray:
    """For every block and value, whether some fingerprint's block is near enough to it."""
    values = np.arange(1 << 16, dtype=np.uint16)
    near = np.zeros((BLOCKS, 1 << 16), bool)
    for block, own in enumerate(prints.view(np.uint16).reshape(-1, BLOCKS).T):
        for value in np.unique(own):
            near[block] |= np.bitwise_count(values ^ value) <= RADIUS // BLOCKS
    return near


def passages(t: Texts, w: Words, items: Items) -> Iterator[tuple[int, int, int, int, float]]:
    """(row, item, first word, words, similarity) of the best window of every item in every row."""
    totals, best, compared = bit_counts(w.hashes), {}, set()
    # A piece is of use where some of its shingles stay, so runs without a known one are left out.
    known = np.zeros(len(w.hashes) + 1, np.int32)
    known[items.places(shingles(w.hashes, WIDTH)) + 1] = 1
    np.cumsum(known, out=known)
    for length, (own, near) in items.by_length.items():
        if len(w.hashes) < length:
            continue
        at = np.arange(len(w.hashes) - length + 1)
        if length >= WIDTH:
            at = np.flatnonzero(known[length - WIDTH + 1:len(known) - WIDTH + 1] > known[:max(0, len(known) - length)])
        at = at[np.searchsorted(w.rows, at, "right") == np.searchsorted(w.rows, at + length - 1, "right")]
        if len(at) == 0:
            continue
        seen = fingerprints(totals, at, length)
        blocks = seen.view(np.uint16).reshape(-1, BLOCKS)
        close = np.logical_or.reduce([near[block][blocks[:, block]] for block in range(BLOCKS)])
        at, seen = at[close], seen[close]
        rows = np.searchsorted(w.rows, at, "right") - 1
        for item, start, fingerprint in own:
            n = items.grams[item][0]
            for x in np.flatnonzero(np.bitwise_count(seen ^ fingerprint) <= RADIUS).tolist():
                r, i = int(rows[x]), int(at[x]) - start
                i, end = max(i, int(w.rows[r])), min(i + n, int(w.rows[r + 1]))
                if (item, i, end) in compared:
                    continue
                compared.add((item, i, end))
                alike = items.similarity(item, w.hashes[i:end])
                # Of windows equally alike, the first.
                here = (alike, int(w.rows[r]) - i, end - i)
                if alike >= MIN_SIMILARITY and here > best.get((r, item), (0,)):
                    best[r, item] = here
    for (r, item), (alike, start, n) in best.items():
        yield r, item, -start, n, alike


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item or a text like it.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns doc_id, item_id,
    first_word, n_words and similarity (0.75 or more), the best window for each document and item.
    Case, of accented and other letters too, and white space don't count. Null, empty and blank texts and items match nothing; rows
    that repeat are each reported; other columns are ignored. The items go to the executors in
    blocks of ``ITEMS_AT_ONCE``, each with a scan of its own.
    """
    spark, out = docs.sparkSession, None
    block: list[tuple[int, str | None]] = []
    rows = benchmark.select("item_id", F.lower("text").alias("text")).toLocalIterator()
    while block := [tuple(x) for _, x in zip(range(ITEMS_AT_ONCE), rows)] or ([] if out is not None else [(None, None)]):
        shared = spark.sparkContext.broadcast(block)
        found = docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(
            _scan(shared), "doc_id long, item_id long, first_word long, n_words long, similarity double")
        out = found if out is None else out.unionByName(found)
    return out


def _scan(shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(shared.value)
        for batch in batches:
            rows = [(t.first + r, items.ids[item], start, n, alike)
                    for t in texts(batch.column("text")) for r, item, start, n, alike in passages(t, words(t), items)]
            at, *rest = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at, pa.int64())),
                 *(pa.array(x, kind) for x, kind in zip(rest, (pa.int64(), pa.int64(), pa.int64(), pa.float64())))],
                ["doc_id", "item_id", "first_word", "n_words", "similarity"])
    return scan


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns stay.

    Rows without doc_id stay.
    """
    found = benchmark_passages(docs, benchmark).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(found, docs["doc_id"] == F.col("_leak"), "left_anti")
