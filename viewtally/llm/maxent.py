"""Score texts with a maximum-entropy language model learned from the corpus.

The softmax is factored by word classes: P(word | context) = P(class | context) * P(word | class, context).
The most frequent words and the end of a text are classes of their own; other words share one by their
last letters. The class follows from hashed features of the words before it: the last one, the last two,
and single words skipped back to. Within a class, a binary tree leads to every frequent word and to one
leaf for all others. Each turn of the way is a maximum-entropy choice too: it starts from the words'
shares of the corpus, and features of the same context move it. Only among the rare words of a leaf does
each have its smoothed share whatever the context. Weights are learned from all training documents by
gradient steps in every partition, averaged after each round.

Word counts don't go through the driver. A bounded list of frequent words is counted and broadcast;
all others are packed by hash into buckets small enough for one task, which look up their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heapreplace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.llm.staging import staged
from viewtally.llm.text_arrays import LOWER, mix, texts, words

CLASSES, OWN_CLASS = 32, 12
TAILS = (LOWER.astype(np.int64)[:, None] * 31 + LOWER).ravel() % (CLASSES - OWN_CLASS - 1)  # by a word's last byte and the one before
# Contexts share 2**bits weight rows: one row for so many frequent words of the corpus, within these bounds.
# Tasks hold the weights of classes and of words twice, 128 bytes a row each.
WORDS_PER_ROW, FEATURE_BITS = 8192, (14, 20)
BACK = ((1,), (1, 2), (2,), (3,), (4,))
WORD_BACK = 3    # the first of these also choose the word within its class
ROUNDS, STEP, BATCH, WORD_BATCH = 2, 0.3, 4096, 16384
WORD_PART = 2048  # tokens whose turns are computed at once, so that they stay in a processor's cache
PIECE = 16        # rows of a group that are added one after another
STEP_WEIGHTS = 32768  # weights moved at once, for the same reason
SLOT_BITS = 18    # top bits of a hash by which frequent words are looked up
FREQUENT = 50_000
BUCKET_WORDS = 1_000_000
PACK_WORDS = 1_000_000  # words that are cut into buckets at once
SMOOTHING = 0.1
END = np.uint64(0x5BD1E9955BD1E995)
BLOCK_DOCS = 20_000
SUMS = np.dtype([("row_id", "<i8"), ("logs", "<f8"), ("known", "<i8"), ("tokens", "<i8")])


class Ways(NamedTuple):
    """Turns from the root of a class to its leaves: leaf i takes those from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    nodes: np.ndarray      # uint32, a hash of the node
    sides: np.ndarray      # 1 or -1
    odds: np.ndarray       # log odds of side 1 by the words' counts


class Vocabulary(NamedTuple):
    frequent: np.ndarray   # uint64, sorted hashes of frequent words
    slots: np.ndarray      # see ``slots_of``
    counts: np.ndarray     # their counts in training texts
    kinds: np.ndarray      # their classes
    ways: Ways             # a leaf for each frequent word, then one a class for its other words


def _parts_of(n: int, size: int) -> Iterator[slice]:
    return (slice(i, i + size) for i in range(0, n, size))


def tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of (first row, token hashes, row bounds, class of the last letters), an end after each row."""
    for t in texts(column):
        w = words(t)
        ends = w.rows[1:]
        tail = np.zeros(len(w.hashes), np.int64)
        if len(w.hashes):
            last = t.data.take(w.ends - 1).astype(np.int64) << 8
            last |= t.data.take(np.maximum(w.ends - 2, w.starts))
            tail = TAILS.take(last)
        bounds = w.rows + np.arange(len(w.rows))
        yield t.first, np.insert(w.hashes, ends, END), bounds, np.insert(tail, ends, 0)


def feature_bits(n_words: int) -> int:
    return int(np.clip(round(np.log2(max(1, n_words) / WORDS_PER_ROW)), *FEATURE_BITS))


def features(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """32-bit hashes of every token's context, a row each feature; words before the text's start count as none."""
    before = np.zeros((max(map(max, BACK)) + 1, len(hashes)), np.uint64)
    for n, word in enumerate(before[1:], 1):
        word[n:] = hashes[:-n]
        none = bounds[:-1, None] + np.arange(n)
        word[none[none < bounds[1:, None]]] = 0
    out = np.empty((len(BACK), len(hashes)), np.uint32)
    for part in _parts_of(len(hashes), WORD_BATCH):
        for i, back in enumerate(BACK):
            key = np.uint64(i + 1)
            for n in back:
                key = mix(before[n, part] ^ key)
            out[i, part] = key >> np.uint64(32)
    return out


def _odds(weights: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of all classes for every token, the highest as 1, and their log."""
    scores = weights.take(rows[0], axis=0)
    for row in rows[1:]:
        scores += weights.take(row, axis=0)
    scores -= scores.max(1, keepdims=True)
    return np.exp(scores), scores


def class_logs(weights: np.ndarray, rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Natural log of the probability of every token's own class."""
    odds, logs = _odds(weights, rows)
    return logs[np.arange(len(wanted)), wanted] - np.log(np.einsum("ij->i", odds))


def group_sums(x: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the rows ``x[order]``, a group from each of ``starts`` to the next.

    Groups are cut into short pieces. All pieces take their second row at once, then their third, and so on.
    """
    n = np.diff(starts, append=len(order))
    cuts = (n + PIECE - 1) // PIECE
    first = np.cumsum(cuts) - cuts
    at = PIECE * (np.arange(cuts.sum()) - np.repeat(first, cuts))
    size = np.minimum(np.repeat(n, cuts) - at, PIECE)
    at += np.repeat(starts, cuts)
    longest = np.argsort((PIECE - size).astype(np.uint8), kind="stable")
    at = at[longest]
    total = x.take(order[at], axis=0)
    for i, left in enumerate(len(at) - np.cumsum(np.bincount(size))[1:-1], 1):
        total[:left] += x.take(order[at[:left] + i], axis=0)
    place = np.empty(len(at), np.int64)
    place[longest] = np.arange(len(at))
    out, long = total.take(place[first], axis=0), np.flatnonzero(cuts > 1)
    if len(long):
        cuts = cuts[long]
        begins = np.cumsum(cuts) - cuts
        out[long] = group_sums(total, place[np.arange(cuts.sum()) + np.repeat(first[long] - begins, cuts)], begins)
    return out


def _whole_rows(x: np.ndarray) -> np.ndarray:
    """The same memory with one item for each row, which NumPy copies faster than a row of numbers."""
    return x.view(np.dtype((np.void, x.itemsize * x.shape[1]))).ravel() if x.ndim > 1 else x


def _move(squares: np.ndarray, push: np.ndarray) -> np.ndarray:
    """How far the gradient ``push`` moves weights (AdaGrad); ``squares`` grow in place."""
    step = push * push
    squares += step
    np.divide(push, np.sqrt(squares, out=step), out=step)
    step *= STEP
    return step


def _step(weights: np.ndarray, squares: np.ndarray, hit: np.ndarray | None, push: np.ndarray) -> None:
    """Move the weights at ``hit``, or all, by their gradient ``push``, in place."""
    for part in _parts_of(len(push), STEP_WEIGHTS * len(push) // push.size):
        if hit is None:
            weights[part] += _move(squares[part], push[part])
        else:
            at = hit[part]
            more = squares.take(at, axis=0)
            moved = _move(more, push[part])
            moved += weights.take(at, axis=0)
            _whole_rows(squares)[at], _whole_rows(weights)[at] = _whole_rows(more), _whole_rows(moved)


def learn(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, wanted: np.ndarray) -> None:
    """One gradient step on a batch of tokens, in place."""
    push, _ = _odds(weights, rows)
    push /= -np.einsum("ij->i", push)[:, None]
    push[np.arange(len(wanted)), wanted] += 1
    where = rows.ravel().astype(np.uint16 if len(weights) <= 1 << 16 else np.uint32)  # short keys sort in linear time
    order = np.argsort(where, kind="stable")
    where = where[order]
    starts = np.flatnonzero(np.append(True, where[1:] != where[:-1]))
    order %= len(wanted)
    _step(weights, squares, where[starts].astype(np.int64), group_sums(push, order, starts))


def word_ways(kind: np.ndarray, counts: np.ndarray, others: np.ndarray) -> Ways:
    """Huffman trees of the classes that words share, from each frequent word's class and count.

    ``others`` has the count of all other words of each class. Frequent words have short ways.
    """
    leaves = np.concatenate([kind, np.arange(CLASSES)])
    weight = (np.concatenate([counts, others]) + SMOOTHING).tolist()
    up, side, odds = [-1] * len(leaves), [0] * len(leaves), [0.0] * len(leaves)
    for own in range(OWN_CLASS + 1, CLASSES):
        heap = [(weight[i], i) for i in np.flatnonzero(leaves == own).tolist()]
        heapify(heap)
        while len(heap) > 1:
            (a, left), (b, right) = heappop(heap), heap[0]
            up[left], side[left], up[right], side[right] = len(up), -1, len(up), 1
            heapreplace(heap, (a + b, len(up)))
            up.append(-1)
            side.append(0)
            odds.append(float(np.log(b / a)))
    up, side, odds = np.array(up), np.array(side, np.float32), np.array(odds, np.float32)
    leaf, at, turns = np.arange(len(leaves)), np.arange(len(leaves)), []
    while len(leaf):
        on = up[at] >= 0
        leaf, at = leaf[on], at[on]
        turns.append((leaf, up[at], side[at]))
        at = up[at]
    leaf, node, sides = (np.concatenate(x) for x in zip(*turns))
    order = np.argsort(leaf, kind="stable")
    return Ways(np.searchsorted(leaf[order], np.arange(len(leaves) + 1)), (mix(node.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)[order],
                sides[order], odds[node][order])


def _turns(ways: Ways, weights: np.ndarray, context: np.ndarray, leaf: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """All turns to the tokens' leaves: how many each token has, weights' places, sides, and log odds of the side taken."""
    first = ways.starts.take(leaf)
    n = ways.starts.take(leaf + 1) - first
    ends = np.cumsum(n)
    at = np.repeat(first - ends + n, n)
    at += np.arange(len(at))
    nodes, side, odds = ways.nodes.take(at), ways.sides.take(at), ways.odds.take(at)
    places = []
    for x in context[:WORD_BACK]:
        row = np.repeat(x, n)
        row ^= nodes
        row *= np.uint32(0x9E3779B1)
        row >>= np.uint32(33 - len(weights).bit_length())
        places.append(row.astype(np.int64))
        odds += weights.take(places[-1])
    odds *= side
    return n, places, side, odds


def word_logs(ways: Ways, weights: np.ndarray, context: np.ndarray, leaf: np.ndarray) -> np.ndarray:
    """Natural log of the probability of every token's leaf within its class."""
    out = np.zeros(len(leaf))
    for part in _parts_of(len(leaf), WORD_PART):
        n, _, _, odds = _turns(ways, weights, context[:, part], leaf[part])
        np.negative(np.maximum(odds, -80, out=odds), out=odds)
        np.exp(odds, out=odds)
        odds += 1
        out[part] = -np.bincount(np.repeat(np.arange(len(n)), n), np.log(odds, out=odds), len(n))
    return out


def learn_words(ways: Ways, weights: np.ndarray, squares: np.ndarray, push: np.ndarray, context: np.ndarray, leaf: np.ndarray) -> None:
    """One gradient step on a batch of tokens' ways, in place; ``push`` is all zero before and after."""
    places = []
    for part in _parts_of(len(leaf), WORD_PART):
        _, rows, side, odds = _turns(ways, weights, context[:, part], leaf[part])
        np.exp(np.minimum(odds, 80, out=odds), out=odds)
        odds += 1
        # NumPy adds at places many times faster if both arrays share one dtype object; arrays from a broadcast have their own.
        wrong = np.divide(side, odds, out=np.empty(len(odds), push.dtype))
        for row in rows:
            np.add.at(push, row, wrong)
        places += rows
    if 4 * sum(map(len, places)) > len(push):
        _step(weights, squares, None, push)  # most weights move; the others have no push
        push[:] = 0
    else:
        hit = np.sort(np.concatenate(places))
        hit = hit[np.flatnonzero(np.diff(hit, prepend=-1))]
        _step(weights, squares, hit, push[hit])
        push[hit] = 0


def _frequent_words(docs: DataFrame) -> Vocabulary:
    """Words that are frequent in some batch, at most ``FREQUENT``, with exact counts."""
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, _, _ in tokens(batch.column("text")):
                found, n = np.unique(hashes, return_counts=True)
                common = n >= max(2, len(hashes) // FREQUENT)
                yield pa.RecordBatch.from_arrays([pa.array(found[common].view(np.int64)), pa.array(n[common])], ["word", "n"])

    top = (docs.mapInArrow(local, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()["word"].to_numpy())
    known = np.union1d(top.astype(np.int64).view(np.uint64), [END])
    slots = slots_of(known)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, tails = np.zeros((2, len(known) + CLASSES), np.int64)
        for batch in batches:
            for _, hashes, _, tail in tokens(batch.column("text")):
                at, found = look_up(known, slots, hashes)
                others = len(known) + OWN_CLASS + 1 + tail
                total += np.bincount(np.where(found, at, others), minlength=len(total))
                tails[at[found]] = tail[found]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total), pa.array(tails)],
                                         ["at", "n", "tail"])

    counts, tails = np.zeros((2, len(known) + CLASSES), np.int64)
    summed = (docs.mapInArrow(exact, "at long, n long, tail long").groupBy("at")
              .agg(F.sum("n").alias("n"), F.max("tail").alias("tail")).toArrow())
    counts[summed["at"].to_numpy()] = summed["n"].to_numpy()
    tails[summed["at"].to_numpy()] = summed["tail"].to_numpy()
    counts, others, tails = counts[:len(known)], counts[len(known):], tails[:len(known)]
    kinds = tails + OWN_CLASS + 1
    own = np.argsort(-counts, kind="stable")
    own = own[known[own] != END][:OWN_CLASS]
    kinds[np.sort(own)] = np.arange(len(own)) + 1
    kinds[known == END] = 0
    return Vocabulary(known, slots, counts, kinds, word_ways(kinds, counts, others))


def slots_of(known: np.ndarray) -> np.ndarray:
    """For each value of the top bits of a hash, the place of the first in sorted ``known`` that isn't lower."""
    return np.searchsorted(known, np.arange(1 << SLOT_BITS, dtype=np.uint64) << np.uint64(64 - SLOT_BITS))


def look_up(known: np.ndarray, slots: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of every hash in sorted ``known``, and whether it is there at all."""
    last = len(known) - 1
    at = np.minimum(slots.take((hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)), last)
    found = known.take(at)
    low = np.flatnonzero((found < hashes) & (at < last))
    while len(low):
        at[low] += 1
        found[low] = known[at[low]]
        low = low[(found[low] < hashes[low]) & (at[low] < last)]
    return at, found == hashes


def placed(vocabulary: Vocabulary, hashes: np.ndarray, tail: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every token's place among the frequent words, whether it is one, its class and its leaf."""
    at, found = look_up(vocabulary.frequent, vocabulary.slots, hashes)
    kind = np.where(found, vocabulary.kinds.take(at), tail + OWN_CLASS + 1)
    return at, found, kind, np.where(found, at, len(vocabulary.frequent) + kind)


def _parts(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weights of classes, a row for each context, and those of words."""
    half = len(weights) // 2
    return weights[:half], weights[half:].reshape(-1)


def _train(docs: DataFrame, vocabulary: Broadcast, bits: int) -> np.ndarray:
    """Weights of classes and words: every round, each partition learns on and the results are averaged."""
    shape = (2 << bits, CLASSES)
    weights = np.zeros(shape, np.float32)
    for turn in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast(weights)

        def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, mine, squares, seen = vocabulary.value, shared.value.copy(), np.ones(shape, np.float32), 0
            (of_class, of_word), (class_squares, word_squares) = _parts(mine), _parts(squares)
            push = np.zeros(len(of_word), np.float32)
            for batch in batches:
                for _, hashes, bounds, tail in tokens(batch.column("text")):
                    context, (_, _, wanted, leaf) = features(hashes, bounds), placed(own, hashes, tail)
                    rows = context >> np.uint32(32 - bits)
                    seen += len(hashes)
                    for i in range(0, len(hashes), BATCH):
                        learn(of_class, class_squares, rows[:, i:i + BATCH], wanted[i:i + BATCH])
                    for i in range(0, len(hashes), WORD_BATCH):
                        learn_words(own.ways, of_word, word_squares, push, context[:, i:i + WORD_BATCH], leaf[i:i + WORD_BATCH])
            if seen:
                parts = mine.reshape(64, -1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(64)), pa.array([float(seen)] * 64), pa.array([x.tobytes() for x in parts])],
                    ["part", "seen", "weights"])

        def average(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, seen = 0.0, 0.0
            for batch in parts:
                for n, raw in zip(batch.column("seen").to_pylist(), batch.column("weights").to_pylist()):
                    total, seen = total + n * np.frombuffer(raw, np.float32).astype(float), seen + n
            yield pa.RecordBatch.from_arrays(
                [pa.array([key[0].as_py()]), pa.array([(total / seen).astype(np.float32).tobytes()])], ["part", "weights"])

        turn_docs = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(ROUNDS)) == turn)
        found = (turn_docs.mapInArrow(steps, "part long, seen double, weights binary").groupBy("part")
                 .applyInArrow(average, "part long, weights binary").toArrow())
        weights = weights.copy()
        for part, raw in zip(found["part"].to_pylist(), found["weights"].to_pylist()):
            weights.reshape(64, -1)[part] = np.frombuffer(raw, np.float32)
    return weights


def _cut(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values``, an item from each of ``bounds`` to the next."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def pack_by_bucket(hashes: np.ndarray, tail: np.ndarray, row: np.ndarray, ids: np.ndarray, train: np.ndarray, buckets: int) -> pa.RecordBatch:
    """An item for each bucket: ids of its documents, their tokens there (negative if not learned from), hashes and classes.

    ``row`` is every token's place in ``ids`` and ``train``, in ascending order.
    """
    bucket = (hashes % np.uint64(buckets)).astype(np.uint16 if buckets <= 1 << 16 else np.uint32)  # short keys sort in linear time
    order = np.argsort(bucket, kind="stable")
    bucket, row = bucket[order], row[order]
    new = np.append(True, bucket[1:] != bucket[:-1])
    run = np.flatnonzero(new | np.append(True, row[1:] != row[:-1]))
    n, own = np.diff(run, append=len(row)), row[run]
    words = np.append(np.flatnonzero(new), len(row))
    runs = np.append(np.flatnonzero(new[run]), len(run))
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[words[:-1]].astype(np.int64)), _cut(ids[own], runs), _cut(np.where(train[own], n, -n).astype(np.int32), runs),
         _cut(hashes[order], words), _cut(tail[order].astype(np.uint8), words)], ["bucket", "ids", "runs", "words", "tails"])


def _pack(vocabulary: Broadcast, buckets: int):
    """Tokens that aren't frequent, packed by hash, many texts at once so that items stay long if there are many buckets."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, parts, n_words, n_rows = vocabulary.value, [], 0, 0
        for batch in batches:
            ids, train = batch.column("row_id").to_numpy(), batch.column("train").to_numpy(zero_copy_only=False)
            for first, hashes, bounds, tail in tokens(batch.column("text")):
                rows = slice(first, first + len(bounds) - 1)
                rare = np.flatnonzero(~look_up(own.frequent, own.slots, hashes)[1])
                row = n_rows + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[rare]
                parts.append((hashes[rare], tail[rare], row, ids[rows].copy(), train[rows].copy()))
                n_words, n_rows = n_words + len(rare), n_rows + len(bounds) - 1
                if n_words >= PACK_WORDS:
                    yield pack_by_bucket(*map(np.concatenate, zip(*parts)), buckets)
                    parts, n_words, n_rows = [], 0, 0
        if n_words:
            yield pack_by_bucket(*map(np.concatenate, zip(*parts)), buckets)
    return pack


def _count(key: tuple, parts: pa.Table, blocks: int) -> pa.Table:
    """Count logs of one bucket's words by document, packed by blocks of documents.

    Block -1 has, for each class, its tokens and distinct words in training texts.
    """
    join = lambda name, kind: np.frombuffer(b"".join(parts.column(name).to_pylist()), kind)
    ids, runs, hashes, tails = join("ids", np.int64), join("runs", np.int32), join("words", np.uint64), join("tails", np.uint8)
    n = np.abs(runs)
    found, first, at = np.unique(hashes, return_index=True, return_inverse=True)
    counts = np.bincount(at[np.repeat(runs > 0, n)], minlength=len(found))
    starts = np.cumsum(n) - n
    sums = np.empty(len(ids), SUMS)
    sums["row_id"], sums["tokens"] = ids, n
    sums["logs"] = np.add.reduceat(np.log10(counts + SMOOTHING)[at], starts)
    sums["known"] = np.add.reduceat((counts > 0).astype(np.int64)[at], starts)
    kinds = np.zeros(CLASSES, SUMS)
    kinds["row_id"] = np.arange(CLASSES)
    kinds["logs"] = np.bincount(tails[first], weights=counts, minlength=CLASSES)
    kinds["known"] = np.bincount(tails[first][counts > 0], minlength=CLASSES)
    block = ids % blocks
    order = np.argsort(block, kind="stable")
    cuts = np.flatnonzero(np.diff(block[order], prepend=-1, append=blocks))
    return pa.table({"block": [-1, *block[order[cuts[:-1]]].tolist()],
                     "sums": [kinds.tobytes(), *(sums[order[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:]))]})


def _add_up(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Total of each document of a block over all buckets."""
    total = np.zeros(0, SUMS)
    for batch in parts:
        more = np.concatenate([total, *(np.frombuffer(x, SUMS) for x in batch.column("sums").to_pylist())])
        more = more[np.argsort(more["row_id"], kind="stable")]
        starts = np.flatnonzero(np.concatenate([[True], more["row_id"][1:] != more["row_id"][:-1]]))
        total = more[starts]
        for name in ("logs", "known", "tokens"):
            total[name] = np.add.reduceat(more[name], starts)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py() < 0] * len(total)), *(pa.array(total[x].copy()) for x in SUMS.names)],
                                     ["of_class", *SUMS.names])


def language_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every document, by its words' shares alone and by the model.

    ``docs`` has doc_id and text; the model learns from rows where ``held_out`` isn't true. Returns
    doc_id, held_out, n_tokens (words and an end), n_known (seen in training), train_tokens,
    base_score and score, a row for each input row. Null and empty texts are an end alone. A word
    never seen gets a share as if it were one more word of its class. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    train = docs.where(~F.col("held_out"))
    vocabulary = _frequent_words(train)
    bits = feature_bits(int(vocabulary.counts.sum()))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    model = docs.sparkSession.sparkContext.broadcast(_train(train, shared, bits))

    def by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, (of_class, of_word) = shared.value, _parts(model.value)
        for batch in batches:
            out = []
            for _, hashes, bounds, tail in tokens(batch.column("text")):
                context, (at, found, kind, leaf) = features(hashes, bounds), placed(own, hashes, tail)
                rows = context >> np.uint32(32 - bits)
                logs = np.concatenate([class_logs(of_class, rows[:, i:i + BATCH], kind[i:i + BATCH])
                                       for i in range(0, len(kind), BATCH)]).astype(float)
                logs += np.concatenate([word_logs(own.ways, of_word, context[:, i:i + WORD_BATCH], leaf[i:i + WORD_BATCH])
                                        for i in range(0, len(kind), WORD_BATCH)])
                logs /= np.log(10)
                counts = np.where(found, np.log10(own.counts[at] + SMOOTHING), 0.0)
                starts = bounds[:-1]
                row = np.repeat(np.arange(len(starts)), np.diff(bounds))
                others = np.bincount((row * CLASSES + kind)[~found], minlength=len(starts) * CLASSES).reshape(-1, CLASSES)
                out += zip(np.diff(bounds).tolist(), np.add.reduceat(counts, starts).tolist(),
                           np.add.reduceat(found.astype(np.int64), starts).tolist(),
                           np.add.reduceat((found & (own.counts[at] > 0)).astype(np.int64), starts).tolist(),
                           np.add.reduceat(logs, starts).tolist(), others.tolist())
            columns = list(zip(*out)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_id"), batch.column("held_out"),
                 *(pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.float64(),
                                                                   pa.list_(pa.int64()))))],
                ["doc_id", "row_id", "held_out", "n_tokens", "common_logs", "common_known", "common_seen",
                 "model_logs", "others"])

    # Rows are told apart by id and text, so that repeated ids don't mix.
    named = docs.withColumn("row_id", F.xxhash64("doc_id", "text"))
    rows = staged(named.mapInArrow(by_class, "doc_id long, row_id long, held_out boolean, n_tokens long, "
                                   "common_logs double, common_known long, common_seen long, model_logs double, others array<long>"), "lm-rows")
    n_docs, n, train_tokens = rows.agg(F.count("*"), F.sum("n_tokens"), F.sum(F.when(~F.col("held_out"), F.col("n_tokens")))).first()
    buckets, train_tokens = max(1, (n or 0) // BUCKET_WORDS), train_tokens or 0
    blocks = n_docs // BLOCK_DOCS + 1
    found = staged(named.select("row_id", "text", (~F.col("held_out")).alias("train"))
                   .mapInArrow(_pack(shared, buckets), "bucket long, ids binary, runs binary, words binary, tails binary")
                   .groupBy("bucket")
                   .applyInArrow(lambda key, parts: _count(key, parts, blocks), "block long, sums binary")
                   .groupBy("block")
                   .applyInArrow(_add_up, "of_class boolean, row_id long, logs double, known long, tokens long"), "lm-rare")

    # Tokens and words of each class that aren't frequent; they share the class's last leaf.
    shares, types = np.zeros((2, CLASSES))
    for x in found.where("of_class").collect():
        if x.row_id + OWN_CLASS + 1 < CLASSES:
            shares[x.row_id + OWN_CLASS + 1] += x.logs
            types[x.row_id + OWN_CLASS + 1] += x.known
    n_types = types.sum() + (vocabulary.counts > 0).sum()
    whole = np.log10(train_tokens + SMOOTHING * (n_types + 1))
    within = np.log10(shares + SMOOTHING * (types + 1))

    # Equal rows share an id and their sums; each takes its own part.
    part = F.coalesce((F.col("n_tokens") - F.col("common_known")) / F.col("tokens"), F.lit(0.0))
    rare_logs = F.coalesce("logs", F.lit(0.0)) * part
    inner = sum((F.col("others")[i] * float(x) for i, x in enumerate(within)), F.lit(0.0))
    return (rows.join(found.where("NOT of_class").drop("of_class"), "row_id", "left")
            .select("doc_id", "held_out", "n_tokens",
                    (F.col("common_seen") + F.coalesce("known", F.lit(0)) * part).cast("long").alias("n_known"),
                    F.lit(int(train_tokens)).cast("long").alias("train_tokens"),
                    (F.col("common_logs") + rare_logs - F.col("n_tokens") * float(whole)).alias("base_score"),
                    (F.col("model_logs") + rare_logs - inner).alias("score")))
