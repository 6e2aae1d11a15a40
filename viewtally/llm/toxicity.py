"""Score texts for toxicity by compression: which of two dictionaries shortens their words more?

One zstandard dictionary holds words that mark toxic texts, the other the usual words of ordinary
texts; both are learned from labelled documents. Every word is a window of its own: the bytes that
the toxic dictionary saves over the ordinary one are small for most words and large for words that
share long pieces with toxic ones, so spelling variants and endings count too. A logistic curve
over the largest savings, fitted on labelled documents that the dictionaries haven't seen, turns
them into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCS = 8000
TOXIC_BYTES, ORDINARY_BYTES = 1300, 8192
THRESHOLD = 0.3
SAVED = 4
CACHED_WORDS = 500_000
PUNCTUATION = b".,;:!?\"'()[]{}<>|*#$%&"
# Long enough that a frame always compresses; both dictionaries end with it.
FRAME = b"0123456789=ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Model(NamedTuple):
    toxic: bytes
    ordinary: bytes
    curve: tuple[float, ...]


def text_words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


class Savings(dict):
    """Bytes that the toxic dictionary saves over the ordinary one, by word, worked out on demand.

    Savings under ``SAVED`` bytes count as none. Most words don't shorten with the toxic dictionary
    at all, and need no second try.
    """

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)
        self.strange: dict[int, int] = {}

    def __missing__(self, word: bytes) -> int:
        plain = word.strip(PUNCTUATION)
        window = _window(plain)
        short = len(self.toxic(window))
        saved = self.unmatched(len(plain)) - short
        if saved >= SAVED:
            saved = len(self.ordinary(window)) - short
        saved = saved if saved >= SAVED else 0
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = saved
        return saved

    def unmatched(self, n: int) -> int:
        """Length of the window of a word of ``n`` bytes that no dictionary knows."""
        if n not in self.strange:
            self.strange[n] = len(self.toxic(_window(bytes(128 + i * i % 127 for i in range(n)))))
        return self.strange[n]


def _window(word: bytes) -> bytes:
    # Written twice here and in the dictionaries, a word costs one match where it is known and its
    # letters besides where it isn't.
    return FRAME + b" " + word + b" " + word + b" "


def _compressor(dictionary: bytes):
    how = zstandard.ZstdCompressionParameters(
        window_log=14, hash_log=12, chain_log=12, search_log=4, min_match=3, target_length=16,
        strategy=zstandard.STRATEGY_BTOPT, write_content_size=False, write_dict_id=False, write_checksum=False)
    trained = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=trained, compression_params=how).compress


def features(text: bytes | None, savings: Savings) -> tuple[float, float, float]:
    """Largest saving, mean of the three largest, and (log) share of words with a clear saving."""
    saved = np.fromiter(map(savings.__getitem__, text_words(text)), np.int32)
    if len(saved) == 0:
        return 0.0, 0.0, 0.0
    top = np.partition(saved, -3)[-3:] if len(saved) > 3 else saved
    return float(top.max()), float(top.mean()), float(np.log1p(1000 * np.mean(saved >= SAVED)))


def _dictionary(words: list[bytes], size: int) -> bytes:
    """The words, the best last (nearest to the data), cut to about ``size`` bytes."""
    out: list[bytes] = []
    for word in words:
        out.append(b" " + word + b" " + word)
        size -= len(out[-1])
        if size <= 0:
            break
    return b"".join(reversed(out)) + b" " + FRAME


def fit(rows: list[tuple[bytes | None, int]]) -> Model:
    """Learn dictionaries from every other row and the curve from the rest."""
    known = {0: Counter(), 1: Counter()}
    docs = Counter(label for _, label in rows[::2])
    for text, label in rows[::2]:
        known[label].update({w.strip(PUNCTUATION) for w in text_words(text)} - {b""})
    least = max(2, docs[1] // 100)
    rate = lambda word: (known[1][word] / max(1, docs[1])) / ((known[0][word] + 0.5) / max(1, docs[0]))
    toxic = sorted((w for w, n in known[1].items() if n >= least and rate(w) >= 6),
                   key=lambda w: (-known[1][w], w))
    ordinary = sorted(known[0], key=lambda w: (-known[0][w], w))
    model = Model(_dictionary(toxic, TOXIC_BYTES), _dictionary(ordinary, ORDINARY_BYTES), ())
    savings = Savings(model.toxic, model.ordinary)
    x = np.array([features(text, savings) for text, _ in rows[1::2]]).reshape(-1, 3)
    return model._replace(curve=_logistic(x, np.array([label for _, label in rows[1::2]], float)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Intercept and slopes by Newton's method, held back a little so that they always exist."""
    x = np.column_stack([np.ones(len(x)), x])
    w, hold = np.zeros(x.shape[1]), np.diag([1e-3, 0.1, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + hold, x.T @ (y - p) - hold @ w)
    return tuple(w.tolist())


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Fit on at most ``sample_docs`` labelled documents of each kind.

    ``labels`` has doc_id and toxic (0 or 1; other values are left out). With few or no labels of
    one kind the model still works and gives nearly that kind's share to every text.
    """
    order = F.xxhash64("doc_id")
    pick = None
    for label in (0, 1):
        some = labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(order, "doc_id").limit(sample_docs)
        pick = some if pick is None else pick.unionByName(some)
    rows = (docs.select("doc_id", F.encode("text", "UTF-8").alias("text")).join(F.broadcast(pick), "doc_id").toArrow()
            .sort_by("doc_id").select(["text", "toxic"]))
    rows = list(zip(rows["text"].to_pylist(), rows["toxic"].to_pylist()))
    np.random.default_rng(7).shuffle(rows)
    return fit(rows)


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for each row of ``docs``: 0 to 1, higher for texts more likely toxic.

    Null and empty texts get the score of a text without any sign. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*shared.value)
        savings, curve = Savings(own.toxic, own.ordinary), np.array(own.curve)
        for batch in batches:
            found = np.array([features(x.as_py(), savings) for x in batch.column("text")]).reshape(-1, 3)
            scores = 1 / (1 + np.exp(-np.clip(curve[0] + found @ curve[1:], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", F.encode("text", "UTF-8").alias("text")).mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without documents that score ``threshold`` or more; rows without doc_id stay."""
    scores = toxicity_scores(docs, train(docs, labels))
    toxic = scores.where(F.col("score") >= threshold).select(F.col("doc_id").alias("_toxic"))
    return docs.join(toxic, docs["doc_id"] == F.col("_toxic"), "left_anti")
