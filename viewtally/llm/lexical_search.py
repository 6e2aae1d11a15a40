"""Rank documents for many queries by the words they share.

``build_index`` cuts the corpus into blocks of documents and stores, per block, where each term
occurs. ``search`` reads every block once for all queries. In a block, the short lists of a query are
added up at once, a term at a time. Their sums then act as one more list beside the long ones, with a
known largest value in each range of documents. The long lists are read document by document, and only
in ranges whose largest values together could still reach the best results found so far.

Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased. They are
compared by 64-bit hashes. With N documents that hold terms, L terms in them all, n terms in the
document and df documents with the term, a term that occurs tf times adds
``w * (10**9 * tf // (1000 * tf + 8 * m))``, where ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and
``m = 10 + 90 * n * N // L``. All but the logarithm is in 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.llm.packing import pack, unpack
from viewtally.llm.staging import staged
from viewtally.llm.text_arrays import Texts, texts, words

BLOCK_BYTES = 4 << 20
RANGE_DOCS = 64            # documents that are skipped or scored together
LONG_SHARE = 16            # a list is long if it holds over one in so many documents of its block
TERMS_PER_PASS = 4_000_000  # query terms that are sent to all tasks at once, 16 bytes each
NO_ID = 2**63 - 1          # stands for a missing doc_id in the index

_ASCII = np.arange(256)
_IS_TERM = (_ASCII > 127) | np.isin(_ASCII, np.frombuffer(
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
_TERM_OR_SPACE = np.where(_IS_TERM, _ASCII, 32).astype(np.uint8)

INDEX = ("doc_ids array<long>, lengths binary, terms array<long>, doc_counts array<int>, places binary, "
         "times binary, n_docs long, n_terms long")


class Postings(NamedTuple):
    """Terms of neighbouring rows: term i occurs times[k] times in row places[k], bounds[i] <= k < bounds[i + 1]."""

    terms: np.ndarray    # int64 hashes, ascending
    bounds: np.ndarray
    places: np.ndarray   # ascending within a term
    times: np.ndarray
    lengths: np.ndarray  # terms of each row, repeats counted


def postings(t: Texts) -> Postings:
    found = words(Texts(t.first, _TERM_OR_SPACE[t.data], t.offsets))
    lengths = np.diff(found.rows)
    terms, number = np.unique(found.hashes.view(np.int64), return_inverse=True)
    keys = number * len(lengths) + np.repeat(np.arange(len(lengths)), lengths)
    keys, times = np.unique(keys, return_counts=True)
    number, places = np.divmod(keys, max(1, len(lengths)))
    return Postings(terms, np.searchsorted(number, np.arange(len(terms) + 1)), places, times, lengths)


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (doc_id, text): a row per block of documents.

    Null and empty texts have no terms. Each row counts as a document, also where ids repeat.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for t in texts(batch.column("text"), BLOCK_BYTES):
                p = postings(t)
                yield pa.RecordBatch.from_pylist([{
                    "doc_ids": ids.slice(t.first, len(p.lengths)), "lengths": pack(p.lengths), "terms": p.terms,
                    "doc_counts": np.diff(p.bounds), "places": pack(p.places), "times": pack(p.times),
                    "n_docs": int((p.lengths > 0).sum()), "n_terms": int(p.lengths.sum())}], schema)

    schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.binary()), ("terms", pa.list_(pa.int64())),
                        ("doc_counts", pa.list_(pa.int32())), ("places", pa.binary()), ("times", pa.binary()),
                        ("n_docs", pa.int64()), ("n_terms", pa.int64())])
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    return staged(docs.select(doc_id, "text").mapInArrow(index, INDEX), "search-index")


def query_terms(items: DataFrame) -> DataFrame:
    """Each term of each item once: (item_id, term). Rows with one item_id are one item."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch.column("text")):
                p = postings(t)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").take(pa.array(t.first + p.places)),
                     pa.array(np.repeat(p.terms, np.diff(p.bounds)))], ["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(split, f"item_id {kind}, term long").distinct()


class Queries(NamedTuple):
    """Query i holds the terms terms[places[k]] with weights[k], bounds[i] <= k < bounds[i + 1]."""

    terms: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    weights: np.ndarray


class Best:
    """The k best (score, doc_id) of each query so far; equal scores by ascending doc_id."""

    def __init__(self, queries: int, k: int):
        self.scores, self.docs = np.zeros((queries, k), np.int64), np.zeros((queries, k), np.int64)

    def needed(self, query: int) -> int:
        """The least score that can still enter."""
        return max(1, int(self.scores[query, -1]))

    def add(self, query: int, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.needed(query)
        if good.any():
            scores = np.concatenate([self.scores[query], scores[good]])
            docs = np.concatenate([self.docs[query], docs[good]])
            first = np.lexsort((docs, -scores))[:self.scores.shape[1]]
            self.scores[query], self.docs[query] = scores[first], docs[first]


def search_block(row: dict, queries: Queries, all_docs: int, all_terms: int, best: Best) -> None:
    """Score the documents of one index row for every query and keep the best."""
    doc_ids, lengths = row["doc_ids"], unpack(row["lengths"])
    n = len(lengths)
    ends = np.cumsum(row["doc_counts"])
    asked = np.searchsorted(row["terms"], queries.terms)
    asked[asked == len(ends)] = 0
    here = row["terms"][asked] == queries.terms if len(ends) else np.zeros(len(asked), bool)
    if not here.any():
        return
    places, times = unpack(row["places"]), unpack(row["times"])
    norm = 8 * (10 + 90 * lengths * all_docs // all_terms)
    values = 10**9 * times // (1000 * times + norm[places])
    last = np.where(here, ends[asked], 0)
    first = np.where(here, last - row["doc_counts"][asked], 0)

    # Long lists as rows with a value for every document, and the largest value of each range.
    long_terms = np.flatnonzero((last - first) * LONG_SHARE > n)
    row_of = np.full(len(asked), -1)
    row_of[long_terms] = np.arange(len(long_terms))
    starts = np.arange(0, n, RANGE_DOCS)
    dense = np.zeros((len(long_terms), n), np.int64)
    for i, term in enumerate(long_terms):
        dense[i, places[first[term]:last[term]]] = values[first[term]:last[term]]
    peaks = np.maximum.reduceat(dense, starts, axis=1)

    for query, (a, b) in enumerate(zip(queries.bounds, queries.bounds[1:])):
        terms, weights = queries.places[a:b], queries.weights[a:b]
        is_long = row_of[terms] >= 0
        sums = np.zeros(n, np.int64)
        for term, weight in zip(terms[~is_long], weights[~is_long]):
            if last[term] > first[term]:
                sums[places[first[term]:last[term]]] += weight * values[first[term]:last[term]]
        rows, weights = row_of[terms[is_long]], weights[is_long]
        bounds = np.maximum.reduceat(sums, starts) + weights @ peaks[rows]
        # The most promising range sets the level that the others have to reach.
        top = int(np.argmax(bounds))
        for ranges in ([top], np.delete(np.arange(len(starts)), top)):
            ranges = np.asarray(ranges)[bounds[ranges] >= best.needed(query)]
            if len(ranges):
                found = (starts[ranges][:, None] + np.arange(RANGE_DOCS)).ravel()
                found = found[found < n]
                best.add(query, sums[found] + weights @ dense[np.ix_(rows, found)], doc_ids[found])


def search(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each item: (item_id, rank, doc_id, score).

    ``index`` comes from ``build_index``; ``items`` has item_id and text. Only scores above 0 count;
    equal scores are ranked by doc_id, rows without one last. An item without terms, or whose terms no
    document holds, gives no rows. Items go to the tasks in passes of about ``TERMS_PER_PASS`` terms; each
    pass reads the index, not the texts.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    all_docs, all_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    asked = staged(query_terms(items), "query-terms")
    held = (index.select(F.inline(F.arrays_zip("terms", "doc_counts"))).withColumnRenamed("terms", "term")
            .join(asked.select("term").distinct(), "term", "left_semi")
            .groupBy("term").agg(F.sum("doc_counts").alias("df")))
    weight = F.floor(1000 * F.log((2.0 * F.lit(all_docs) + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = staged(asked.join(held, "term").select("item_id", "term", weight.alias("weight")), "query-weights")

    passes = 1 + weighted.count() // TERMS_PER_PASS
    found = None
    for number in range(passes):
        chosen = weighted.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow()
        part = index.mapInArrow(_searcher(chosen, all_docs, all_terms, k), f"item_id {kind}, doc_id long, score long")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _searcher(weighted: pa.Table, all_docs: int, all_terms: int, k: int):
    """A function that finds the best documents of one task's index rows for these query terms."""
    weighted = weighted.combine_chunks()
    item = weighted["item_id"].dictionary_encode("encode").combine_chunks()
    item_ids, item = item.dictionary, item.indices.to_numpy()
    order = np.argsort(item, kind="stable")
    terms, places = np.unique(weighted["term"].to_numpy()[order], return_inverse=True)
    queries = Queries(terms, np.searchsorted(item[order], np.arange(len(item_ids) + 1)), places,
                      weighted["weight"].to_numpy()[order])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(item_ids), k)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in ("doc_ids", "lengths", "terms", "doc_counts", "places", "times")}
                row = {name: x.as_py() if pa.types.is_binary(x.type) else x.values.to_numpy()
                       for name, x in row.items()}
                search_block(row, queries, all_docs, all_terms, best)
        query, place = np.nonzero(best.scores)
        docs = best.docs[query, place]
        yield pa.RecordBatch.from_arrays([item_ids.take(pa.array(query)), pa.array(docs, mask=docs == NO_ID),
                                          pa.array(best.scores[query, place])], ["item_id", "doc_id", "score"])

    return run
