"""Join documents whose sets of word n-grams are alike (Jaccard similarity), whole texts.

Every n-gram falls by its hash into one of ``GROUPS`` groups; the group counts of a document are a
point. Two sets can't share more n-grams than the sum of the smaller counts, group by group, so a
tree over points with the largest counts below each node rules out whole branches at once. The tree
has coarse groups; pairs it lets through meet the same bound in finer ones, and those that pass get an
exact comparison of their n-grams.

One tree over a whole corpus would not prune: among texts of usual length, the counts of unrelated
documents differ hardly more than those of copies. So trees are built only over documents that meet
in a band of min-hashes. A pair with similarity 0.75 meets in none of the 32 bands with a chance of
3 in 10^8. Equal sets count once throughout, and a frequent text's near copies are first tied to one
of them, so the trees see only what is still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.components import components
from viewtally.llm.staging import staged
from viewtally.llm.text_arrays import mix, shingles, texts, words

WIDTH = 5
SIMILARITY = (75, 100)
BANDS, BAND_HASHES = 32, 3
GROUPS, TREE_GROUPS = 256, 64
LEAF = 16
STAR_ROUNDS = 2


def shingle_sets(column: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """For each row, its distinct n-grams as sorted 64-bit hashes.

    A text with fewer than ``width`` words has its whole word sequence as one; without words, none.
    """
    for t in texts(column):
        w = words(t)
        runs = shingles(w.hashes, width)
        for a, b in zip(w.rows[:-1].tolist(), w.rows[1:].tolist()):
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            else:
                yield shingles(w.hashes[a:b], b - a) if b > a else w.hashes[:0]


_SEEDS = mix(np.arange(1, BANDS * BAND_HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def band_keys(grams: np.ndarray) -> np.ndarray:
    """One 64-bit key a band, equal for two sets if the band's min-hashes all agree."""
    mins = np.array([(grams * seed).min() for seed in _SEEDS])
    rows = mins.reshape(BANDS, BAND_HASHES)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_HASHES):
        key = mix(key ^ rows[:, i])
    return key.view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, marks, keys, counts = [], [], [], []
        for grams in shingle_sets(batch.column("text")):
            sizes.append(len(grams))
            marks.append(np.array([grams.sum(), mix(grams).sum()]).tobytes())
            keys.append(band_keys(grams) if len(grams) else None)
            counts.append(np.bincount(grams % np.uint64(GROUPS), minlength=GROUPS).astype(np.int32).tobytes()
                          if len(grams) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()),
             pa.array(keys, pa.list_(pa.int64())), pa.array(counts, pa.binary())],
            ["doc_id", "n_shingles", "mark", "bands", "counts"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [x.tobytes() for x in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())],
                                         ["doc_id", "grams"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, whole = SIMILARITY
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            if whole * min(len(x), len(y)) < part * max(len(x), len(y)):
                keep.append(False)
                continue
            both = np.concatenate([x, y])
            both.sort(kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(whole * shared >= part * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def may_link(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Which points could share enough with ``point``, going by their counts."""
    part, whole = SIMILARITY
    shared = np.minimum(points, point).sum(1)
    return whole * shared >= part * (int(point.sum()) + points.sum(1) - shared)


class CountTree:
    """A packed tree over count vectors; a node holds the largest counts of all points below it."""

    def __init__(self, points: np.ndarray):
        sizes = points.sum(1)
        self.order = np.lexsort((*points.T[:4], sizes))
        self.levels = [points[self.order]]
        while len(self.levels[-1]) > LEAF:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), LEAF), axis=0))

    def search(self, point: np.ndarray) -> np.ndarray:
        """Positions of all points that may share enough with ``point``."""
        part, whole = SIMILARITY
        size = int(point.sum())
        at = np.arange(len(self.levels[-1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            bound = np.minimum(self.levels[depth][at], point).sum(1)
            # At least this much of the larger set is shared, whatever the other set's size.
            at = at[whole * bound >= part * size]
            if depth:
                at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
                at = at[at < len(self.levels[depth - 1])]
        return self.order[at[may_link(self.levels[0][at], point)]]


def _tree_pairs(key: tuple, bucket: pa.Table) -> pa.Table:
    """Pairs of different components in one band bucket whose counts allow the similarity.

    Pairs that meet in several bands come from the first of them only.
    """
    ids = bucket.column("doc_id").to_numpy()
    parts = bucket.column("component").to_numpy()
    points = np.frombuffer(b"".join(bucket.column("counts").to_pylist()), np.int32).reshape(-1, GROUPS)
    bands = bucket.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    coarse = points.reshape(len(points), -1, TREE_GROUPS).sum(1, dtype=np.int32)
    tree, a, b = CountTree(coarse), [], []
    for i, point in enumerate(points):
        near = tree.search(coarse[i])
        near = near[(ids[near] < ids[i]) & (parts[near] != parts[i])]
        near = near[bands[i][(bands[near] == bands[i]).argmax(1)] == key[0].as_py()]
        near = near[may_link(points[near], point)]
        a.append(np.full(len(near), ids[i]))
        b.append(ids[near])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def similar_groups(docs: DataFrame) -> DataFrame:
    """Group documents by links of similar n-gram sets.

    ``docs`` has doc_id (long) and text. Two documents link when they share at least 75 % of the
    n-grams that either has. Returns a row for each input row with text or without: doc_id,
    n_shingles and component_id, the smallest doc_id that links reach, itself included. Null, empty
    and blank texts have no n-grams and link with nothing. Rows with the same text always link;
    a null doc_id gets the component of its equals. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    profiles = staged(docs.mapInArrow(_profiles, "doc_id long, n_shingles long, mark binary, bands array<long>, "
                                                 "counts binary"), "ngram-profiles")
    equal = profiles.where("n_shingles > 0").groupBy("n_shingles", "mark")
    leads = staged(equal.agg(F.min(F.struct("doc_id", "bands", "counts")).alias("x"))
                   .select("n_shingles", "mark", "x.*").where("doc_id IS NOT NULL"), "ngram-leads")

    # Documents that meet another in some band, and their n-grams.
    bands = leads.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = staged(bands.join(shared.select("band"), "band"), "ngram-met")
    ids = met.select("doc_id").distinct()
    sets = staged(docs.join(ids, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, grams binary")
                  .dropDuplicates(["doc_id"]), "ngram-sets")

    def verified(pairs: DataFrame) -> DataFrame:
        x = sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("x"))
        y = sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("y"))
        return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_alike, "a long, b long")

    links = None
    parts = met.withColumn("component", F.col("doc_id"))
    for _ in range(STAR_ROUNDS):
        # Tie each component to the smallest one it meets, by one pair.
        lead = parts.groupBy("band").agg(F.min(F.struct("component", "doc_id")).alias("lead"),
                                         F.max("component").alias("last")).where("lead.component < last")
        pairs = (parts.join(lead, "band").where("component > lead.component").groupBy("doc_id")
                 .agg(F.min("lead.doc_id").alias("b")).select(F.col("doc_id").alias("a"), "b"))
        found = staged(verified(pairs), "ngram-links")
        links = found if links is None else links.unionByName(found)
        parts = staged(_labelled(met, components(links)), "ngram-parts")
    apart = parts.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    pairs = (parts.join(apart.select("band"), "band").join(leads.select("doc_id", "counts", "bands"), "doc_id")
             .groupBy("band").applyInArrow(_tree_pairs, "a long, b long"))
    found = components(links.unionByName(verified(pairs)))

    grouped = _labelled(leads.select("n_shingles", "mark", "doc_id"), found)
    return (profiles.alias("p").join(grouped.alias("g"), ["n_shingles", "mark"], "left")
            .select("p.doc_id", "p.n_shingles", F.coalesce("g.component", "p.doc_id").alias("component_id")))


def _labelled(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``component`` to rows with doc_id; a document without links is its own."""
    return (df.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest doc_id of every group of similar texts; all columns stay.

    Texts without words are no copies of each other and stay. Of rows that repeat a doc_id, one
    stays; rows without doc_id stay.
    """
    groups = similar_groups(docs)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_copy"))
    left = docs.join(copies, docs["doc_id"] == F.col("_copy"), "left_anti")
    return left.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(left.where("doc_id IS NULL"))
