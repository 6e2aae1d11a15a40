"""Spread documents over shards of near equal size through a fixed number of virtual slots.

A record's id and text decide its slot, for good. How many bytes each slot holds decides which shard
it belongs to. That map has a row per slot, so it stays small however large the corpus is. It is
stored in versions: to rebalance, edit the newest one so that as few slots as possible move, and store
the result as the next. Writers and readers that name a version agree on every record's shard.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.llm.staging import staged
from viewtally.sources.delta_log import finished_numbers

SLOTS = 16_384
MAP = "virtual_slot int, shard int, first_place long, rows long, bytes long"


def virtual_slot(slots: int = SLOTS) -> Column:
    """The slot of a row with doc_id and text. Copies of a text under other ids go elsewhere."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int")


def measured(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) of each document; size is its UTF-8 bytes plus 8 for the id."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), virtual_slot(slots).alias("virtual_slot"))


def assign(sizes: np.ndarray, shards: int, current: np.ndarray | None = None) -> np.ndarray:
    """The shard of each slot, given the bytes in each slot.

    Slots without a shard (all at first, later those of shards that are gone) go largest first to the
    emptiest shard. Then single slots move from the fullest shard to the emptiest while that brings
    the two closer. A new shard so takes over slots, and others keep all that need not move.
    """
    shard = np.full(len(sizes), -1) if current is None else np.where(current < shards, current, -1)
    load = np.bincount(shard[shard >= 0], sizes[shard >= 0], shards).astype(np.int64)
    emptiest = [(int(x), s) for s, x in enumerate(load)]
    heapq.heapify(emptiest)
    for slot in sorted(np.flatnonzero(shard < 0), key=lambda i: -sizes[i]):
        filled, to = heapq.heappop(emptiest)
        shard[slot], load[to] = to, filled + sizes[slot]
        heapq.heappush(emptiest, (int(load[to]), to))
    while True:
        fullest, to = int(np.argmax(load)), int(np.argmin(load))
        own = np.flatnonzero((shard == fullest) & (sizes > 0) & (sizes < load[fullest] - load[to]))
        if not len(own):
            return shard
        # Half the gap evens the two out; the slot nearest to it moves.
        slot = own[np.argmin(np.abs(2 * sizes[own] - (load[fullest] - load[to])))]
        shard[slot] = to
        load[fullest] -= sizes[slot]
        load[to] += sizes[slot]


def slot_map(rows: DataFrame, shards: int, current: DataFrame | None = None, slots: int = SLOTS) -> DataFrame:
    """The shard of every slot for rows from ``measured``; ``current`` is the map to edit.

    Only one row per slot comes to the driver. ``first_place`` is where the slot's rows begin in its shard.
    """
    spark = rows.sparkSession
    held = np.zeros((slots, 2), np.int64)
    for slot, n, size in rows.groupBy("virtual_slot").agg(F.count("*"), F.sum("size")).collect():
        held[slot] = n, size
    before = None
    if current is not None:
        before = np.array([x.shard for x in current.orderBy("virtual_slot").collect()])
        if len(before) != slots:
            raise ValueError(f"the map has {len(before)} slots, not {slots}; their number never changes")
    shard = assign(held[:, 1], shards, before)
    order = np.argsort(shard, kind="stable")
    ends = np.cumsum(held[order, 0])
    first = np.zeros(slots, np.int64)
    starts = np.searchsorted(shard[order], shard[order])
    first[order] = ends - held[order, 0] - np.where(starts > 0, ends[starts - 1], 0)
    return spark.createDataFrame([(i, *map(int, x)) for i, x in enumerate(zip(shard, first, *held.T))], MAP)


def store_map(new: DataFrame, folder: str) -> int:
    """Add ``new`` to a folder of maps as its next version; fails if another writer stored that one first."""
    version = (latest_version(new.sparkSession, folder) or 0) + 1
    new.coalesce(1).write.parquet(f"{folder}/version={version}")
    return version


def latest_version(spark: SparkSession, folder: str) -> int | None:
    return max(finished_numbers(spark, folder, "version"), default=None)


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """One version of the map, by default the newest."""
    return spark.read.schema(MAP).parquet(f"{folder}/version={version or latest_version(spark, folder)}")


def place(rows: DataFrame, placed: DataFrame) -> DataFrame:
    """Add to rows with a virtual_slot the ``shard`` and the ``slot``: their place in it, from 0 without gaps.

    Places are numbered within each virtual slot and so need no task that holds a whole shard.
    """
    within = Window.partitionBy("virtual_slot").orderBy(*[c for c in rows.columns if c != "virtual_slot"])
    numbered = rows.withColumn("_n", F.row_number().over(within))
    return (numbered.join(F.broadcast(placed.select("virtual_slot", "shard", "first_place")), "virtual_slot")
            .withColumn("slot", F.col("first_place") + F.col("_n") - 1).drop("_n", "first_place"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write whole documents with a folder ``shard=<n>`` for each shard, in files of even size.

    A column that ``docs`` already calls shard is replaced.
    """
    slots = placed.select(F.col("virtual_slot").alias("_slot"), "shard")
    chosen = docs.drop("shard").join(F.broadcast(slots), virtual_slot(placed.count()) == F.col("_slot")).drop("_slot")
    chosen.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def shard_documents(docs: DataFrame, shards: int, folder: str) -> DataFrame:
    """Every document's place among ``shards`` shards, by the next version of the map in ``folder``.

    Returns doc_id, size, text_crc32, shard, slot (place in the shard) and virtual_slot. Null texts count as
    empty and rows without doc_id are placed by their text; rows equal in both share a virtual slot.
    Other columns are ignored. Sizes are near equal as long as no single slot outweighs a shard.
    """
    rows = staged(measured(docs), "measured-documents")
    current = read_map(docs.sparkSession, folder) if latest_version(docs.sparkSession, folder) else None
    version = store_map(slot_map(rows, shards, current), folder)
    return (place(rows, read_map(docs.sparkSession, folder, version))
            .select("doc_id", "size", "text_crc32", "shard", "slot", "virtual_slot"))
