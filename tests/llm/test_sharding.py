"""Shards stay near equal, and a new version of the map moves as little as it can."""

from __future__ import annotations

import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewtally.llm import sharding


def test_every_document_has_one_place(docs, corpus, no_docs):
    folder = tempfile.mkdtemp(prefix="shards-", dir="/tmp")
    got = sharding.shard_documents(docs, 3, folder).collect()
    assert Counter((x.doc_id, x.size, x.text_crc32) for x in got) == Counter(
        (i, len((text or "").encode()) + 8, zlib.crc32((text or "").encode())) for i, text, _ in corpus)
    sizes = Counter()
    for shard in range(3):
        own = [x for x in got if x.shard == shard]
        assert sorted(x.slot for x in own) == list(range(len(own)))
        sizes[shard] = sum(x.size for x in own)
    assert max(sizes.values()) - min(sizes.values()) <= max(x.size for x in got)
    assert sharding.shard_documents(no_docs, 3, tempfile.mkdtemp(prefix="shards-", dir="/tmp")).count() == 0


def test_rebalancing_only_fills_the_new_shard(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(900, 1100, 4096)
    old = sharding.assign(sizes, 24)
    assert np.ptp(np.bincount(old, sizes)) < 1100
    new = sharding.assign(sizes, 25, old)
    assert np.ptp(np.bincount(new, sizes)) < 1100
    assert (new[new != old] == 24).mean() > 0.95 and (new != old).mean() < 0.05
    less = sharding.assign(sizes, 24, new)
    assert set(less) == set(range(24)) and (less != new).mean() < 0.06


def test_versions_of_the_map(spark, docs):
    folder = tempfile.mkdtemp(prefix="shards-", dir="/tmp")
    before = {(x.doc_id, x.text_crc32): x.shard for x in sharding.shard_documents(docs, 4, folder).collect()}
    more = docs.unionByName(docs.withColumn("doc_id", F.col("doc_id") + 10_000).limit(5))
    after = {(x.doc_id, x.text_crc32): x.shard for x in sharding.shard_documents(more, 4, folder).collect()}
    assert sharding.latest_version(spark, folder) == 2
    assert sum(after[key] != shard for key, shard in before.items()) < len(before) / 3
    first = {x.virtual_slot: x.shard for x in sharding.read_map(spark, folder, 1).collect()}
    assert {x.shard for x in sharding.place(sharding.measured(docs), sharding.read_map(spark, folder, 1)).collect()} == set(first.values())
    with pytest.raises(ValueError):
        sharding.slot_map(sharding.measured(docs, 64), 4, sharding.read_map(spark, folder), 64)


def test_written_shards_hold_the_documents(spark, docs, corpus):
    folder = tempfile.mkdtemp(prefix="shards-", dir="/tmp")
    placed = {(x.doc_id, x.text_crc32): x.shard for x in sharding.shard_documents(docs, 4, folder).collect()}
    sharding.write_shards(docs.withColumn("shard", F.lit("own")), sharding.read_map(spark, folder), f"{folder}/out")
    got = spark.read.parquet(f"{folder}/out").collect()
    assert Counter((x.doc_id, x.text) for x in got) == Counter((i, text) for i, text, _ in corpus)
    assert all(placed[x.doc_id, zlib.crc32((x.text or "").encode())] == x.shard for x in got)
