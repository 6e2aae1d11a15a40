"""Delta logs: any order of appends, replays and compactions ends in the same sums."""

from __future__ import annotations

import random
import tempfile
from collections import Counter

import pytest

from viewtally.sources.delta_log import DeltaLog

DELTAS = "batch_id long, video_id string, views long"


def _log(spark) -> DeltaLog:
    return DeltaLog(spark, tempfile.mkdtemp(prefix="delta-log-", dir="/tmp"))


def _rows(log: DeltaLog) -> list[tuple]:
    return sorted(((x.video_id, x.views, x.last_batch_id) for x in log.read().collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_replays_and_compactions_change_nothing(spark, seed):
    rng = random.Random(seed)
    batches = {b: [(b, v, rng.randint(1, 9)) for v in rng.sample(["a", "A", " a", "", "é", None], 3)] for b in range(6)}
    log, total, last = _log(spark), Counter(), {}
    order = rng.sample(range(6), 6)  # batches may come out of order
    for step, b in enumerate(order):
        log.append(spark.createDataFrame(batches[b], DELTAS))
        for _, video, views in batches[b]:
            total[video] += views
            last[video] = max(b, last.get(video, 0))
        again = rng.choice(order[:step + 1])
        log.append(spark.createDataFrame(batches[again], DELTAS).drop("batch_id"), again)
        if step % 2:
            log.compact()
        assert _rows(log) == sorted(((v, n, last[v]) for v, n in total.items()), key=str)
    log.compact()
    log.compact()
    assert _rows(log) == sorted(((v, n, last[v]) for v, n in total.items()), key=str)


def test_an_append_writes_only_its_own_rows(spark):
    log = _log(spark)
    log.append(spark.range(1000).selectExpr("id AS batch_id", "'v' || id AS video_id", "1 AS views"))
    log.compact()
    log.append(spark.createDataFrame([("v1", 5)], "video_id string, views long"), 1000)
    assert spark.read.parquet(f"{log.root}/log/epoch=1").count() == 1
    assert log.read().where("video_id = 'v1'").first()[1:] == (6, 1000)


def test_batch_that_raced_with_a_compaction_counts(spark):
    log, slow = _log(spark), None
    log.append(spark.createDataFrame([(1, "a", 1)], DELTAS))
    log.compact()
    slow = spark.createDataFrame([(2, "a", 3)], DELTAS)
    slow.write.mode("append").parquet(f"{log.root}/log/epoch=0")  # it had looked up the epoch before
    assert _rows(log) == [("a", 4, 2)]
    log.compact()
    assert _rows(log) == [("a", 4, 2)]


def test_empty_log(spark):
    log = _log(spark)
    assert log.read().count() == 0
    log.compact()
    assert log.read().count() == 0
