"""Merges of new counts into count tables.

* ``upsert_replace``: insert new keys and overwrite the counts of existing ones; idempotent.
* ``upsert_add``: insert new keys and add to the counts of existing ones; not idempotent, so
  callers guard it with a ledger of applied batch ids.

Keys compare null-safely: a null key part equals another null. Both merges are one keyed join,
with no per-key loop on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert_replace(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key no update holds, unchanged (repeats kept), plus every update row.

    ``updates`` must hold each key once; all target rows of an updated key are replaced.
    """
    update_keys = updates.select(*keys).distinct()
    kept = target.join(update_keys, _null_safe_on(target, update_keys, keys), "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def upsert_add(target: DataFrame, deltas: DataFrame, key: str = "video_id",
               value: str = "views_count", delta: str = "views") -> DataFrame:
    """Running totals after adding ``deltas`` (one row per key) to ``target`` (one row per key).

    An existing key gets old + delta, and an old null stays null; a new key gets its delta; keys
    without a delta keep their row.
    """
    d = deltas.select(F.col(key).alias("_k"), F.col(delta).alias("_d"))
    joined = target.join(d, target[key].eqNullSafe(d["_k"]), "full_outer")
    in_target = F.col(key).isNotNull() | F.col("_k").isNull()
    total = (F.when(~in_target, F.col("_d"))
             .when(F.col("_d").isNull(), F.col(value))
             .otherwise(F.col(value) + F.col("_d")))
    return joined.select(F.when(in_target, F.col(key)).otherwise(F.col("_k")).alias(key),
                         total.alias(value))


def latest_per_key(log: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """For each key of a change log, the ``value`` of its row with the highest ``order``."""
    return log.groupBy(*keys).agg(F.max_by(F.col(value), F.col(order)).alias(value))


def sum_per_key_once(log: DataFrame, batch: str, key: str, value: str) -> DataFrame:
    """Per ``key``, the sum of ``value`` over distinct (batch, key) rows: replayed copies of a
    batch count once. Copies are identical rows, so a hash distinct removes them."""
    once = log.select(batch, key, value).distinct()
    return once.groupBy(key).agg(F.sum(value).alias(value))
