"""Mix sources to target weights by balanced sampling (the cube method).

Each document is to appear ``target / source size`` times on average. Whole repeats are certain;
the fraction left is an inclusion probability. The flight phase moves these probabilities along
directions that keep both the expected number of documents and the expected number of words, until
each becomes 0 or 1 but for two per block. The blocks' leftovers meet in larger blocks, level by
level, and the last two of a source land where its word total comes closest to the target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_DOCS = 1000
CAP = 2.0
SHARE = 1.5


def word_count(text: Column) -> Column:
    """Words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Give the sources, by code point and null last, the weights in turn."""
    ranked = (sizes.select("source").distinct().sort(F.col("source").asc_nulls_last())
              .rdd.zipWithIndex().map(lambda x: (x[0][0], float(weights[x[1] % len(weights)]))))
    return sizes.sparkSession.createDataFrame(ranked, "source string, weight double")


def source_targets(totals: DataFrame, share: float = SHARE, cap: float = CAP) -> DataFrame:
    """Share ``share`` times all words among sources (source, source_size, weight) by weight.

    A source gets at most ``cap`` times its own words; what it can't take is shared again by
    weight among the others, until none is above its cap. Only sums come to the driver.
    """
    total = totals.agg(F.sum("source_size")).first()[0] or 0
    rate, capped = 0.0, -1
    limit = F.col("source_size") * F.lit(cap)
    while True:
        over = limit <= F.col("weight") * F.lit(rate)
        full, free, n = totals.agg(F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight"))),
                                   F.count_if(over)).first()
        if n == capped or not free:
            break
        capped, rate = n, (share * total - (full or 0.0)) / free
    return totals.withColumn("target", F.least(limit, F.col("weight") * F.lit(rate)).cast("double"))


def fly(size: np.ndarray, p: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping sum(p) and sum(p * size); at most two stay between."""
    size, p = size.astype(float).tolist(), p.tolist()
    draws = iter(rng.random(3 * len(p) + 3).tolist())
    open_ = []
    for k, start in enumerate(p):
        if 1e-9 < start < 1 - 1e-9:
            open_.append(k)
        else:
            p[k] = float(round(start))
        while len(open_) == 3 or len(open_) == 2 and size[open_[0]] == size[open_[1]]:
            a, b = open_[0], open_[1]
            if len(open_) == 2 or size[a] == size[b]:
                step = {a: 1.0, b: -1.0}
            else:
                c = open_[2]
                scale = max(abs(size[b] - size[c]), abs(size[c] - size[a]), abs(size[a] - size[b]))
                step = {a: (size[b] - size[c]) / scale, b: (size[c] - size[a]) / scale,
                        c: (size[a] - size[b]) / scale}
            step = {i: u for i, u in step.items() if u}
            up = min((1 - p[i]) / u if u > 0 else p[i] / -u for i, u in step.items())
            down = min(p[i] / u if u > 0 else (1 - p[i]) / -u for i, u in step.items())
            move = up if next(draws) * (up + down) < down else -down
            for i, u in step.items():
                p[i] += move * u
                if p[i] < 1e-9 or p[i] > 1 - 1e-9:
                    p[i] = float(round(p[i]))
                    open_.remove(i)
    return np.array(p)


def land(size: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Settle the last fractions: the choice whose words come closest to what they stand for."""
    open_ = np.flatnonzero((p > 0) & (p < 1))
    wanted, best = float((p * size)[open_].sum()), None
    for pick in range(1 << len(open_)):
        chosen = np.array([pick >> i & 1 for i in range(len(open_))], float)
        miss = abs(float((chosen * size[open_]).sum()) - wanted)
        if best is None or miss < best[0]:
            best = (miss, chosen)
    out = p.copy()
    out[open_] = best[1]
    return out


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, share: float = SHARE,
                cap: float = CAP, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` has doc_id, source and size (words, 0 or more); ``weights`` has source and weight, one
    row each, and by default gives 3, 1, 2 in turn. Returns doc_id, source, size, source_size,
    target, copies, taken (size * copies), a row for each input row. Reruns agree: blocks and
    draws follow from doc_id. Null is a source of its own; equal rows are separate documents;
    an empty table gives an empty mix; other columns are ignored.
    """
    docs = staged(docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")),
                  "mix-sizes")
    weights = cyclic_weights(docs) if weights is None else weights.select("source", "weight")
    totals = (docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")))
    totals = staged(totals.alias("t").join(weights.alias("w"), F.expr("t.source <=> w.source"), "left")
                    .select("t.*", F.coalesce("w.weight", F.lit(0.0)).alias("weight")), "mix-totals")
    targets = staged(source_targets(totals, share, cap), "mix-targets")
    largest = targets.agg(F.max("n")).first()[0] or 0

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    pool = (docs.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source"))
            .select("d.doc_id", "d.source", "d.size", "t.source_size", "t.target",
                    F.floor(ratio).alias("whole"), (ratio - F.floor(ratio)).alias("p"),
                    F.ceil(F.col("n") / block_docs).alias("blocks"))
            .withColumn("block", F.expr("pmod(xxhash64(doc_id, size), blocks)")))
    settled, level = [], 0
    while True:
        last = largest <= block_docs
        pool = staged(pool.groupBy("source", "block").applyInPandas(_round(level, last), pool.schema),
                      "mix-flight")
        between = (F.col("p") > 0) & (F.col("p") < 1)
        settled.append(pool.where(~between))
        if last:
            break
        largest = -(-largest // block_docs) * 2
        level += 1
        pool = (pool.where(between).withColumn("blocks", F.ceil(F.col("blocks") * 2 / block_docs))
                .withColumn("block", F.expr("pmod(block, blocks)")))
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    copies = (F.col("whole") + F.col("p")).cast("long")
    return out.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                      (F.col("size") * copies).alias("taken"))


def _round(level: int, last: bool):
    def settle(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["doc_id", "size"], kind="stable")
        size, p = block["size"].to_numpy(), block["p"].to_numpy()
        p = fly(size, p, np.random.default_rng([level, int(block["block"].iloc[0])]))
        return block.assign(p=land(size, p) if last else p)
    return settle
