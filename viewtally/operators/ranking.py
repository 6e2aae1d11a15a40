"""Top-k rankings, with the three tie rules the service supports.

* ``top_k_with_ties``: rank with gaps (1, 2, 2, 4) and keep every row ranked k or better, so a
  window can return more than k rows;
* ``top_k``: at most k rows per group, ties broken by further sort columns, numbered 1 to k;
* ``leaderboard_top_k``: a scored board read best first, equal scores by member id descending.

Per-group limits are a ``rank``/``row_number`` filter, which Spark plans as a ``WindowGroupLimit``
on both sides of the shuffle: each task forwards at most k rows (plus ties) per group, so a hot
group never lands whole in one task. Without groups the limit is a ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _check_k(k: int) -> None:
    if k < 0:
        raise ValueError("k must not be negative")


def top_k_with_ties(counts: DataFrame, k: int = 3, by: Sequence[str] = ("start_time", "end_time"),
                    score: str = "view_count") -> DataFrame:
    """Rows whose rank by ``score`` (highest first) within ``by`` is at most ``k``.

    Tied rows share a rank and the next rank skips; null scores rank last. Rows come back
    unchanged and unordered, without the rank.
    """
    _check_k(k)
    w = Window.partitionBy(*by).orderBy(F.col(score).desc_nulls_last())
    return counts.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= k).drop("_rank")


def top_k(df: DataFrame, k: int, order: Sequence[Column], by: Sequence[str] = (),
          position: str = "position") -> DataFrame:
    """The first ``k`` rows of each ``by`` group under ``order``, numbered from 1 in ``position``.

    ``order`` must make rows distinct within a group for the result to be fixed. With no groups
    the global limit runs as a per-task top-k followed by one small merge.
    """
    _check_k(k)
    if not by:
        head = df.orderBy(*order).limit(k)
        return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def top_k_per_window(counts: DataFrame, k: int = 3, by: Sequence[str] = ("start_time", "end_time"),
                     score: str = "view_count", tie_break: str = "video_id") -> DataFrame:
    """At most ``k`` rows per window, highest ``score`` first, equal scores by ``tie_break``
    ascending (byte order for strings); adds ``position`` 1 to k."""
    return top_k(counts, k, [F.col(score).desc_nulls_last(), F.col(tie_break).asc_nulls_last()], by)


def leaderboard_top_k(boards: DataFrame, k: int = 3, board: str = "board_key",
                      member: str = "video_id", score: str = "score") -> DataFrame:
    """The ``k`` best members of each board: board_key, position, video_id.

    Members are read best score first; equal scores put the greater id first (byte order), so
    ``video_9`` precedes ``video_10``.
    """
    ranked = top_k(boards, k, [F.col(score).desc_nulls_last(), F.col(member).desc_nulls_last()],
                   (board,))
    return ranked.select(board, "position", member)


def top_n(df: DataFrame, n: int, order_by: Sequence[str], descending: bool = False,
          by: Sequence[str] = (), position: str = "position") -> DataFrame:
    """First ``n`` rows under ``order_by``, smallest first (largest when ``descending``).

    ``n = 1`` is a peek; an empty input gives no row.
    """
    order = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last()
             for c in order_by]
    return top_k(df, n, order, by, position)


def first_per_key(df: DataFrame, key: str, ascending: Sequence[Column],
                  columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row whose ``ascending`` sort values are smallest.

    Runs as an aggregate of ``min(struct(...))`` (sort-based, as struct buffers are), with partial
    minima taken before the shuffle, so a key with many rows costs one partial row per task.
    Sort descending on a number by passing its negation.
    """
    best = F.min(F.struct(*[c.alias(f"_s{i}") for i, c in enumerate(ascending)],
                          *[F.col(c) for c in columns])).alias("_best")
    picked = df.groupBy(key).agg(best)
    return picked.select(key, *[F.col("_best")[c].alias(c) for c in columns])


def leaderboard_lists(boards: DataFrame, k: int = 3, board: str = "board_key",
                      member: str = "video_id", score: str = "score") -> DataFrame:
    """Each board's ``k`` best member ids as one ordered array: board_key, video_ids.

    The array holds at most ``k`` ids, so collecting it per board is bounded.
    """
    best = leaderboard_top_k(boards, k, board, member, score)
    ordered = F.sort_array(F.collect_list(F.struct("position", member)))
    return best.groupBy(board).agg(F.transform(ordered, lambda x: x[member]).alias(f"{member}s"))
