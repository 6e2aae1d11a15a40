"""Connected components of a graph given by its links, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, component).

    ``links`` has columns a and b of one orderable type. Every round hooks each component to its
    smallest neighbour and follows these hooks to their end, so long chains shrink quickly. Links
    inside a component drop out; only their number comes to the driver. No links give no rows.
    """
    links = staged(links.where("a <> b").distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    labels = staged(nodes.select("node", F.col("node").alias("component")), "labels")
    while not links.isEmpty():
        both = links.union(links.select(F.col("b"), F.col("a")))
        hooks = staged(both.groupBy("a").agg(F.min("b").alias("b")).where("b < a"), "hooks")
        hooks = _follow(hooks)
        labels = staged(_relabel(labels, "component", hooks), "labels")
        links = staged(_relabel(_relabel(links, "a", hooks), "b", hooks).where("a <> b").distinct(), "links")
    return labels


def _relabel(df: DataFrame, column: str, hooks: DataFrame) -> DataFrame:
    """Replace ``column`` by the end of its hook, if it has one."""
    moved = df.join(hooks.select(F.col("a").alias("_from"), F.col("b").alias("_to")),
                    F.col(column) == F.col("_from"), "left")
    return moved.select(*(F.coalesce("_to", c).alias(c) if c == column else c for c in df.columns))


def _follow(hooks: DataFrame) -> DataFrame:
    """Point every hook (a to the smaller b) at the end of its path, doubling the reach each time."""
    while True:
        further = hooks.select(F.col("a").alias("_a"), F.col("b").alias("_b"))
        if hooks.join(further, F.col("b") == F.col("_a"), "left_semi").isEmpty():
            return hooks
        hooks = staged(hooks.join(further, F.col("b") == F.col("_a"), "left")
                       .select("a", F.coalesce("_b", "b").alias("b")), "hooks")
