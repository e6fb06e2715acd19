"""Connected components of a table of links, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplystar.llm.stored import Stored


def components(links: DataFrame, store: Stored) -> DataFrame:
    """Links (a, b) in; (node, component) out for every linked node, named by its least node.

    Every round, each node points to its neighbour (or itself) of the lowest rank, and each link is
    carried over to the nodes that its ends point to. Ranks are hashes that change with the round,
    so a long chain shrinks as quickly as a star: the links left fall by a constant factor. Sums and
    minima are taken before rows move, so a node with millions of links is no heavier than others.
    Repeated links and links of a node to itself are allowed. No links give an empty table.
    """
    links = store.keep(links.select("a", "b").where("a != b").distinct())
    steps = []
    left = links
    while not left.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(steps)), F.col(c)).alias("rank"), F.col(c).alias("to"))
        both = left.select("a", "b").union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("near"))
        step = store.keep(least.select("node", F.least("near", rank("node"))["to"].alias("to")))
        steps.append(step)
        left = store.keep(
            left.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        )
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    reached = steps[0]
    for step in steps[1:]:
        onward = step.select(F.col("node").alias("to"), F.col("to").alias("next"))
        reached = reached.join(onward, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    reached = store.keep(reached)
    names = reached.groupBy("to").agg(F.min("node").alias("component"))
    return store.keep(reached.join(names, "to").select("node", "component"))
