"""Connected components of a graph given as links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.session import saved_copy


def _saved(table: DataFrame) -> DataFrame:
    return saved_copy(table, "components", "round")


def _ranked(node: str, order: int) -> Column:
    """A node behind its rank: none in the first round, so nodes go by value, else a random one."""
    rank = F.xxhash64(node, F.lit(order)) if order else F.lit(0).cast("bigint")
    return F.struct(rank.alias("rank"), F.col(node).alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the ``(a, b)`` links; the root is the component's smallest node.

    Nodes may be of any type that can be ordered and hashed.  Each round maps every node to the first
    of itself and its neighbours, and redraws the links between the images until none is left.  The
    first round goes by value: a star whose centre is its smallest node is settled at once, so callers
    do well to give well-linked nodes small values.  Later rounds each draw a new random order, which
    halves a chain of any length about once a round.  Every round works on what the last one left,
    and so does putting their maps together, from the last round back to the first.
    """
    steps = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = len(steps)
        first = both.groupBy("a").agg(F.min(_ranked("b", order)).alias("first"))
        step = _saved(first.select(F.col("a").alias("node"), F.least("first", _ranked("a", order))["node"].alias("root")))
        for end in ("a", "b"):
            links = links.join(step.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        links = _saved(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        steps.append(step)
    if not steps:
        return links.toDF("node", "root")
    roots = steps.pop()
    while steps:
        moved = steps.pop().join(roots.toDF("root", "next"), "root", "left")
        roots = _saved(moved.select("node", F.coalesce("next", "root").alias("root")))
    least = roots.groupBy("root").agg(F.min("node").alias("least"))
    return _saved(roots.join(least, "root").select("node", F.col("least").alias("root")))
