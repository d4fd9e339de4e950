"""Connected components, within one array and over a whole DataFrame of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_reached(n: int, links: np.ndarray) -> np.ndarray:
    """The least point that each of ``n`` points reaches over the links (two rows of points)."""
    root = np.arange(n)
    while True:
        a, b = root[links[0]], root[links[1]]
        apart = a != b
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (jumped := root[root] != root).any():
            root[jumped] = root[root[jumped]]


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the least node that each linked node reaches.

    Links are columns ``a`` and ``b`` of any type with an order; nodes that are their own
    component's least are left out.  Alternates large-star and small-star steps
    until every node hangs from the least one of its component.  A step groups by node with
    partial minima and joins these back, so a node with very many links needs
    no task of its own; every step is checkpointed.
    """
    def star(edges: DataFrame, large: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if large else edges
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        beyond = F.col("b") > F.col("a") if large else F.lit(True)
        moved = both.join(least, "a").where(beyond).select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not large:
            moved = moved.union(least.select("a", F.col("least").alias("b")))
        return moved.where("a <> b").distinct()

    def ordered(edges: DataFrame) -> DataFrame:
        return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = ordered(links).checkpoint()
    before, now = None, state(edges)
    while now != before:
        edges = ordered(star(ordered(star(edges, large=True)), large=False)).checkpoint()
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
