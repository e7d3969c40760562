"""Connected components: of a distributed edge table, and inside one group by few comparisons."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the long columns ``a``, ``b``; component is its smallest node.

    Each pass links the larger neighbours of every node to its smallest one, then the smaller
    neighbours, until nothing changes: the logarithm of the longest chain, in passes. A node with very
    many neighbours is reduced by partial minima and joined, never gathered. Loops, repeated edges
    and nulls add nothing; an empty table gives none.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = staged(edges, "edges"), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = now
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = staged(small.union(low).distinct(), "edges")


def group_components(n: int, first: int, linked: Callable[[int], np.ndarray]) -> np.ndarray:
    """The lowest member of each node's component in a graph of ``n`` nodes.

    ``linked(i)`` tells which nodes node i is linked with. It is asked for nodes outside the largest
    component only, ``first`` to begin with: of two nodes that stay apart, at least one was compared
    with all others, so no link is missed, and a group around one text takes a few comparisons.
    """
    root, asked, i = np.arange(n), np.zeros(n, bool), first
    while True:
        asked[i] = True
        hit = linked(i)
        hit[i] = True
        roots = np.unique(root[hit])
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]
        waiting = np.flatnonzero(~asked & (root != np.bincount(root).argmax()))
        if not len(waiting):
            return root
        i = waiting[0]
