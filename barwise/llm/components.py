"""Connected components of a graph given as links between integer nodes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    """Each edge (u, v), and (v, u); ``up`` tells the first from the second."""
    ways = [F.struct(F.col(a).alias("u"), F.col(b).alias("v"), F.lit(a == "u").alias("up")) for a, b in ("uv", "vu")]
    return edges.select(F.inline(F.array(*ways)))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every larger end ``u`` has this one edge alone."""
    ends = _both_ways(edges).groupBy("u").agg(F.max("up").alias("up"), F.count("*").alias("n"))
    return ends.where("up and n > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); ``component`` is the smallest node reachable.

    Alternating star contraction: each node's larger neighbours are tied to the smallest one around it, then each
    node's smaller neighbours. Links only become fewer or shorter, so a few rounds end in stars around the smallest
    nodes. Minima are pre-aggregated and joined back, so a node with very many links needs no task of its own.
    """
    edge = [F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")]
    given = links.select(*edge).distinct().checkpoint()  # links may be costly to find
    edges = given.where("u != v")
    while not _are_stars(edges):
        both = _both_ways(edges).select("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        # The smallest neighbour's own row ties the node itself.
        wide = both.join(least, "u").where("v > u or v = m").select(F.greatest("u", "v").alias("u"), F.col("m").alias("v"))
        least = wide.groupBy("u").agg(F.min("v").alias("m"))
        tied = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
        edges = wide.join(least, "u").select(tied.alias("u"), F.col("m").alias("v")).distinct().checkpoint()
    nodes = _both_ways(given).select(F.col("u").alias("node")).distinct()
    found = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """As few of the links (a, b) as connect the same nodes."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    while len(a):
        _, first = np.unique(a, return_index=True)
        for x, y in zip(a[first].tolist(), b[first].tolist(), strict=True):
            if root(x) != root(y):
                parent[root(x)] = root(y)
                kept.append((x, y))
        label = {x: root(x) for x in np.unique(np.concatenate((a, b))).tolist()}
        apart = np.fromiter(map(label.get, a.tolist()), np.int64) != np.fromiter(map(label.get, b.tolist()), np.int64)
        a, b = a[apart], b[apart]
    return kept
