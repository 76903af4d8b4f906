"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node it can reach.

    ``edges`` has the long columns ``a`` and ``b``.  Returns (node, component)
    for each node that has an edge to another one.

    Alternates two star operations until nothing changes: each node hands its
    larger neighbours, then its smaller ones, to the smallest of them.  Every
    step is a grouped minimum and a join, so no task holds a node's neighbours
    together, and the number of steps grows with the logarithm of the longest
    path.
    """
    edges = cut_lineage(_ordered(edges))
    before = None
    while True:
        large = _star(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), larger_only=True)
        small = cut_lineage(_star(large, larger_only=False))
        edges, after = small, _fingerprint(small)
        if before == after:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _ordered(pairs: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node; no loops."""
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect neighbours of a node to the smallest node among them and itself."""
    lowest = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    joined = edges.join(lowest, "a")
    if larger_only:
        return _ordered(joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b"))))
    return _ordered(joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b"))))


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and an order-free hash of them, to see a fixed point."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % (1 << 40))).first())
