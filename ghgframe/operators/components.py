"""Connected components of an undirected graph given as an edge table.

Alternating star contraction: a *large star* step links the larger neighbours of every
node to the smallest node it can see, a *small star* step does so for its smaller
neighbours.  Both keep the components as they are and flatten them towards one star
around each component's smallest node, in a number of rounds that grows with the
logarithm of the longest path.  A node with very many neighbours costs one partial
minimum per map task, and its links are never brought together in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghgframe.operators.heavy import with_lowest
from ghgframe.session import saved


def _hooked(pairs: DataFrame) -> DataFrame:
    """Each (node, near) row with the smallest ``near`` of its node, or the node itself."""
    return with_lowest(pairs, "node", "near").select(
        "node", "near", F.least("node", "lowest").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("near", "node"))
    return (_hooked(both).where(F.col("near") > F.col("node"))
            .select(F.col("near").alias("node"), F.col("lowest").alias("near")))


def _small_star(edges: DataFrame) -> DataFrame:
    hooked = _hooked(edges)
    near = hooked.where(F.col("near") != F.col("lowest")).select(
        F.col("near").alias("node"), F.col("lowest").alias("near"))
    return near.union(hooked.select("node", F.col("lowest").alias("near"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near")),
                           F.sum(F.col("near").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, whose two columns are node ids.

    The component is its smallest node.  Edges with a null end and self loops link
    nothing; a node that has no other edge is not returned.  Every round is written to the
    shared checkpoint folder, so a lost executor never repeats earlier rounds.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = saved(edges.where(a != b).select(F.greatest(a, b).alias("node"),
                                             F.least(a, b).alias("near")).distinct(), "edges")
    before = _fingerprint(edges)
    while before[0]:
        edges = saved(_small_star(saved(_large_star(edges), "edges")), "edges")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    centres = edges.select(F.col("near").alias("node")).distinct()
    return (edges.select("node", F.col("near").alias("component"))
            .union(centres.select("node", F.col("node").alias("component"))))
