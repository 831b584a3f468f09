"""Connected components of a graph that is too large for one machine.

Edges are rewired in turns, neighbours above a node to its smallest neighbour
and then neighbours below it, until every edge leads straight to the smallest
node of its component. Every turn is a grouped minimum, combined before the
shuffle, and a join that Spark may split, so a node with very many edges is no
obstacle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.session import checkpointed


def downward(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """The edges as ``u`` and a smaller ``v``, without self-loops and nulls."""
    return edges.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("u"), F.least(left, right).alias("v")
    )


def rewired(edges: DataFrame) -> DataFrame:
    """Downward ``edges`` after one turn; they connect the same nodes in fewer steps."""
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    above = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    least = above.groupBy("u").agg(F.min("v").alias("m"))
    below = above.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return checkpointed(below.unionAll(least.select("u", F.col("m").alias("v"))).distinct(), "edges")


def _ends(edges: DataFrame) -> DataFrame:
    """Per node, the edges that lead down from it, the smallest node they lead to, and whether one leads to it."""
    ends = edges.select(F.col("u").alias("node"), "v").unionAll(edges.select(F.col("v").alias("node"), F.lit(None).alias("v")))
    return ends.groupBy("node").agg(
        F.count("v").alias("down"), F.min("v").alias("least"), F.max(F.col("v").isNull()).alias("reached")
    )


def labels(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node one edge away.

    Nodes with one label are connected. Once all edges are straight, the
    nodes of one component also have one label.
    """
    return _ends(edges).select("node", F.coalesce("least", "node").alias("component"))


def straightened(edges: DataFrame) -> DataFrame:
    """Distinct downward ``edges`` rewired until each leads straight to the smallest node of its component."""
    while not _ends(edges).where("down > 1 or (down > 0 and reached)").isEmpty():
        edges = rewired(edges)
    return edges


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node on an edge.

    Self-loops and nulls are ignored.
    """
    return labels(straightened(checkpointed(downward(edges, left, right).distinct(), "edges")))
