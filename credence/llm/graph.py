"""Connected components of an edge table, by alternating star contractions.

Each round hangs every node's larger neighbours, then its smaller ones, on the smallest node it
knows of. Long chains shrink by half a round, no node's edges are gathered in one task, and the
edges of a round are at most those of the round before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.steps import written


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Replace the edges between a node u and its larger (or smaller) neighbours by edges
    from those neighbours, and from u itself in the second case, to u's smallest neighbour."""
    if larger:
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = sides.join(least, "a")
    if larger:
        hung = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return hung.where("a <> b").distinct()


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (node, component): the smallest node that each node of an edge can reach.

    Edges with a NULL end are ignored; a node whose only edge is to itself has no row.
    """
    edges = written(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
                    .distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        edges = written(_hang(_hang(edges, larger=True), larger=False), "edges")
