"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tables import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Connect every node's larger (or smaller-or-equal) neighbours to its least neighbour; edges may repeat."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = both.join(least, "a")
    moved = joined.where("b > a") if large else joined.select("b", "least").unionByName(least.select(F.col("a").alias("b"), "least"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")


def _finished(edges: DataFrame) -> bool:
    """Whether every node points to one root and no root points anywhere."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("out")), F.struct(F.col("b").alias("node"), F.lit(0).alias("out")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.out").alias("out"), F.min("end.out").alias("least"))
    return nodes.where("out > 1 or (out = 1 and least = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for edges with long columns a and b.

    Alternates large-star and small-star steps, which need a number of passes that grows with the
    logarithm of the node count; every pass is written, and only the answer whether it was the last reaches the driver.
    Nodes whose only edge is a loop are left out.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct(), "edges")
    while not _finished(edges):
        edges = stored(_star(_star(edges, large=True), large=False).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
