"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.support import saved


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Replace each edge (a, b) by edges from b to the least node next to a, a included."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return edges.join(least.withColumnRenamed("a", "_a"), F.col("a") == F.col("_a"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``), named by its least node.

    Edges are moved towards the least node nearby, first from larger neighbours and then
    from smaller ones, until every component is a star; this takes a number of rounds that
    grows with the logarithm of the longest path. Each round is written to the shared
    work folder. Hot nodes are only ever aggregated or joined, never gathered.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a != b").distinct(), "components")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_least_neighbour(both).where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b"))
        down = large.distinct()
        moved = _least_neighbour(down)
        small = (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(moved.select("a", F.col("least").alias("b"))).where("a != b"))
        edges = saved(small.distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
