"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from txnrisk.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for all ends of ``edges`` (a, b): the smallest node reachable.

    Alternates two contractions until every component is one star. The first ties every larger neighbour of
    a node to the node's smallest neighbour, the second does so for smaller ones. Both keep the components,
    and the number of passes grows with the logarithm of the longest chain. Smallest neighbours are found
    map-side and written before they are joined, so Spark knows their size: it broadcasts a small table of them
    and splits the edges of a hub between tasks beside a large one.
    """
    both = lambda e: e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = lambda e: stored(e.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "least-neighbours")
    ends = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(ends.distinct(), "edges")
    while not _are_stars(edges):
        around = both(edges)
        up = around.join(least(around), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        up = stored(up.distinct(), "edges")
        roots = least(up)
        down = up.join(roots, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(down.union(roots.select("a", F.col("m").alias("b"))).distinct(), "edges")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has either one edge to a smaller node or only edges from larger ones."""
    uses = edges.select("a", F.lit(1).alias("below"), F.lit(0).alias("above")).union(edges.select("b", F.lit(0), F.lit(1)))
    nodes = uses.groupBy("a").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return nodes.where("below > 1 or below = 1 and above = 1").isEmpty()
