"""Connected components of a graph given as a table of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.storage import saved


def _settled(edges: DataFrame) -> bool:
    """Does every node either have one smaller neighbour, or only larger ones?"""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or (up = 1 and down = 1)").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (a, b).

    Alternates two rewrites until every node points at the smallest one: link every
    larger neighbour, then every smaller neighbour, to a node's smallest one. Each is
    an aggregation and a join, so a node with many links spreads over tasks, and the
    number of passes grows with the logarithm of the longest path.
    """
    edges = saved(edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = saved(larger.distinct(), "edges")
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        smaller = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(smaller.unionByName(smallest.select("a", F.col("m").alias("b"))).where(F.col("a") != F.col("b")).distinct(), "edges")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
