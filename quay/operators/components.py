"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quay.session import shared_root


def components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``root`` (the least node it reaches) for every node of the links.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, on the least node around it. The number
    of rounds grows with the logarithm of the longest path. A node with very
    many links is split over tasks, as only minima are taken per node.
    """
    shared_root(links.sparkSession)
    edges = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).filter("a != b").distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        after = (small.select("b", "m").union(least.select("a", "m")).toDF("a", "b").filter("a != b").distinct()).checkpoint()
        # done once every node hangs on one root that hangs on nothing
        parents = after.groupBy("a").agg(F.count("*").alias("n"))
        if after.join(parents.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and parents.filter("n > 1").isEmpty():
            break
        edges = after
    return after.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
