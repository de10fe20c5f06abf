"""Lineage families of landed objects: byte-identical copies and archived originals.

Objects are linked when they share etag and size (copies), or when one is the
archived original of the other (same bucket, archive suffix on the domain).
Families are the connected components of these links.

Copies are not linked pairwise: each (etag, size) group is a star around its
least member, so a group of n copies adds n edges, not n^2. Long chains settle
in a number of rounds that grows with the logarithm of their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quay.functions import keys as K
from quay.operators.components import components

def lineage_edges(nodes: DataFrame) -> DataFrame:
    """Undirected links (a, b) between node ids, as both directions."""
    hubs = nodes.groupBy("etag", "size").agg(F.min("node").alias("hub"))
    copies = nodes.join(hubs, ["etag", "size"]).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    originals = nodes.select("bucket", K.archive_key_of("key").alias("key"), F.col("node").alias("a"))
    archived = originals.join(nodes.select("bucket", "key", F.col("node").alias("b")), ["bucket", "key"]).select("a", "b")
    one_way = copies.unionByName(archived).filter(F.col("a") != F.col("b"))
    return one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) where label is the least node id of the node's component."""
    return nodes.join(components(edges), "node", "left").select("node", F.coalesce("root", "node").alias("label"))


def lineage_groups(objects: DataFrame) -> DataFrame:
    """Objects in families of two or more, with the family id and size."""
    nodes = (objects.filter(~F.col("key").endswith("/"))
             .select("bucket", "key", "etag", "size", F.concat_ws("/", "bucket", "key").alias("node")))
    labels = connected_labels(nodes.select("node"), lineage_edges(nodes))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (nodes.join(labels, "node").join(sizes.filter(F.col("group_size") >= 2), "label")
            .select("bucket", "key", F.col("label").alias("group_id"), "group_size"))
