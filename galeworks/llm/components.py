"""Distributed union-find over an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeworks.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph ``edges`` (long columns ``a`` and ``b``).

    Returns ``node`` and ``component`` (the component's smallest node) for every node
    that has an edge to another one. Each pass joins every node to the neighbour that
    comes first in a random order, drawn anew each pass, and contracts the graph; the
    number of passes grows with the logarithm of the longest chain. Nodes, edges and
    labels stay in Spark, and each pass is cut off by a checkpoint. Tables are joined by
    sorting, never broadcast, so none of them passes through Spark's driver. An empty edge
    list gives an empty result.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    labels = None
    step = 0
    while labels is None or not links.isEmpty():
        step += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(F.lit(step), F.col(c)).alias("order"), F.col(c).alias("id"))
        parents = (both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("best"))
                   .select("node", F.least("best", rank("node"))["id"].alias("parent")).checkpoint().hint("merge"))
        if labels is None:
            labels = parents.select("node", F.col("parent").alias("label"))
        else:
            labels = (labels.join(parents.withColumnRenamed("node", "label"), "label", "left")
                      .select("node", F.coalesce("parent", "label").alias("label")).checkpoint())
        links = (links.join(parents.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
                 .join(parents.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
                 .where("pa <> pb")
                 .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
                 .distinct().checkpoint())
    smallest = labels.groupBy("label").agg(F.min("node").alias("component")).hint("merge")
    return labels.join(smallest, "label").select("node", "component")
