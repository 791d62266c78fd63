"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enerflow.llm.frames import saved


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Links every node's neighbours to the least among them and itself: the larger
    neighbours of each node, or the node itself with its smaller ones."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        pairs = edges.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        pairs = edges.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.withColumnRenamed("root", "b"))
    return pairs.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, for every node that is not a root.

    ``edges`` has ``a`` and ``b`` of one sortable type, in either order. Each pass moves edges
    towards the least node of their component; passes end when one changes nothing, after a
    number that grows with the logarithm of the longest path. Every pass is saved, so that a lost
    executor does not bring back earlier ones.
    """
    state = (F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "edges")
    before, now = None, edges.agg(*state).first()
    while before != now:
        edges = saved(_stars(_stars(edges, larger=True), larger=False), "edges")
        before, now = now, edges.agg(*state).first()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
