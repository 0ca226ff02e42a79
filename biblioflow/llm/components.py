"""Connected components of large graphs with DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.session import shared_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (a, b); component is its smallest node.

    In each round every node joins the neighbour, or itself, that comes first
    in a fresh random order; then the edges between joined nodes go. Long
    chains shrink as fast as stars, so the rounds grow with the logarithm of
    the graph's size. Nodes with many edges are summed up before a shuffle.
    """
    shared_folder(edges.sparkSession)
    pair = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    edges = edges.where("a is not null and b is not null").select(*pair).distinct().checkpoint()
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    edges, turn = edges.where("a != b"), 0
    while not edges.isEmpty():
        turn += 1
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("h"), F.col(c).alias("id"))
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        joined = both.select("e.*").groupBy("a").agg(F.min(order("b")).alias("first"))
        joined = joined.select(F.col("a").alias("from"), F.least("first", order("a"))["id"].alias("to")).checkpoint()
        nodes = (nodes.join(joined, nodes["component"] == joined["from"], "left")
                 .select("node", F.coalesce("to", "component").alias("component")).checkpoint())
        for side in ("a", "b"):
            edges = edges.join(joined, edges[side] == joined["from"]).withColumn(side, F.col("to")).drop("from", "to")
        edges = edges.where("a != b").select(*pair).distinct().checkpoint()
    smallest = nodes.groupBy("component").agg(F.min("node").alias("smallest"))
    return nodes.join(smallest, "component").select("node", F.col("smallest").alias("component"))
