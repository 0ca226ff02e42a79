"""Breadth-first traversal of the citation graph.

Each hop is a join of the frontier with the edge table on the citing DOI,
minus the DOIs already reached. Out-degrees are bounded by reference lists,
so the join is not skewed even though in-degrees are. The edge table is
persisted once; the reached set is checkpointed every hop to the shared
folder, which cuts the lineage and lets a lost executor recompute only the
current hop.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.session import shared_folder


def _bfs(edges: DataFrame, seeds: DataFrame, max_hops: int | None) -> DataFrame:
    """``(doi, hops)`` for DOIs reachable from ``seeds`` (column ``doi``), seeds excluded."""
    shared_folder(edges.sparkSession)
    links = (edges.where(F.col("cited_doi").isNotNull())
             .select(F.col("citing_doi").alias("doi"), F.col("cited_doi").alias("next"))
             .distinct()
             .persist(StorageLevel.MEMORY_AND_DISK))
    seeds = seeds.select("doi").distinct()
    reached = seeds.withColumn("hops", F.lit(0)).checkpoint(eager=True)
    frontier = seeds
    hop = 0
    try:
        while max_hops is None or hop < max_hops:
            hop += 1
            step = (frontier.join(links, "doi").select(F.col("next").alias("doi")).distinct()
                    .join(reached.select("doi"), "doi", "left_anti"))
            new = step.withColumn("hops", F.lit(hop)).checkpoint(eager=True)
            if new.isEmpty():
                break
            reached = reached.unionByName(new).checkpoint(eager=True)
            frontier = new.select("doi")
    finally:
        links.unpersist()
    return reached.where(F.col("hops") > 0).select("doi", F.col("hops").cast("int"))


def citation_hops(edges: DataFrame, seed: str, k: int) -> DataFrame:
    """DOIs reachable from ``seed`` by 1 to ``k`` citations, with the shortest distance."""
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = edges.sparkSession
    return _bfs(edges, spark.createDataFrame([(seed,)], "doi string"), k)


def citation_closure(edges: DataFrame, seeds: Iterable[str] | DataFrame) -> DataFrame:
    """All DOIs the seeds cite directly or indirectly, with the shortest distance."""
    if not isinstance(seeds, DataFrame):
        seeds = edges.sparkSession.createDataFrame([(s,) for s in seeds], "doi string")
    return _bfs(edges, seeds, None)
