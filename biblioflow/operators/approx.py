"""Approximate statistics that stay cheap at any scale."""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.functions.text import clean
from biblioflow.operators.reports import one_row

if TYPE_CHECKING:
    from biblioflow.catalog import Catalog

# log2 of the register count of the HyperLogLog sketches: 2^16 registers give
# a relative standard deviation of about 1.04 / 256 = 0.4%, so a 2% error
# bound lies five standard deviations away. A sketch holds at most 32 KiB,
# whatever the number of keys.
SKETCH_LG_K = 16


def approx_entity_counts(cat: "Catalog", lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct DOIs, ORCIDs, venue identifiers and cited DOIs, in one row.

    Each estimate is a HyperLogLog sketch (Spark's DataSketches aggregate)
    fed straight from the cleaned keys of the upload scans: repeats across
    batches and tables only land in the same register, so no merge,
    ``distinct`` or key shuffle runs. Only the bounded sketches of each
    partition are combined. The sketch is one binary buffer, which keeps the
    generated aggregation code small at high precision.
    """
    u = cat.uploads

    def keys(df: DataFrame, column) -> DataFrame:
        return df.select(clean(column).alias("k"))

    def est(df: DataFrame) -> DataFrame:
        return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg("k", lg_k))
                      .cast("double").alias("n"))

    cited = u.reference_blocks.select(F.explode("cites").alias("c"))
    dois = (keys(u.pub_rows, "id")
            .unionByName(keys(u.author_blocks, "doi"))
            .unionByName(keys(u.venue_id_blocks, "doi"))
            .unionByName(keys(u.reference_blocks, "doi"))
            .unionByName(keys(cited, "c")))
    orcids = keys(u.author_blocks.select(F.explode("authors").alias("a")), "a.orcid")
    venue_ids = keys(u.venue_id_blocks.select(F.explode("venue_ids").alias("v")), "v")
    return one_row({
        "dois": est(dois),
        "orcids": est(orcids),
        "venue_ids": est(venue_ids),
        "cited": est(keys(cited, "c")),
    })


def _local_heavy(share: float):
    """Per partition: DOIs holding at least ``share`` of that partition's edges."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [pdf["cited_doi"].value_counts() for pdf in batches]
        if not parts:
            return
        counts = pd.concat(parts).groupby(level=0).sum()
        total = counts.sum()
        heavy = counts[counts >= share * total].index
        yield pd.DataFrame({"doi": pd.Series(heavy, dtype="object")})
    return run


def approx_top_cited(cat: "Catalog", share: float = 0.001) -> DataFrame:
    """Cited DOIs receiving at least ``share`` of all citation edges.

    A DOI with at least ``share`` of all edges holds at least that share in
    some partition, so each partition nominates only its local heavy hitters
    (at most 1/share of them) without any shuffle. Only the nominated DOIs
    are then counted exactly, so the shuffle carries a bounded candidate set
    instead of every cited DOI. The counts returned are exact.
    """
    if not 0 < share <= 1:
        raise ValueError("share must lie in (0, 1]")
    edges = cat.citations.select("citing_doi", "cited_doi")
    candidates = (edges.select("cited_doi")
                  .mapInPandas(_local_heavy(share), "doi string").distinct())
    total = edges.count()
    return (edges.join(candidates.withColumnRenamed("doi", "cited_doi"), "cited_doi",
                       "left_semi")
            .groupBy(F.col("cited_doi").alias("doi"))
            .agg(F.count(F.lit(1)).cast("double").alias("citation_count"))
            .where(F.col("citation_count") >= F.lit(share * total)))
