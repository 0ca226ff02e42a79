"""Federation: merge publication records and citation edges of several sources.

Sources are ranked; a lower rank takes precedence for scalar attributes,
lists are united. Rankings over federated sources count each citing work
once per cited work, however many sources report the edge.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.catalog import Catalog
from biblioflow.functions.text import empty_if_null
from biblioflow.operators.queries import top_with_ties
from biblioflow.sources.tables import UploadTables

# Scalar columns of a federated publication record.
FEDERATED_SCALARS = ("title", "type", "publication_year", "issue", "volume", "chapter",
                     "publication_venue")


# A federated batch number holds the source's rank above these bits.
BATCH_BITS = 32


class FederatedCatalog(Catalog):
    """One catalog over the uploads of several sources; see :func:`federate`."""

    sources: tuple[Catalog, ...] = ()

    @cached_property
    def authors(self) -> DataFrame:
        """Authorships; those that only a later source has follow the earlier sources'."""
        rank = F.shiftright("batch", BATCH_BITS)
        return super().authors.withColumn("pos", F.col("pos") + rank * F.lit(1 << BATCH_BITS))


def federate(*catalogs: Catalog) -> FederatedCatalog:
    """One catalog over any number of sources, for every query that a catalog answers.

    Where sources disagree, the earlier source wins, and within a source the
    lowest batch. Lists are united.
    """
    sources = tuple(s for c in catalogs for s in (c.sources if isinstance(c, FederatedCatalog) else (c,)))
    ranked = [[df.withColumn("batch", F.col("batch") + F.lit(rank << BATCH_BITS).cast("long"))
               for df in s.uploads.frames()] for rank, s in enumerate(sources)]
    out = FederatedCatalog(UploadTables(*(reduce(DataFrame.unionByName, same) for same in zip(*ranked))))
    out.sources = sources
    return out


def federate_publications(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """One record per DOI of either source; ``primary`` (rank 0) wins scalar conflicts.

    ``authors``: the primary list in its order, then ORCIDs only the
    secondary has, sorted. ``cites``: the sorted union. A full outer join on
    the DOI aligns the two sources in one shuffle.
    """
    a = primary.select("id", *[F.col(c).alias(f"{c}_0") for c in FEDERATED_SCALARS],
                       F.col("authors").alias("authors_0"), F.col("cites").alias("cites_0"))
    b = secondary.select("id", *[F.col(c).alias(f"{c}_1") for c in FEDERATED_SCALARS],
                         F.col("authors").alias("authors_1"), F.col("cites").alias("cites_1"))
    a0, a1 = empty_if_null("authors_0"), empty_if_null("authors_1")
    c0, c1 = empty_if_null("cites_0"), empty_if_null("cites_1")
    return a.join(b, "id", "full").select(
        "id",
        *[F.coalesce(f"{c}_0", f"{c}_1").alias(c) for c in FEDERATED_SCALARS],
        F.concat(a0, F.array_sort(F.array_except(a1, a0))).alias("authors"),
        F.array_sort(F.array_union(c0, c1)).alias("cites"),
    )


def edges_of(records: DataFrame) -> DataFrame:
    """Citation edges ``(citing_doi, cited_doi)`` of publication records."""
    return records.select(F.col("id").alias("citing_doi"),
                          F.explode("cites").alias("cited_doi"))


def counts_of(edges: DataFrame) -> DataFrame:
    """Distinct citing works per cited DOI ``(id, citation_count)``."""
    return (edges.distinct().groupBy(F.col("cited_doi").alias("id"))
            .agg(F.count(F.lit(1)).alias("citation_count")))


def federated_most_cited_publications(edge_sets: list[DataFrame],
                                      scope: str = "global") -> DataFrame:
    """Most cited DOIs over several sources' edges, all ties included.

    ``global`` counts distinct citing works over the union of all edges.
    ``per_source`` takes each source's own winners with that source's count
    and keeps the best of those.
    """
    if scope == "global":
        union = edge_sets[0]
        for e in edge_sets[1:]:
            union = union.unionByName(e)
        return top_with_ties(counts_of(union), "citation_count").select("id", "citation_count")
    if scope == "per_source":
        winners = top_with_ties(counts_of(edge_sets[0]), "citation_count")
        for e in edge_sets[1:]:
            winners = winners.unionByName(top_with_ties(counts_of(e), "citation_count"))
        return (top_with_ties(winners.distinct(), "citation_count")
                .select("id", "citation_count"))
    raise ValueError(f"scope must be 'global' or 'per_source', not {scope!r}")


def federated_most_cited_venues(edge_sets: list[DataFrame], venue_of: DataFrame,
                                 scope: str = "global") -> DataFrame:
    """Most cited venues over several sources, all ties included.

    ``venue_of`` maps each DOI to one venue key ``(doi, venue_key)``.
    Citations are counted per cited DOI first (distinct citing works), then
    summed per venue, so the join moves one row per cited work.
    """
    def venue_counts(edges: DataFrame) -> DataFrame:
        return (counts_of(edges).withColumnRenamed("id", "doi").join(venue_of, "doi")
                .groupBy("venue_key").agg(F.sum("citation_count").alias("citation_count")))

    if scope == "global":
        union = edge_sets[0]
        for e in edge_sets[1:]:
            union = union.unionByName(e)
        return (top_with_ties(venue_counts(union), "citation_count")
                .select("venue_key", "citation_count"))
    if scope == "per_source":
        winners = top_with_ties(venue_counts(edge_sets[0]), "citation_count")
        for e in edge_sets[1:]:
            winners = winners.unionByName(top_with_ties(venue_counts(e), "citation_count"))
        return (top_with_ties(winners.distinct(), "citation_count")
                .select("venue_key", "citation_count"))
    raise ValueError(f"scope must be 'global' or 'per_source', not {scope!r}")


def federated_venue_keys(primary_venues: DataFrame, secondary: DataFrame) -> DataFrame:
    """Venue key per DOI: the primary source's key, else the secondary's venue title."""
    titled = (secondary.where(F.col("publication_venue").isNotNull())
              .select(F.col("id").alias("doi"),
                      F.concat(F.lit("title:"), "publication_venue").alias("venue_key_1")))
    return (primary_venues.withColumnRenamed("venue_key", "venue_key_0")
            .join(titled, "doi", "full")
            .select("doi", F.coalesce("venue_key_0", "venue_key_1").alias("venue_key")))
