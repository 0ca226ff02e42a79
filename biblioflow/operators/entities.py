"""Entity records built from a catalog: publications, people, organizations.

Every per-DOI aggregate is keyed and partitioned by the DOI, so the joins
that assemble a publication record are co-partitioned sort-merge joins (or
broadcasts, where adaptive execution finds a side small enough).
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.functions.text import empty_if_null
from biblioflow.operators.venues import resolve_venues, title_of_key

if TYPE_CHECKING:
    from biblioflow.catalog import Catalog

# Columns of a publication entity, in output order.
ENTITY_COLUMNS = (
    "id", "title", "type", "publication_year", "issue", "volume", "chapter",
    "venue_key", "publication_venue", "authors", "cites",
)


def author_lists(cat: "Catalog") -> DataFrame:
    """Per DOI with authorships: its ORCIDs ordered by (pos, orcid) and their number."""
    return (cat.authors.groupBy("doi")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "orcid"))).alias("a"))
            .select("doi", F.transform("a", lambda x: x["orcid"]).alias("authors"))
            .withColumn("n_authors", F.size("authors")))


def reference_lists(cat: "Catalog") -> DataFrame:
    """Per citing DOI, its sorted distinct cited DOIs; empty when it cites nothing."""
    return cat.reference_lists


def doi_universe(cat: "Catalog") -> DataFrame:
    """Every known DOI: CSV records, metadata block entries and cited works."""
    parts = [
        cat.publications.select(F.col("id").alias("doi")),
        cat.author_dois,
        cat.venue_id_dois,
        cat.reference_lists.select("doi"),
        cat.cited_dois,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def publication_entities(cat: "Catalog", venues: DataFrame | None = None) -> DataFrame:
    """One full publication record per known DOI, or per DOI of ``venues`` (doi, venue_key) if given.

    Scalars come from the merged CSV record (null for stubs and
    metadata-only works); ``authors`` and ``cites`` are arrays, never null.
    """
    records = cat.publications.drop("publication_venue", "venue_type", "publisher",
                                    "event", "first_batch")
    authors = author_lists(cat).select(F.col("doi").alias("id"), "authors")
    cites = cat.reference_lists.select(F.col("doi").alias("id"), "cites")
    if venues is None:
        keyed = doi_universe(cat).join(resolve_venues(cat), "doi", "left")
    else:
        keyed = venues
    return (keyed.select(F.col("doi").alias("id"), "venue_key")
            .join(records, "id", "left")
            .join(authors, "id", "left")
            .join(cites, "id", "left")
            .select("id", "title", "type", "publication_year", "issue", "volume", "chapter",
                    "venue_key", title_of_key().alias("publication_venue"),
                    empty_if_null("authors").alias("authors"),
                    empty_if_null("cites").alias("cites")))


def person_entities(cat: "Catalog") -> DataFrame:
    """One person per ORCID with a single chosen spelling of the name."""
    return cat.people


def organization_entities(cat: "Catalog") -> DataFrame:
    """One organization per publisher id named by records or publisher blocks."""
    named_by_records = (cat.publications.where(F.col("publisher").isNotNull())
                        .select(F.col("publisher").alias("id")).distinct())
    blocks = cat.publishers.select(F.col("publisher_id").alias("id"), "name")
    return named_by_records.join(blocks, "id", "full").select("id", "name")


def citation_counts(cat: "Catalog") -> DataFrame:
    """Incoming citations per cited DOI: distinct citing DOIs, self-citations included.

    Edges are already distinct, so a plain count suffices; the count is
    combined map-side, so heavily cited works do not skew the shuffle.
    """
    return (cat.citations.groupBy(F.col("cited_doi").alias("doi"))
            .agg(F.count(F.lit(1)).alias("citation_count")))


def venue_citation_counts(cat: "Catalog") -> DataFrame:
    """Incoming citations per venue of the cited works.

    Citations are counted per cited DOI first, so the join to venues moves
    one row per cited work rather than one per edge.
    """
    return (citation_counts(cat).join(resolve_venues(cat), "doi")
            .groupBy("venue_key").agg(F.sum("citation_count").alias("citation_count")))


def citation_stubs(cat: "Catalog") -> DataFrame:
    """Cited DOIs that no record or metadata block describes, with their citing works."""
    known = (cat.publications.select(F.col("id").alias("doi"))
             .unionByName(cat.author_dois)
             .unionByName(cat.venue_id_dois)
             .unionByName(cat.reference_lists.select("doi")))
    return (citation_counts(cat).join(known, "doi", "left_anti")
            .select("doi", F.col("citation_count").alias("citing_works")))


def with_stubs(publications: DataFrame, stubs: DataFrame) -> DataFrame:
    """Publication records with one more, empty but for its id, for each of the ``stubs``."""
    return publications.unionByName(stubs.select(F.col("doi").alias("id")), allowMissingColumns=True)


def cited_without_record(cat: "Catalog") -> DataFrame:
    """Cited DOIs without a CSV record, metadata-only works included."""
    return (citation_counts(cat)
            .join(cat.publications.select(F.col("id").alias("doi")), "doi", "left_anti")
            .select("doi", F.col("citation_count").alias("citing_works")))


def self_citations(cat: "Catalog") -> DataFrame:
    """Works that cite themselves."""
    return (cat.citations.where(F.col("citing_doi") == F.col("cited_doi"))
            .select(F.col("citing_doi").alias("doi")))


def publications_without_authors(cat: "Catalog") -> DataFrame:
    """Records with a CSV row but no authorship."""
    return (cat.publications
            .join(cat.authors.select(F.col("doi").alias("id")), "id", "left_anti")
            .select("id", "title", "first_batch"))


def distinct_publishers(cat: "Catalog") -> DataFrame:
    """Publisher ids named by merged records, with how many records name each."""
    return (cat.publications.where(F.col("publisher").isNotNull())
            .groupBy(F.col("publisher").alias("publisher_id"))
            .agg(F.count(F.lit(1)).alias("publications")))


def publication_venue_links(cat: "Catalog") -> DataFrame:
    """Each record's venue title, venue type and publisher as its CSV rows state them."""
    return (cat.publications.where(F.col("publication_venue").isNotNull())
            .select(F.col("id").alias("doi"), F.col("publication_venue").alias("venue_title"),
                    "venue_type", "publisher"))
