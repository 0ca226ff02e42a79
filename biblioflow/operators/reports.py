"""Summaries over the catalog: per person, per venue, per journal issue, overall."""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biblioflow.functions.text import empty_if_null
from biblioflow.operators.entities import (
    author_lists,
    citation_counts,
    citation_stubs,
    organization_entities,
    person_entities,
    publication_entities,
    venue_citation_counts,
)
from biblioflow.operators.venues import (
    resolve_venues,
    venue_assignment,
    venue_entities,
    venue_id_sets,
)

if TYPE_CHECKING:
    from biblioflow.catalog import Catalog


def one_row(counts: dict[str, DataFrame]) -> DataFrame:
    """Combine one-row counts into a single row, one column per name.

    The counts are unioned as ``(name, value)`` rows and pivoted by a global
    aggregate, so no join (and no cross product) is needed.
    """
    parts = [df.select(F.lit(name).alias("name"), F.col(df.columns[0]).alias("value"))
             for name, df in counts.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n)
                       for n in counts])


def entity_counts(cat: "Catalog") -> DataFrame:
    """Counts of the catalog's entities and links in one row."""
    def n(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n"))

    return one_row({
        "publications": n(publication_entities(cat)),
        "stubs": n(citation_stubs(cat)),
        "venues": n(venue_entities(cat)),
        "persons": n(person_entities(cat)),
        "organizations": n(organization_entities(cat)),
        "authorships": n(cat.authors),
        "citations": n(cat.citations),
    })


def author_bibliography(cat: "Catalog") -> DataFrame:
    """Per person with authorships: sorted DOIs, their number, first and last year."""
    years = cat.publications.select(F.col("id").alias("doi"), "publication_year")
    works = (cat.authors.select("doi", "orcid").join(years, "doi", "left")
             .groupBy(F.col("orcid").alias("id"))
             .agg(F.array_sort(F.collect_list("doi")).alias("dois"),
                  F.count(F.lit(1)).alias("publications"),
                  F.min("publication_year").alias("first_year"),
                  F.max("publication_year").alias("last_year")))
    return (person_entities(cat).join(works, "id")
            .select("id", "given_name", "family_name", "dois", "publications",
                    "first_year", "last_year"))


def venue_report(cat: "Catalog") -> DataFrame:
    """Per venue: works, journal articles, distinct authors, citations received, years.

    Distinct authors are counted after a ``(venue_key, orcid)`` distinct,
    which aggregates partially, so the largest venue does not collect its
    authors in one task.
    """
    assigned = venue_assignment(cat).select("doi", "venue_key")
    records = cat.publications.select(F.col("id").alias("doi"), "type", "publication_year")
    works = (assigned.join(records, "doi", "left")
             .groupBy("venue_key")
             .agg(F.count(F.lit(1)).alias("publications"),
                  F.count(F.when(F.col("type") == "journal-article", 1)).alias("journal_articles"),
                  F.min("publication_year").alias("first_year"),
                  F.max("publication_year").alias("last_year")))
    authors = (assigned.join(cat.authors.select("doi", "orcid"), "doi")
               .select("venue_key", "orcid").distinct()
               .groupBy("venue_key").agg(F.count(F.lit(1)).alias("authors")))
    citations = venue_citation_counts(cat).withColumnRenamed("citation_count", "citations")
    return (works.join(authors, "venue_key", "left").join(citations, "venue_key", "left")
            .select("venue_key", "publications", "journal_articles",
                    F.coalesce("authors", F.lit(0)).cast("bigint").alias("authors"),
                    F.coalesce("citations", F.lit(0)).cast("bigint").alias("citations"),
                    "first_year", "last_year"))


def journal_articles_by_venue(cat: "Catalog") -> DataFrame:
    """Per (venue, volume, issue): the sorted DOIs of its journal articles and their number."""
    return (publication_entities(cat)
            .where((F.col("type") == "journal-article") & F.col("venue_key").isNotNull())
            .groupBy("venue_key", "volume", "issue")
            .agg(F.array_sort(F.collect_list("id")).alias("dois"),
                 F.count(F.lit(1)).alias("articles")))


def multi_publisher_venues(cat: "Catalog") -> DataFrame:
    """Venues whose publications name two or more publishers."""
    return (venue_entities(cat).where(F.size("publishers") >= 2)
            .select("venue_key", "publishers",
                    F.size("publishers").cast("int").alias("n_publishers")))


def align_metadata(cat: "Catalog") -> DataFrame:
    """One row per DOI with any metadata block: its identifiers, authors and citations.

    A column is null when the DOI has no entry in that block table, and an
    array (possibly empty) when it has one. The three per-DOI tables are
    aggregated first and then joined once on the DOI.
    """
    ids = cat.venue_id_dois.join(venue_id_sets(cat), "doi", "left").select(
        "doi", empty_if_null("ids").alias("venue_ids"))
    authors = cat.author_dois.join(author_lists(cat).select("doi", "authors"), "doi",
                                   "left").select("doi", empty_if_null("authors").alias("authors"))
    return (ids.join(authors, "doi", "full").join(cat.reference_lists, "doi", "full")
            .select("doi", "venue_ids", "authors", "cites"))


def venue_authorships(cat: "Catalog") -> DataFrame:
    """Authorships of works that have a venue, with the venue key."""
    return (cat.authors.join(resolve_venues(cat), "doi")
            .select("venue_key", "doi", "orcid", "pos"))


def author_h_index(cat: "Catalog") -> DataFrame:
    """Per person with authorships: works, citations received and h-index.

    A person's works are first counted per citation count, so the ranking
    window runs over distinct count values (at most about the square root of
    the person's citations), never over all works of a prolific author. With
    ``n`` works at count ``c`` and ``cum`` works at counts ``>= c``, the
    h-index is the largest ``min(c, cum)``.
    """
    counts = citation_counts(cat)
    works = (cat.authors.select("doi", "orcid").join(counts, "doi", "left")
             .select("orcid", F.coalesce("citation_count", F.lit(0)).alias("c")))
    by_count = works.groupBy("orcid", "c").agg(F.count(F.lit(1)).alias("n"))
    ranked = by_count.withColumn("cum", F.sum("n").over(
        Window.partitionBy("orcid").orderBy(F.desc("c"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    summary = (ranked.groupBy(F.col("orcid").alias("id"))
               .agg(F.sum("n").alias("works"),
                    F.sum(F.col("n") * F.col("c")).alias("citations"),
                    F.max(F.least("c", "cum")).alias("h_index")))
    return (person_entities(cat).join(summary, "id")
            .select("id", "given_name", "family_name", "works", "citations",
                    F.col("h_index").cast("bigint").alias("h_index")))


def publications_per_year(cat: "Catalog") -> DataFrame:
    """Merged publication records per publication year and type (nulls form groups)."""
    return (cat.publications.groupBy("publication_year", "type")
            .agg(F.count(F.lit(1)).alias("publications")))
