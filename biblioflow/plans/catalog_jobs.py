"""Catalog jobs: each reads the upload tables under ``root`` and returns one result.

Every job has the signature ``(spark, root, **parameters)`` and returns a
lazy DataFrame; parameters have defaults so a job runs unattended. Jobs
whose purpose is to maintain a table also write it below the shared folder
(``spark.checkpoint.dir``) and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.catalog import Catalog
from biblioflow.operators import (
    approx,
    collaboration,
    entities,
    ids,
    influence,
    loading,
    quality,
    queries,
    reports,
    traversal,
    venues,
)
from biblioflow.session import new_table_path, write_table
from biblioflow.sources.files import unsupported_files
from biblioflow.sources.tables import csv_only_uploads, read_table, read_uploads

# Default parameters: a recent year, a prolific author, the largest journal
# and its publisher, a common event word and a common given-name fragment.
DEFAULT_YEAR = 2020
DEFAULT_ORCID = "0000-9100-0000-0001"
DEFAULT_VENUE_ID = "issn:2999-0001"
DEFAULT_PUBLISHER = "crossref:1259"
DEFAULT_VOLUME = "1"
DEFAULT_ISSUE = "4"
DEFAULT_EVENT_TEXT = "web"
DEFAULT_NAME_TEXT = "lok"
DEFAULT_DOI = "doi:10.97007/classic.0"
DEFAULT_DOIS = ("doi:10.97007/classic.0", "doi:10.97007/classic.1", "doi:10.97007/classic.2",
                "doi:10.97000/unknown")


def catalog(spark: SparkSession, root: str) -> Catalog:
    return Catalog(read_uploads(spark, root))


# Loading ------------------------------------------------------------------


def load_publication_records(spark: SparkSession, root: str) -> DataFrame:
    """Merge all CSV rows into one record per DOI; writes records and quarantine."""
    pub_rows = read_table(spark, root, "pub_rows")
    write_table(loading.quarantine_publication_rows(pub_rows), "quarantine")
    return write_table(loading.load_publication_records(pub_rows), "publications")


def quarantine_publication_rows(spark: SparkSession, root: str) -> DataFrame:
    """CSV rows without an id, with the reason they were not loaded."""
    return loading.quarantine_publication_rows(read_table(spark, root, "pub_rows"))


def load_author_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Authorships from all authors blocks; writes the authorship table."""
    return write_table(loading.load_author_blocks(read_table(spark, root, "author_blocks")),
                       "authors")


def load_venue_id_blocks(spark: SparkSession, root: str) -> DataFrame:
    """DOI to venue identifier links; writes the venue identifier table."""
    blocks = read_table(spark, root, "venue_id_blocks")
    return write_table(loading.load_venue_id_blocks(blocks), "venue_ids")


def load_reference_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The citation edge list; writes the citation table."""
    blocks = read_table(spark, root, "reference_blocks")
    return write_table(loading.load_reference_blocks(blocks), "references")


def load_publisher_blocks(spark: SparkSession, root: str) -> DataFrame:
    """One row per publisher with its best known name; writes the publisher table."""
    blocks = read_table(spark, root, "publisher_blocks")
    return write_table(loading.load_publisher_blocks(blocks), "publishers")


# Entities -------------------------------------------------------------------


def publication_entities(spark: SparkSession, root: str) -> DataFrame:
    """One full record per known DOI; writes the publication entity table."""
    return write_table(entities.publication_entities(catalog(spark, root)), "publication_entities")


def resolve_venues(spark: SparkSession, root: str) -> DataFrame:
    return venues.resolve_venues(catalog(spark, root))


def group_venues_by_ids(spark: SparkSession, root: str) -> DataFrame:
    return venues.group_venues_by_ids(catalog(spark, root))


def venue_entities(spark: SparkSession, root: str) -> DataFrame:
    return venues.venue_entities(catalog(spark, root))


def person_entities(spark: SparkSession, root: str) -> DataFrame:
    return entities.person_entities(catalog(spark, root))


def organization_entities(spark: SparkSession, root: str) -> DataFrame:
    return entities.organization_entities(catalog(spark, root))


def author_lists(spark: SparkSession, root: str) -> DataFrame:
    return entities.author_lists(catalog(spark, root))


def reference_lists(spark: SparkSession, root: str) -> DataFrame:
    return entities.reference_lists(catalog(spark, root))


def citation_stubs(spark: SparkSession, root: str) -> DataFrame:
    """Works known only because something cites them; writes the publications with these stubs."""
    cat = catalog(spark, root)
    stubs = write_table(entities.citation_stubs(cat), "stubs")
    write_table(entities.with_stubs(cat.publications, stubs), "publications")
    return stubs


def citation_counts(spark: SparkSession, root: str) -> DataFrame:
    return entities.citation_counts(catalog(spark, root))


def venue_citation_counts(spark: SparkSession, root: str) -> DataFrame:
    return entities.venue_citation_counts(catalog(spark, root))


def self_citations(spark: SparkSession, root: str) -> DataFrame:
    return entities.self_citations(catalog(spark, root))


def cited_without_record(spark: SparkSession, root: str) -> DataFrame:
    return entities.cited_without_record(catalog(spark, root))


def publications_without_authors(spark: SparkSession, root: str) -> DataFrame:
    return entities.publications_without_authors(catalog(spark, root))


def distinct_publishers(spark: SparkSession, root: str) -> DataFrame:
    return entities.distinct_publishers(catalog(spark, root))


def publication_venue_links(spark: SparkSession, root: str) -> DataFrame:
    return entities.publication_venue_links(catalog(spark, root))


# Queries ---------------------------------------------------------------------


def publications_in_year(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return queries.publications_in_year(catalog(spark, root), year)


def publications_by_author_id(spark: SparkSession, root: str,
                              orcid: str = DEFAULT_ORCID) -> DataFrame:
    return queries.publications_by_author_id(catalog(spark, root), orcid)


def most_cited_publications(spark: SparkSession, root: str) -> DataFrame:
    return queries.most_cited_publications(catalog(spark, root))


def most_cited_venues(spark: SparkSession, root: str) -> DataFrame:
    return queries.most_cited_venues(catalog(spark, root))


def venues_by_publisher(spark: SparkSession, root: str,
                        publisher_id: str = DEFAULT_PUBLISHER) -> DataFrame:
    return queries.venues_by_publisher(catalog(spark, root), publisher_id)


def publications_in_venue(spark: SparkSession, root: str, venue_id: str = DEFAULT_VENUE_ID,
                          match: str = "exact") -> DataFrame:
    return queries.publications_in_venue(catalog(spark, root), venue_id, match)


def articles_in_journal(spark: SparkSession, root: str,
                        venue_id: str = DEFAULT_VENUE_ID) -> DataFrame:
    return queries.articles_in_journal(catalog(spark, root), venue_id=venue_id)


def articles_in_volume(spark: SparkSession, root: str, venue_id: str = DEFAULT_VENUE_ID,
                       volume: str | int = DEFAULT_VOLUME) -> DataFrame:
    return queries.articles_in_volume(catalog(spark, root), venue_id=venue_id, volume=volume)


def articles_in_issue(spark: SparkSession, root: str, venue_id: str = DEFAULT_VENUE_ID,
                      volume: str | int = DEFAULT_VOLUME,
                      issue: str | int = DEFAULT_ISSUE) -> DataFrame:
    return queries.articles_in_issue(catalog(spark, root), venue_id=venue_id, volume=volume,
                                     issue=issue)


def proceedings_by_event(spark: SparkSession, root: str,
                         text: str = DEFAULT_EVENT_TEXT) -> DataFrame:
    return queries.proceedings_by_event(catalog(spark, root), text)


def publication_authors(spark: SparkSession, root: str, doi: str = DEFAULT_DOI) -> DataFrame:
    return queries.publication_authors(catalog(spark, root), doi)


def publications_by_author_name(spark: SparkSession, root: str,
                                text: str = DEFAULT_NAME_TEXT) -> DataFrame:
    return queries.publications_by_author_name(catalog(spark, root), text)


def publishers_of_publications(spark: SparkSession, root: str,
                               dois=DEFAULT_DOIS) -> DataFrame:
    return queries.publishers_of_publications(catalog(spark, root), list(dois))


def publications_by_doi_list(spark: SparkSession, root: str, dois=None) -> DataFrame:
    """Records for a DOI list; by default every DOI the reference blocks cite."""
    cat = catalog(spark, root)
    if dois is None:
        dois = cat.citations.select(F.col("cited_doi").alias("doi"))
    return queries.publications_by_doi_list(cat, dois)


def publications_by_type(spark: SparkSession, root: str,
                         type_: str = "journal-article") -> DataFrame:
    return queries.publications_by_type(catalog(spark, root), type_)


def publications_by_venue_type(spark: SparkSession, root: str,
                               venue_type: str = "proceedings") -> DataFrame:
    return queries.publications_by_venue_type(catalog(spark, root), venue_type)


def publication_author_people(spark: SparkSession, root: str) -> DataFrame:
    return queries.publication_author_people(catalog(spark, root))


def cited_publications(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return queries.cited_publications(catalog(spark, root), year)


def publication_venue_records(spark: SparkSession, root: str) -> DataFrame:
    return queries.publication_venue_records(catalog(spark, root))


def venue_publisher_records(spark: SparkSession, root: str) -> DataFrame:
    return queries.venue_publisher_records(catalog(spark, root))


# Reports and curation -----------------------------------------------------------

DEFAULT_BATCH = 6
DEFAULT_SEED = "doi:10.97007/classic.11"
DEFAULT_HOPS = 3
DEFAULT_SEEDS = ("doi:10.97007/classic.0", "doi:10.97007/classic.1")


def route_upload_files(spark: SparkSession, root: str) -> DataFrame:
    """Each uploaded file with its loader (or rejection) and the rows it delivered.

    Writes an error record for each rejected file, and the rows of accepted
    files as upload tables with a folder for each batch.
    """
    files = read_table(spark, root, "upload_files")
    write_table(unsupported_files(files), "rejected_files")
    pub_rows, *blocks = read_uploads(spark, root).frames()
    for df, kind in [(pub_rows, "publications"), *((b, "metadata") for b in blocks)]:
        (quality.accepted_rows(files, df, kind).write.partitionBy("batch")
         .parquet(new_table_path(spark, "accepted_" + kind)))
    return quality.route_upload_files(files, pub_rows, blocks)


def duplicate_upload_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_upload_lines(read_table(spark, root, "pub_rows"))


def conflicting_attributes(spark: SparkSession, root: str) -> DataFrame:
    return quality.conflicting_attributes(catalog(spark, root))


def new_entities_in_batch(spark: SparkSession, root: str, batch: int = DEFAULT_BATCH) -> DataFrame:
    return quality.new_entities_in_batch(catalog(spark, root), batch)


def assign_surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense stable numbers for every DOI, batch by batch in a stored id map."""
    pub_rows = read_table(spark, root, "pub_rows")
    batches = [r.batch for r in pub_rows.select("batch").distinct().orderBy("batch").collect()]
    return ids.number_batches(spark, new_table_path(spark, "surrogate_ids"), pub_rows, batches)


def authorships(spark: SparkSession, root: str) -> DataFrame:
    cat = catalog(spark, root)
    return ids.authorships(cat, ids.assign_surrogate_ids(cat))


def venue_authorships(spark: SparkSession, root: str) -> DataFrame:
    return reports.venue_authorships(catalog(spark, root))


def align_metadata(spark: SparkSession, root: str) -> DataFrame:
    return reports.align_metadata(catalog(spark, root))


def entity_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.entity_counts(catalog(spark, root))


def journal_articles_by_venue(spark: SparkSession, root: str) -> DataFrame:
    return reports.journal_articles_by_venue(catalog(spark, root))


def author_bibliography(spark: SparkSession, root: str) -> DataFrame:
    return reports.author_bibliography(catalog(spark, root))


def venue_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.venue_report(catalog(spark, root))


def multi_publisher_venues(spark: SparkSession, root: str) -> DataFrame:
    return reports.multi_publisher_venues(catalog(spark, root))


def load_csv_only_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Publication records from the CSV uploads alone, with no metadata blocks."""
    uploads = csv_only_uploads(spark, read_table(spark, root, "pub_rows"))
    return entities.publication_entities(Catalog(uploads))


def citation_hops(spark: SparkSession, root: str, seed: str = DEFAULT_SEED,
                  k: int = DEFAULT_HOPS) -> DataFrame:
    return traversal.citation_hops(catalog(spark, root).citations, seed, k)


def citation_closure(spark: SparkSession, root: str, seeds=DEFAULT_SEEDS) -> DataFrame:
    return traversal.citation_closure(catalog(spark, root).citations, list(seeds))


def approx_entity_counts(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_entity_counts(catalog(spark, root))


def approx_top_cited(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    return approx.approx_top_cited(catalog(spark, root), share)


def author_h_index(spark: SparkSession, root: str) -> DataFrame:
    return reports.author_h_index(catalog(spark, root))


def publications_per_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.publications_per_year(catalog(spark, root))


def citation_rank(spark: SparkSession, root: str) -> DataFrame:
    """Works by influence: a citation from an influential work counts more."""
    return influence.citation_rank(loading.load_reference_blocks(read_table(spark, root, "reference_blocks")))


def journal_impact_factor(spark: SparkSession, root: str) -> DataFrame:
    return influence.journal_impact_factor(catalog(spark, root))


def coauthor_network(spark: SparkSession, root: str) -> DataFrame:
    return collaboration.coauthor_network(catalog(spark, root))


def resolve_missing_orcids(spark: SparkSession, root: str) -> DataFrame:
    """Authorships without an ORCID with the person found for them, written as a table."""
    return write_table(collaboration.resolve_missing_orcids(catalog(spark, root)), "resolved-orcids")
