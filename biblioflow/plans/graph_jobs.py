"""Graph, federation and store jobs: ``(spark, root, **parameters)`` to a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.catalog import Catalog
from biblioflow.functions.iris import DEFAULT_BASE, PUBLICATION_CLASSES, RDF_TYPE, SCHEMA
from biblioflow.operators import entities, federation, graph, queries, venues
from biblioflow.plans.catalog_jobs import DEFAULT_NAME_TEXT, DEFAULT_YEAR, catalog, write_table
from biblioflow.session import new_table_path
from biblioflow.sources.catalog_store import CatalogStore, apply_all_batches, upload_batches
from biblioflow.sources.graph_uploads import graph_uploads
from biblioflow.sources.tables import UploadTables, read_table, read_uploads
from biblioflow.sources.triple_store import append_triples, read_triples


def graph_export(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "graph_triples")


def build_triple_store(spark: SparkSession, root: str, base: str = DEFAULT_BASE) -> DataFrame:
    """The whole catalog as triples; writes the triple set as a table.

    Most of a triple is hexadecimal digits, which Zstandard halves and Spark's default codec leaves as they are.
    """
    return write_table(graph.catalog_to_triples(catalog(spark, root), base), "triples", compression="zstd")


def publication_iris(spark: SparkSession, root: str, base: str = DEFAULT_BASE) -> DataFrame:
    return graph.publication_iris(catalog(spark, root), base)


def append_triples_batch(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Append the graph export to an empty store in ``batches`` parts, split by subject.

    The first part is appended a second time at the end, which must add
    nothing. Returns the stored triples.
    """
    triples = graph_export(spark, root)
    part = F.pmod(F.xxhash64("subject"), F.lit(batches))
    path = new_table_path(spark, "triple_store")
    for n in [*range(batches), 0]:
        append_triples(spark, path, triples.where(part == n))
    return read_triples(spark, path)


def triples_to_catalog(spark: SparkSession, root: str) -> DataFrame:
    return graph.triples_to_catalog(graph_export(spark, root))


def graph_publications_in_year(spark: SparkSession, root: str,
                               year: int = DEFAULT_YEAR) -> DataFrame:
    records = graph.triples_to_catalog(graph_export(spark, root))
    return records.where(F.col("publication_year") == F.lit(int(year)))


def graph_publication_titles(spark: SparkSession, root: str) -> DataFrame:
    return graph.graph_publication_titles(graph_export(spark, root))


def graph_entity_counts(spark: SparkSession, root: str) -> DataFrame:
    return graph.graph_entity_counts(graph_export(spark, root))


def graph_pattern_match(spark: SparkSession, root: str, year_from: int = DEFAULT_YEAR) -> DataFrame:
    """Journal articles with their venue's name and, where known, their year.

    Pattern: ``?pub a ScholarlyArticle . ?pub isPartOf ?venue .
    ?venue name ?venue_name . OPTIONAL { ?pub datePublished ?year }``,
    keeping works from ``year_from`` on or of unknown year.
    """
    P = graph.Pattern
    patterns = [
        P("?pub", RDF_TYPE, PUBLICATION_CLASSES["journal-article"]),
        P("?pub", SCHEMA + "isPartOf", "?venue"),
        P("?venue", SCHEMA + "name", "?venue_name"),
        P("?pub", SCHEMA + "datePublished", "?year", optional=True),
    ]
    keep = F.col("year").isNull() | (F.col("year").try_cast("int") >= F.lit(int(year_from)))
    return graph.match_patterns(graph_export(spark, root), patterns, [keep])


def federate_catalogs(spark: SparkSession, root: str) -> DataFrame:
    """Upload catalog (rank 0) and graph export (rank 1) merged per DOI."""
    primary = entities.publication_entities(catalog(spark, root))
    secondary = graph.triples_to_catalog(graph_export(spark, root))
    return federation.federate_publications(primary, secondary)


def federated_most_cited_publications(spark: SparkSession, root: str,
                                      scope: str = "global") -> DataFrame:
    cat = catalog(spark, root)
    graph_records = graph.triples_to_catalog(graph_export(spark, root))
    return federation.federated_most_cited_publications(
        [cat.citations, federation.edges_of(graph_records)], scope)


def federated_most_cited_venues(spark: SparkSession, root: str,
                                scope: str = "global") -> DataFrame:
    """Most cited venues over both sources; a work's venue is the upload's, else the graph's."""
    cat = catalog(spark, root)
    graph_records = graph.triples_to_catalog(graph_export(spark, root))
    venue_of = federation.federated_venue_keys(venues.resolve_venues(cat), graph_records)
    return federation.federated_most_cited_venues(
        [cat.citations, federation.edges_of(graph_records)], venue_of, scope)


def federated_publications_by_author_name(spark: SparkSession, root: str,
                                          text: str = DEFAULT_NAME_TEXT) -> DataFrame:
    """Works of the upload catalog or the graph export by an author whose name holds ``text``."""
    both = federation.federate(catalog(spark, root), Catalog(graph_uploads(graph_export(spark, root))))
    return queries.publications_by_author_name(both, text)


def upsert_catalog_batch(spark: SparkSession, root: str) -> DataFrame:
    """Apply batches one at a time to a new stored catalog; returns stored publications."""
    store = CatalogStore(spark, new_table_path(spark, "catalog_store"))
    apply_all_batches(store, read_uploads(spark, root))
    return store.publications()


def graph_upload_batches(spark: SparkSession, root: str, base: str = DEFAULT_BASE) -> DataFrame:
    """Load each upload batch into a new triple store; returns the triples after the last one."""
    path = new_table_path(spark, "graph_store")
    load_graph_batches(spark, path, read_uploads(spark, root), base)
    return read_triples(spark, path)


def load_graph_batches(spark: SparkSession, path: str, uploads: UploadTables,
                       base: str = DEFAULT_BASE) -> None:
    """Add the uploads to the triple store at ``path``, one batch after another.

    Works that a batch names are described by all that is known of them by
    then, so identifiers that follow a venue's title reach that venue.
    Subjects are minted from entity keys, and a stored subject keeps its
    single values: a work sent again with another title and venue keeps the
    first ones. A work stored with a venue known only by identifiers stays
    there when a later batch names a title.
    """
    for b in upload_batches(uploads):
        batch = Catalog(uploads.where_batch(lambda c, b=b: c == F.lit(b)))
        known = Catalog(uploads.where_batch(lambda c, b=b: c <= F.lit(b))).restrict(entities.doi_universe(batch))
        triples = (graph.publication_triples(entities.publication_entities(known), base)
                   .unionByName(graph.venue_triples(venues.venue_entities(known), base))
                   .unionByName(graph.person_triples(entities.person_entities(batch), base))
                   .unionByName(graph.organization_triples(entities.organization_entities(batch), base)))
        append_triples(spark, path, triples, keep_settled=True)
