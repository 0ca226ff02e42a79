"""Jobs that load sources into stored catalogs and answer the catalog queries from there.

Each has the signature ``(spark, root, **parameters)``; the parameters of the
queries are those of :func:`biblioflow.library.answers`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.library import Library, answers, catalog_statements, source_rank
from biblioflow.operators.entities import publication_entities
from biblioflow.plans.catalog_jobs import catalog
from biblioflow.session import new_table_path
from biblioflow.sources.catalog_store import CatalogStore
from biblioflow.sources.graph_statements import graph_statements
from biblioflow.sources.raw_uploads import parse_uploads
from biblioflow.sources.tables import read_table, read_uploads


def load_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Load upload files held as text into a new stored catalog; returns its publication records.

    Files that can't be read are listed in the store's ``rejected`` table with the reason.
    """
    store = CatalogStore(spark, new_table_path(spark, "raw_catalog"))
    parsed = parse_uploads(read_table(spark, root, "raw_uploads"))
    store.load(parsed.uploads, parsed.rejected)
    return publication_entities(store.catalog())


def stored_catalog_queries(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Load all uploads once into a new stored catalog, then answer the catalog queries from it alone."""
    store = CatalogStore(spark, new_table_path(spark, "catalog_store"))
    store.load(read_uploads(spark, root))
    return answers(Library.stored(catalog_statements(store.catalog())), **parameters)


def graph_catalog_queries(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """The catalog queries over the works of a graph export."""
    triples = read_table(spark, root, "graph_triples").withColumn("source", source_rank(0))
    return answers(Library.stored(graph_statements(triples)), **parameters)


def federated_catalog_queries(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """The catalog queries over the uploads, then a graph export, then any number of further exports by their number."""
    first = read_table(spark, root, "graph_triples").withColumn("source", source_rank(1))
    further = read_table(spark, root, "export_triples").withColumn("source", source_rank(2, F.col("export_id")))
    triples = first.unionByName(further.drop("export_id"))
    return answers(Library.stored(catalog_statements(catalog(spark, root)).union(graph_statements(triples))), **parameters)
