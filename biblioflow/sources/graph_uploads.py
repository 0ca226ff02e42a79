"""Read a graph of publications as upload tables, so that a catalog can be built from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioflow.functions.iris import PUBLICATION_CLASSES, RDF_TYPE, SCHEMA, VENUE_CLASSES
from biblioflow.sources.tables import UploadTables, empty_table

# Column of an upload row for each predicate of a work and of its venue.
WORK_VALUES = {"title": "name", "publication_year": "datePublished", "issue": "issueNumber",
               "volume": "volumeNumber", "chapter": "numberedPosition"}
VENUE_VALUES = {"publication_venue": "name", "event": "recordedIn"}


def graph_uploads(triples: DataFrame) -> UploadTables:
    """Upload tables, all of batch 0, that state what ``triples`` say about works with a DOI.

    A graph keeps neither the order of authors nor which work named which
    publisher: authors are listed by ORCID, and a work gets a row for each
    publisher of its venue, of which a catalog keeps the smallest. People and
    venues that no work links to are left out.
    """
    spark = triples.sparkSession

    def values(predicate: str, name: str) -> DataFrame:
        return (triples.where(F.col("predicate") == SCHEMA + predicate)
                .select(F.col("subject").alias("node"), F.col("object").alias(name)).distinct())

    def links(predicate: str) -> DataFrame:
        """DOIs with the nodes that their works point to."""
        return works.select("subject", "id").join(
            values(predicate, "target").withColumnRenamed("node", "subject"), "subject").select(
            "id", F.col("target").alias("node")).distinct()

    def upload(df: DataFrame, table: str) -> DataFrame:
        rows = df.withColumn("batch", F.lit(0))
        return empty_table(spark, table).unionByName(rows, allowMissingColumns=True)

    works = (triples.groupBy("subject")
             .agg(_class_name(PUBLICATION_CLASSES).alias("type"),
                  *[_smallest(p).alias(c) for c, p in WORK_VALUES.items()])
             .where(F.col("type").isNotNull())
             .join(values("identifier", "id").withColumnRenamed("node", "subject"), "subject"))
    venues = triples.groupBy(F.col("subject").alias("node")).agg(
        _class_name(VENUE_CLASSES).alias("venue_type"),
        *[_smallest(p).alias(c) for c, p in VENUE_VALUES.items()])
    identifiers = values("identifier", "identifier")
    publishers = (values("publisher", "target").withColumnRenamed("node", "venue")
                  .join(identifiers.toDF("target", "publisher"), "target"))
    in_venue = links("isPartOf")
    placed = (in_venue.join(venues, "node")
              .join(publishers.select(F.col("venue").alias("node"), "publisher"), "node", "left")
              .drop("node"))
    people = (identifiers.withColumnRenamed("identifier", "orcid")
              .join(values("givenName", "given"), "node", "left")
              .join(values("familyName", "family"), "node", "left"))
    author = F.struct("orcid", "family", "given")
    authors = (links("author").join(people, "node").groupBy(F.col("id").alias("doi"))
               .agg(F.array_sort(F.collect_set(author)).alias("a"))
               .select("doi", F.transform("a", lambda x: F.struct(
                   x["family"].alias("family"), x["given"].alias("given"),
                   x["orcid"].alias("orcid"))).alias("authors")))

    def listed(predicate: str, name: str) -> DataFrame:
        nodes = in_venue if predicate == "isPartOf" else links(predicate)
        return (nodes.join(identifiers, "node").groupBy(F.col("id").alias("doi"))
                .agg(F.array_sort(F.collect_set("identifier")).alias(name)))

    names = publishers.select(F.col("target").alias("node"), F.col("publisher").alias("id")).distinct()
    return UploadTables(
        pub_rows=upload(works.drop("subject").unionByName(placed, allowMissingColumns=True), "pub_rows"),
        author_blocks=upload(authors, "author_blocks"),
        venue_id_blocks=upload(listed("isPartOf", "venue_ids"), "venue_id_blocks"),
        reference_blocks=upload(listed("citation", "cites"), "reference_blocks"),
        publisher_blocks=upload(names.join(values("name", "name"), "node", "left").drop("node"),
                                "publisher_blocks"),
    )


def _smallest(predicate: str) -> Column:
    """The smallest object of a predicate; years compare by number, and others than whole numbers are left out."""
    value = F.col("object").try_cast("int") if predicate == "datePublished" else F.col("object")
    return F.min(F.when(F.col("predicate") == SCHEMA + predicate, value)).cast("string")


def _class_name(classes: dict[str, str]) -> Column:
    """The smallest name among a subject's classes."""
    typed = F.col("predicate") == RDF_TYPE
    return F.least(F.lit(None).cast("string"), *[
        F.min(F.when(typed & (F.col("object") == iri), F.lit(name))) for name, iri in classes.items()])
