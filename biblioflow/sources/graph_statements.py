"""What graph exports state of works, venues, people and publishers, for :mod:`biblioflow.library`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioflow.functions.iris import PUBLICATION_CLASSES, RDF_TYPE, SCHEMA, VENUE_CLASSES
from biblioflow.library import Statements, partial_works
from biblioflow.session import write_table


def graph_statements(triples: DataFrame) -> Statements:
    """Statements of any number of exports at once.

    ``triples`` have a ``source`` besides subject, predicate and object. A
    subject belongs to its source: equal subjects of two sources are different
    things. A work has every venue that it is part of, with all their
    identifiers and publishers. Of several values the smallest counts, years
    by number. Repeated triples change nothing.
    """
    def smallest(predicate: str, value: Column = F.col("object")) -> Column:
        return F.min(F.when(F.col("predicate") == SCHEMA + predicate, value))

    def class_name(classes: dict[str, str]) -> Column:
        named = [F.when(F.col("object") == iri, F.lit(name)) for name, iri in classes.items()]
        return F.min(F.when(F.col("predicate") == RDF_TYPE, F.coalesce(*named)))

    identifiers = F.collect_set(F.when(F.col("predicate") == SCHEMA + "identifier", F.col("object")))
    nodes = write_table(triples.groupBy("source", "subject").agg(
        identifiers.alias("ids"), class_name(PUBLICATION_CLASSES).alias("type"), class_name(VENUE_CLASSES).alias("venue_type"),
        smallest("name").alias("name"), smallest("datePublished", F.col("object").try_cast("int")).alias("publication_year"),
        smallest("issueNumber").alias("issue"), smallest("volumeNumber").alias("volume"),
        smallest("numberedPosition").alias("chapter"), smallest("recordedIn").alias("event"),
        smallest("givenName").alias("given_name"), smallest("familyName").alias("family_name")), "graph-nodes")

    def links(*predicates: str) -> DataFrame:
        return triples.where(F.col("predicate").isin(*[SCHEMA + p for p in predicates])).select(
            "source", "subject", F.col("predicate").alias("link"), F.col("object").alias("target"))

    def united(column: str, predicate: str | None = None) -> Column:
        value = F.col(column) if predicate is None else F.when(F.col("link") == SCHEMA + predicate, F.col(column))
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(value))))

    targets = nodes.withColumnRenamed("subject", "target")
    publishing = links("publisher").join(targets.select("source", "target", "ids"), ["source", "target"])
    publishers = publishing.groupBy("source", F.col("subject").alias("target")).agg(united("ids").alias("publishers"))
    works = nodes.where("type is not null").withColumn("id", F.explode("ids"))
    linked = (links("isPartOf", "author", "citation").join(works.select("source", "subject", "id"), ["source", "subject"])
              .join(targets.select("source", "target", "ids", "name", "venue_type", "event"), ["source", "target"])
              .join(publishers, ["source", "target"], "left"))
    placed = lambda column: F.min(F.when(F.col("link") == SCHEMA + "isPartOf", F.col(column)))
    around = linked.groupBy("source", "id").agg(
        placed("name").alias("publication_venue"), placed("venue_type").alias("venue_type"), placed("event").alias("event"),
        united("publishers", "isPartOf").alias("publishers"), united("ids", "isPartOf").alias("venue_ids"),
        united("ids", "author").alias("authors"), united("ids", "citation").alias("cites"))
    own = works.select("source", "id", F.col("name").alias("title"), "type", "publication_year", "issue", "volume", "chapter")

    by_id = nodes.withColumn("id", F.explode("ids"))
    people = (by_id.where("given_name is not null or family_name is not null").groupBy("source", "id")
              .agg(F.min("given_name").alias("given_name"), F.min("family_name").alias("family_name")))
    organizations = publishing.select("source", F.explode("ids").alias("id")).distinct()
    names = by_id.join(organizations, ["source", "id"], "left_semi").groupBy("source", "id").agg(F.min("name").alias("name"))
    return Statements(partial_works(own).unionByName(partial_works(around)), people, names)
