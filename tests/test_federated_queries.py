"""Catalog queries on a graph and on several sources, on small made-up rows with expected results."""

from __future__ import annotations

import pytest

from biblioflow.catalog import Catalog
from biblioflow.operators import queries
from biblioflow.operators.federation import federate
from biblioflow.sources.tables import UploadTables, empty_table


def catalog_of(spark, works, authors=(), venue_ids=(), cites=(), publishers=()) -> Catalog:
    """A catalog of made-up rows: works are (id, title, venue, venue type, publisher, event, batch, type)."""
    def table(name, rows, columns):
        df = spark.createDataFrame(list(rows), columns)
        return empty_table(spark, name).unionByName(df, allowMissingColumns=True)

    people = [(doi, [(f, g, o) for f, g, o in listed], batch) for doi, listed, batch in authors]
    return Catalog(UploadTables(
        table("pub_rows", works, "id string, title string, publication_venue string, venue_type string, "
                                 "publisher string, event string, batch int, type string"),
        table("author_blocks", people, "doi string, authors array<struct<family:string,given:string,orcid:string>>, batch int"),
        table("venue_id_blocks", venue_ids, "doi string, venue_ids array<string>, batch int"),
        table("reference_blocks", cites, "doi string, cites array<string>, batch int"),
        table("publisher_blocks", publishers, "id string, name string, batch int")))


ANN, BOB, CAT = ("Ash", "Ann", "o1"), ("Birch", "Bob", "o2"), ("Cedar", "Cat", "o3")


def ids(df, column="id") -> list:
    return sorted(r[column] for r in df.collect())


def test_earlier_sources_win_and_lists_are_united(spark):
    def source(title, batch, authors, cites):
        return catalog_of(spark, [("d1", title, None, None, None, None, batch, None)], [("d1", authors, batch)], cites=[("d1", cites, batch)])

    a, b, c = source(None, 9, [CAT], ["x"]), source("Second", 5, [BOB, CAT], ["y"]), source("Third", 1, [ANN], ["x", "z"])
    for both in (federate(a, b, c), federate(federate(a, b), c)):
        row = queries.publications_by_doi_list(both, ["d1"]).first()
        assert (row["title"], row["authors"], row["cites"]) == ("Second", ["o3", "o2", "o1"], ["x", "y", "z"])
