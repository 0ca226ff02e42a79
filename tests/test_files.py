"""Uploaded files through the readers and the catalog queries, with hand-checked results.

All rows below are made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from biblioflow.catalog import Catalog
from biblioflow.operators import entities, queries
from biblioflow.operators.quality import route_upload_files
from biblioflow.sources.files import ingest_files, read_publications_csv, unsupported_files
from biblioflow.sources.tables import csv_only_uploads, empty_table

CSV = '''id,title,type,publication_year,issue,volume,chapter,publication_venue,venue_type,publisher,event
doi:10.1/a,"Graphs, ""large"" and small",journal-article,2020,1,12,,Journal A,journal,crossref:1,
doi:10.1/b,NA,journal-article,2020,2-3,12,,Journal A,journal,crossref:1,
doi:10.1/c,A chapter,book-chapter,2019,,,4,Book B,book,crossref:2,
doi:10.1/d,A paper,proceedings-paper,2021,,,,Proceedings C,proceedings,crossref:3,Web Conference
'''

# The same kind of file with its columns in another order.
CSV_REORDERED = '''title,id,type,publication_year,publication_venue,venue_type,publisher
"Another, later",doi:10.1/f,journal-article, 2022 ,Journal A,journal,crossref:1
'''

METADATA = {
    "authors": {
        "doi:10.1/a": [{"family": "Rossi", "given": "Émile", "orcid": "0000-0000-0000-0002"},
                       {"family": "Davidson", "given": "Kim", "orcid": "0000-0000-0000-0001"}],
        "doi:10.1/c": [{"family": "Lee", "given": "David", "orcid": "0000-0000-0000-0003"}],
        "doi:10.1/e": [{"family": "Lee", "given": "Sam", "orcid": "0000-0000-0000-0004"}],
    },
    "venues_id": {
        "doi:10.1/a": ["issn:1111-1111", "issn:2222-2222"],
        "doi:10.1/c": ["isbn:9780000000001"],
        "doi:10.1/e": ["issn:2222-2222", "issn:1111-1111"],
    },
    "references": {
        "doi:10.1/a": ["doi:10.1/b", "doi:10.1/x", "doi:10.1/x"],
        "doi:10.1/b": [],
        "doi:10.1/c": ["doi:10.1/b", "doi:10.1/c", "doi:10.1/x"],
    },
    "publishers": {
        "crossref:1": {"id": "crossref:1", "name": "First Press"},
        "crossref:2": {"id": "crossref:2", "name": "Second Press"},
    },
}


@pytest.fixture(scope="module")
def uploads(spark, tmp_path_factory):
    scratch = str(tmp_path_factory.mktemp("uploads"))
    files = {"publications.csv": CSV, "later.CSV": CSV_REORDERED,
             "metadata.json": json.dumps(METADATA, ensure_ascii=False, indent=2),
             "notes.txt": "not data"}
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write(text)
    manifest = spark.createDataFrame(
        [(1, "publications.csv", 1), (2, "metadata.json", 1), (3, "notes.txt", 1),
         (4, "later.CSV", 2)],
        "file_id bigint, path string, batch int").withColumn(
            "received_at", F.to_timestamp(F.lit("2024-01-01 00:00:00")))
    return manifest, ingest_files(spark, manifest, scratch)


def ids(df, col="id"):
    return sorted(r[0] for r in df.select(col).collect())


def test_csv_values_survive(uploads):
    _, u = uploads
    records = {r.id: r for r in Catalog(u).publications.collect()}
    assert records["doi:10.1/a"].title == 'Graphs, "large" and small'
    assert records["doi:10.1/b"].title == "NA"
    assert records["doi:10.1/a"].chapter is None
    assert records["doi:10.1/f"].title == "Another, later"
    assert records["doi:10.1/f"].publication_year == 2022
    assert records["doi:10.1/f"].first_batch == 2


def test_rejected_file_adds_no_rows(spark, uploads):
    manifest, u = uploads
    routed = {r.path: (r.kind, r.rows) for r in route_upload_files(
        manifest, u.pub_rows, [u.author_blocks, u.venue_id_blocks, u.reference_blocks,
                               u.publisher_blocks]).collect()}
    assert routed["notes.txt"] == ("rejected", 0)
    assert routed["publications.csv"] == ("publications", 4)
    assert routed["metadata.json"][0] == "metadata"
    assert ids(unsupported_files(manifest), "path") == ["notes.txt"]


def test_year_query_orders_authors_and_keeps_empty_lists(uploads):
    _, u = uploads
    rows = {r.id: r for r in queries.publications_in_year(Catalog(u), 2020).collect()}
    assert sorted(rows) == ["doi:10.1/a", "doi:10.1/b"]
    assert rows["doi:10.1/a"].authors == ["0000-0000-0000-0002", "0000-0000-0000-0001"]
    assert rows["doi:10.1/a"].cites == ["doi:10.1/b", "doi:10.1/x"]
    assert rows["doi:10.1/b"].authors == [] and rows["doi:10.1/b"].cites == []


def test_metadata_only_work_is_found_by_author(uploads):
    _, u = uploads
    rows = queries.publications_by_author_id(Catalog(u), "0000-0000-0000-0004").collect()
    assert [(r.id, r.title, r.publication_year) for r in rows] == [("doi:10.1/e", None, None)]


def test_venue_by_identifier_set_and_match_modes(uploads):
    _, u = uploads
    cat = Catalog(u)
    assert ids(queries.publications_in_venue(cat, "issn:2222-2222")) == [
        "doi:10.1/a", "doi:10.1/b", "doi:10.1/e", "doi:10.1/f"]
    assert ids(queries.publications_in_venue(cat, "issn:2222-222")) == []
    assert "doi:10.1/e" in ids(queries.publications_in_venue(cat, "issn:2222-222", "contains"))
    assert ids(queries.articles_in_issue(cat, venue_id="issn:1111-1111", volume=12,
                                         issue="2-3")) == ["doi:10.1/b"]


def test_rankings_keep_ties_and_stubs(uploads):
    _, u = uploads
    cat = Catalog(u)
    top = {(r.id, r.citation_count) for r in queries.most_cited_publications(cat).collect()}
    assert top == {("doi:10.1/b", 2), ("doi:10.1/x", 2)}
    venues = [(r.venue_key, r.citation_count) for r in queries.most_cited_venues(cat).collect()]
    assert venues == [("title:Journal A", 2)]


def test_name_search_is_literal_and_unicode_aware(uploads):
    _, u = uploads
    cat = Catalog(u)
    assert ids(queries.publications_by_author_name(cat, "david")) == ["doi:10.1/a", "doi:10.1/c"]
    assert ids(queries.publications_by_author_name(cat, "ÉMILE")) == ["doi:10.1/a"]
    assert ids(queries.publications_by_author_name(cat, "%")) == []


def test_event_and_publisher_lookups(uploads):
    _, u = uploads
    cat = Catalog(u)
    rows = queries.proceedings_by_event(cat, "web").collect()
    assert [(r.venue_key, r.ids) for r in rows] == [("title:Proceedings C", [])]
    assert len(queries.proceedings_by_event(cat, "").collect()) == 1
    orgs = {(r.id, r.name) for r in queries.publishers_of_publications(
        cat, ["doi:10.1/a", "doi:10.1/b", "doi:10.1/d", "doi:10.1/x"]).collect()}
    assert orgs == {("crossref:1", "First Press"), ("crossref:3", None)}


def test_partial_loads_answer_with_what_is_known(spark, uploads):
    _, u = uploads
    csv_only = Catalog(csv_only_uploads(spark, u.pub_rows))
    assert queries.most_cited_publications(csv_only).count() == 0
    json_only = Catalog(u.with_tables(pub_rows=empty_table(spark, "pub_rows")))
    assert queries.publications_in_year(json_only, 2020).count() == 0
    assert entities.publication_entities(json_only).count() == 5


def test_file_names_with_spaces_and_schemes(spark, scratch):
    names = ["my file.csv", "ré+sumé 100%.csv"]
    for name in names:
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write(CSV)
    manifest = spark.createDataFrame(
        [(1, names[0], 1), (2, f"file://{scratch}/{names[1]}", 1)],
        "file_id bigint, path string, batch int").withColumn("received_at", F.current_timestamp())
    loaded = ingest_files(spark, manifest, scratch).pub_rows
    assert {r.file_id: r["count"] for r in loaded.groupBy("file_id").count().collect()} == {1: 4, 2: 4}
    with pytest.raises(Exception, match="no manifest row"):
        read_publications_csv(spark, manifest.where("file_id = 2"), [os.path.join(scratch, names[0])]).collect()


def test_venue_identifier_with_a_comma(spark):
    links = spark.createDataFrame([("doi:10.1/a", ["isbn:1,2"], 1, 1)], "doi string, venue_ids array<string>, batch int, file_id bigint")
    links = links.withColumn("received_at", F.current_timestamp())
    cat = Catalog(csv_only_uploads(spark, empty_table(spark, "pub_rows")).with_tables(venue_id_blocks=links))
    assert ids(queries.publications_in_venue(cat, "isbn:1,2")) == ["doi:10.1/a"]


def test_blank_citing_doi_makes_no_publication(spark):
    cites = spark.createDataFrame([(" ", ["doi:10.1/x"], 1, 1)], "doi string, cites array<string>, batch int, file_id bigint")
    cites = cites.withColumn("received_at", F.current_timestamp())
    cat = Catalog(csv_only_uploads(spark, empty_table(spark, "pub_rows")).with_tables(reference_blocks=cites))
    wanted = spark.createDataFrame([("doi:10.1/x",)], "doi string")
    assert entities.publication_entities(cat.restrict(wanted)).count() == 0
