"""Lookups move only the rows they need, whatever the size of the catalog."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from biblioflow.catalog import Catalog
from biblioflow.operators import influence, queries
from biblioflow.plans import graph_jobs
from biblioflow.sources.tables import TABLE_SCHEMAS, UploadTables

# Made-up works: one with a venue title, one known only by its metadata.
TITLED, UNTITLED, ANN = "doi:10.1/titled", "doi:10.1/untitled", "0000-0001"
ROWS = {
    "pub_rows": [{"id": TITLED, "type": "journal-article", "publication_venue": "A Journal", "batch": 1}],
    "author_blocks": [{"doi": TITLED, "authors": [{"given": "Ann", "family": "Ode", "orcid": ANN}], "batch": 1}],
    "venue_id_blocks": [{"doi": d, "venue_ids": ["issn:1"], "batch": 1} for d in (TITLED, UNTITLED)],
    "reference_blocks": [{"doi": TITLED, "cites": [UNTITLED], "batch": 1}],
    "publisher_blocks": [],
}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def cat(spark, scratch):
    """The works in files, of which Spark takes each to be larger than it would broadcast."""
    tables = {}
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{scratch}/{name}")
        tables[name] = spark.read.parquet(f"{scratch}/{name}")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1500")
    yield Catalog(UploadTables(**tables))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_few_works_are_looked_up_without_shuffling_the_uploads(cat):
    few = cat.restrict(cat.uploads.pub_rows.select(F.col("id").alias("doi")))
    for table in few.uploads.frames()[:4]:
        assert "BroadcastHashJoin" in plan(table) and "SortMergeJoin" not in plan(table)


def test_works_of_an_author_are_looked_up_without_shuffling_the_uploads(cat):
    found = queries.publications_by_author_id(cat, ANN)
    assert not [line for line in plan(found).splitlines() if "SortMergeJoin" in line and "LeftSemi" in line]
    assert [r.id for r in found.collect()] == [TITLED]


def test_works_are_looked_up_by_broadcast_beyond_the_size_spark_would_choose(spark, cat):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    found = cat.restrict(cat.uploads.pub_rows.select(F.col("id").alias("doi")))
    assert all("BroadcastHashJoin" in plan(table) for table in found.uploads.frames()[:4])


def test_entries_of_other_people_are_dropped_before_the_merge(cat):
    people = queries.matching_people(cat, "ann")
    assert plan(people).index("Exchange hashpartitioning") < plan(people).index("LeftSemi")
    assert [r.id for r in people.collect()] == [ANN]


def test_venues_are_searched_by_identifiers_only_for_works_without_a_title(spark, cat):
    def titles(doi):
        return cat.restrict(spark.createDataFrame([(doi,)], "doi string")).title_by_id_set.count()

    assert titles(TITLED) == 0 and titles(UNTITLED) == 1


def test_works_of_a_type_are_not_looked_up_one_by_one(cat):
    found = queries.publications_by_type(cat, "journal-article")
    assert "LeftSemi" not in plan(found)
    assert [r.id for r in found.collect()] == [TITLED]


def test_ranking_steps_do_not_move_the_links(spark, cat, monkeypatch):
    steps = []

    def write(df, name):
        steps.extend([plan(df)] if name == "rank-step" else [])
        return written(df, name)

    written = influence.write_table
    monkeypatch.setattr(influence, "write_table", write)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    influence.citation_rank(cat.references)
    lines = steps[1].splitlines()
    kept = next(n for n, line in enumerate(lines) if "InMemoryTableScan" in line)
    # Above the join with the kept links, only the sum of units per work is shuffled.
    assert len([line for line in lines[:kept] if "Exchange" in line]) == 1


def test_stored_triples_are_compressed_by_digits(spark, monkeypatch, cat):
    monkeypatch.setattr(graph_jobs, "catalog", lambda *_: cat)
    stored = graph_jobs.build_triple_store(spark, "unused")
    assert stored.inputFiles() and all(".zstd." in f for f in stored.inputFiles())
