"""Upload files as text, against hand-checked rows and Python's own readers. All contents are made up, some broken on purpose."""

from __future__ import annotations

import csv
import io
import json
import os

from pyspark.sql import functions as F

from biblioflow.catalog import Catalog
from biblioflow.operators import entities
from biblioflow.plans import library_jobs
from biblioflow.sources.files import parse_files
from biblioflow.sources.raw_uploads import parse_uploads
from biblioflow.sources.tables import CSV_COLUMNS, UploadTables, empty_table, read_table
from tests.conftest import data_dir

FILES = {
    "a b/é.CSV": 'title,id,extra\r\n"One, ""two""\nthree",doi:1,x\r\n\r\nNA,doi:2\r\n',
    "no id.csv": "title,type\nLost,journal-article\n",
    "bom.csv": "﻿id,title\ndoi:3,Marked\n",
    "only header.csv": "id,title",
    "empty.csv": "",
    "null.csv": None,
    "blocks.json": json.dumps({"authors": {"doi:1": [{"family": "Ö", "orcid": "1"}]}, "references": {"doi:1": None, "doi:4": ["doi:1"]}}, indent=1),
    "cut.json": '{"authors": {"doi:9": [{"fam',
    "twice.json": '{"authors": {}} {"authors": {}}',
    "list.json": "[1]",
    "nan.json": '{"authors": {"doi:9": NaN}}',
    "notes.txt": "id\ndoi:8\n",
    "archive.json.gz": "{}",
}


def test_files_load_or_are_rejected_whole(spark):
    rows = [(i, path, text, 1) for i, (path, text) in enumerate(FILES.items())]
    parsed = parse_uploads(spark.createDataFrame(rows, "file_id long, path string, content string, batch int"))
    assert {(r["id"], r["title"], r["event"]) for r in parsed.uploads.pub_rows.collect()} == {
        ("doi:1", 'One, "two"\nthree', None), ("doi:2", "NA", None), ("doi:3", "Marked", None)}
    assert [(r["doi"], r["authors"][0]["family"], r["authors"][0]["given"]) for r in parsed.uploads.author_blocks.collect()] == [("doi:1", "Ö", None)]
    assert {(r["doi"], tuple(r["cites"])) for r in parsed.uploads.reference_blocks.collect()} == {("doi:1", ()), ("doi:4", ("doi:1",))}
    assert parsed.uploads.publisher_blocks.count() == 0
    assert {r["path"]: r["reason"] for r in parsed.rejected.collect()} == {
        "no id.csv": "no column id", "empty.csv": "no column id", "null.csv": "no content", "cut.json": "not one JSON object",
        "twice.json": "not one JSON object", "list.json": "not one JSON object", "nan.json": "not one JSON object",
        "notes.txt": "unsupported file type", "archive.json.gz": "unsupported file type"}


def test_raw_files_equal_a_plain_reading(spark):
    """The publication records of all files, from upload tables built with Python's readers on the driver."""
    root = data_dir("odd")
    tables = {name: [] for name in ("pub_rows", "author_blocks", "venue_id_blocks", "reference_blocks", "publisher_blocks")}
    for r in read_table(spark, root, "raw_uploads").where("content is not null").collect():
        tail = (r["batch"], r["file_id"], None)
        if r["path"].lower().endswith(".csv"):
            lines = csv.DictReader(io.StringIO(r["content"], newline=""))
            if "id" in lines.fieldnames:
                tables["pub_rows"] += [(*[line.get(c) for c in CSV_COLUMNS], *tail) for line in lines]
        elif r["path"].lower().endswith(".json"):
            try:
                document = json.loads(r["content"])
            except ValueError:
                continue
            authors = {d: [(a.get("family"), a.get("given"), a.get("orcid")) for a in v] for d, v in document.get("authors", {}).items()}
            for name, block in (("author_blocks", authors), ("venue_id_blocks", document.get("venues_id", {})),
                                ("reference_blocks", document.get("references", {}))):
                tables[name] += [(key, value, *tail) for key, value in block.items()]
    plain = UploadTables(**{name: empty_table(spark, name) if not rows else spark.createDataFrame(rows, empty_table(spark, name).schema)
                            for name, rows in tables.items()})
    want = entities.publication_entities(Catalog(plain)).collect()
    assert sorted(map(repr, library_jobs.load_raw_files(spark, root).collect())) == sorted(map(repr, want))
    assert want


def test_file_names_are_no_patterns(spark, scratch):
    names = ["part[2].csv", "part2.csv", "a{b,c}.csv", "ab.csv", "x*.csv", "xy.csv", "q?.csv", "broken.json"]
    for name in names:
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write(f'id,title\n"doi:{name}",T\n')
    manifest = spark.createDataFrame([(i, name, 1) for i, name in enumerate(names)], "file_id long, path string, batch int")
    parsed = parse_files(spark, manifest.withColumn("received_at", F.current_timestamp()), scratch)
    assert sorted((r["file_id"], r["id"]) for r in parsed.uploads.pub_rows.collect()) == [(i, f"doi:{n}") for i, n in enumerate(names[:-1])]
    assert [(r["file_id"], r["reason"]) for r in parsed.rejected.collect()] == [(7, "not one JSON object")]
