"""Upload files held as text: CSV files of publication rows and JSON documents of metadata blocks.

A file is read or rejected as a whole, so a broken one adds nothing and the
others load all the same. A file is one row here and is parsed by one task; a
CSV file whose fields may hold line breaks can't be split in any case.
"""

from __future__ import annotations

import csv
import io
import json
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.operators.quality import file_kind
from biblioflow.session import write_table
from biblioflow.sources.tables import CSV_COLUMNS, TABLE_SCHEMAS, UploadTables

# One metadata document: four maps keyed by DOI or publisher id. A map schema
# keeps those keys from becoming columns.
METADATA_SCHEMA = (
    "authors map<string,array<struct<family:string,given:string,orcid:string>>>, "
    "venues_id map<string,array<string>>, "
    "references map<string,array<string>>, "
    "publishers map<string,struct<id:string,name:string>>"
)


@dataclass(frozen=True)
class ParsedUploads:
    """Rows of the files that could be read, and ``rejected`` ones (file_id, path, batch, reason)."""

    uploads: UploadTables
    rejected: DataFrame


def csv_records(content: str) -> list[tuple] | None:
    """The records below a header line, in the order of the upload columns; None if the header lacks ``id``.

    Columns are bound by name; absent ones are null, unknown ones ignored.
    """
    csv.field_size_limit(sys.maxsize)
    lines = csv.reader(io.StringIO(content.removeprefix("﻿"), newline=""))
    header = next(lines, [])
    if "id" not in header:
        return None
    places = [header.index(c) if c in header else len(header) for c in CSV_COLUMNS]
    return [tuple(line[i] if i < min(len(line), len(header)) else None for i in places) for line in lines if line]


def is_json_object(content: str) -> bool:
    """True if the text is one valid JSON object."""
    def no_constant(name: str):
        raise ValueError(f"{name} is not JSON")

    try:
        return isinstance(json.loads(content.removeprefix("﻿"), parse_constant=no_constant), dict)
    except (ValueError, RecursionError):
        return False


def parse_uploads(files: DataFrame) -> ParsedUploads:
    """Upload rows of ``files`` (file_id, path, content, batch, and received_at if known).

    The suffix of ``path`` tells the kind of a file, whatever its case. A file
    is rejected if its suffix is another, its content is null, its CSV header
    lacks ``id`` or its JSON isn't one valid object.
    """
    fields = ",".join(f"{c}:string" for c in CSV_COLUMNS)
    records = F.udf(csv_records, f"array<struct<{fields}>>", useArrow=True)
    valid = F.udf(is_json_object, "boolean", useArrow=True)
    received = F.col("received_at") if "received_at" in files.columns else F.lit(None).cast("timestamp")
    has_text, kind = F.col("content").isNotNull(), F.col("kind")
    read = (files.select("file_id", "path", "batch", received.alias("received_at"), "content", file_kind().alias("kind"))
            .withColumn("records", F.when(has_text & (kind == "publications"), records(F.coalesce("content", F.lit("")))))
            .withColumn("valid", F.when(has_text & (kind == "metadata"), valid(F.coalesce("content", F.lit(""))))))
    reason = (F.when(kind == "rejected", "unsupported file type").when(~has_text, "no content")
              .when((kind == "publications") & F.col("records").isNull(), "no column id")
              .when((kind == "metadata") & ~F.col("valid"), "not one JSON object"))
    document = F.when(F.col("valid"), F.from_json(F.ltrim(F.col("content"), F.lit("﻿")), METADATA_SCHEMA))
    parsed = write_table(read.select("file_id", "path", "batch", "received_at", reason.alias("reason"), "records",
                                     document.alias("document")), "parsed-uploads")
    meta = ["batch", "file_id", "received_at"]

    def block(column: str, key: str, value: str) -> DataFrame:
        return parsed.select(F.explode(f"document.{column}").alias(key, value), *meta)

    blocks = {
        "pub_rows": parsed.select(F.explode("records").alias("r"), *meta).select("r.*", *meta),
        "author_blocks": block("authors", "doi", "authors"),
        "venue_id_blocks": block("venues_id", "doi", "venue_ids"),
        "reference_blocks": block("references", "doi", "cites").withColumn(
            "cites", F.coalesce("cites", F.array().cast("array<string>"))),
        "publisher_blocks": block("publishers", "map_key", "p").select("map_key", "p.id", "p.name", *meta),
    }
    named = {name: df.select(*[c.split()[0] for c in TABLE_SCHEMAS[name].split(", ")]) for name, df in blocks.items()}
    return ParsedUploads(UploadTables(**named), parsed.where("reason is not null").select("file_id", "path", "batch", "reason"))
