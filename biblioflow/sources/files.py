"""Read uploaded CSV and JSON files into upload tables.

The text of every file is read in one scan and parsed by
:mod:`biblioflow.sources.raw_uploads`, each file under its own header, so that
files with different columns load together and a broken one adds nothing.
Each row is tagged with the ``file_id``, ``batch`` and ``received_at`` of its
file by joining the file's path against a manifest of uploads.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.operators.quality import file_kind
from biblioflow.sources.raw_uploads import ParsedUploads, parse_uploads
from biblioflow.sources.tables import UploadTables

# A path that names its file system, such as file:///a.csv or s3a://bucket/a.csv.
_HAS_SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:/"


def _normalise_path(c: Column) -> Column:
    """A local file's URI or path as a plain absolute path; other URIs as they are."""
    return F.regexp_replace(F.regexp_replace(c, "^file:", ""), "^/+", "/")


def _literal_path(path: str) -> str:
    """``path`` with the signs escaped that Spark would take as a pattern for several files."""
    return re.sub(r"([\[\]{}*?])", r"\\\1", path)


def read_contents(spark: SparkSession, manifest: DataFrame, paths: list[str]) -> DataFrame:
    """The text of the given files ``(file_id, path, content, batch, received_at)``.

    Spark reports paths with escapes such as ``%20``, which are undone first.
    A file that the manifest doesn't list fails the read.
    """
    read_from = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    texts = (spark.read.text([_literal_path(p) for p in paths], wholetext=True)
             .select(_normalise_path(read_from).alias("_path"), F.col("value").alias("content")))
    files = manifest.select(_normalise_path(F.col("path")).alias("_path"), "file_id", "path", "batch", "received_at",
                            F.lit(True).alias("_listed"))
    missing = F.raise_error(F.concat(F.lit("no manifest row for file "), F.col("_path")))
    return (texts.join(files, "_path", "left")
            .withColumn("file_id", F.when(F.col("_listed"), F.col("file_id")).otherwise(missing))
            .select("file_id", "path", "content", "batch", "received_at"))


def read_publications_csv(spark: SparkSession, manifest: DataFrame, paths: list[str]) -> DataFrame:
    """Publication rows of the given CSV files, as the ``pub_rows`` table."""
    return parse_uploads(read_contents(spark, manifest, paths)).uploads.pub_rows


def read_metadata_json(spark: SparkSession, manifest: DataFrame, paths: list[str]) -> dict[str, DataFrame]:
    """The four metadata blocks of the given JSON files, as block tables."""
    uploads = parse_uploads(read_contents(spark, manifest, paths)).uploads
    return {name: getattr(uploads, name) for name in ("author_blocks", "venue_id_blocks", "reference_blocks", "publisher_blocks")}


def parse_files(spark: SparkSession, manifest: DataFrame, base_dir: str = "") -> ParsedUploads:
    """Read every file of ``manifest`` by its suffix, and list those that can't be read with the reason.

    ``manifest`` has the ``upload_files`` columns; relative paths are taken
    below ``base_dir``. Only the list of files, one row each, is brought to the
    driver. Files of unsupported types aren't opened.
    """
    resolved = manifest.withColumn(
        "path", F.when(F.col("path").startswith("/") | F.col("path").rlike(_HAS_SCHEME), F.col("path"))
        .otherwise(F.concat(F.lit(os.path.abspath(base_dir or ".") + "/"), F.col("path"))))
    readable = file_kind() != "rejected"
    paths = [r["path"] for r in resolved.where(readable).select("path").distinct().collect()]
    files = resolved.where(~readable).withColumn("content", F.lit(None).cast("string"))
    if paths:
        files = files.unionByName(read_contents(spark, resolved, paths))
    return parse_uploads(files)


def ingest_files(spark: SparkSession, manifest: DataFrame, base_dir: str = "") -> UploadTables:
    """The upload tables of all files of ``manifest`` that can be read; see :func:`parse_files`."""
    return parse_files(spark, manifest, base_dir).uploads


def unsupported_files(manifest: DataFrame) -> DataFrame:
    """Files whose suffix no loader accepts, with the reason."""
    return (manifest.where(file_kind() == "rejected")
            .select("file_id", "path", "batch", F.lit("unsupported file type").alias("reason")))
