"""Upload hygiene and curation reports."""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.functions.text import clean
from biblioflow.operators.loading import (
    MERGED_ATTRIBUTES,
    author_entries,
    valid_publication_rows,
)

if TYPE_CHECKING:
    from biblioflow.catalog import Catalog

# Kinds of upload file, by suffix.
PUBLICATION_SUFFIX = ".csv"
METADATA_SUFFIX = ".json"


def duplicate_upload_lines(pub_rows: DataFrame) -> DataFrame:
    """CSV lines uploaded more than once, exactly alike (null equals null)."""
    return (pub_rows.groupBy(*pub_rows.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("id", "batch", "file_id", "copies"))


def _attributes_as_text(df: DataFrame, value_name: str) -> DataFrame:
    """One row per (id, attribute) with the attribute's value as text."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias(value_name))
        for a in MERGED_ATTRIBUTES])).alias("s")
    return df.select("id", stacked).select("id", "s.attribute", f"s.{value_name}")


def conflicting_attributes(cat: "Catalog") -> DataFrame:
    """Records whose valid rows carry two or more distinct values of an attribute.

    ``kept`` is the value the merged record holds, so a curator sees what
    the merge chose next to what the uploads said.
    """
    rows = _attributes_as_text(valid_publication_rows(cat.uploads.pub_rows), "value")
    disputed = (rows.where(F.col("value").isNotNull())
                .groupBy("id", "attribute")
                .agg(F.array_sort(F.collect_set("value")).alias("values"))
                .where(F.size("values") >= 2))
    kept = _attributes_as_text(cat.publications, "kept")
    return (disputed.join(kept, ["id", "attribute"], "left")
            .select(F.col("id").alias("doi"), "attribute", "values", "kept"))


def new_entities_in_batch(cat: "Catalog", batch: int) -> DataFrame:
    """Publications, people and publishers that batch ``batch`` introduces first."""
    b = F.lit(int(batch))
    pubs = valid_publication_rows(cat.uploads.pub_rows).select(F.col("id").alias("key"), "batch")
    people = (author_entries(cat.uploads.author_blocks).where(F.col("orcid").isNotNull())
              .select(F.col("orcid").alias("key"), "batch"))
    publishers = (cat.uploads.publisher_blocks
                  .select(F.coalesce(clean("id"), clean("map_key")).alias("key"), "batch")
                  .where(F.col("key").isNotNull()))

    def first_in(df: DataFrame, kind: str) -> DataFrame:
        early = df.where(F.col("batch") <= b)
        return (early.groupBy("key").agg(F.min("batch").alias("first"))
                .where(F.col("first") == b)
                .select(F.lit(kind).alias("kind"), "key"))

    return (first_in(pubs, "publication").unionByName(first_in(people, "person"))
            .unionByName(first_in(publishers, "publisher")))


def file_kind(path_col: str = "path"):
    """'publications' for .csv, 'metadata' for .json (ignoring case), else 'rejected'."""
    p = F.lower(F.col(path_col))
    return (F.when(p.endswith(PUBLICATION_SUFFIX), F.lit("publications"))
            .when(p.endswith(METADATA_SUFFIX), F.lit("metadata"))
            .otherwise(F.lit("rejected")))


def route_upload_files(upload_files: DataFrame, pub_rows: DataFrame,
                       blocks: list[DataFrame]) -> DataFrame:
    """Route each uploaded file by suffix and count the rows it delivered.

    Rows are counted per file before joining, so the join moves one row per
    file. A rejected file reports 0 rows, whatever rows carry its id.
    """
    publication_counts = (pub_rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
                          .withColumn("kind", F.lit("publications")))
    block_rows = blocks[0].select("file_id")
    for b in blocks[1:]:
        block_rows = block_rows.unionByName(b.select("file_id"))
    metadata_counts = (block_rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
                       .withColumn("kind", F.lit("metadata")))
    counts = publication_counts.unionByName(metadata_counts)
    return (upload_files.withColumn("kind", file_kind())
            .join(counts, ["file_id", "kind"], "left")
            .select("file_id", "path", "batch", "kind",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("rows")))


def accepted_rows(upload_files: DataFrame, rows: DataFrame, kind: str) -> DataFrame:
    """The rows of ``rows`` whose file was routed to the ``kind`` loader."""
    accepted = upload_files.where(file_kind() == kind).select("file_id")
    return rows.join(accepted, "file_id", "left_semi")
