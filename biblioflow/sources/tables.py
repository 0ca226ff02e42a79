"""The raw upload tables, as the upload jobs receive them.

Publication rows come from CSV uploads; the four metadata blocks come from
JSON uploads, one row per map entry. Each row carries its upload ``batch``,
``file_id`` and ``received_at``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

# Schemas of the upload tables.
PUB_ROWS_SCHEMA = (
    "id string, title string, type string, publication_year string, issue string, "
    "volume string, chapter string, publication_venue string, venue_type string, "
    "publisher string, event string, batch int, file_id bigint, received_at timestamp"
)
AUTHOR_BLOCKS_SCHEMA = (
    "doi string, authors array<struct<family:string,given:string,orcid:string>>, "
    "batch int, file_id bigint, received_at timestamp"
)
VENUE_ID_BLOCKS_SCHEMA = (
    "doi string, venue_ids array<string>, batch int, file_id bigint, received_at timestamp"
)
REFERENCE_BLOCKS_SCHEMA = (
    "doi string, cites array<string>, batch int, file_id bigint, received_at timestamp"
)
PUBLISHER_BLOCKS_SCHEMA = (
    "map_key string, id string, name string, batch int, file_id bigint, received_at timestamp"
)
UPLOAD_FILES_SCHEMA = "file_id bigint, path string, batch int, received_at timestamp"
RAW_UPLOADS_SCHEMA = "file_id bigint, path string, content string, batch int"
TRIPLES_SCHEMA = "subject string, predicate string, object string, datatype string"
EXPORT_TRIPLES_SCHEMA = f"export_id bigint, {TRIPLES_SCHEMA}"

# The eleven CSV columns of a publication row, in file order.
CSV_COLUMNS = (
    "id", "title", "type", "publication_year", "issue", "volume", "chapter",
    "publication_venue", "venue_type", "publisher", "event",
)

TABLE_SCHEMAS = {
    "pub_rows": PUB_ROWS_SCHEMA,
    "author_blocks": AUTHOR_BLOCKS_SCHEMA,
    "venue_id_blocks": VENUE_ID_BLOCKS_SCHEMA,
    "reference_blocks": REFERENCE_BLOCKS_SCHEMA,
    "publisher_blocks": PUBLISHER_BLOCKS_SCHEMA,
    "upload_files": UPLOAD_FILES_SCHEMA,
    "raw_uploads": RAW_UPLOADS_SCHEMA,
    "graph_triples": TRIPLES_SCHEMA,
    "export_triples": EXPORT_TRIPLES_SCHEMA,
}


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty, typed upload table."""
    return spark.createDataFrame([], TABLE_SCHEMAS[name])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``.

    Columns are selected by name, so a file with extra or reordered columns
    reads the same, and Catalyst prunes what a query does not use.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    cols = [f.split()[0] for f in TABLE_SCHEMAS[name].split(", ")]
    return df.select(*cols)


@dataclass(frozen=True)
class UploadTables:
    """The five upload tables that make one catalog."""

    pub_rows: DataFrame
    author_blocks: DataFrame
    venue_id_blocks: DataFrame
    reference_blocks: DataFrame
    publisher_blocks: DataFrame

    def where_batch(self, condition) -> "UploadTables":
        """The same tables limited to the batches that satisfy ``condition(batch_col)``."""
        return UploadTables(*(df.where(condition(df["batch"])) for df in self.frames()))

    def frames(self) -> tuple[DataFrame, ...]:
        return (self.pub_rows, self.author_blocks, self.venue_id_blocks,
                self.reference_blocks, self.publisher_blocks)

    def with_tables(self, **tables: DataFrame) -> "UploadTables":
        return replace(self, **tables)


def read_uploads(spark: SparkSession, root: str) -> UploadTables:
    """The five upload tables stored under ``root``."""
    return UploadTables(
        pub_rows=read_table(spark, root, "pub_rows"),
        author_blocks=read_table(spark, root, "author_blocks"),
        venue_id_blocks=read_table(spark, root, "venue_id_blocks"),
        reference_blocks=read_table(spark, root, "reference_blocks"),
        publisher_blocks=read_table(spark, root, "publisher_blocks"),
    )


def csv_only_uploads(spark: SparkSession, pub_rows: DataFrame) -> UploadTables:
    """Uploads holding only CSV rows: the metadata blocks are empty tables."""
    return UploadTables(
        pub_rows=pub_rows,
        author_blocks=empty_table(spark, "author_blocks"),
        venue_id_blocks=empty_table(spark, "venue_id_blocks"),
        reference_blocks=empty_table(spark, "reference_blocks"),
        publisher_blocks=empty_table(spark, "publisher_blocks"),
    )
